"""Packs documents into training sequences of a fixed length, by best-fit decreasing.

Documents are encoded once; from then on only piece lengths move, never ids or texts. Pieces are spread evenly over
groups of bounded size, and each group is packed on its own: the longest piece first, each into the open sequence with
the least room that still holds it. A segment tree over the rooms finds that sequence in logarithmic time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.shared import read, saved, slices
from tickstream.llm.tokens import default_tokenizer, tokenizer_bytes, worker_encoder

#: Pieces that one task packs together. Only a group's last sequences are left part-filled.
GROUP = 100_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_lengths(total: int, room: int) -> list[int]:
    """Lengths of a document's pieces: whole sequences, and before them the rest, if any."""
    rest = total % room
    return ([rest] if rest else []) + [room] * (total // room)


class Rooms:
    """A segment tree over the rooms 0..size of open sequences: which is the least room of at least so much?"""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.count = [0] * (2 * self.leaves)

    def add(self, room: int, n: int) -> None:
        at = room + self.leaves
        while at:
            self.count[at] += n
            at >>= 1

    def least(self, wanted: int) -> int | None:
        """The smallest room >= ``wanted`` that an open sequence has."""
        at = wanted + self.leaves
        if self.count[at]:
            return wanted
        while at > 1:
            if not at & 1 and self.count[at + 1]:
                at += 1
                while at < self.leaves:
                    at = 2 * at if self.count[2 * at] else 2 * at + 1
                return at - self.leaves
            at >>= 1
        return None


def best_fit_decreasing(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """For each piece, the number of its sequence and its place there."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    rooms, open_with = Rooms(room), [[] for _ in range(room + 1)]
    opened = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        left = rooms.least(n)
        if left is None:
            number, left, opened = opened, room, opened + 1
        else:
            number = open_with[left].pop()
            rooms.add(left, -1)
        sequence[i], offset[i] = number, room - left
        if left > n:
            open_with[left - n].append(number)
            rooms.add(left - n, 1)
    return sequence, offset


def token_pieces(docs: DataFrame, tokenizer_path: str, room: int, end_id: int) -> DataFrame:
    """Each document's ids and the end id, cut into pieces of at most ``room`` tokens."""
    sc = docs.sparkSession.sparkContext
    shared = sc.broadcast(tokenizer_bytes(tokenizer_path))
    key = f"{sc.applicationId}-pieces-{shared._jbroadcast.id()}"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(key, shared.value)
        for batch in slices(batches, "text"):
            rows = []
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(texts), strict=True):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                start = 0
                for piece, n in enumerate(cut_lengths(len(ids), room)):
                    rows.append((doc_id, piece, start, n, zlib.crc32(ids[start : start + n].tobytes())))
                    start += n
            columns = list(zip(*rows, strict=True))
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def pack_documents(docs: DataFrame, tokenizer_path: str, room: int = 1024, end_id: int = 2) -> DataFrame:
    """Pack every document, with an end id after it, into as few sequences of at most ``room`` tokens as it can.

    ``docs``: doc_id, text; other columns are ignored. One row per piece: doc_id, piece (from 0), start (ids of the
    document before it), length, ids_crc32 (of the ids as little-endian 32-bit numbers), sequence_id, offset (place in
    the sequence, without gaps from 0). Only documents longer than ``room`` are cut. A null or empty text is the end id
    alone. Repeated rows are packed each; an empty table gives an empty result.
    """
    pieces = saved(token_pieces(docs, tokenizer_path, room, end_id), "token-pieces")
    groups = -(-pieces.count() // GROUP) or 1

    def pack(table: pa.Table) -> pa.Table:
        sequence, offset = best_fit_decreasing(table.column("length").to_numpy(), room)
        number = np.int64(table.column("group")[0].as_py() << 40) + sequence
        return (
            table.drop_columns(["group"])
            .append_column("sequence_id", pa.array(number, pa.int64()))
            .append_column("offset", pa.array(offset, pa.int64()))
        )

    spread = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups))
    return (
        pieces.withColumn("group", spread)
        .groupBy("group")
        .applyInArrow(pack, PIECES + ", sequence_id long, offset long")
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, packed into sequences of 1,024 tokens."""
    return pack_documents(read(spark, folder, "documents"), default_tokenizer())
