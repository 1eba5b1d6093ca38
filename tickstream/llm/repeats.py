"""Removes long passages that an earlier document has, by parsing each document relative to the others.

Every document is cut into blocks at words that its own content chooses: neighbouring windows of ``size`` words belong to
one block while the smallest hash among their short word groups, the block's anchor, is the same. A passage shared by two
documents has the same anchors in both, so that a document is parsed only against reference blocks with its anchors.

Most shared passages are a run of blocks that are equal as a whole; each is one factor, known from its hash. Only where a
factor ends, in blocks that share an anchor but differ, are single windows compared. Of equal blocks the first document's
stands for all, so that a passage in very many documents costs no more than its different surroundings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tickstream.llm.shared import as_bytes, read, saved, slices

#: Words in the groups whose hashes choose the anchors.
GROUP = 10
#: Two odd multipliers: hashes of word runs are polynomials in them, modulo 2**64.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


class Runs:
    """Hashes of all runs of a text's words, from prefix sums."""

    _powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __init__(self, words: list[bytes], base: int):
        self.n = len(words)
        hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, self.n)
        if base not in self._powers or len(self._powers[base][0]) <= self.n:
            n = max(4096, 2 * self.n)
            rising = lambda factor: np.cumprod(np.r_[np.uint64(1), np.full(n, factor, np.uint64)], dtype=np.uint64)
            self._powers[base] = rising(base), rising(pow(base, -1, 1 << 64))
        up, self.down = self._powers[base]
        self.sums = np.r_[np.uint64(0), np.cumsum((hashes ^ np.uint64(base)) * up[: self.n], dtype=np.uint64)]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        mixed = (self.sums[ends] - self.sums[starts]) * self.down[starts]
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ (mixed >> np.uint64(32))


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    held, n = values, 1
    while 2 * n <= width:
        held, n = np.minimum(held[:-n], held[n:]), 2 * n
    return np.minimum(held[: len(held) - (width - n)], held[width - n :])


def blocks(words: list[bytes], size: int) -> tuple[np.ndarray, ...]:
    """The text's blocks: anchor, two hashes of all words in it, its first window, its number of windows."""
    if len(words) < size:
        return (np.zeros(0, np.uint64),) * 3 + (np.zeros(0, np.int64),) * 2
    runs = [Runs(words, base) for base in BASES]
    group = min(GROUP, size)
    at = np.arange(len(words) - group + 1)
    anchors = sliding_least(runs[0].hashes(at, at + group), size - group + 1)
    first = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
    windows = np.diff(first, append=len(anchors))
    ends = first + windows - 1 + size
    return anchors[first], *(r.hashes(first, ends) for r in runs), first, windows


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _all_blocks(docs: DataFrame, size: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [blocks(t.split(), size) for t in as_bytes(batch.column("text"))]
            anchor, a, b, first, windows = (np.concatenate(x) for x in zip(*found, strict=True))
            doc_ids = batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found])))
            yield pa.RecordBatch.from_arrays(
                [_signed(anchor), _signed(a), _signed(b), doc_ids.cast(pa.int64()), pa.array(first, pa.int32()), pa.array(windows, pa.int32())],
                names=["anchor", "a", "b", "doc_id", "first", "windows"],
            )

    return docs.mapInArrow(cut, "anchor long, a long, b long, doc_id long, first int, windows int")


def _window_hashes(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """Both hashes of every single window of the wanted blocks."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            for doc_id, text, spans in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "spans")), strict=True):
                words = text.encode().split()
                at = np.concatenate([np.arange(s["first"], s["first"] + s["windows"]) for s in spans])
                at = at[at <= len(words) - size]
                a, b = (Runs(words, base).hashes(at, at + size) for base in BASES)
                yield pa.RecordBatch.from_arrays(
                    [_signed(a), _signed(b), pa.array(np.full(len(at), doc_id)), pa.array(at, pa.int32())], names=["a", "b", "doc_id", "first"]
                )

    spans = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("first", "windows")).alias("spans"))
    return docs.join(spans, "doc_id").mapInArrow(each, "a long, b long, doc_id long, first int")


def repeated_windows(docs: DataFrame, size: int = 50) -> DataFrame:
    """Runs of windows (doc_id, first, windows) whose words also stand together in a document with a smaller doc_id."""
    docs = docs.filter(F.col("doc_id").isNotNull())
    every = saved(_all_blocks(docs, size), "blocks")
    met = every.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low < high")
    shared = saved(every.join(met.select("anchor"), "anchor"), "shared-blocks")
    # One document stands for all equal blocks; in the others such a block is a factor as a whole.
    kinds = saved(
        shared.groupBy("anchor", "a", "b").agg(
            F.min(F.struct("doc_id", "first", "windows")).alias("source"), F.max("doc_id").alias("high")
        ),
        "block-kinds",
    )
    again = kinds.filter(F.col("high") > F.col("source.doc_id")).select("anchor", "a", "b", F.col("source.doc_id").alias("low"))
    factors = shared.join(again, ["anchor", "a", "b"]).filter("doc_id > low").select("doc_id", "first", "windows")
    # Different blocks with one anchor may still have windows in common.
    mixed = kinds.groupBy("anchor").agg(F.min("source.doc_id").alias("low"), F.max("source.doc_id").alias("top")).filter("low < top")
    # All blocks of that kind in the source document, since a document may repeat itself.
    edges = (
        shared.join(kinds.join(mixed.select("anchor"), "anchor").select("anchor", "a", "b", F.col("source.doc_id").alias("doc_id")), ["anchor", "a", "b", "doc_id"])
        .select("doc_id", "first", "windows")
    )
    single = saved(_window_hashes(docs, edges, size), "windows")
    known = single.groupBy("a", "b").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low < high")
    at_edges = single.join(known, ["a", "b"]).filter("doc_id > low").select("doc_id", "first", F.lit(1).alias("windows"))
    return factors.unionByName(at_edges)


def drop_repeated_passages(docs: DataFrame, size: int = 50) -> DataFrame:
    """Remove every word inside ``size`` consecutive words that a document with a smaller doc_id has as well.

    ``docs``: doc_id, text; other columns are ignored. One row per input row: doc_id, n_words, n_removed, text (the words
    kept, joined by one space). Windows are judged on the texts as given, not on what is left. Words are split at ASCII
    white space; a null text has none. Rows with one doc_id are the same document, so that none removes the other's words;
    rows without a doc_id keep all words.
    """
    docs = docs.select("doc_id", "text")
    runs = repeated_windows(docs, size)
    spans = runs.groupBy("doc_id").agg(F.collect_list(F.struct("first", "windows")).alias("spans"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            counts, removed, kept = [], [], []
            for text, found in zip(as_bytes(batch.column("text")), batch.column("spans").to_pylist(), strict=True):
                words = text.split()
                left = words
                if found:
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, [min(s["first"], len(words)) for s in found], 1)
                    np.add.at(change, [min(s["first"] + s["windows"] - 1 + size, len(words)) for s in found], -1)
                    left = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                counts.append(len(words))
                removed.append(len(words) - len(left))
                kept.append(b" ".join(left).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                names=["doc_id", "n_words", "n_removed", "text"],
            )

    return docs.join(spans, "doc_id", "left").mapInArrow(keep, "doc_id long, n_words long, n_removed long, text string")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of all documents without passages of 50 words that an earlier one has."""
    kept = drop_repeated_passages(read(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
