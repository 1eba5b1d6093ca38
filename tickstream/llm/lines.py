"""Keeps one of every group of equal or similar lines in a corpus.

Lines are sets of character groups. MinHash signatures are cut into bands, and lines that agree in a band become
candidates. Most of those agree by chance, which grows with the square of the corpus, so that each line also carries a
sketch of 64 bits, and candidates of clearly different sketches part before any text is moved. The texts of those left
are fetched and compared exactly. Distributed union-find joins similar lines into components, and of each component the
first line in the corpus stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tickstream.llm.components import connected_components
from tickstream.llm.shared import read, saved, slices

#: Characters in a group; a power of two.
SHINGLE = 4
#: Lines of a similarity of 0.8 agree in at least one of 15 bands of 6 with a probability of 99.0 %, at 0.9 of 99.99 %.
BANDS, ROWS = 15, 6
#: Bits of two sketches that must agree. At a similarity of s, (1 + s) / 2 of the 64 do: 57.6 at 0.8, with a standard
#: deviation of 2.4.
LEAST_BITS = 48
#: Candidates of one band are compared in blocks of so many lines, each block with each.
BLOCK = 2000
#: About so many lines share a bucket of one band.
BUCKET = 100_000
#: The bitmap of wanted lines that workers get has two to the power of this many bits (8 MB).
BITMAP = 26

_MIX = np.uint64(0x9E3779B97F4A7C15)
_POWERS = {n: np.uint64(pow(int(_MIX), n, 1 << 64)) for n in range(SHINGLE)}
#: A line's signature: a key for each band, and the sketch.
_SIGNATURE = np.dtype([("keys", "<u4", BANDS), ("sketch", "<u8")])
#: A line in a band's bucket.
_ENTRY = np.dtype([("key", "<u4"), ("line", "<i8"), ("sketch", "<u8")])


def group_hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all groups of ``SHINGLE`` neighbouring characters, and where each line's begin and end.

    All lines have at least ``SHINGLE`` characters.
    """
    codes = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    hashes, n = codes, 1
    while n < SHINGLE:  # from groups of n characters to groups of 2n
        hashes, n = hashes[:-n] * _POWERS[n] + hashes[n:], 2 * n
    # Between a line's last group and the next line's first are groups that belong to neither.
    bounds = np.repeat(np.cumsum(lengths), 2).reshape(-1, 2)
    bounds[:, 0] -= lengths
    bounds[:, 1] -= SHINGLE - 1
    return hashes, bounds


def signatures(lines: list[str]) -> np.ndarray:
    """Each line's band keys and sketch."""
    hashes, bounds = group_hashes(lines)
    hashes = ((hashes ^ (hashes >> np.uint64(29))) * _MIX >> np.uint64(32)).astype(np.uint32)
    factors = np.random.default_rng(1).integers(1, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    keys = np.zeros((BANDS, len(lines)), np.uint64)
    sketch = np.zeros(len(lines), np.uint64)
    hashes = np.append(hashes, np.uint32(0))  # so that the last bound lies inside
    for i, factor in enumerate(factors):
        least = np.minimum.reduceat(hashes * factor, bounds.ravel())[::2].astype(np.uint64)
        if i < 64:
            sketch |= (least >> np.uint64(3) & np.uint64(1)) << np.uint64(i)
        band = keys[i // ROWS]
        band += least + np.uint64(i)
        band *= _MIX
        band ^= band >> np.uint64(31)
    out = np.zeros(len(lines), _SIGNATURE)
    out["keys"], out["sketch"] = (keys >> np.uint64(32)).T, sketch
    return out


def _binary(rows: np.ndarray, starts: np.ndarray) -> pa.Array:
    """An array of binaries, each holding the rows from one start to the next."""
    offsets = (np.r_[starts, len(rows)] * rows.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(rows.tobytes())])


def _lines(docs: DataFrame) -> DataFrame:
    """Every line that isn't blank: its hash, its place, and, once for each stretch of text, its signature."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", most_bytes=500_000):
            ids, doc_ids, places, new = [], [], [], {}
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                for place, line in enumerate((text or "").split("\n")):
                    if line and not line.isspace():
                        number = xxh64_intdigest(line)
                        if number not in new and len(line) >= SHINGLE:
                            new[number] = (len(ids), line)
                        ids.append(number)
                        doc_ids.append(doc_id)
                        places.append(place)
            signed: list[bytes | None] = [None] * len(ids)
            if new:
                for (at, _), row in zip(new.values(), signatures([line for _, line in new.values()]), strict=True):
                    signed[at] = row.tobytes()
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.array(ids, np.uint64).view(np.int64)), pa.array(doc_ids, pa.int64()),
                    pa.array(places, pa.int32()), pa.array(signed, pa.binary()),
                ],
                names=["line", "doc_id", "place", "signature"],
            )

    return docs.mapInArrow(cut, "line long, doc_id long, place int, signature binary")


def _buckets(signed: DataFrame, bits: int) -> DataFrame:
    """The lines of each band by the first ``bits`` bits of its key, many to a row. ``signed``: line, signature."""

    def deal(lines: list[np.ndarray], signed: list[bytes]) -> pa.RecordBatch:
        rows = np.frombuffer(b"".join(signed), _SIGNATURE)
        bucket = (rows["keys"].astype(np.int64) >> (32 - bits)) + (np.arange(BANDS) << bits)
        order = np.argsort(bucket, axis=None, kind="stable")
        bucket, line = bucket.ravel()[order], order // BANDS
        entries = np.zeros(len(order), _ENTRY)
        entries["key"], entries["line"], entries["sketch"] = rows["keys"].ravel()[order], np.concatenate(lines)[line], rows["sketch"][line]
        starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
        return pa.RecordBatch.from_arrays([pa.array(bucket[starts]), _binary(entries, starts)], names=["bucket", "entries"])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines, signed = [], []
        for batch in batches:
            lines.append(batch.column("line").to_numpy())
            signed += batch.column("signature").to_pylist()
            if len(signed) > BUCKET // 2:
                yield deal(lines, signed)
                lines, signed = [], []
        if signed:
            yield deal(lines, signed)

    return signed.mapInArrow(each, "bucket long, entries binary")


def _alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b) <= 64 - LEAST_BITS


def sketch_groups(keys: np.ndarray, sketches: np.ndarray, most: int = 16) -> np.ndarray:
    """A number for every entry, shared by those of one key whose sketches are alike, directly or over others.

    Keys are sorted. Up to ``most`` entries of a key are compared for all keys at once, more of them key by key.
    """
    n = len(keys)
    name = np.arange(n)
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:n])
    sizes = np.diff(starts, append=n)
    near = np.flatnonzero(np.repeat((sizes > 1) & (sizes <= most), sizes))
    a, b = [near[:0]], [near[:0]]
    for step in range(1, most):
        near = near[near + step < n]
        near = near[keys[near] == keys[near + step]]
        linked = near[_alike(sketches[near], sketches[near + step])]
        a.append(linked)
        b.append(linked + step)
    a, b = np.concatenate(a), np.concatenate(b)
    while (name[a] != name[b]).any():
        least = np.minimum(name[a], name[b])
        np.minimum.at(name, a, least)
        np.minimum.at(name, b, least)
    for start, size in zip(starts[sizes > most].tolist(), sizes[sizes > most].tolist(), strict=True):
        left = np.arange(start, start + size)
        while len(left):
            first, fresh, left = left[0], [left[0]], left[1:]
            while fresh and len(left):
                near = _alike(sketches[left], sketches[fresh.pop()])
                name[left[near]] = first
                fresh += left[near].tolist()
                left = left[~near]
    return name


def candidate_groups(signed: DataFrame, n_lines: int) -> DataFrame:
    """Lines (group, line) that share a band key and have like sketches, in groups of at most two blocks.

    ``signed``: line, signature; ``n_lines``: about how many rows it has.
    """

    def groups(held: list[bytes]) -> pa.RecordBatch:
        entries = np.frombuffer(b"".join(held), _ENTRY)
        entries = entries[np.lexsort((entries["line"], entries["key"]))]
        keys, lines = entries["key"], entries["line"]
        new = np.r_[True, (keys[1:] != keys[:-1]) | (lines[1:] != lines[:-1])][: len(keys)]
        keys, lines = keys[new], lines[new]
        name = sketch_groups(keys, entries["sketch"][new])
        order = np.argsort(name, kind="stable")
        name, lines = name[order], lines[order]
        starts = np.flatnonzero(np.r_[True, name[1:] != name[:-1]][: len(name)])
        sizes = np.diff(starts, append=len(name))
        # Bands often bring the same lines together; such groups have one name, made from all their lines.
        mixed = lines.view(np.uint64) * _MIX
        mixed = (mixed ^ (mixed >> np.uint64(32))) * _MIX
        sums = np.add.reduceat(mixed, starts) if len(starts) else mixed
        small = np.repeat((sizes > 1) & (sizes <= 2 * BLOCK), sizes)
        names, members = [np.repeat(sums, sizes)[small]], [lines[small]]
        for start, n in zip(starts[sizes > 2 * BLOCK].tolist(), sizes[sizes > 2 * BLOCK].tolist(), strict=True):
            cut = [lines[at : min(at + BLOCK, start + n)] for at in range(start, start + n, BLOCK)]
            for group in (np.concatenate([a, b]) for i, a in enumerate(cut) for b in cut[i + 1 :]):
                names.append(np.full(len(group), xxh64_intdigest(group.tobytes()), np.uint64))
                members.append(group)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(names).view(np.int64)), pa.array(np.concatenate(members))], names=["group", "line"]
        )

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held = None, []
        for batch in batches:
            for bucket, entries in zip(batch.column("bucket").to_pylist(), batch.column("entries").to_pylist(), strict=True):
                if bucket != now and held:
                    yield groups(held)
                    held = []
                now = bucket
                held.append(entries)
        if held:
            yield groups(held)

    bits = max(n_lines // BUCKET, 1).bit_length()
    dealt = _buckets(signed, bits).repartition("bucket").sortWithinPartitions("bucket")
    return dealt.mapInArrow(each, "group long, line long").distinct()


def _distinct(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    new = np.ones(len(hashes), bool)
    np.not_equal(hashes[1:], hashes[:-1], out=new[1:])
    return hashes[new]


def _in_both(a: np.ndarray, b: np.ndarray) -> int:
    """How many numbers two sorted arrays share, each holding none twice."""
    both = np.sort(np.concatenate((a, b)), kind="stable")  # merges the two sorted halves
    return np.count_nonzero(both[1:] == both[:-1])


def _bit_sets(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each set as a column of bits, one for all numbers of equal remainder, and how many numbers found their bit taken.

    Two sets share at most as many numbers as they share bits, and the lesser of their counts of taken bits.
    """
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    width = 64 * int(min(max(sizes.mean() // 8, 1), 64))
    bits = np.zeros((len(sets), width), bool)
    bits[np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets) % np.uint64(width)] = True
    return np.ascontiguousarray(np.packbits(bits, axis=1).view(np.uint64).T), sizes - np.count_nonzero(bits, axis=1)


def similar_lines(lines: list[tuple[int, str]], least: float) -> Iterator[tuple[int, int]]:
    """Links that connect all lines with a Jaccard similarity of at least ``least``. What is linked isn't compared again.

    Lines that can't share enough groups, by their sets of bits, part before they are compared exactly.
    """
    hashes, bounds = group_hashes([t for _, t in lines])
    sets = [_distinct(hashes[a:b]) for a, b in bounds.tolist()]
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    bits, taken = _bit_sets(sets)
    left = np.arange(len(lines))
    others = bits  # the columns of those left
    while len(left) > 1:
        first, left, others = left[0], left[1:], others[:, 1:]
        fresh = [first]
        while fresh and len(left):
            own = fresh.pop()
            most = np.bitwise_count(others & bits[:, own, None]).sum(axis=0, dtype=np.int64) + np.minimum(taken[left], taken[own])
            near = most >= least * (sizes[left] + sizes[own] - most)
            for at in np.flatnonzero(near).tolist():
                common = _in_both(sets[own], sets[left[at]])
                near[at] = common >= least * (sizes[left[at]] + sizes[own] - common)
            if near.any():
                fresh += left[near].tolist()
                yield from ((lines[i][0], lines[first][0]) for i in left[near].tolist())
                left, others = left[~near], others[:, ~near]


def _bitmap(wanted: DataFrame) -> np.ndarray:
    """A bit for the first ``BITMAP`` bits of every wanted line's hash; never more than 2 ** (BITMAP - 3) bytes."""
    place = F.shiftrightunsigned("line", 64 - BITMAP)
    words = wanted.groupBy(F.shiftright(place, 3).alias("word")).agg(F.bit_or(F.pow(F.lit(2), place % 8).cast("int")).alias("bits"))
    bitmap = np.zeros(1 << (BITMAP - 3), np.uint8)
    table = words.toArrow()
    bitmap[table.column("word").to_numpy()] = table.column("bits").to_numpy()
    return bitmap


def _fetch(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The text of each wanted line, once. ``wanted``: line.

    Documents stay where they are: workers hand on the lines that a small bitmap lets through, which a join then checks.
    """
    bitmap = docs.sparkSession.sparkContext.broadcast(_bitmap(wanted))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = bitmap.value
        for batch in slices(batches, "text"):
            lines = {xxh64_intdigest(x): x for text in batch.column("text").to_pylist() for x in text.split("\n")}
            numbers = np.fromiter(lines, np.uint64, len(lines))
            place = numbers >> np.uint64(64 - BITMAP)
            found = np.flatnonzero(bits[place >> np.uint64(3)] >> (place % np.uint64(8)).astype(np.uint8) & 1)
            texts = list(lines.values())
            yield pa.RecordBatch.from_arrays(
                [pa.array(numbers[found].view(np.int64)), pa.array([texts[i] for i in found.tolist()], pa.string())], names=["line", "text"]
            )

    return docs.select("text").mapInArrow(each, "line long, text string").join(wanted, "line", "left_semi").dropDuplicates(["line"])


def line_links(docs: DataFrame, lines: DataFrame, least: float = 0.8) -> DataFrame:
    """Links (a, b) between similar lines, compared exactly."""
    signed = lines.filter("signature IS NOT NULL").select("line", "signature")
    groups = saved(candidate_groups(signed, signed.count()), "line-candidates")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, str]] = []
        now = None

        def links() -> pa.RecordBatch:
            found = list(similar_lines(held, least)) if held else []
            return pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

        for batch in batches:
            for group, line, text in zip(*(batch.column(c).to_pylist() for c in ("group", "line", "text")), strict=True):
                if group != now:
                    if len(held) > 1:
                        yield links()
                    held, now = [], group
                held.append((line, text))
        yield links()

    dealt = groups.join(_fetch(docs, groups.select("line").distinct()), "line").repartition("group").sortWithinPartitions("group")
    return dealt.select("group", "line", "text").mapInArrow(compare, "a long, b long")


def drop_repeated_lines(docs: DataFrame, least: float = 0.8, counts: bool = True) -> DataFrame:
    """``docs`` without the lines that equal, or resemble by at least ``least``, a line that stays.

    ``docs``: doc_id, text and any other columns, which stay as they are but for ``text``. With ``counts``, n_lines and
    n_removed are added, and replace columns of that name. Similarity is that of the sets of 4-character groups; shorter
    lines must be equal. Of a component of linked lines, the line of the smallest doc_id, first in its text, stays. Blank
    lines always stay. Null texts stay null, with 0 lines. Rows with one doc_id are the same document: none removes the
    other's lines. Rows without a doc_id keep all lines. An empty table gives an empty one.
    """
    known = docs.select("doc_id", "text").filter(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    lines = saved(_lines(known), "lines")
    roots = connected_components(line_links(known, lines, least)).select(F.col("a").alias("line"), F.col("b").alias("root"))
    placed = lines.select("line", "doc_id", "place").join(roots, "line", "left")
    placed = placed.select(F.coalesce("root", "line").alias("root"), F.struct("doc_id", "place").alias("at"))
    kept = placed.groupBy("root").agg(F.min("at").alias("stays"), F.max("at").alias("last")).filter("stays < last")
    # Read back from a table, so that the join may split a line that very many documents have.
    gone = placed.join(saved(kept, "first-lines"), "root").filter("at > stays").select("at.*").distinct()
    gone = gone.groupBy("doc_id").agg(F.collect_list("place").alias("gone"))
    all_lines = F.split("text", "\n", -1)
    stay = F.array_join(F.filter(all_lines, lambda _, i: ~F.array_contains("gone", i)), "\n")
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(stay).alias("text")
    added = {
        "n_lines": F.coalesce(F.size(all_lines), F.lit(0)).cast("long"),
        "n_removed": F.coalesce(F.size("gone"), F.lit(0)).cast("long"),
    } if counts else {}
    given = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text").join(gone, "doc_id", "left")
    others = [text if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c not in added]
    return given.select(*others, *(c.alias(name) for name, c in added.items()))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without repeated lines: how many lines each had and lost, and a digest of what is left."""
    kept = drop_repeated_lines(read(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
