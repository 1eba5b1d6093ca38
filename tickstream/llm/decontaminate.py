"""Finds benchmark passages in a corpus by a prefix-filtered join on words.

A document can hold a window of an item's words only if it holds the window's rarest word. Each window is therefore
indexed by that one word alone, its necessary prefix when words are ordered by rarity in the corpus. Where a document
has the word, the window's start and end must lie inside the document, and its words are then compared in full.

The items are taken in blocks of bounded size, each block's index is broadcast, and documents never move.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.shared import as_bytes, read, slices

#: Most characters of benchmark text in one broadcast index, but for a single longer item.
BLOCK_CHARS = 2_000_000

#: Lower-cases A-Z and puts a space for every other ASCII character that isn't a letter or digit.
_WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 0x20 for b in range(256)
)

Windows = dict[tuple[bytes, ...], set[str]]


def words_of(text: bytes) -> list[bytes]:
    """The lower-cased words of a text: runs of digits, letters and any character outside ASCII."""
    return text.translate(_WORD_BYTES).split()


def item_windows(items: list[tuple[str | None, bytes]], size: int) -> Windows:
    """Every ``size`` consecutive words of an item, or all words of a shorter one, with the items that have them."""
    found: Windows = defaultdict(set)
    for item, text in items:
        words = words_of(text)
        for at in range(max(1, len(words) - size + 1) if words else 0):
            found[tuple(words[at : at + size])] |= {item} - {None}
    return dict(found)


def word_counts(docs: DataFrame, words: frozenset[bytes]) -> Counter:
    """In how many documents each of the words occurs, over every whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in slices(batches, "text"):
            for text in as_bytes(batch.column("text")):
                seen.update(shared.value.intersection(words_of(text)))
        yield pa.RecordBatch.from_pydict(
            {"word": pa.array(seen.keys(), pa.binary()), "n": pa.array(seen.values(), pa.int64())}
        )

    counted = docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return Counter({bytes(r["word"]): r["n"] for r in counted.collect()})


def index_by_rarest(windows: Windows, counts: Counter) -> dict[bytes, list[tuple[int, tuple[bytes, ...], set[str]]]]:
    """Each window under its rarest word, with that word's place in the window."""
    index = defaultdict(list)
    for words, items in windows.items():
        place = min(range(len(words)), key=lambda i: (counts[words[i]], words[i], i))
        index[words[place]].append((place, words, items))
    return dict(index)


def hits_in(words: list[bytes], index: dict) -> tuple[set[int], set[str]]:
    """Places of the words that lie in an occurring window, and the items that have such windows."""
    hit: set[int] = set()
    items: set[str] = set()
    if index.keys().isdisjoint(words):
        return hit, items
    for at, word in enumerate(words):
        for place, window, owners in index.get(word, ()):
            start = at - place
            end = start + len(window)
            if start >= 0 and end <= len(words) and tuple(words[start:end]) == window:
                hit.update(range(start, end))
                items |= owners
    return hit, items


def _blocks(benchmark: DataFrame, most_chars: int) -> Iterator[list[tuple[str | None, bytes]]]:
    """The benchmark's items in blocks of about ``most_chars`` at most."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = -(-total // most_chars) or 1
    for k in range(n):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).collect()
        yield [(r["item_id"], r["text"].encode()) for r in rows]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, size: int = 13, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Where benchmark windows of ``size`` words occur in every whole text.

    ``docs``: doc_id, text; ``benchmark``: item_id, text; other columns are ignored. One row per input row, repeated rows
    included: doc_id, n_words, hits (places of words inside an occurring window), items (sorted ids of the items with
    such windows). An item of fewer words than ``size`` is one window; one without words has none. Null texts have no
    words; windows of an item without an id count, but name no item.
    """
    docs = docs.select("doc_id", "text")
    passes = []
    for items in _blocks(benchmark, block_chars):
        windows = item_windows(items, size)
        rarity = word_counts(docs, frozenset(w for window in windows for w in window)) if windows else Counter()
        shared = docs.sparkSession.sparkContext.broadcast(index_by_rarest(windows, rarity))

        def look(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                words = [words_of(t) for t in as_bytes(batch.column("text"))]
                found = [hits_in(w, shared.value) for w in words]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").cast(pa.int64()),
                        batch.column("content").cast(pa.int64()),
                        pa.array(map(len, words), pa.int64()),
                        pa.array([sorted(h) for h, _ in found], pa.list_(pa.int32())),
                        pa.array([sorted(i) for _, i in found], pa.list_(pa.string())),
                    ],
                    names=["doc_id", "content", "n_words", "hits", "items"],
                )

        found = docs.withColumn("content", F.xxhash64("text")).mapInArrow(
            look, "doc_id long, content long, n_words long, hits array<int>, items array<string>"
        )
        passes.append(found.withColumn("block", F.lit(len(passes))))
    # What the blocks found in a row meets here; equal rows have equal results, and come back as often as they were.
    union = lambda column: F.array_sort(F.array_distinct(F.flatten(F.collect_list(column)))).alias(column)
    met = (
        reduce(DataFrame.unionByName, passes)
        .groupBy("doc_id", "content")
        .agg(F.max("n_words").alias("n_words"), union("hits"), union("items"), F.count_if(F.col("block") == 0).alias("times"))
    )
    return met.select("doc_id", "n_words", "hits", "items", F.explode(F.expr("array_repeat(0, int(times))"))).drop("col")


def contamination(hits: DataFrame, one_in: int = 20) -> DataFrame:
    """Counts and a digest of the items hit; contaminated where at least one word in ``one_in`` is hit."""
    n_hit = F.size("hits").cast("long")
    return hits.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (one_in * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """All documents against the whole benchmark."""
    return contamination(benchmark_hits(read(spark, folder, "documents"), read(spark, folder, "benchmark")))
