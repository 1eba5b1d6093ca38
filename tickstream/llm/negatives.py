"""Hard negatives for training retrieval models: rows of another label that score nearly as high as a positive.

Scores are exact integers. Candidates are dealt into tiles, and a tile multiplies its vectors with those of the anchors by
Strassen's method, which needs seven products of half-size blocks in place of eight. A tile hands on each anchor's best
rows of its own label, and in a second pass the best rows within the window that each positive opens; heaps merge what
the tiles found.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.llm.shared import saved

#: Most candidates of a tile, about, and most anchors multiplied with it at once.
TILE_CANDIDATES, TILE_ANCHORS = 8192, 256
#: Blocks with a side of at most so many rows or columns are multiplied directly.
SMALL = 32


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two int64 matrices whose sums fit into 64 bits.

    Sides are halved, with a zero row or column added to an odd one. Sums within the method may wrap around; since all are
    taken modulo 2^64, the result is exact nonetheless.
    """
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= SMALL:
        return direct_product(a, b)
    a, b = np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2)))
    i, j, h = a.shape[0] // 2, b.shape[1] // 2, a.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :h], a[:i, h:], a[i:, :h], a[i:, h:]
    b11, b12, b21, b22 = b[:h, :j], b[:h, j:], b[h:, :j], b[h:, j:]
    out = np.empty((2 * i, 2 * j), np.int64)
    upper_left, upper_right, lower_left, lower_right = out[:i, :j], out[:i, j:], out[i:, :j], out[i:, j:]
    # Each product is added where it belongs as soon as it is known, so that only one is held.
    product = strassen(a11 + a22, b11 + b22)
    upper_left[:], lower_right[:] = product, product
    product = strassen(a21 + a22, b11)
    lower_left[:] = product
    lower_right -= product
    product = strassen(a11, b12 - b22)
    upper_right[:] = product
    lower_right += product
    product = strassen(a22, b21 - b11)
    upper_left += product
    lower_left += product
    product = strassen(a11 + a12, b22)
    upper_left -= product
    upper_right += product
    lower_right += strassen(a21 - a11, b11 + b12)
    upper_left += strassen(a12 - a22, b21 + b22)
    return out[:m, :n]


def direct_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two small blocks, in double precision where that provably holds every sum."""
    most = [int(max(x.max(initial=0), -x.min(initial=0))) if x.size else 0 for x in (a, b)]
    if min(most) >= 0 and most[0] * most[1] * a.shape[1] < 1 << 53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def whole_numbers(vectors: pa.ChunkedArray | pa.Array, size: int, scale: float) -> np.ndarray:
    """Vectors as rows of int64: each component times ``scale``, rounded down."""
    chunks = vectors.chunks if isinstance(vectors, pa.ChunkedArray) else [vectors]
    flat = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in chunks]).astype(np.float64)
    return np.floor(scale * flat).astype(np.int64).reshape(-1, size)


#: What a tile does with the anchors: their rows, the scores (anchor by candidate), and the candidates' ids and labels.
Pick = Callable[[list[dict], np.ndarray, np.ndarray, np.ndarray], list[tuple]]


def _multiplied(anchors: DataFrame, rows: DataFrame, by: list[str], tiles: int, scale: float, pick: Pick, result: str) -> DataFrame:
    """Give ``pick`` the scores of all ``anchors`` against all ``rows`` that agree in the columns ``by``, tile by tile.

    A task keeps one tile of candidates and passes the anchors by it, so that each candidate is moved once only.
    """
    slot = F.pmod(F.xxhash64("vec_id"), F.lit(tiles)).cast("int").alias("slot")
    every = F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("slot")
    columns = ["vec_id", "label", "embedding", "size"]
    here = rows.select(*columns, F.lit(None).cast(anchors.schema["positives"].dataType).alias("positives"), slot, F.lit(0).alias("anchor"))
    there = anchors.select(*columns, "positives", every, F.lit(1).alias("anchor"))
    keys = [*by, "slot", "anchor"]
    names = [c.split()[0] for c in result.split(", ")]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held, tile = None, [], None
        for batch in batches:
            codes = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in keys])
            cuts = [0, *(np.flatnonzero((codes[:, 1:] != codes[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
            for start, end in zip(cuts[:-1], cuts[1:], strict=True) if batch.num_rows else ():
                *key, is_anchor = codes[:, start].tolist()
                size = batch.column("size")[start].as_py()
                if key != now:
                    now, held, tile = key, [], None
                if not is_anchor:
                    held.append(batch.slice(start, end - start))
                    continue
                if not held:
                    continue
                if tile is None:
                    table = pa.Table.from_batches(held)
                    order = np.argsort(table.column("vec_id").to_numpy(), kind="stable")
                    numbers = whole_numbers(table.column("embedding"), size, scale)[order]
                    tile = numbers.T, table.column("vec_id").to_numpy()[order], table.column("label").to_numpy()[order]
                for at in range(start, end, TILE_ANCHORS):
                    asked = batch.slice(at, min(TILE_ANCHORS, end - at))
                    scores = strassen(whole_numbers(asked.column("embedding"), size, scale), tile[0])
                    found = pick(asked.select(["vec_id", "label", "positives"]).to_pylist(), scores, *tile[1:])
                    columns = list(zip(*found, strict=True)) or [[] for _ in names]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    dealt = here.unionByName(there).repartition(*by, "slot").sortWithinPartitions(*keys)
    return dealt.mapInArrow(each, result)


def _best(found: DataFrame, key: list[str], k: int) -> DataFrame:
    """The ``k`` rows (key, vec_id, score) of the highest scores of each key, with ``rank``; ties go to the smaller vec_id."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def ranked() -> pa.RecordBatch:
            best = sorted(heap, reverse=True)
            columns = [[part] * len(best) for part in now] + [[-i for _, i in best], [s for s, _ in best], range(1, len(best) + 1)]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=[*key, "vec_id", "score", "rank"])

        now, heap = None, []
        for batch in batches:
            *parts, ids, scores = (batch.column(c).to_pylist() for c in (*key, "vec_id", "score"))
            for at, i, score in zip(zip(*parts, strict=True), ids, scores, strict=True):
                if at != now:
                    if heap:
                        yield ranked()
                    now, heap = at, []
                if len(heap) < k:
                    heapq.heappush(heap, (score, -i))
                else:
                    heapq.heappushpop(heap, (score, -i))
        if heap:
            yield ranked()

    dealt = found.repartition(*key).sortWithinPartitions(*key).select(*key, "vec_id", "score")
    return dealt.mapInArrow(merge, ", ".join(f"{c} long" for c in (*key, "vec_id", "score", "rank")))


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90), scale: float = 256
) -> DataFrame:
    """Hard negatives of the rows that ``is_anchor`` (over vec_id) chooses, searched among all rows.

    ``vectors``: vec_id, embedding, label (a whole number); other columns are ignored. Components become whole numbers,
    ``scale`` times their value rounded down, and a score is the inner product of these. An anchor's positives are the
    ``positives`` other rows of its label with the highest scores. For each, the ``negatives`` highest rows of other labels
    are returned whose score is at least ``window[0]`` and at most ``window[1]`` per cent of the positive's: anchor_id,
    positive_id, rank (from 1), negative_id, positive_score, negative_score. Ties go to the smaller vec_id, and there are
    fewer rows where fewer fit. Rows without a vec_id or a label, and vectors that are null or hold a null or non-finite
    component, take no part. Vectors meet only those of their own length. Rows that repeat an anchor's vec_id aren't its
    positives, and an anchor given twice is searched once. Scores must fit into 64 bits, or the job fails.
    """
    fit = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & fit)
    usable = usable.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding", F.size("embedding").alias("size"))
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda sum, x: sum + (scale * F.abs(x.cast("double")) + 1) ** 2))
    n, longest = usable.agg(F.count("*"), F.max(length)).first()
    if longest and longest**2 >= 2**62:
        raise ValueError(f"scores may exceed 64 bits: a vector has a length of {longest:.3g}; take a smaller scale")
    tiles = -(-n // TILE_CANDIDATES) or 1
    nothing = F.lit(None).cast("array<struct<vec_id:long,score:long>>")
    anchors = saved(usable.filter(is_anchor).dropDuplicates(["vec_id"]), "anchors")

    def same_label(asked: list[dict], scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> list[tuple]:
        found = []
        for anchor, own in zip(asked, scores, strict=True):
            others = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["vec_id"]))
            # Candidates are in the order of their ids, which a stable sort keeps among equal scores.
            best = others[np.argsort(-own[others], kind="stable")[:positives]]
            found += [(anchor["vec_id"], i, s) for i, s in zip(ids[best].tolist(), own[best].tolist(), strict=True)]
        return found

    def in_windows(asked: list[dict], scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> list[tuple]:
        found = []
        for anchor, own in zip(asked, scores, strict=True):
            others = np.flatnonzero(labels != anchor["label"])
            others = others[np.argsort(-own[others], kind="stable")]
            falling = -own[others]
            for positive in anchor["positives"]:
                least, most = -(-window[0] * positive["score"] // 100), window[1] * positive["score"] // 100
                start, end = np.searchsorted(falling, -most), np.searchsorted(falling, -least, side="right")
                best = others[start : min(end, start + negatives)]
                found += [(anchor["vec_id"], positive["vec_id"], i, s) for i, s in zip(ids[best].tolist(), own[best].tolist(), strict=True)]
        return found

    near = _multiplied(
        anchors.withColumn("positives", nothing), usable, ["size", "label"], tiles, scale, same_label, "anchor_id long, vec_id long, score long"
    )
    near = saved(_best(near, ["anchor_id"], positives), "positives")
    known = near.groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    asked = anchors.join(known, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    hard = _multiplied(asked, usable, ["size"], tiles, scale, in_windows, "anchor_id long, positive_id long, vec_id long, score long")
    hard = _best(hard, ["anchor_id", "positive_id"], negatives).withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
    scored = near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    columns = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    return hard.join(scored, ["anchor_id", "positive_id"]).withColumn("rank", F.col("rank").cast("int")).select(*columns)
