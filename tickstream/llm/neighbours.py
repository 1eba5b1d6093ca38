"""Exact nearest neighbours by cosine, found with an int8 block matrix product.

Queries and candidates are dealt into blocks of bounded size, and each pair of blocks is one tile. A tile multiplies the
vectors rounded to int8, which gives every cosine to within a known error. Only pairs that could still be among the
nearest are computed again in double precision; each tile hands on a query's nearest, and these are merged.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickstream.llm.shared import read

#: Most queries and most candidates of a tile, about.
TILE_QUERIES, TILE_CANDIDATES = 2048, 8192


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of equal length as a matrix in double precision."""
    flat = pa.concat_arrays([c.flatten() for c in column.chunks]).to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(column), -1)


def rounded(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as int8 numbers, each vector's step, and the length of what rounding took away."""
    step = np.abs(unit).max(axis=1) / 127
    numbers = np.rint(unit / step[:, None])
    # Sums of int8 products are below 2**24 up to 1,000 dimensions, so that single precision holds them exactly.
    kind = np.float32 if unit.shape[1] <= 1000 else np.float64
    return numbers.astype(np.int8).astype(kind), step, np.linalg.norm(unit - numbers * step[:, None], axis=1)


def nearest_in_tile(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> list[tuple[int, int, float]]:
    """The k nearest of every query among the tile's candidates but itself: (query id, id, cosine)."""
    query_norms, norms = np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1)
    a, a_step, a_lost = rounded(queries / query_norms[:, None])
    b, b_step, b_lost = rounded(vectors / norms[:, None])
    products = (a @ b.T) * a_step[:, None] * b_step
    found = []
    for i, query_id in enumerate(query_ids.tolist()):
        others = np.flatnonzero(ids != query_id)
        near = products[i, others]
        error = a_lost[i] + (1 + a_lost[i]) * b_lost[others] + 1e-9
        if len(others) > k:
            least = np.partition(near - error, -k)[-k]
            others = others[near + error >= least]
        scores = (vectors[others] * queries[i]).sum(axis=1) / (norms[others] * query_norms[i])
        best = heapq.nsmallest(k, zip((-scores).tolist(), ids[others].tolist(), strict=True))
        found += [(query_id, other, -score) for score, other in best]
    return found


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest rows by cosine of every row that ``is_query`` chooses, searched among all other rows.

    ``vectors``: vec_id, embedding; ``is_query`` may use vec_id. Returns query_id, rank (from 1), vec_id, score; ties go
    to the smaller vec_id. With fewer candidates all are returned. Vectors that are null, zero, or hold a null or
    non-finite component take no part, and vectors meet only those of their own length. Rows that repeat a query's
    vec_id aren't its neighbours; a query given twice is searched once. An empty table gives an empty result.
    """
    value = F.col("embedding").cast("array<double>")
    fit = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select("vec_id", value.alias("embedding"), F.size("embedding").alias("size")).filter(
        F.col("vec_id").isNotNull() & fit & F.exists("embedding", lambda x: x != 0)
    )
    n, n_queries = usable.agg(F.count("*"), F.count_if(is_query)).first()
    slots, blocks = -(-n // TILE_CANDIDATES) or 1, -(-n_queries // TILE_QUERIES) or 1
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = usable.withColumn("slot", dealt(slots)).withColumn("block", every(blocks))
    queries = (
        usable.filter(is_query).dropDuplicates(["vec_id"]).withColumn("block", dealt(blocks)).withColumn("slot", every(slots))
    )

    def tile(asked: pa.Table, there: pa.Table) -> pa.Table:
        found = []
        if len(asked) and len(there):
            found = nearest_in_tile(
                asked.column("vec_id").to_numpy(), matrix(asked.column("embedding")),
                there.column("vec_id").to_numpy(), matrix(there.column("embedding")), k,
            )
        columns = list(zip(*found, strict=True)) or [[], [], []]
        return pa.table(
            {"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())}
        )

    key = ("size", "block", "slot")
    near = queries.groupBy(*key).cogroup(candidates.groupBy(*key)).applyInArrow(tile, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest embeddings of every fiftieth, among all."""
    return nearest_neighbours(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
