import math

import numpy as np
from pyspark.sql import functions as F

from tickstream.llm import neighbours


def expected(rows, chosen, k):
    usable = [(i, v) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    out = {}
    for i, v in usable:
        if chosen(i):
            scored = [
                (-float(np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w)), j) for j, w in usable if j != i and len(w) == len(v)
            ]
            out[i] = sorted((round(s, 9), j) for s, j in scored)[:k]
    return {i: x for i, x in out.items() if x}


def test_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_CANDIDATES", 70)
    monkeypatch.setattr(neighbours, "TILE_QUERIES", 9)
    rng = np.random.default_rng(5)
    rows = [(i, rng.integers(-9, 9, 8).astype(float).tolist()) for i in range(400)]
    rows += [(400 + i, rows[5][1]) for i in range(60)]  # a group of copies, which tie
    rows += [(500, None), (505, [0.0] * 8), (510, [1.0, None, *[2.0] * 6]), (515, [math.nan] * 8), (520, [math.inf] * 8)]
    rows += [(525, [1.0, 2.0]), (526, [2.0, 1.0]), (530, [])]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, size int")
    got = {}
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 5 == 0, 5).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((round(-r["score"], 9), r["vec_id"]))
        assert r["rank"] == len(got[r["query_id"]])
    assert got == expected(rows, lambda i: i % 5 == 0, 5)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest_neighbours(empty, F.col("vec_id") % 5 == 0).collect() == []
