import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickstream.llm import negatives
from tickstream.llm.negatives import hard_negatives, strassen


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 35, 39), (64, 64, 64), (130, 67, 301), (40, 0, 40)])
@pytest.mark.parametrize("most", [3, 2**27])
def test_products_are_exact(shape, most):
    m, k, n = shape
    rng = np.random.default_rng(4)
    a, b = rng.integers(-most, most, (m, k)), rng.integers(-most, most, (k, n))
    assert (strassen(a, b) == a @ b).all() and strassen(a, b).shape == (m, n)


def expected(rows, every):
    fit = [r for r in rows if r[0] is not None and r[1] and r[2] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    numbers = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in fit]
    out = set()
    for i, v, label in {r[0]: r for r in numbers if r[0] % every == 0}.values():
        scored = [(-sum(x * y for x, y in zip(v, w, strict=True)), j, other) for j, w, other in numbers if len(w) == len(v)]
        for p, j, _ in sorted(s for s in scored if s[2] == label and s[1] != i)[:3]:
            fits = sorted(s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p)
            out |= {(i, j, rank, k, -p, -s) for rank, (s, k, _) in enumerate(fits[:4], 1)}
    return out


@pytest.mark.parametrize("tile", [17, 8192])
def test_against_every_pair(spark, monkeypatch, tile):
    monkeypatch.setattr(negatives, "TILE_CANDIDATES", tile)
    monkeypatch.setattr(negatives, "TILE_ANCHORS", 5)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(4, 37))
    rows = [(i, (centres[i % 4] + rng.normal(size=37)).round(1).tolist(), i % 4) for i in range(150)]
    rows += [(200 + i, rows[i][1], (i + i // 3) % 4) for i in range(20)]  # ties
    rows += [(300, None, 1), (306, rows[0][1], None), (312, [0.0] * 37, 2), (318, [float("nan")] + [1.0] * 36, 1)]
    rows += [(324, [None] + [1.0] * 36, 1), (330, [float("inf")] + [1.0] * 36, 1), (None, rows[0][1], 0), (336, [1.0, 2.0], 1)]
    rows += [(337, [1.0, 2.5], 1), (338, [0.5, 1.0], 2), (342, [], 1)]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, label int, size int")
    got = hard_negatives(vectors.repartition(3), F.col("vec_id") % 6 == 0, positives=3, negatives=4).collect()
    want = expected(rows, 6)
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_scores_beyond_64_bits_fail_clearly(spark):
    vectors = spark.createDataFrame([(0, [1e30], 1), (1, [1.0], 1)], "vec_id long, embedding array<double>, label int")
    with pytest.raises(ValueError, match="64 bits"):
        hard_negatives(vectors, F.col("vec_id") == 0)


def test_empty_table(spark):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives(vectors, F.col("vec_id") == 0).collect() == []
