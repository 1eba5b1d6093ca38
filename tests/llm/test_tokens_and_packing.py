import random
import zlib

import numpy as np
import pytest

from tickstream.llm import packing

PARTS = ["a", "lin", "The", " ", "  ", "\n", "\t", "é", "'s", "1", "!", "　", "\x1c", "\x85", "<|endoftext|>", "字", "🙂", "²"]


def odd_texts(n, seed=1):
    rng = random.Random(seed)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, 14))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t) for i, t in enumerate([None, "", *odd_texts(200), "word " * 3000, "x" * 5000])]
    return spark.createDataFrame([(i, t, 7) for i, t in [*rows, rows[5]]], "doc_id long, text string, n_tokens int").repartition(3)


def test_best_fit_takes_the_tightest_sequence():
    rng = random.Random(3)
    lengths = np.array([rng.randint(1, 40) for _ in range(500)])
    sequence, offset = packing.best_fit_decreasing(lengths, 40)
    left, want = [], []
    for n in sorted(lengths.tolist(), reverse=True):  # the plain rule: the open sequence with the least room that fits
        fits = [r for r in left if r >= n]
        if fits:
            left.remove(min(fits))
        left.append((min(fits) if fits else 40) - n)
        want.append(left[-1])
    got = [40 - int(offset[i] + lengths[i]) for i in np.argsort(-lengths, kind="stable")]
    assert got == want and len(set(sequence.tolist())) == len(left)
