import random

import numpy as np
import pytest

from tickstream.llm.repeats import drop_repeated_passages, sliding_least


def expected(rows, size):
    words = {i: (t or "").encode().split() for i, t in rows}
    first: dict[tuple, int] = {}
    for i in sorted(k for k in words if k is not None):
        for at in range(len(words[i]) - size + 1):
            first.setdefault(tuple(words[i][at : at + size]), i)
    out = set()
    for i, w in words.items():
        gone = set()
        for at in range(len(w) - size + 1 if i is not None else 0):
            if first[tuple(w[at : at + size])] < i:
                gone.update(range(at, at + size))
        out.add((i, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    return out


@pytest.mark.parametrize("size", [12, 50])
def test_against_a_plain_search(spark, size):
    rng = random.Random(9)
    say = lambda n, of=400: [f"w{rng.randrange(of)}é" for _ in range(n)]
    passages = [say(n) for n in (size - 1, size, size + 1, 3 * size, 10 * size)]
    rows = [(1, None), (2, ""), (3, " \n\t"), (None, " ".join(passages[3]))]
    for i in range(60):
        text = say(rng.randrange(3 * size))
        for _ in range(rng.randrange(4)):
            passage = list(rng.choice(passages))
            if rng.random() < 0.4:
                passage[rng.randrange(len(passage))] = "changed"
            at = rng.randrange(len(text) + 1)
            text[at:at] = passage
        rows.append((10 + i, "  ".join(text)))
    rows += [(100 + i, rows[20 + i][1]) for i in range(10)]  # whole copies
    rows += [(200 + i, "same " * n) for i, n in enumerate((size - 1, size, 4 * size, 9 * size))]  # one word again and again
    rows += [(300 + i, "to and fro " * n) for i, n in enumerate((size, 2 * size))]
    docs = spark.createDataFrame([(i, t, 1) for i, t in [*rows, rows[30]]], "doc_id long, text string, first int").repartition(5)
    got = [tuple(r) for r in drop_repeated_passages(docs, size).collect()]
    assert len(got) == len(rows) + 1
    assert set(got) == expected(rows, size)


def test_sliding_least():
    values = np.array([5, 3, 8, 8, 1, 9, 7, 2], np.uint64)
    for width in range(1, 9):
        assert sliding_least(values, width).tolist() == [min(values[i : i + width]) for i in range(9 - width)]


def test_empty_table(spark):
    assert drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
