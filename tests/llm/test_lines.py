import random

import numpy as np
import pytest
from tickstream.llm import lines
from tickstream.llm.lines import drop_repeated_lines, similar_lines


def similarity(a, b):
    if a == b or min(len(a), len(b)) < 4:
        return float(a == b)
    x, y = ({t[i : i + 4] for i in range(len(t) - 3)} for t in (a, b))
    return len(x & y) / len(x | y)


def test_links_reach_over_several_steps():
    text = "".join(chr(0x4E00 + i) for i in range(200))
    chain = [(k, text[k * 10 : 100 + k * 10]) for k in range(8)]
    assert len(list(similar_lines(chain, 0.8))) == 7
    assert list(similar_lines([chain[0], chain[7]], 0.8)) == []


def test_one_changed_character_in_a_short_line(spark):
    line = "Subscribe to our newsletter for weekly offers"
    docs = spark.createDataFrame([(1, line), (2, line.replace("weekly", "weekly,")), (3, "Something else")], "doc_id long, text string")
    assert {r["doc_id"]: r["n_removed"] for r in drop_repeated_lines(docs).collect()} == {1: 0, 2: 1, 3: 0}


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_unlike_lines_part_without_an_exact_comparison(monkeypatch):
    made_up = np.random.default_rng(3)
    texts = ["".join(made_up.choice(list("abcdefgh"), 200)) for _ in range(400)]
    texts.append(texts[7][:-3] + "xyz")
    exact = []
    in_both = lines._in_both
    monkeypatch.setattr(lines, "_in_both", lambda a, b: exact.append(1) or in_both(a, b))
    assert list(lines.similar_lines(list(enumerate(texts)), 0.8)) == [(400, 7)]
    assert len(exact) < 400
