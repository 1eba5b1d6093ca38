"""All rows here are made up for the test."""

import random
from hashlib import sha256

import numpy as np
import pytest

from tickstream.llm import manifest
from tickstream.llm.manifest import address, build_manifest, verify

COLUMNS = ["doc_id", "lang", "text"]


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes):
    """The root, and for each node its siblings on the way up with the side they are on."""
    paths = [[] for _ in nodes]
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        for k, i in enumerate(at):
            if i ^ 1 < len(nodes):
                paths[k].append((nodes[i ^ 1], i & 1))
            else:
                paths[k].append(None)
            at[k] = i // 2
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


def fold(node, path):
    for step in path:
        node = digest(node) if step is None else digest(step[0], node) if step[1] else digest(node, step[0])
    return node


def expected(rows, now):
    langs = sorted({r[1] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = [sorted((r for r in rows if r[1] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for lang in langs]
    trees = [tree([leaf(r) for r in g]) for g in groups]
    root, over = tree([t[0] for t in trees])
    out = []
    for group, (subroot, paths), above in zip(groups, trees, over, strict=True):
        for row, path in zip(group, paths, strict=True):
            path = path + above
            there = sorted(leaf(r) for r in now if r[0] == row[0])
            present = leaf(row) if leaf(row) in there else there[0] if there else None
            end = present and fold(present, path)
            out.append((row[0], leaf(row), subroot, root, digest(*(s[0] for s in path if s)), end, end == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("levels", range(1, 14))
def test_addresses_fill_the_tree_once(levels):
    places = np.concatenate([address(d, np.arange(1 << d), levels) for d in range(levels)])
    assert sorted(places.tolist()) == list(range((1 << levels) - 1)) and places[0] == 0


def test_subtrees_lie_together():
    places = [address(d, np.arange(4 << d - 2, 5 << d - 2) if d >= 2 else np.arange(0), 4) for d in range(4)]
    assert sorted(np.concatenate(places[2:]).tolist()) == list(range(places[2][0], places[2][0] + 3))


@pytest.mark.parametrize("height", [1, 2, 12])
def test_against_plain_trees(spark, monkeypatch, height):
    monkeypatch.setattr(manifest, "HEIGHT", height)
    rng = random.Random(2)
    rows = [(i, rng.choice(["en", "de", None, "é"] if i % 3 else ["en"]), rng.choice(["", None, "字a", "x" * 500])) for i in range(29)]
    rows += [(100, "only", "one"), (None, "en", "no id"), (5, "en", "again"), (5, "de", "again"), (5, "de", "again")]
    now = [(i, lang, f"{text}!" if i and i % 7 == 0 else text) for i, lang, text in rows if i != 9] + [(500, "en", "new")]
    frame = lambda r: spark.createDataFrame([(*x, 3) for x in r], "doc_id long, lang string, text string, tree int").repartition(3)
    got = verify(frame(now), build_manifest(frame(rows), "doc_id", "lang", COLUMNS), "doc_id", COLUMNS).collect()
    assert sorted((tuple(r) for r in got), key=str) == expected(rows, now)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    made = build_manifest(docs, "doc_id", "lang", COLUMNS)
    assert made.root is None
    assert verify(docs, made, "doc_id", COLUMNS).collect() == []
