import hashlib
import random
import re

import pytest

from tickstream.llm.decontaminate import benchmark_hits, contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, size):
    out = []
    for doc_id, text in docs:
        w, hit, names = words(text), set(), set()
        for item, passage in items:
            p = words(passage)
            for i in range(max(1, len(p) - size + 1) if p else 0):
                window = p[i : i + size]
                for at in range(len(w) - len(window) + 1):
                    if w[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        names.add(str(item))
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        out.append((doc_id, len(w), len(hit), len(names), digest, bool(hit) and 20 * len(hit) >= len(w)))
    return sorted(out)


@pytest.mark.parametrize("block_chars", [60, 10**6])
def test_against_a_plain_search(spark, block_chars):
    rng = random.Random(4)
    say = lambda n: " ".join(rng.choices(["The", "cat", "É1", "sat,", "on--mat", "x"], k=n))
    items = [(i, say(rng.randint(1, 9))) for i in range(12)] + [(10, "cat cat cat cat"), (99, None), (98, "!!"), (9, "the")]
    docs = [(i, say(rng.randint(0, 40))) for i in range(40)] + [(50, None), (51, ""), (52, "cat " * 500), (50, None)]
    docs += [(60, items[3][1].upper()), (3, docs[3][1])]
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, items int, content string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = contamination(benchmark_hits(table, benchmark, size=4, block_chars=block_chars)).collect()
    assert sorted(map(tuple, got)) == expected(docs, items, 4)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r["n_hit"] for r in contamination(benchmark_hits(docs, none)).collect()] == [0]
    assert benchmark_hits(docs.limit(0), none).collect() == []
