"""All texts here are made up for the test."""

import random

from corpus_pipeline import STAGES, run, without_benchmark_passages, without_near_copies
from tickstream.llm.shared import saved


def test_documents_without_an_id(spark, tmp_path):
    rng = random.Random(3)
    say = lambda: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(40))
    known, twice, alone, leaked = (say() for _ in range(4))
    rows = [(7, known), (None, known), (None, twice), (None, twice), (None, alone), (9, leaked + " x"), (None, leaked)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = without_near_copies(spark, docs.filter(~docs.text.startswith(leaked)), "")
    assert {(r["doc_id"], r["text"]) for r in kept.collect()} == {(7, known), (None, twice), (None, alone)}
    assert kept.count() == 3
    spark.createDataFrame([("q", leaked)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = without_benchmark_passages(spark, docs, str(tmp_path)).collect()
    assert sorted(r["text"] for r in clean) == sorted([known, known, twice, twice, alone])


def test_all_stages_with_clashing_columns(spark, tmp_path):
    rng = random.Random(4)
    words = ["".join(rng.choices("aeioulmnrst", k=rng.randint(3, 9))) for _ in range(700)]
    say = lambda n: " ".join(rng.choices(words, k=n))
    toxic = lambda: " ".join(w for _ in range(12) for w in (say(4), "blorgface"))
    clean, leaked, line = [say(60) for _ in range(400)], say(40), say(12)
    texts = {i: t for i, t in enumerate(clean)} | {1000 + i: toxic() for i in range(80)}
    broken = "\n".join(" ".join(clean[5].split()[i : i + 6]) for i in range(0, 60, 6))  # the same words in other lines
    texts |= {2000: broken, 2001: leaked, 2002: f"{line}\n{say(50)}", 2003: f"{say(50)}\n{line}", 2004: "", 2005: None}
    schema = "doc_id long, text string, n_chars long, first int, hit int, n_lines int, n_removed int, name int, row int, gone int"
    rows = [(i, t, len(t or ""), *range(7)) for i, t in texts.items()]
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(1000 <= i < 2000)) for i in texts if i < 2000]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([("q", leaked)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    docs, seen = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, str(tmp_path)), "test-stage")
        assert docs.columns == [c.split()[0] for c in schema.split(", ")]
        assert {tuple(r)[3:] for r in docs.collect()} == {tuple(range(7))}
        seen.append({r["doc_id"]: r["text"] for r in docs.collect()})
    after_toxic, after_lines, after_copies, after_benchmark = seen
    assert after_toxic.keys() == {i for i in texts if not 1000 <= i < 2000}
    assert after_lines.keys() == after_toxic.keys() and after_lines[2003] == texts[2003].split("\n")[0]
    assert after_lines[2000] == broken and after_copies.keys() == after_lines.keys() - {2000, 2005}
    assert after_copies.keys() - after_benchmark.keys() == {2001}
    packed = run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.collect()} == after_benchmark.keys()


def test_empty_tables(spark, tmp_path):
    tables = {"documents": "doc_id long, text string", "labels": "doc_id long, toxic int", "benchmark": "item_id string, text string"}
    for name, schema in tables.items():
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert run(spark, str(tmp_path)).collect() == []
