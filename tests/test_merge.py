"""Upsert by key into a Parquet table: replace, insert, keep, idempotent on rerun, and open to further appends."""

import os
import tempfile
from tickstream.plans.trade_history import trade_metrics
from tickstream.streaming.merge import merge_by_key


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: (t[0], t[1] or ""))


def test_another_order_of_summation_writes_nothing(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="sums-"), "t")
    row = lambda x: spark.createDataFrame([("a", x, None), (None, 2.0, 1)], "k string, v double, n int")
    row(0.1 + 0.2 + 0.3).write.parquet(table)
    merge_by_key(spark, table, row(0.3 + 0.2 + 0.1), ["k"])
    assert not os.path.exists(f"{table}_corrections")
    assert {r["v"] for r in merge_by_key(spark, table, row(0.6001), ["k"]).collect()} == {0.6001, 2.0}


def test_merge_replaces_inserts_and_keeps(spark):
    folder = tempfile.mkdtemp(prefix="merge-")
    table = os.path.join(folder, "bars")
    spark.createDataFrame([(1, "A", 10), (2, "A", 20), (1, None, 5)], "w int, s string, n int").write.parquet(table)
    files = sorted(os.listdir(table))
    updates = spark.createDataFrame([(2, "A", 21), (3, "B", 30), (1, None, 6)], "w int, s string, n int")

    first = rows(merge_by_key(spark, table, updates, ["w", "s"]))
    assert first == sorted([(1, "A", 10), (2, "A", 21), (3, "B", 30), (1, None, 6)], key=lambda t: (t[0], t[1] or ""))
    second = rows(merge_by_key(spark, table, updates, ["w", "s"]))
    assert second == first
    assert sorted(os.listdir(table)) == files
    assert [n for n in os.listdir(f"{table}_corrections") if n.startswith("b")] == ["b000000000000"]
    again = spark.createDataFrame([(2, "A", 22)], "w int, s string, n int")
    assert (2, "A", 22) in rows(merge_by_key(spark, table, again, ["w", "s"]))
