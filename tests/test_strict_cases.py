"""Built rows for cases that stored tables rarely hold. All trades here are made up for the test."""

import os
import tempfile

from pyspark.sql import functions as F
from tickstream.operators.learned import price_anomaly_alerts
from tickstream.operators.market import approx_distinct_trades, trade_id_gaps
from tickstream.operators.parse import parse_events, trades_on_exchange_time
from tickstream.operators.progress import batch_progress
from tickstream.operators.topic import schema_drift
from tickstream.streaming.batches import commit_folder

TRADE = (
    '{"event_id":"e","event_type":"trade","symbol":"X","price":1.5,"quantity":2.0,"trade_time":%s,'
    '"timestamp":"2026-05-04T00:00:00+00:00","buyer_is_maker":true,"trade_id":1}'
)


def records(spark, *values):
    rows = [(None, v.encode(), "t", 0, i, "2026-05-04 00:00:00", 0) for i, v in enumerate(values)]
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp string, timestampType int"
    return spark.createDataFrame(rows, schema).withColumn("timestamp", F.col("timestamp").cast("timestamp"))


def test_a_timestamp_with_a_line_break_is_none(spark):
    good = TRADE % 1777852800000
    rows = parse_events(records(spark, good, good.replace("+00:00", "+00:00\\n"))).collect()
    assert sorted(r["event_time"] is None for r in rows) == [False, True]


def test_far_apart_trade_ids(spark):
    ids = spark.createDataFrame([("X", i) for i in (-9 * 10**18, 3, 5, 9 * 10**18)], "symbol string, trade_id long")
    got = {(r["after_id"], r["before_id"]): r["missing"] for r in trade_id_gaps(ids).collect()}
    assert got == {(-9 * 10**18, 3): 9 * 10**18 + 2, (3, 5): 1, (5, 9 * 10**18): 9 * 10**18 - 6}
    ends = spark.createDataFrame([("X", i) for i in (-9 * 10**18, 9 * 10**18)], "symbol string, trade_id long")
    assert [r["missing"] for r in trade_id_gaps(ends).collect()] == [None]


def test_types_are_those_of_the_value_itself(spark):
    values = ['{"symbol":123,"raw":{"symbol":"X"}}', '{"price":NaN,"raw":{"price":"1"}}', '{"symbol":"123","price":"NaN"}']
    rows = {r["offset"]: (r["symbol"], str(r["price"])) for r in parse_events(records(spark, *values), keep=["offset"]).collect()}
    assert rows == {0: (None, "None"), 1: (None, "nan"), 2: ("123", "None")}


def test_repeated_keys_are_listed_once(spark):
    assert [r["key_set"] for r in schema_drift(records(spark, '{"b":1,"a":1,"a":2}')).collect()] == ["a,b"]


def test_exchange_times_out_of_range_are_left_out(spark):
    rows = trades_on_exchange_time(records(spark, TRADE % 1777852800000, TRADE % 1704067200000000000)).collect()
    assert len(rows) == 1


def test_the_winning_poll_gives_the_name(spark):
    rows = [("old", 1, "2026-05-04T00:00:00.000Z"), (None, 1, "2026-05-04T00:00:30.000Z")]
    polls = spark.createDataFrame(
        [(n, "i", "r", 0, t, c, {"triggerExecution": 1000}, None) for n, c, t in rows],
        "name string, id string, runId string, batchId long, timestamp string, numInputRows long, durationMs map<string,long>, exception string",
    )
    assert batch_progress(polls).first()["name"] is None


def test_a_jump_after_a_flat_history_alerts(spark):
    start = F.timestamp_seconds(F.lit(1777852800) + 60 * F.col("id"))
    price = F.when((F.col("id") == 39) & (F.col("k") == 1), 150.0).otherwise(100.0)
    trades = (
        spark.range(40)
        .withColumn("k", F.explode(F.array(F.lit(0), F.lit(1))))
        .select(
            F.lit("X").alias("symbol"), (start + F.make_dt_interval(secs=F.col("k"))).alias("event_time"), price.alias("price"),
            F.lit(1.0).alias("quantity"), F.lit(True).alias("buyer_is_maker"), F.unix_millis(start).alias("trade_time"),
            (2 * F.col("id") + F.col("k")).alias("trade_id"), F.lit("e").alias("event_id"),
        )
    )
    alerts = price_anomaly_alerts(trades).collect()
    assert [(round(a["price_change_pct"]), a["direction"]) for a in alerts] == [(50, "up")]


def test_distinct_trades_are_exact_for_small_and_near_for_large_groups(spark):
    trades = spark.range(200_000).select(
        F.when(F.col("id") < 3000, "small").otherwise("large").alias("symbol"),
        F.timestamp_seconds(F.lit(1777852800)).alias("event_time"),
        F.when(F.col("id") >= 10, F.col("id") - F.col("id") % 2).alias("trade_id"),
    )
    got = {r["symbol"]: r for r in approx_distinct_trades(trades).collect()}
    assert (got["small"]["records"], got["small"]["distinct_trades"]) == (3000, 1495)
    assert abs(got["large"]["distinct_trades"] - 98_500) < 0.03 * 98_500


def test_a_batch_folder_is_published_once(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="folders-"), "t")
    for _ in range(2):
        commit_folder(spark.range(10).repartition(3), table, 0)
    commit_folder(spark.range(5), table, 1)
    assert spark.read.option("recursiveFileLookup", "true").parquet(table).count() == 15
