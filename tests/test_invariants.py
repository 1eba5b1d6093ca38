"""Laws that tie the trade tables together, over the whole sf0.01 topic."""

import os

import pytest
from pyspark.sql import functions as F

from tickstream.operators import bars
from tickstream.operators.parse import trades
from tickstream.sources.tables import wire_records


@pytest.fixture(scope="module")
def history(spark, data_dir):
    return trades(wire_records(spark, os.path.join(data_dir, "sf0.01")))


def test_sides_sum_to_trade_count(history):
    sides = bars.buy_sell_pressure(history).groupBy("window_start", "symbol").agg(F.sum("count").alias("n"))
    metrics = bars.trade_metrics(history)
    joined = metrics.join(sides, ["window_start", "symbol"], "full")
    assert joined.where(F.col("n").isNull() | F.col("trade_count").isNull() | (F.col("n") != F.col("trade_count"))).count() == 0


def test_minutes_roll_up_to_five_minutes(history):
    minutes = bars.trade_metrics(history).withColumn(
        "five", F.window("window_start", "5 minutes").start
    ).groupBy("five", "symbol").agg(
        F.sum("trade_count").alias("n"),
        F.sum("total_volume").alias("v"),
        F.min("low_price").alias("lo"),
        F.max("high_price").alias("hi"),
    )
    five = bars.price_changes(history).withColumnRenamed("window_start", "five")
    joined = five.join(minutes, ["five", "symbol"], "full")
    bad = joined.where(
        (F.col("n") != F.col("trade_count"))
        | (F.abs(F.col("v") - F.col("volume")) > 1e-6 * F.abs(F.col("volume")) + 1e-9)
        | (F.col("lo") != F.col("low_price"))
        | (F.col("hi") != F.col("high_price"))
        | F.col("n").isNull()
        | F.col("trade_count").isNull()
    )
    assert bad.count() == 0


def test_open_and_close_within_low_and_high(history):
    candles = bars.ohlc_candles(history)
    outside = candles.where(
        (F.col("open_price") < F.col("low_price"))
        | (F.col("open_price") > F.col("high_price"))
        | (F.col("close_price") < F.col("low_price"))
        | (F.col("close_price") > F.col("high_price"))
    )
    assert outside.count() == 0
    legacy = bars.price_changes(history)
    assert legacy.where(
        (F.col("open_price") != F.col("low_price")) | (F.col("close_price") > F.col("high_price") + 1e-9)
    ).count() == 0


def test_results_survive_repartition(history):
    reshuffled = history.repartition(13, F.rand(7))
    for build in (bars.ohlc_candles, bars.net_pressure):
        a = build(history).drop("volume", "buy_volume", "sell_volume", "unknown_volume", "imbalance")
        b = build(reshuffled).drop("volume", "buy_volume", "sell_volume", "unknown_volume", "imbalance")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
