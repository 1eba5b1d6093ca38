"""Arrival-rate forecast and price anomaly alerts on built rows with known answers."""

import datetime as dt

from pyspark.sql import functions as F

from tickstream.operators import learned
from tickstream.operators.parse import trades
from tests.test_golden import SCHEMA, record


def _records(spark, rows):
    return trades(spark.createDataFrame(rows, SCHEMA))


def test_forecast_falls_back_to_hour_of_day(spark):
    # Monday and Tuesday: 10 trades in each 09:00 hour, 2 in each 10:00 hour, and one trade on
    # Tuesday at 23:00. Wednesday was never observed, so each hour uses the same hour of day.
    rows, i = [], 0
    for day in range(2):
        for hour, count in [(9, 10), (10, 2)]:
            for k in range(count):
                rows.append(record(i, "BTC", day * 86400 + hour * 3600 + k * 60, 100.0, 1.0, True))
                i += 1
    rows.append(record(i, "BTC", 86400 + 23 * 3600, 100.0, 1.0, True))
    out = learned.arrival_rate_forecast(_records(spark, rows), horizon_hours=24, cap_records=60, trigger_seconds=30)
    got = {r["forecast_hour"].hour: r for r in out.collect()}
    assert sorted(got) == list(range(24))
    assert all(r["forecast_hour"].date() == dt.date(2024, 1, 3) for r in got.values())
    # hour 23 occurs twice in the span (Monday and Tuesday) with one trade in all
    assert got[9]["expected_trades"] == 10.0 and got[10]["expected_trades"] == 2.0 and got[23]["expected_trades"] == 0.5
    assert got[12]["expected_trades"] == 0.0
    assert got[9]["ceiling_per_second"] == 2.0 and not got[9]["over_ceiling"]


def test_forecast_against_plain_means(spark):
    # One week and one hour of data: every hour-of-week is seen once, Monday 00:00 twice.
    rows, i = [], 0
    for h in range(169):
        for k in range(h % 3 + 1):
            rows.append(record(i, "ETH", h * 3600 + k, 10.0, 1.0, False))
            i += 1
    out = learned.arrival_rate_forecast(_records(spark, rows), horizon_hours=24)
    got = {r["forecast_hour"]: r["expected_trades"] for r in out.collect()}
    start = dt.datetime(2024, 1, 8, 1)  # the hour after the last one
    for k in range(24):
        hour = start + dt.timedelta(hours=k)
        seen = [h for h in range(169) if h % 168 == (hour - dt.datetime(2024, 1, 1)).total_seconds() // 3600 % 168]
        assert got[hour] == sum(h % 3 + 1 for h in seen) / len(seen)


def test_anomaly_flags_an_injected_jump(spark):
    rows, i = [], 0
    price = 100.0
    for minute in range(90):
        # small alternating moves, then one 9% jump inside minute 70
        for second, step in [(5, 0.0), (50, 0.05 if minute % 2 else -0.05)]:
            p = price + step
            if minute == 70 and second == 50:
                p = price * 1.09
            rows.append(record(i, "SOL", minute * 60 + second, p, 1.0, True))
            i += 1
    alerts = learned.price_anomaly_alerts(_records(spark, rows)).collect()
    assert [a["window_start"].minute + 60 * a["window_start"].hour for a in alerts] == [70]
    assert alerts[0]["direction"] == "up" and alerts[0]["zscore"] > 4


def test_trades_without_a_symbol_are_forecast_too(spark):
    given = _records(spark, [record(k, "X", 60 * k, 10.0, 1.0, False) for k in range(4)])
    got = learned.arrival_rate_forecast(given.withColumn("symbol", F.nullif("symbol", F.lit("X"))), horizon_hours=24).where("hour(forecast_hour) = 0").collect()
    assert [r["expected_trades"] for r in got] == [4.0]
