"""Small hand-built cases with edges: window bounds, ties, null sides, bad messages, resets, health limits."""

import datetime as dt
import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickstream.operators import arrival, bars, health, progress, telemetry
from tickstream.operators.parse import parse_events, trades

UTC = dt.timezone.utc


def record(trade_id, symbol, t, price, qty, side, arrival_s=None, partition=0):
    """A made-up topic record holding one made-up trade; ``t`` is seconds after 2024-01-01 00:00 UTC."""
    ts = dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(seconds=t)
    value = {
        "event_id": f"e{trade_id}",
        "event_type": "trade",
        "symbol": symbol,
        "price": price,
        "quantity": qty,
        "trade_time": int(ts.timestamp() * 1000),
        "timestamp": ts.isoformat(timespec="microseconds"),
        "buyer_is_maker": side,
        "trade_id": trade_id,
    }
    arrived = dt.datetime(2024, 1, 1) + dt.timedelta(seconds=arrival_s if arrival_s is not None else t)
    return (symbol.encode(), json.dumps(value).encode(), "market-trades", partition, trade_id, arrived, 0)


SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"

GOLDEN = [
    record(1, "BTC", 5, 102.0, 1.0, False),
    record(2, "BTC", 20, 100.0, 2.0, True),
    record(3, "BTC", 59.999999, 104.0, 0.5, False),
    record(4, "BTC", 60, 108.0, 1.5, True),
    record(5, "BTC", 60, 106.0, 1.0, None),
    record(6, "ETH", 30, 20.0, 4.0, True),
    record(7, "BTC", 300, 110.0, 0.25, False),
]


@pytest.fixture(scope="module")
def golden(spark):
    return spark.createDataFrame(GOLDEN, SCHEMA)


def rows(df, *keys):
    return [r.asDict() for r in df.orderBy(*keys).collect()]


def test_trade_metrics_one_minute(golden):
    out = rows(bars.trade_metrics(trades(golden)), "window_start", "symbol")
    got = [(r["symbol"], r["trade_count"], r["total_volume"], r["avg_price"], r["low_price"], r["high_price"]) for r in out]
    assert got == [
        ("BTC", 3, 3.5, 102.0, 100.0, 104.0),
        ("ETH", 1, 4.0, 20.0, 20.0, 20.0),
        ("BTC", 2, 2.5, 107.0, 106.0, 108.0),
        ("BTC", 1, 0.25, 110.0, 110.0, 110.0),
    ]


def test_candles_as_coded_and_true(golden):
    coded = rows(bars.price_changes(trades(golden)), "window_start", "symbol")
    true = rows(bars.ohlc_candles(trades(golden)), "window_start", "symbol")
    assert [(r["open_price"], r["close_price"]) for r in coded][0] == (100.0, 104.0)
    assert [(r["open_price"], r["close_price"], r["trade_count"]) for r in true] == [
        (102.0, 106.0, 5),
        (20.0, 20.0, 1),
        (110.0, 110.0, 1),
    ]


def test_candles_do_not_depend_on_row_order(golden):
    shuffled = golden.repartition(7).orderBy(F.rand(3))
    assert rows(bars.ohlc_candles(trades(shuffled)), "window_start", "symbol") == rows(
        bars.ohlc_candles(trades(golden)), "window_start", "symbol"
    )


def test_returns_and_pressure(golden):
    ret = rows(bars.price_returns(trades(golden)), "window_start", "symbol")
    assert [(r["open_price"], r["close_price"], r["price_change"]) for r in ret] == [
        (102.0, 104.0, 2.0),
        (20.0, 20.0, 0.0),
        (108.0, 106.0, -2.0),
        (110.0, 110.0, 0.0),
    ]
    assert ret[0]["price_change_pct"] == pytest.approx(1.960784, rel=1e-6)
    net = rows(bars.net_pressure(trades(golden)), "window_start", "symbol")
    assert [(r["buy_volume"], r["sell_volume"], r["unknown_volume"]) for r in net] == [
        (1.5, 2.0, 0.0),
        (0.0, 4.0, 0.0),
        (0.0, 1.5, 1.0),
        (0.25, 0.0, 0.0),
    ]
    assert net[0]["imbalance"] == pytest.approx(-0.142857, rel=1e-5)
    sides = rows(bars.buy_sell_pressure(trades(golden)), "window_start", "symbol", "buyer_is_maker")
    minute1 = [(r["buyer_is_maker"], r["count"], r["volume"]) for r in sides if r["window_start"].minute == 1]
    assert minute1 == [(None, 1, 1.0), (True, 1, 1.5)]


def test_parse_keeps_bad_values(spark):
    # made-up malformed record values for the test
    values = [b'{bad', b"{}", None, b'{"symbol":"A","price":"1.5","timestamp":"x","trade_id":3000000001}']
    df = spark.createDataFrame([(None, v, "t", 0, i, dt.datetime(2024, 1, 1), 0) for i, v in enumerate(values)], SCHEMA)
    out = parse_events(df).orderBy(F.col("symbol").asc_nulls_first()).collect()
    assert len(out) == 4
    last = out[-1]
    assert last["price"] is None and last["trade_id"] == 3000000001 and last["event_time"] is None
    assert all(r["event_id"] is None for r in out)


def test_quoted_non_finite_price_is_text(spark):
    # made-up record values for the test: a quoted NaN price is a string, a bare one a number
    values = [b'{"symbol":"A","price":"NaN","quantity":NaN,"timestamp":"2024-01-01T00:00:00Z"}']
    df = spark.createDataFrame([(None, v, "t", 0, 0, dt.datetime(2024, 1, 1), 0) for v in values], SCHEMA)
    row = parse_events(df).collect()[0]
    assert row["price"] is None and row["quantity"] != row["quantity"]


def test_counter_rate_with_reset(spark):
    base = dt.datetime(2024, 1, 1)
    samples = [("x_total", "s", "j", "i", None, base + dt.timedelta(seconds=t), float(v)) for t, v in [(0, 0), (15, 30), (30, 60), (45, 15), (60, 60)]]
    samples.append(samples[1])  # stored twice
    samples.append(("x_total", "s", "j", "i", None, base + dt.timedelta(seconds=50), float("nan")))
    df = spark.createDataFrame(samples, "metric string, stack string, job string, instance string, le double, ts timestamp, value double")
    got = [r["rate"] for r in telemetry.counter_rate(df).orderBy("ts").collect()]
    assert got[0] is None
    assert got[1:] == pytest.approx([2.0, 2.0, 1.666667, 2.0], rel=1e-5)
    resets = telemetry.counter_resets(df).collect()
    assert [(r["value"], r["previous_value"]) for r in resets] == [(15.0, 60.0)]


def test_histogram_quantile_interpolation(spark):
    ts = dt.datetime(2024, 1, 1, 0, 5)
    rows_in = []
    for le, count in [(10.0, 20.0), (100.0, 60.0), (1000.0, 96.0), (float("inf"), 100.0)]:
        rows_in.append(("b_bucket", "s", "consumer", "i", le, ts - dt.timedelta(seconds=100), 0.0))
        rows_in.append(("b_bucket", "s", "consumer", "i", le, ts, count))
    df = spark.createDataFrame(rows_in, "metric string, stack string, job string, instance string, le double, ts timestamp, value double")
    out = telemetry.histogram_quantiles(df, "b_bucket").where(F.col("ts") == ts).collect()[0]
    # rates are counts / 100 s, and quantiles do not depend on the common scale
    assert (out["p50"], out["p95"], out["p99"]) == pytest.approx((77.5, 975.0, 1000.0))


def test_pipeline_health_rules(spark):
    cases = [
        (100.0, 90.0, 5000.0, "healthy"),
        (100.0, 100.0, 5001.0, "degraded"),
        (100.0, 89.0, 10.0, "degraded"),
        (0.0, 100.0, 9000.0, "unhealthy"),
        (100.0, None, 10.0, "unhealthy"),
        (100.0, 100.0, None, "healthy"),
    ]
    df = spark.createDataFrame([c[:3] for c in cases], "p double, c double, d double")
    got = [r[0] for r in df.select(health.pipeline_status(F.col("p"), F.col("c"), F.col("d"))).collect()]
    assert got == [c[3] for c in cases]


def test_backlog_matches_step_by_step(spark):
    base = dt.datetime(2024, 1, 1)
    arrivals = [5, 0, 25, 1, 0, 0, 12, 3]
    recs = []
    for slot, n in enumerate(arrivals):
        for j in range(n):
            recs.append((None, None, "t", 0, len(recs), base + dt.timedelta(seconds=30 * slot + j % 30), 0))
    df = spark.createDataFrame(recs, SCHEMA)
    got = progress.backlog_at_ceiling(df, cap_records=10).orderBy("interval_start").collect()
    backlog, expect = 0, []
    for n in arrivals:
        admitted = min(10, backlog + n)
        backlog = backlog + n - admitted
        expect.append((n, admitted, backlog))
    assert [(r["arrivals"], r["admitted"], r["backlog"]) for r in got] == expect


def test_late_tagging_matches_brute_force(spark):
    import random

    rnd = random.Random(7)
    recs = []
    for i in range(400):
        arrival_s = i * 7 + rnd.randint(0, 3)
        event_s = arrival_s - rnd.choice([0, 0, 0, 5, 70, 200])
        recs.append(record(i, rnd.choice(["A", "B"]), event_s, 1.0, 1.0, True, arrival_s=arrival_s, partition=rnd.randint(0, 2)))
    df = spark.createDataFrame(recs, SCHEMA)
    got = {r["offset"] for r in arrival.watermark_trades(df).collect()}
    frame = pd.DataFrame(
        [(r[4], r[3], r[5], json.loads(r[1])["timestamp"]) for r in recs], columns=["offset", "partition", "arrival", "ts"]
    )
    frame["event"] = pd.to_datetime(frame["ts"]).dt.tz_localize(None)
    frame = frame.sort_values(["arrival", "partition", "offset"]).reset_index(drop=True)
    seen, expect = None, set()
    for row in frame.itertuples():
        if seen is not None:
            end = row.event.floor("1min") + pd.Timedelta(minutes=1)
            if end <= seen - pd.Timedelta(minutes=1):
                expect.add(row.offset)
        seen = row.event if seen is None else max(seen, row.event)
    assert got == expect and expect


def test_string_fields_must_be_json_strings(spark):
    # made-up record values for the test: numbers, booleans and objects where strings belong
    values = [
        b'{"event_id":12,"event_type":true,"symbol":{"a":1},"timestamp":"2024-01-01T00:00:00Z","price":1}',
        b'{"event_id":"12","event_type":"true","symbol":"[x","timestamp":"2024-01-01T00:00:00Z","price":1}',
        b'{"symbol":"BTC","timestamp":20240101,"price":1}',
    ]
    df = spark.createDataFrame([(None, v, "t", 0, i, dt.datetime(2024, 1, 1), 0) for i, v in enumerate(values)], SCHEMA)
    out = parse_events(df).orderBy("event_time").collect()
    got = {(r["event_id"], r["event_type"], r["symbol"], r["timestamp"]) for r in out}
    assert (None, None, None, "2024-01-01T00:00:00Z") in got
    assert ("12", "true", "[x", "2024-01-01T00:00:00Z") in got
    assert (None, None, "BTC", None) in got


def test_session_activity_splits_on_gaps(spark):
    rows = [record(i, "ADA", t, 1.0, 1.0, True) for i, t in enumerate([0, 60, 200, 250])]
    out = bars.session_activity(trades(spark.createDataFrame(rows, SCHEMA))).orderBy("session_start").collect()
    got = [(r["session_start"].second + 60 * r["session_start"].minute, r["session_end"].minute * 60 + r["session_end"].second, r["trade_count"], r["active_seconds"]) for r in out]
    assert got == [(0, 180, 2, 60.0), (200, 370, 2, 50.0)]


HEALTH_CASES = [
    # produced/s, processed/s, delay ms, brokers, pipeline, status, strict_status
    (100, 90, 5000, 1, "healthy", "healthy", "healthy"),
    (100, 100, 5001, 1, "degraded", "degraded", "degraded"),
    (100, 89, 10, 1, "degraded", "degraded", "degraded"),
    (0, 100, 9000, 1, "unhealthy", "unhealthy", "unhealthy"),
    (100, None, 10, 1, "unhealthy", "unhealthy", "unhealthy"),
    (100, 100, None, 0, "healthy", "healthy", "degraded"),
]


@pytest.mark.parametrize("case", HEALTH_CASES)
def test_overall_health_cases(spark, case):
    produced, processed, delay_ms, brokers, pipeline, status, strict = case
    t = dt.datetime(2024, 1, 1, 12, 0, 0)
    samples = []
    # made-up scrapes for the test: two counter samples 30 s apart give the per-second rate
    for metric, rate in [("events_produced_total", produced), ("events_processed_total", processed)]:
        if rate is not None:
            samples.append((metric, "s1", "p", "i", None, t - dt.timedelta(seconds=45), 1000.0))
            samples.append((metric, "s1", "p", "i", None, t - dt.timedelta(seconds=15), 1000.0 + rate * 30.0))
    if delay_ms is not None:
        samples.append(("stream_processing_delay_seconds", "s1", "c", "i", None, t - dt.timedelta(seconds=5), delay_ms / 1000.0))
    sample_df = spark.createDataFrame(
        samples, "metric string, stack string, job string, instance string, le double, ts timestamp, value double"
    )
    probes = spark.createDataFrame(
        [(1, t, "s1", brokers, 1, 1, False, False, None, None, None)],
        "probe_id long, ts timestamp, stack string, brokers int, topics int, running_apps int, "
        "kafka_probe_failed boolean, spark_probe_failed boolean, batch_input long, batch_ms long, batch_status string",
    )
    row = health.overall_health(sample_df, probes).collect()[0]
    assert (row["pipeline_status"], row["status"], row["strict_status"]) == (pipeline, status, strict)
