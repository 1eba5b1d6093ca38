"""Approximate reports within their stated bounds, and feed/backlog reports against plain Python."""

import collections
import json
import math
import os
import re

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tickstream.plans import monitoring, topic_reports

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$")
DECIMAL = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
SPECIAL = re.compile(r"(?i)^\s*[+-]?(nan|inf|infinity)\s*$")
WATCHED = ["BTCUSDT", "ETHUSDT", "BNBUSDT", "ADAUSDT", "SOLUSDT", "XRPUSDT", "DOTUSDT", "DOGEUSDT", "MATICUSDT", "LINKUSDT"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def _parse(value):
    try:
        obj = json.loads(value.decode("utf-8", "replace")) if value is not None else None
    except ValueError:
        obj = None
    obj = obj if isinstance(obj, dict) else {}

    def integer(x):
        return x if isinstance(x, int) and not isinstance(x, bool) else None

    price = obj.get("price")
    text = obj.get("timestamp") if isinstance(obj.get("timestamp"), str) else None
    return {
        "symbol": obj.get("symbol") if isinstance(obj.get("symbol"), str) else None,
        "price": price if isinstance(price, (int, float)) and not isinstance(price, bool) else None,
        "trade_id": integer(obj.get("trade_id")),
        "trade_time": integer(obj.get("trade_time")),
        "event_time": pd.Timestamp(text).tz_convert("UTC").tz_localize(None) if text and ISO.match(text) else None,
    }


@pytest.fixture(scope="module")
def records(folder):
    raw = pq.read_table(f"{folder}/wire_records.parquet").to_pandas()
    parsed = pd.DataFrame([_parse(v) for v in raw["value"]])
    return pd.concat([raw.reset_index(drop=True), parsed], axis=1)


def _rank_bounds(values, q):
    xs, n = sorted(values), len(values)
    lo = xs[min(max(math.ceil((q - 0.01) * n), 1), n) - 1]
    hi = xs[min(max(math.ceil((q + 0.01) * n), 1), n) - 1]
    return lo, hi


def test_price_quantiles_within_rank_error(spark, folder, records):
    trades = records[records.event_time.notna() & records.price.notna()].assign(hour=lambda d: d.event_time.dt.floor("h"))
    got = {(r["symbol"], pd.Timestamp(r["hour"])): r for r in topic_reports.approx_price_quantiles(spark, folder).collect()}
    assert len(got) == trades.groupby(["symbol", "hour"]).ngroups
    for (symbol, hour), group in trades.groupby(["symbol", "hour"]):
        row = got[(symbol, hour)]
        assert row["trades"] == len(group)
        for q, col in [(0.5, "p50"), (0.95, "p95")]:
            lo, hi = _rank_bounds(list(group.price), q)
            assert lo <= row[col] <= hi


def test_lag_quantiles_within_rank_error(spark, folder, records):
    trades = records[records.event_time.notna() & records.trade_time.notna()].copy()
    micros = trades.event_time.values.astype("datetime64[us]").astype("int64")
    trades["lag"] = micros / 1000.0 - trades.trade_time.astype(float)
    trades["day"] = trades.event_time.dt.date
    got = {(r["symbol"], r["day"]): r for r in topic_reports.ingest_lag_quantiles(spark, folder).collect()}
    for (symbol, day), group in trades.groupby(["symbol", "day"]):
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            lo, hi = _rank_bounds(list(group.lag), q)
            assert lo - 1e-6 <= got[(symbol, day)][col] <= hi + 1e-6


def test_distinct_trades_within_error(spark, folder, records):
    trades = records[records.event_time.notna()].assign(hour=lambda d: d.event_time.dt.floor("h"))
    got = {(r["symbol"], pd.Timestamp(r["hour"])): r for r in topic_reports.approx_distinct_trades(spark, folder).collect()}
    for (symbol, hour), group in trades.groupby(["symbol", "hour"], dropna=False):
        exact = group.trade_id.dropna().nunique()
        row = got[(symbol, hour)]
        assert row["records"] == len(group)
        if exact < 100:
            assert row["distinct_trades"] == exact
        else:
            assert abs(row["distinct_trades"] - exact) <= 0.05 * exact


def test_backlog_over_the_topic(spark, folder, records):
    slots = collections.Counter((records.timestamp.values.astype("datetime64[us]").astype("int64") // 30_000_000).tolist())
    backlog, want = 0, []
    for slot in range(min(slots), max(slots) + 1):
        arrivals = slots.get(slot, 0)
        admitted = min(10_000, backlog + arrivals)
        backlog += arrivals - admitted
        want.append((slot * 30_000_000, arrivals, admitted, backlog))
    got = sorted(
        (int(pd.Timestamp(r["interval_start"]).value // 1000), r["arrivals"], r["admitted"], r["backlog"])
        for r in topic_reports.backlog_at_ceiling(spark, folder).collect()
    )
    assert got == want


def _number(x):
    if isinstance(x, bool):
        return False
    return isinstance(x, (int, float)) or (isinstance(x, str) and bool(DECIMAL.match(x) or SPECIAL.match(x)))


def test_normalize_and_reconcile(spark, folder):
    frames = pq.read_table(f"{folder}/feed_messages.parquet").to_pandas()
    trades, hours = [], collections.defaultdict(collections.Counter)
    for message, received in zip(frames.message, frames.received_at):
        hour = hours[received.floor("h")]
        try:
            obj = json.loads(message)
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            hour["invalid_json"] += 1
        elif "data" not in obj:
            hour["ignored"] += 1
        elif not isinstance(obj["data"], dict) or any(k not in obj["data"] for k in "spqTmt"):
            hour["missing_field"] += 1
        elif not (_number(obj["data"]["p"]) and _number(obj["data"]["q"])):
            hour["bad_number"] += 1
        else:
            hour["ok"] += 1
            d = obj["data"]
            hour["published"] += isinstance(d["s"], str) and d["s"].upper() in WATCHED
            stamp = received.strftime("%Y-%m-%dT%H:%M:%S.%f+00:00")
            trades.append((f"{d['s']}-{d['t']}", d["s"], float(d["p"]), float(d["q"]), d["T"], stamp, d["m"], d["t"]))
    got = sorted(
        (r["event_id"], r["symbol"], r["price"], r["quantity"], r["trade_time"], r["timestamp"], r["buyer_is_maker"], r["trade_id"])
        for r in monitoring.normalize_trades(spark, folder).collect()
    )
    assert [str(x) for x in got] == [str(x) for x in sorted(trades)]
    report = {pd.Timestamp(r["hour"]): r for r in monitoring.ingest_reconciliation(spark, folder).collect()}
    assert set(report) == set(hours)
    for hour, counts in hours.items():
        for key in ["ok", "ignored", "invalid_json", "missing_field", "bad_number", "published"]:
            assert report[hour][key] == counts.get(key, 0)


def test_send_latency_report_within_rank_error(spark, folder):
    events = pq.read_table(f"{folder}/meter_events.parquet").to_pandas()
    rows = events[events.metric == "event_production_latency_seconds"]
    attempts = rows[rows.attempt_id.notna()].sort_values("event_ts").drop_duplicates(["attempt_id", "metric"])
    observed = pd.concat([rows[rows.attempt_id.isna()], attempts])
    got = {(r["stack"], r["instance"]): r for r in monitoring.send_latency_report(spark, folder).collect()}
    assert len(got) == observed.groupby(["stack", "instance"]).ngroups
    for (stack, instance), group in observed.groupby(["stack", "instance"]):
        row = got[(stack, instance)]
        assert row["observations"] == len(group)
        for q, col in [(0.5, "p50"), (0.95, "p95"), (0.99, "p99")]:
            lo, hi = _rank_bounds(list(group.amount), q)
            assert lo <= row[col] <= hi
