"""Spark results against plain-Python definitions over whole test tables (sf0.01 and the odd copy)."""

import collections
import json
import os
import re

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tickstream.plans import monitoring, topic_reports

WATCHED = ["BTCUSDT", "ETHUSDT", "BNBUSDT", "ADAUSDT", "SOLUSDT", "XRPUSDT", "DOTUSDT", "DOGEUSDT", "MATICUSDT", "LINKUSDT"]
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$")
DECIMAL = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
SPECIAL = re.compile(r"(?i)^\s*[+-]?(nan|inf|infinity)\s*$")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def load(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pandas()


def _json(value):
    try:
        obj = json.loads(value.decode("utf-8", "replace")) if isinstance(value, bytes) else json.loads(value)
    except (ValueError, AttributeError):
        return None
    return obj


def _classify(message):
    obj = _json(message)
    if not isinstance(obj, dict):
        return "invalid_json"
    if "data" not in obj:
        return "ignored"
    data = obj["data"]
    if not isinstance(data, dict) or any(k not in data for k in ["s", "p", "q", "T", "m", "t"]):
        return "missing_field"

    def number(x):
        if isinstance(x, bool):
            return False
        if isinstance(x, (int, float)):
            return True
        return isinstance(x, str) and bool(DECIMAL.match(x) or SPECIAL.match(x))

    return "ok" if number(data["p"]) and number(data["q"]) else "bad_number"


def test_classify_messages(spark, folder):
    want = collections.Counter(_classify(m) for m in load(folder, "feed_messages").message)
    got = collections.Counter(r["outcome"] for r in monitoring.classify_messages(spark, folder).collect())
    assert got == want


def _reason(value):
    if value is None:
        return "null_value"
    obj = _json(value)
    if not isinstance(obj, dict):
        return "invalid_json"
    if any(obj.get(k) is None for k in ["event_id", "event_type", "symbol", "price", "quantity", "trade_time", "timestamp"]):
        return "missing_field"
    for k, x in obj.items():
        if x is None:
            continue
        if k in ("event_id", "event_type", "symbol", "timestamp") and not isinstance(x, str):
            return "bad_type"
        if k in ("price", "quantity") and (isinstance(x, bool) or not isinstance(x, (int, float))):
            return "bad_type"
        if k in ("trade_time", "trade_id") and (isinstance(x, bool) or not isinstance(x, int)):
            return "bad_type"
        if k == "buyer_is_maker" and not isinstance(x, bool):
            return "bad_type"
    return None if ISO.match(obj["timestamp"]) else "bad_timestamp"


@pytest.fixture(scope="module")
def arrivals(folder):
    """Topic records in arrival order with the parsed symbol, trade id and event time."""
    records = load(folder, "wire_records")

    def parse(value):
        obj = _json(value) if value is not None else None
        obj = obj if isinstance(obj, dict) else {}
        symbol = obj.get("symbol") if isinstance(obj.get("symbol"), str) else None
        trade_id = obj.get("trade_id")
        trade_id = trade_id if isinstance(trade_id, int) and not isinstance(trade_id, bool) else None
        text = obj.get("timestamp") if isinstance(obj.get("timestamp"), str) else None
        event = pd.Timestamp(text).tz_convert("UTC").tz_localize(None) if text and ISO.match(text) else None
        return symbol, trade_id, event

    parsed = pd.DataFrame([parse(v) for v in records.value], columns=["symbol", "trade_id", "event_time"])
    out = pd.concat([records.reset_index(drop=True), parsed], axis=1)
    out["hour"] = out.timestamp.dt.floor("h")
    return out.sort_values(["timestamp", "partition", "offset"]).reset_index(drop=True)


def test_schema_drift(spark, folder, arrivals):
    def key_set(value):
        obj = _json(value) if value is not None else None
        return ",".join(sorted(set(obj))) if isinstance(obj, dict) else "<invalid>"

    frame = arrivals.assign(ks=arrivals.value.map(key_set))
    want = frame.groupby(["hour", "ks"]).size().to_dict()
    got = {(pd.Timestamp(r["hour"]), r["key_set"]): r["records"] for r in topic_reports.schema_drift(spark, folder).collect()}
    assert got == want


def test_duplicate_deliveries(spark, folder, arrivals):
    seen_values, seen_trades, kinds = set(), set(), []
    for row in arrivals.itertuples():
        if row.symbol is None:
            kinds.append(None)
            continue
        if row.value in seen_values:
            kinds.append("exact")
        elif row.trade_id is not None and (row.symbol, row.trade_id) in seen_trades:
            kinds.append("replay")
        else:
            kinds.append("first")
        seen_values.add(row.value)
        if row.trade_id is not None:
            seen_trades.add((row.symbol, row.trade_id))
    frame = arrivals.assign(kind=kinds)
    frame = frame[frame.kind.notna()]
    want = {
        (s, h): (len(g), int((g.kind == "first").sum()), int((g.kind == "exact").sum()), int((g.kind == "replay").sum()))
        for (s, h), g in frame.groupby(["symbol", "hour"])
    }
    got = {
        (r["symbol"], pd.Timestamp(r["hour"])): (r["records"], r["first_deliveries"], r["exact_repeats"], r["replays"])
        for r in topic_reports.duplicate_deliveries(spark, folder).collect()
    }
    assert got == want


def test_trade_id_gaps(spark, folder, arrivals):
    want = set()
    for symbol, group in arrivals[arrivals.trade_id.notna()].groupby("symbol"):
        ids = sorted({int(x) for x in group.trade_id})
        want |= {(symbol, a, b, b - a - 1) for a, b in zip(ids, ids[1:]) if b - a > 1}
    got = {(r["symbol"], r["after_id"], r["before_id"], r["missing"]) for r in topic_reports.trade_id_gaps(spark, folder).collect()}
    assert got == want


def test_stale_symbols(spark, folder, arrivals):
    want = set()
    for symbol, group in arrivals[arrivals.event_time.notna() & arrivals.symbol.isin(WATCHED)].groupby("symbol"):
        times = sorted(set(group.event_time))
        want |= {(symbol, a, b) for a, b in zip(times, times[1:]) if b - a > pd.Timedelta(minutes=5)}
    got = {
        (r["symbol"], pd.Timestamp(r["gap_start"]), pd.Timestamp(r["gap_end"]))
        for r in topic_reports.stale_symbols(spark, folder).collect()
    }
    assert got == want


def test_watermark_trades(spark, folder, arrivals):
    seen, late = None, set()
    for row in arrivals.itertuples():
        if row.event_time is not None and seen is not None:
            end = row.event_time.floor("1min") + pd.Timedelta(minutes=1)
            if end <= seen - pd.Timedelta(minutes=1):
                late.add(row.offset)
        if row.event_time is not None:
            seen = row.event_time if seen is None else max(seen, row.event_time)
    got = {r["offset"] for r in topic_reports.watermark_trades(spark, folder).collect()}
    assert got == late and late
