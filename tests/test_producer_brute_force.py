"""What the producer publishes, reject counts, and lost windows, against plain loops over whole tables."""

import collections
import datetime as dt
import json
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.test_brute_force import WATCHED, _classify, _reason
from tickstream.operators.parse import trades
from tickstream.plans import monitoring, topic_reports
from tickstream.sources.tables import wire_records

FIELDS = ["event_id", "symbol", "price", "quantity", "trade_time", "timestamp", "buyer_is_maker", "trade_id"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def watched(folder):
    """The watched pairs' trades in order of landing."""
    frames, out = pq.read_table(f"{folder}/feed_messages.parquet").to_pandas(), []
    for message, received in sorted(zip(frames.message, frames.received_at, strict=True), key=lambda r: r[1]):
        data = json.loads(message)["data"] if _classify(message) == "ok" else {}
        if isinstance(data.get("s"), str) and data["s"].upper() in WATCHED:
            stamp = received.strftime("%Y-%m-%dT%H:%M:%S.%f+00:00")
            out.append((f"{data['s']}-{data['t']}", data["s"], float(data["p"]), float(data["q"]), data["T"], stamp, data["m"], data["t"]))
    return out


def text(rows):
    return collections.Counter(str(tuple(r)) for r in rows)


def test_select_symbols(spark, folder, watched):
    assert len(watched) > 100
    assert text(monitoring.select_symbols(spark, folder).select(*FIELDS).collect()) == text(watched)


def test_parse_failures(spark, folder):
    records, want = pq.read_table(f"{folder}/wire_records.parquet").to_pandas(), collections.defaultdict(collections.Counter)
    for value, at in zip(records.value, records.timestamp, strict=True):
        want[at.floor("h")][_reason(value) or "accepted"] += 1
    got = topic_reports.parse_failure_report(spark, folder).collect()
    assert {pd.Timestamp(r["hour"]) for r in got} == want.keys()
    for row in got:
        counts = want[pd.Timestamp(row["hour"])]
        assert row["records"] == counts.total() and all(v == counts[k] for k, v in row.asDict().items() if k not in ("hour", "records"))
