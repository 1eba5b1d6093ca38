"""Consumer delay and lag against plain loops over whole tables, and over built rows."""

import datetime as dt
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tickstream.operators import offsets
from tickstream.plans import topic_reports
from tests.helpers import assert_frames_match

RECORD = "topic string, partition int, offset long, timestamp timestamp"
COMMIT = "committed_at timestamp, query string, topic string, partition int, committed_offset long"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def load(folder):
    records = pq.read_table(f"{folder}/wire_records.parquet", columns=["topic", "partition", "offset", "timestamp"]).to_pandas()
    commits = pq.read_table(f"{folder}/offset_commits.parquet").to_pandas()
    return records, commits[commits["query"] == "raw_events"]


def plain_delay(records, commits):
    rows = []
    for (topic, partition), part in records.groupby(["topic", "partition"]):
        own = commits[(commits.topic == topic) & (commits.partition == partition)].sort_values("committed_at")
        furthest, at = own.committed_offset.cummax().tolist(), own.committed_at.tolist()
        k = 0
        for offset, landed in sorted(zip(part.offset, part.timestamp, strict=True)):
            while k < len(at) and furthest[k] <= offset:
                k += 1
            wait = (at[k] - landed).total_seconds() if k < len(at) else None
            rows.append((topic, partition, landed.floor("h"), wait))
    table = pd.DataFrame(rows, columns=["topic", "partition", "hour", "wait"]).astype({"wait": float})
    grouped = table.groupby(["topic", "partition", "hour"])["wait"]
    out = grouped.agg(records="size", waiting=lambda w: w.isna().sum(), mean_wait_seconds="mean", max_wait_seconds="max")
    return out.reset_index()


def plain_lag(records, commits):
    end = max([records.timestamp.max(), *commits.committed_at]).floor("min")
    rows = []
    for (topic, partition), part in records.groupby(["topic", "partition"]):
        landed = sorted(zip(part.timestamp, part.offset, strict=True))
        own = commits[(commits.topic == topic) & (commits.partition == partition)]
        done = sorted(zip(own.committed_at, own.committed_offset, strict=True))
        i = k = 0
        newest, archived = None, None
        for minute in pd.date_range(landed[0][0].floor("min"), end, freq="min"):
            while i < len(landed) and landed[i][0] < minute + dt.timedelta(minutes=1):
                newest = max(newest or 0, landed[i][1])
                i += 1
            while k < len(done) and done[k][0] < minute + dt.timedelta(minutes=1):
                archived = max(archived or 0, done[k][1] - 1)
                k += 1
            lag = newest - part.offset.min() + 1 if archived is None else newest - archived
            rows.append((topic, partition, minute, newest, archived, lag))
    return pd.DataFrame(rows, columns=["topic", "partition", "minute", "newest_landed", "newest_archived", "lag"])


def test_delay_matches_a_plain_search(spark, folder):
    got = topic_reports.archive_delay(spark, folder).toPandas()
    assert_frames_match(got, plain_delay(*load(folder)), ["topic", "partition", "hour"])


def test_lag_matches_a_plain_loop(spark, folder):
    got = topic_reports.consumer_lag_by_partition(spark, folder).toPandas().astype({"newest_archived": float})
    want = plain_lag(*load(folder)).astype({"newest_archived": float})
    assert_frames_match(got, want, ["topic", "partition", "minute"])


@pytest.mark.parametrize("bits", [0, 1, 3, 16])
def test_ranges_of_offsets_change_nothing(spark, monkeypatch, bits):
    monkeypatch.setattr(offsets, "RANGE_BITS", bits)
    at = lambda s: dt.datetime(2026, 5, 4) + dt.timedelta(seconds=s)
    records = [("t", p, o, at(10 * o)) for p in (0, 1) for o in range(40) if o % 7]
    commits = [(at(s), "raw_events", "t", 0, o) for s, o in [(100, 5), (130, 12), (140, 5), (200, 12), (150, 30), (90, 2), (95, 0)]]
    commits += [(at(1), "other", "t", 0, 40), (at(1), "raw_events", "t", 2, 40)]
    got = offsets.archive_delay(spark.createDataFrame(records, RECORD), spark.createDataFrame(commits, COMMIT)).toPandas()
    frames = pd.DataFrame(records, columns=["topic", "partition", "offset", "timestamp"]), pd.DataFrame(
        [(a, t, p, o) for a, q, t, p, o in commits if q == "raw_events"], columns=["committed_at", "topic", "partition", "committed_offset"]
    )
    assert_frames_match(got, plain_delay(*frames), ["topic", "partition", "hour"])
    lag = offsets.consumer_lag(spark.createDataFrame(records, RECORD), spark.createDataFrame(commits, COMMIT)).toPandas()
    want = plain_lag(*frames)
    assert_frames_match(lag.astype({"newest_archived": float}), want.astype({"newest_archived": float}), ["topic", "partition", "minute"])


def test_without_commits_everything_waits(spark, sf001):
    none = spark.createDataFrame([], COMMIT)
    records = spark.createDataFrame([("t", 0, 7, dt.datetime(2026, 5, 4)), ("t", 0, 9, dt.datetime(2026, 5, 4, 0, 1))], RECORD)
    assert [tuple(r)[3:] for r in offsets.archive_delay(records, none).collect()] == [(2, 2, None, None)]
    assert [r["lag"] for r in offsets.consumer_lag(records, none).orderBy("minute").collect()] == [1, 3]
    assert offsets.archive_delay(records.limit(0), none).collect() == offsets.consumer_lag(records.limit(0), none).collect() == []
