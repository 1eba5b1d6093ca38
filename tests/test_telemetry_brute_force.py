"""Telemetry operators against plain-Python definitions over whole test tables."""

import math
import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tickstream.plans import monitoring


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def load(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pandas()


def _clean_samples(folder):
    samples = load(folder, "metric_samples")
    clean = samples[~samples["value"].isna()].copy()
    clean["le_key"] = clean["le"].fillna(-1.0)
    return clean.drop_duplicates(["metric", "stack", "job", "instance", "le_key", "ts"])


def _rates_at(series, metric, stack, t, seconds):
    rates = []
    for (m, s, *_), g in series.items():
        if m != metric or s != stack:
            continue
        window = g[(g.ts > t - pd.Timedelta(seconds=seconds)) & (g.ts <= t)]
        if len(window) < 2:
            continue
        values = g["value"].to_numpy()
        rise = 0.0
        for pos in [g.index.get_loc(i) for i in window.index][1:]:
            prev, cur = values[pos - 1], values[pos]
            rise += cur - prev if cur >= prev else cur
        rates.append(rise / (window.ts.iloc[-1] - window.ts.iloc[0]).total_seconds())
    return sum(rates) if rates else None


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


def test_deployment_health(spark, folder):
    clean = _clean_samples(folder)
    series = {k: g.sort_values("ts") for k, g in clean.groupby(["metric", "stack", "job", "instance", "le_key"])}
    got = {r["probe_id"]: r for r in monitoring.deployment_health(spark, folder).collect()}
    for probe in load(folder, "probe_observations").itertuples():
        t, stack = probe.ts, probe.stack
        produced = _rates_at(series, "events_produced_total", stack, t, 60)
        processed = _rates_at(series, "events_processed_total", stack, t, 60)
        recent = clean[(clean["stack"] == stack) & (clean.ts > t - pd.Timedelta(minutes=5)) & (clean.ts <= t)]
        delay_rows = recent[recent.metric == "stream_processing_delay_seconds"].sort_values(["ts", "value"])
        delay = None if delay_rows.empty else delay_rows["value"].iloc[-1] * 1000
        failed_rows = recent[recent.metric == "events_failed_total"].sort_values("ts")
        failed = None if failed_rows.empty else failed_rows.groupby(["job", "instance", "le_key"])["value"].last().sum()
        p, c, d = produced or 0, processed or 0, delay or 0
        status = "unhealthy" if p == 0 or c == 0 else "degraded" if d > 5000 or c < p * 0.9 else "healthy"
        row = got[probe.probe_id]
        assert _close(row["events_per_second"], produced)
        assert _close(row["processed_per_second"], processed)
        assert _close(row["processing_delay_ms"], delay)
        assert _close(row["failed_events"], failed)
        assert row["status"] == status


def _counted_once(events, metrics):
    rows = events[events.metric.isin(metrics)]
    attempts = rows[rows.attempt_id.notna()].sort_values("event_ts").drop_duplicates(["attempt_id", "metric"])
    return pd.concat([rows[rows.attempt_id.isna()], attempts])


def test_event_counters(spark, folder):
    counters = ["events_produced_total", "events_failed_total", "events_processed_total", "events_processing_errors_total"]
    counted = _counted_once(load(folder, "meter_events"), counters)
    step = 15_000_000
    want = {}
    for (stack, instance, metric), g in counted.groupby(["stack", "instance", "metric"]):
        micros = g.event_ts.values.astype("datetime64[us]").astype("int64")
        order = np.argsort(micros, kind="stable")
        times, totals = micros[order], np.cumsum(g.amount.to_numpy()[order])
        steps = -(-micros // step) * step
        for s in range(int(steps.min()), int(steps.max()) + step, step):
            k = np.searchsorted(times, s, side="right")
            want[(stack, instance, metric, s)] = totals[k - 1] if k else 0.0
    got = {
        (r["stack"], r["instance"], r["metric"], int(pd.Timestamp(r["ts"]).value // 1000)): r["total"]
        for r in monitoring.event_counters(spark, folder).collect()
    }
    assert set(got) == set(want)
    assert all(math.isclose(got[k], want[k], rel_tol=1e-9) for k in want)


def test_histogram_buckets(spark, folder):
    bounds = {
        "event_production_latency_seconds": [0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1, 2.5, 5, 7.5, 10, math.inf],
        "batch_size_events": [100, 500, 1000, 2500, 5000, 10000, math.inf],
    }
    counted = _counted_once(load(folder, "meter_events"), list(bounds))
    want = {}
    for (stack, instance, metric), g in counted.groupby(["stack", "instance", "metric"]):
        for le in bounds[metric]:
            want[(stack, instance, metric, float(le))] = (int((g.amount <= le).sum()), len(g), g.amount.sum())
    got = {
        (r["stack"], r["instance"], r["metric"], r["le"]): (r["cumulative_count"], r["observation_count"], r["observation_sum"])
        for r in monitoring.histogram_buckets(spark, folder).collect()
    }
    assert set(got) == set(want)
    for key, (cum, n, total) in want.items():
        assert got[key][:2] == (cum, n) and math.isclose(got[key][2], total, rel_tol=1e-9)


def test_query_runs_with_restarts(spark, data_dir):
    # sf0.1 holds crashed runs whose unfinished batches ran again under a new run id
    folder = os.path.join(data_dir, "sf0.1")
    polls = load(folder, "query_progress")
    polls["bt"] = pd.to_datetime(polls.timestamp.str.replace("Z", ""))
    polls["named"] = polls["name"].notna()
    batches = polls.sort_values(["bt", "numInputRows", "named"]).groupby(["id", "runId", "batchId"]).tail(1)
    runs = batches.groupby(["id", "runId"]).agg(
        first=("batchId", "min"), last=("batchId", "max"), n=("batchId", "size"), started=("bt", "min")
    ).reset_index()
    want = {}
    for run in runs.itertuples():
        mine = batches[(batches.id == run.id) & (batches.runId == run.runId)]
        earlier = runs[(runs.id == run.id) & (runs.started < run.started)].runId
        other = set(batches[(batches.id == run.id) & batches.runId.isin(earlier)].batchId)
        last = mine.sort_values("batchId").iloc[-1]
        want[(run.id, run.runId)] = (run.first, run.last, run.n, len(set(mine.batchId) & other), last.exception is not None)
    got = {
        (r["id"], r["runId"]): (r["first_batch"], r["last_batch"], r["batches"], r["rerun_batches"], r["ended_with_error"])
        for r in monitoring.query_runs(spark, folder).collect()
    }
    assert got == want
    assert sum(v[3] for v in want.values()) > 0
    assert monitoring.failed_batches(spark, folder).count() == int(batches.exception.notna().sum())
