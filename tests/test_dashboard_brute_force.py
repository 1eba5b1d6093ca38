"""Dashboard values, rates and quantiles against plain loops over whole tables."""

import bisect
import collections
import math
import os

import pyarrow.parquet as pq
import pytest

from tickstream.plans import monitoring

HALF_HOUR = 1800 * 10**6


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def series(folder):
    """(metric, stack, job, instance, le) to its samples in order: times in microseconds, and values."""
    table = pq.read_table(f"{folder}/metric_samples.parquet")
    times = table.column("ts").cast("timestamp[us]").cast("int64").to_pylist()
    points = collections.defaultdict(dict)
    for *key, value, at in zip(*(table.column(c).to_pylist() for c in ("metric", "stack", "job", "instance", "le", "value")), times, strict=True):
        if not math.isnan(value):
            points[tuple(key)][at] = value
    return {k: (sorted(p), [p[t] for t in sorted(p)]) for k, p in points.items()}


def last_time(folder):
    return max(pq.read_table(f"{folder}/metric_samples.parquet", columns=["ts"]).column("ts").cast("timestamp[us]").cast("int64").to_pylist())


def rate(points, at, seconds):
    times, values = points
    first, end = bisect.bisect_right(times, at - seconds * 10**6), bisect.bisect_right(times, at)
    if end - first < 2:
        return None
    rise = sum(b - a if b >= a else b for a, b in zip(values[first : end - 1], values[first + 1 : end], strict=True))
    return rise / (times[end - 1] - times[first]) * 10**6


def micros(ts):
    import pandas as pd

    return pd.Timestamp(ts).value // 1000


def same(got, want):
    assert got.keys() == want.keys()
    for key, values in want.items():
        for a, b in zip(got[key], values, strict=True):
            assert a == b or (not isinstance(b, str) and None not in (a, b) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)), (key, got[key], values)


def band(value, steps):
    return None if value is None else [name for least, name in steps if value >= least][-1]


LOW = -math.inf
BANDS = {
    "delay_ms": [(LOW, "green"), (1000, "yellow"), (5000, "red")],
    "failed_total": [(LOW, "green"), (10, "yellow"), (100, "red")],
    "success_pct": [(LOW, "red"), (95, "yellow"), (99, "green")],
    "produced_total": [(LOW, "green"), (1, "red")],
    "processed_total": [(LOW, "green"), (1, "red")],
}


@pytest.fixture(scope="module")
def panels(series):
    """stack to its dashboard values."""
    found, delays = collections.defaultdict(dict), {}
    for (metric, stack, *_), (times, values) in series.items():
        name = {"events_produced_total": "produced_total", "events_processed_total": "processed_total", "events_failed_total": "failed_total"}.get(metric)
        if name:
            found[stack][name] = found[stack].get(name, 0) + values[-1]
        if metric == "stream_processing_delay_seconds" and (times[-1], values[-1]) >= delays.get(stack, (-1, 0)):
            delays[stack] = times[-1], values[-1]
            found[stack]["delay_ms"] = 1000 * values[-1]
    for own in found.values():
        if "produced_total" in own or "processed_total" in own:
            known = own.get("produced_total") and "processed_total" in own
            own["success_pct"] = 100 * own["processed_total"] / own["produced_total"] if known else None
    return found


def test_latest_gauge(spark, folder, series):
    want = {k: (t[-1], v[-1], 1000 * v[-1]) for k, (t, v) in series.items() if k[0] == "stream_processing_delay_seconds"}
    got = {tuple(r)[:5]: (micros(r["ts"]), r["value"], r["value_ms"]) for r in monitoring.latest_gauge(spark, folder).collect()}
    same(got, want)


def test_totals_and_success(spark, folder, panels):
    names = ["produced_total", "processed_total", "failed_total"]
    want = {(stack, f"events_{n}"): (own[n],) for stack, own in panels.items() for n in names if n in own}
    same({(r["stack"], r["metric"]): (r["total"],) for r in monitoring.counter_totals(spark, folder).collect()}, want)
    want = {(s,): (own.get("produced_total"), own.get("processed_total"), own["success_pct"]) for s, own in panels.items() if "success_pct" in own}
    same({(r["stack"],): tuple(r)[1:] for r in monitoring.success_rate(spark, folder).collect()}, want)


def test_threshold_bands(spark, folder, panels):
    want = {(stack, name): (value, band(value, BANDS[name])) for stack, own in panels.items() for name, value in own.items()}
    same({(r["stack"], r["panel"]): (r["value"], r["band"]) for r in monitoring.threshold_bands(spark, folder).collect()}, want)


def test_dashboard(spark, folder, series, panels):
    table = pq.read_table(f"{folder}/metric_samples.parquet", columns=["stack", "ts"])
    ends = collections.defaultdict(int)
    for stack, at in zip(table.column("stack").to_pylist(), table.column("ts").cast("timestamp[us]").cast("int64").to_pylist(), strict=True):
        ends[stack] = max(ends[stack], at)
    want = {}
    for stack, end in ends.items():
        rates = []
        for metric in ("events_produced_total", "events_processed_total"):
            known = [r for k, p in series.items() if k[:2] == (metric, stack) and (r := rate(p, end, 60)) is not None]
            rates.append(60 * sum(known) if known else None)
        own = panels.get(stack, {})
        values = [own.get(n) for n in ("delay_ms", "produced_total", "processed_total", "failed_total", "success_pct")]
        want[stack,] = (*rates, *values, *(band(own.get(n), BANDS[n]) for n in ("delay_ms", "failed_total", "success_pct")))
    same({(r["stack"],): tuple(r)[1:] for r in monitoring.dashboard_panels(spark, folder).collect()}, want)


def test_rate_summary(spark, folder, series):
    end, want = last_time(folder), {}
    for (metric, stack, job, instance, _), points in series.items():
        if metric.endswith("_total"):
            rates = [r for t in points[0] if t >= end - HALF_HOUR and (r := rate(points, t, 60)) is not None]
            if rates:
                want[metric, stack, job, instance] = (sum(rates) / len(rates), max(rates), len(rates))
    same({tuple(r)[:4]: tuple(r)[4:] for r in monitoring.rate_summary(spark, folder).collect()}, want)


def test_rates_by_deployment(spark, folder, series):
    step = 15 * 10**6
    produced = {k: p for k, p in series.items() if k[0] == "events_produced_total"}
    sums = collections.defaultdict(dict)
    first, last = min(p[0][0] for p in produced.values()), max(p[0][-1] for p in produced.values())
    for (_, stack, *_), points in produced.items():
        for at in range(max(-(-first // step), points[0][0] // step) * step, min(last, points[0][-1] + 300 * 10**6) + 1, step):
            if (r := rate(points, at, 300)) is not None:
                sums[at][stack] = sums[at].get(stack, 0) + r
    want = {(at, s): (r, 100 * r / sum(own.values()) if sum(own.values()) else None) for at, own in sums.items() for s, r in own.items()}
    same({(micros(r["ts"]), r["stack"]): (r["rate"], r["share_pct"]) for r in monitoring.rate_by_label(spark, folder).collect()}, want)


def quantile(q, bounds, counts):
    if None in counts or not counts[-1]:
        return None
    at = next(i for i, n in enumerate(counts) if n >= q * counts[-1])
    if math.isinf(bounds[at]):
        return bounds[at - 1]
    lower, below = (bounds[at - 1], counts[at - 1]) if at else (0, 0)
    return lower + (bounds[at] - lower) * (q * counts[-1] - below) / (counts[at] - below)


@pytest.mark.parametrize(
    "metric, report",
    [("event_production_latency_seconds_bucket", monitoring.send_latency_quantiles), ("batch_size_events_bucket", monitoring.histogram_quantiles)],
)
def test_bucket_quantiles(spark, folder, series, metric, report):
    groups = collections.defaultdict(dict)
    for (name, *key, le), points in series.items():
        if name == metric:
            groups[tuple(key)][le] = points
    want = {}
    for key, buckets in groups.items():
        bounds = sorted(buckets)
        for at in sorted({t for times, _ in buckets.values() for t in times}):
            counts = [rate(buckets[le], at, 300) for le in bounds]
            want[*key, at] = tuple(quantile(q, bounds, counts) for q in (0.5, 0.95, 0.99))
    got = {(r["stack"], r["job"], r["instance"], micros(r["ts"])): (r["p50"], r["p95"], r["p99"]) for r in report(spark, folder).collect()}
    assert got.keys() == want.keys()
    # A rank that meets a bucket's count but for rounding may fall to either side of an empty stretch of buckets.
    off = [k for k in want if not all(a == b or None not in (a, b) and math.isclose(a, b, rel_tol=1e-6) for a, b in zip(got[k], want[k], strict=True))]
    assert len(off) <= len(want) / 500, [(k, got[k], want[k]) for k in off[:5]]
