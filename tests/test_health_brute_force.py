"""Overall status, incidents and uptime against plain-Python rules over the probe table."""

import os

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tickstream.plans import monitoring


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def expected(spark, folder):
    pipeline = monitoring.deployment_health(spark, folder).toPandas().set_index("probe_id")["status"]
    probes = pq.read_table(f"{folder}/probe_observations.parquet").to_pandas()
    rows = []
    for p in probes.itertuples():
        kafka = "unhealthy" if (p.kafka_probe_failed or pd.isna(p.brokers) or p.brokers == 0) else "healthy"
        spark_status = "unhealthy" if (p.spark_probe_failed or pd.isna(p.running_apps) or p.running_apps == 0) else "healthy"
        pipe = pipeline[p.probe_id]
        status = "degraded" if (p.kafka_probe_failed or p.spark_probe_failed) else "healthy"
        if pipe == "unhealthy":
            status = "unhealthy"
        elif pipe == "degraded" and status != "unhealthy":
            status = "degraded"
        strict = "degraded" if status == "healthy" and "unhealthy" in (kafka, spark_status) else status
        rows.append((p.probe_id, p.stack, p.ts, kafka, spark_status, pipe, status, strict))
    columns = ["probe_id", "stack", "ts", "kafka_status", "spark_status", "pipeline_status", "status", "strict_status"]
    return pd.DataFrame(rows, columns=columns)


def test_overall_health(spark, folder, expected):
    got = monitoring.overall_health(spark, folder).toPandas().set_index("probe_id").sort_index()
    want = expected.set_index("probe_id").sort_index()
    for col in ["kafka_status", "spark_status", "pipeline_status", "status", "strict_status"]:
        assert (got[col] == want[col]).all(), col


def test_health_incidents(spark, folder, expected):
    want = []
    for stack, group in expected.sort_values(["ts", "probe_id"]).groupby("stack"):
        statuses, times = list(group.status), list(group.ts)
        i = 0
        while i < len(statuses):
            if statuses[i] == "healthy":
                i += 1
                continue
            j = i
            while j + 1 < len(statuses) and statuses[j + 1] != "healthy":
                j += 1
            worst = "unhealthy" if "unhealthy" in statuses[i : j + 1] else "degraded"
            want.append((stack, times[i], times[j], j - i + 1, worst, j + 1 < len(statuses)))
            i = j + 1
    got = [
        (r["stack"], pd.Timestamp(r["start_ts"]), pd.Timestamp(r["end_ts"]), r["snapshots"], r["worst"], r["recovered"])
        for r in monitoring.health_incidents(spark, folder).collect()
    ]
    assert sorted(got) == sorted(want)


def test_health_uptime(spark, folder, expected):
    frame = expected.assign(day=expected.ts.dt.date)
    want = {
        (s, d): (len(g), (g.status == "healthy").sum(), (g.status == "degraded").sum(), (g.status == "unhealthy").sum())
        for (s, d), g in frame.groupby(["stack", "day"])
    }
    got = {
        (r["stack"], r["day"]): (r["snapshots"], r["healthy"], r["degraded"], r["unhealthy"])
        for r in monitoring.health_uptime(spark, folder).collect()
    }
    assert got == want
