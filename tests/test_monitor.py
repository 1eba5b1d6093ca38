"""The monitor goes on from its history, and the consumer's metrics follow its batches."""

import os

from pyspark.sql import functions as F

from tickstream.operators.health import overall_health
from tickstream.operators.progress import consumer_metrics
from tickstream.operators.telemetry import histogram_quantiles


def test_consumer_metrics_of_made_up_batches(spark):
    rows = [
        ("raw_events", "i", "r", 0, "2026-05-04T00:00:01.000Z", 50, {"triggerExecution": 2000}, None),
        ("raw_events", "i", "r", 1, "2026-05-04T00:00:14.000Z", 700, {"triggerExecution": 2000}, None),
        ("raw_events", "i", "r", 2, "2026-05-04T00:00:50.000Z", 9, None, "lost"),
        ("other", "j", "s", 0, "2026-05-04T00:00:15.000Z", 20000, None, None),
    ]
    schema = "name string, id string, runId string, batchId long, timestamp string, numInputRows long, durationMs map<string,long>, exception string"
    got = {(r["instance"], r["metric"], r["le"], r["ts"].minute * 60 + r["ts"].second): r["value"] for r in consumer_metrics(spark.createDataFrame(rows, schema)).collect()}
    series = lambda run, metric, le=None: [v for (i, m, x, _), v in sorted(got.items(), key=lambda kv: kv[0][3]) if (i, m, x) == (run, metric, le)]
    assert series("r", "batch_size_events_bucket", 100.0) == [1, 1, 1, 2]
    assert series("r", "batch_size_events_bucket", float("inf")) == series("r", "batch_size_events_count") == [1, 2, 2, 3]
    assert series("r", "batch_size_events_sum") == [50, 750, 750, 759]
    assert series("r", "events_processed_total") == [50, 750, 750, 750]
    assert series("r", "events_processing_errors_total") == [0, 0, 0, 1]
    assert series("r", "stream_processing_delay_seconds") == [2, 2, 2, 2]
    assert series("s", "batch_size_events_bucket", 10000.0) == [0] and series("s", "batch_size_events_count") == [1]
    assert not series("s", "events_processed_total") and not series("s", "stream_processing_delay_seconds")


def test_a_bucket_without_a_reading_keeps_its_rate(spark):
    # Made-up counts of three scrapes; at the last one the infinite bucket reads NaN.
    rows = [
        ("batch_size_events_bucket", "s", "j", "i", le, f"2026-05-04 00:0{m}:00", float("nan") if m == 2 and le > 100 else float(m * n))
        for m in range(3) for le, n in [(10.0, 20), (100.0, 60), (float("inf"), 120)]
    ]
    samples = spark.createDataFrame(rows, "metric string, stack string, job string, instance string, le double, ts string, value double")
    last = histogram_quantiles(samples.withColumn("ts", F.col("ts").cast("timestamp"))).orderBy(F.desc("ts")).first()
    assert (round(last["p50"], 6), last["p95"]) == (100.0, 100.0)
