"""Counters and histograms rebuilt from individual instrumented events.

A send attempt can be logged twice; rows with an attempt id count once per
(attempt id, metric). Late-written rows are placed by their event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.functions.time import interval_micros
from tickstream.operators.telemetry import FAILED, PROCESSED, PROCESSING_ERRORS, PRODUCED

COUNTER_METRICS = [PRODUCED, FAILED, PROCESSED, PROCESSING_ERRORS]
SEND_LATENCY = "event_production_latency_seconds"
BATCH_SIZE = "batch_size_events"
INF = float("inf")

# Histogram bucket upper bounds of the two instrumented histograms.
HISTOGRAM_BOUNDS = {
    SEND_LATENCY: [0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0, INF],
    BATCH_SIZE: [100.0, 500.0, 1000.0, 2500.0, 5000.0, 10000.0, INF],
}

METER_COLUMNS = ["event_ts", "stack", "instance", "metric", "amount", "attempt_id"]


def counted_once(events: DataFrame, metrics: list[str]) -> DataFrame:
    """Events of the given metrics with repeated attempt logs collapsed to their earliest row."""
    rows = events.where(F.col("metric").isin(metrics)).select(*METER_COLUMNS)
    plain = rows.where(F.col("attempt_id").isNull())
    payload = F.struct("event_ts", "stack", "instance", "amount")
    attempts = (
        rows.where(F.col("attempt_id").isNotNull())
        .groupBy("attempt_id", "metric")
        .agg(F.min_by(payload, F.struct("event_ts", "stack", "instance", "amount")).alias("_r"))
        .select("_r.event_ts", "_r.stack", "_r.instance", "metric", "_r.amount", "attempt_id")
    )
    return plain.unionByName(attempts)


def event_counters(events: DataFrame, step: str = "15 seconds") -> DataFrame:
    """Running total per (stack, instance, metric) at every step from its first to its last event.

    One pass over the events. Amounts are summed per step, with an attempt
    logged more than once counted once, at its earliest copy.
    Each non-empty step is then widened to the steps before the next
    non-empty one, and a running sum over the steps gives the totals.
    """
    step_us = interval_micros(step)
    series = ["stack", "instance", "metric"]
    rows = events.where(F.col("metric").isin(COUNTER_METRICS))
    attempt = F.col("attempt_id")
    at_step = F.ceil(F.unix_micros("event_ts") / F.lit(step_us)) * F.lit(step_us)
    # Events without an attempt id are summed per (series, step); an attempt is one group
    # whatever its copies' times, placed by its earliest copy.
    grouped = rows.groupBy(
        F.when(attempt.isNull(), F.col("stack")).alias("_stack"),
        F.when(attempt.isNull(), F.col("instance")).alias("_instance"),
        "metric",
        F.when(attempt.isNull(), at_step).alias("_at"),
        "attempt_id",
    ).agg(
        F.sum("amount").alias("_sum"),
        F.min_by(F.struct("event_ts", "stack", "instance", "amount"), "event_ts").alias("_first"),
    )
    first_step = F.ceil(F.unix_micros("_first.event_ts") / F.lit(step_us)) * F.lit(step_us)
    by_attempt = grouped.select(
        F.coalesce(F.col("_stack"), F.col("_first.stack")).alias("stack"),
        F.coalesce(F.col("_instance"), F.col("_first.instance")).alias("instance"),
        "metric",
        F.coalesce(F.col("_at"), first_step).alias("_step"),
        F.when(attempt.isNull(), F.col("_sum")).otherwise(F.col("_first.amount")).alias("_amount"),
    )
    per_step = by_attempt.groupBy(*series, "_step").agg(F.sum("_amount").alias("_amount"))
    by_step = Window.partitionBy(*series).orderBy("_step")
    following = F.lead("_step").over(by_step)
    widened = per_step.withColumn("_until", F.coalesce(following - F.lit(step_us), F.col("_step"))).select(
        *series,
        "_step",
        "_amount",
        F.explode(F.sequence(F.col("_step"), F.col("_until"), F.lit(step_us))).alias("_ts"),
    )
    amount = F.when(F.col("_ts") == F.col("_step"), F.col("_amount")).otherwise(F.lit(0.0))
    running = F.sum(amount).over(
        Window.partitionBy(*series).orderBy("_ts").rowsBetween(Window.unboundedPreceding, 0)
    )
    return widened.select(*series, F.timestamp_micros("_ts").alias("ts"), running.alias("total"))


def histogram_buckets(events: DataFrame, bounds: dict[str, list[float]] | None = None) -> DataFrame:
    """Cumulative bucket counts, observation count and sum per (stack, instance, metric, le)."""
    bounds = bounds or HISTOGRAM_BOUNDS
    observed = counted_once(events, list(bounds))
    les = F.create_map(*[x for m, b in bounds.items() for x in (F.lit(m), F.array(*[F.lit(float(le)) for le in b]))])
    longest = max(map(len, bounds.values()))
    rows = observed.withColumn("_les", F.try_element_at(les, F.col("metric")))
    agg = rows.groupBy("stack", "instance", "metric", "_les").agg(
        F.array(*[F.count_if(F.col("amount") <= F.get("_les", F.lit(i))) for i in range(longest)]).alias("_counts"),
        F.count(F.lit(1)).alias("observation_count"),
        F.sum("amount").alias("observation_sum"),
    )
    buckets = F.transform("_les", lambda le, i: F.struct(le.alias("le"), F.get("_counts", i).alias("cumulative_count")))
    return agg.select("stack", "instance", "metric", F.inline(buckets), "observation_count", "observation_sum")


# Relative rank error of percentile_approx is 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def send_latency_report(events: DataFrame, metric: str = SEND_LATENCY) -> DataFrame:
    """p50, p95 and p99 of individual send-latency observations per producer instance.

    Uses the observations themselves (sketch-based, rank error 1 / 10,000)
    rather than interpolating histogram buckets, so it also checks the
    bucket bounds: a p99 beyond the last finite bound shows the buckets are
    too coarse.
    """
    observed = counted_once(events, [metric])
    q = F.percentile_approx("amount", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    out = observed.groupBy("stack", "instance").agg(
        F.count(F.lit(1)).alias("observations"), q.alias("_q"), F.max("amount").alias("max_seconds")
    )
    return out.select(
        "stack",
        "instance",
        "observations",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p95"),
        F.col("_q")[2].alias("p99"),
        "max_seconds",
    )
