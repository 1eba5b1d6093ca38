"""Streaming query progress as tables: batches, runs, failures, throughput and backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.functions.time import interval_micros
from tickstream.operators.meters import BATCH_SIZE, HISTOGRAM_BOUNDS
from tickstream.operators.prefix import running
from tickstream.operators.telemetry import DELAY_GAUGE, PROCESSED, PROCESSING_ERRORS

DEFAULT_CAP_RECORDS = 10_000
DEFAULT_TRIGGER_SECONDS = 30
BATCH_KEY = ["id", "runId", "batchId"]


def batch_progress(progress: DataFrame, with_exception: bool = False) -> DataFrame:
    """One row per (id, runId, batchId): polls collapsed to the latest, then the fullest row."""
    batch_time = F.try_to_timestamp(F.col("timestamp"))
    ranked = progress.withColumn("batch_time", batch_time)
    payload = ["name", "batch_time", "numInputRows", "durationMs", "exception"]
    # Latest poll wins, then the larger row count; among identical polls one that carries a name.
    order = F.struct(F.col("batch_time"), F.col("numInputRows"), F.col("name").isNotNull())
    chosen = ranked.groupBy(*BATCH_KEY).agg(F.max_by(F.struct(*payload), order).alias("_row"))
    out = chosen.select(
        F.col("_row.name").alias("name"),
        *BATCH_KEY,
        F.col("_row.batch_time").alias("batch_time"),
        F.coalesce(F.col("_row.numInputRows"), F.lit(0)).alias("input_rows"),
        (F.try_element_at(F.col("_row.durationMs"), F.lit("triggerExecution")) / 1000.0).alias("delay_seconds"),
        F.col("_row.exception").isNotNull().alias("failed"),
        F.col("_row.exception").alias("exception"),
    )
    return out if with_exception else out.drop("exception")


def failed_batches(progress: DataFrame) -> DataFrame:
    """Batches that reported a failure, with the exception text of the chosen poll."""
    batches = batch_progress(progress, with_exception=True).where(F.col("failed"))
    return batches.select("name", *BATCH_KEY, "batch_time", "exception")


def query_runs(progress: DataFrame) -> DataFrame:
    """One row per run (id, runId): batch range, time span, re-run batches and final state."""
    batches = batch_progress(progress)
    runs = batches.groupBy("id", "runId").agg(
        F.any_value("name").alias("name"),
        F.min("batchId").alias("first_batch"),
        F.max("batchId").alias("last_batch"),
        F.count(F.lit(1)).alias("batches"),
        F.min("batch_time").alias("started"),
        F.max("batch_time").alias("ended"),
        F.max_by("failed", "batchId").alias("ended_with_error"),
    )
    mine = batches.select("id", "runId", "batchId").join(runs.select("id", "runId", "started"), ["id", "runId"])
    first = F.min("started").over(Window.partitionBy("id", "batchId"))
    reruns = (
        mine.withColumn("_first", first)
        .where(F.col("_first") < F.col("started"))
        .groupBy("id", "runId")
        .agg(F.count(F.lit(1)).alias("rerun_batches"))
    )
    return runs.join(reruns, ["id", "runId"], "left").select(
        "name",
        "id",
        "runId",
        "first_batch",
        "last_batch",
        "batches",
        "started",
        "ended",
        F.coalesce(F.col("rerun_batches"), F.lit(0)).alias("rerun_batches"),
        "ended_with_error",
    )


def processing_throughput(
    progress: DataFrame,
    cap_records: int = DEFAULT_CAP_RECORDS,
    trigger_seconds: float = DEFAULT_TRIGGER_SECONDS,
) -> DataFrame:
    """Rows per second per batch, whether it hit the row cap, and whether it overran the trigger."""
    batches = batch_progress(progress)
    return batches.select(
        "name",
        *BATCH_KEY,
        "input_rows",
        "delay_seconds",
        F.try_divide(F.col("input_rows"), F.col("delay_seconds")).alias("rows_per_second"),
        (F.col("input_rows") >= cap_records).alias("at_cap"),
        F.coalesce(F.col("delay_seconds") > trigger_seconds, F.lit(False)).alias("overran"),
    )


def consumer_metrics(progress: DataFrame, step: str = "15 seconds", job: str = "consumer") -> DataFrame:
    """The consumer's counters, delay gauge and batch-size histogram, sampled at every step from its batches.

    Each run is an instance whose series start from 0. A batch counts from the first step at or after its end. Batches
    are summed per step, and a running sum over a run's steps gives the counters.
    """
    size = interval_micros(step)
    end = F.unix_micros("batch_time") + F.coalesce(F.round(F.col("delay_seconds") * 1_000_000), F.lit(0)).cast("long")
    batches = batch_progress(progress).where(F.col("batch_time").isNotNull()).withColumn("_end", end)
    sized = {f"_le{i}": F.count_if(F.col("input_rows") <= le) for i, le in enumerate(HISTOGRAM_BOUNDS[BATCH_SIZE])}
    counters = sized | {
        "_count": F.count(F.lit(1)),
        "_sum": F.sum("input_rows"),
        "_errors": F.count_if("failed"),
        "_processed": F.coalesce(F.sum(F.when(~F.col("failed"), F.col("input_rows"))), F.lit(0)),
    }
    timed = F.when(F.col("delay_seconds").isNotNull(), F.struct("_end", "batchId"))
    per_step = batches.groupBy("runId", (F.ceil(F.col("_end") / size) * size).alias("_step")).agg(
        *[c.alias(name) for name, c in counters.items()],
        F.max_by("delay_seconds", timed).alias("_delay"),
        F.max(F.coalesce(F.col("name") == "raw_events", F.lit(False))).alias("_raw"),
    )
    run = Window.partitionBy("runId")
    so_far = run.orderBy("_step").rowsBetween(Window.unboundedPreceding, 0)
    totals = per_step.select(
        "runId",
        "_step",
        *[F.sum(name).over(so_far).cast("double").alias(name) for name in counters],
        F.last("_delay", ignorenulls=True).over(so_far).alias("_delay"),
        F.max("_raw").over(run).alias("_raw"),
        F.coalesce(F.lead("_step").over(run.orderBy("_step")) - size, F.col("_step")).alias("_until"),
    )
    sample = lambda metric, value, le=None: F.struct(
        F.lit(metric).alias("metric"), F.lit(le).cast("double").alias("le"), value.alias("value")
    )
    series = [sample(f"{BATCH_SIZE}_bucket", F.col(f"_le{i}"), le) for i, le in enumerate(HISTOGRAM_BOUNDS[BATCH_SIZE])] + [
        sample(f"{BATCH_SIZE}_count", F.col("_count")),
        sample(f"{BATCH_SIZE}_sum", F.col("_sum")),
        sample(PROCESSING_ERRORS, F.col("_errors")),
        # All queries read the same records; the raw archive's runs speak for them.
        sample(PROCESSED, F.when(F.col("_raw"), F.col("_processed"))),
        sample(DELAY_GAUGE, F.col("_delay")),
    ]
    steps = totals.withColumn("_ts", F.explode(F.sequence("_step", "_until", F.lit(size))))
    rows = steps.select(F.col("runId").alias("instance"), "_ts", F.inline(F.array(*series))).where(F.col("value").isNotNull())
    return rows.select("metric", F.lit(job).alias("job"), "instance", "le", F.timestamp_micros("_ts").alias("ts"), "value")


def backlog_at_ceiling(
    records: DataFrame,
    cap_records: int = DEFAULT_CAP_RECORDS,
    interval: str = "30 seconds",
) -> DataFrame:
    """Replay record arrivals against a per-trigger admission cap and track the backlog.

    With S the running sum of (arrivals - cap), the backlog after each
    interval is S - min(0, running min of S): the closed form of
    backlog = max(0, backlog before + arrivals - cap). Both running
    aggregates are bucketed by day, so no step orders all intervals in one task.
    """
    size = interval_micros(interval)
    day = interval_micros("1 day")
    spark = records.sparkSession
    slot = F.floor(F.unix_micros(F.col("timestamp")) / F.lit(size))
    arrivals = records.groupBy(slot.alias("slot")).agg(F.count(F.lit(1)).alias("arrivals"))
    bounds = arrivals.agg(F.min("slot"), F.max("slot")).first()
    if bounds is None or bounds[0] is None:
        empty = "interval_start timestamp, arrivals bigint, admitted bigint, backlog bigint"
        return spark.createDataFrame([], empty)
    slots = spark.range(bounds[0], bounds[1] + 1).withColumnRenamed("id", "slot")
    filled = slots.join(arrivals, "slot", "left").withColumn(
        "arrivals", F.coalesce(F.col("arrivals"), F.lit(0)).cast("long")
    )
    per_day = F.floor(F.col("slot") * F.lit(size) / F.lit(day))
    excess = filled.withColumn("_excess", F.col("arrivals") - F.lit(cap_records))
    summed = running(excess, "_excess", ["slot"], per_day, "sum", "_s")
    lowest = running(summed, "_s", ["slot"], per_day, "min", "_min_s")
    lowest_before = running(lowest, "_s", ["slot"], per_day, "min", "_min_before", inclusive=False)
    backlog = F.col("_s") - F.least(F.lit(0), F.col("_min_s"))
    backlog_before = (F.col("_s") - F.col("_excess")) - F.least(
        F.lit(0), F.coalesce(F.col("_min_before"), F.lit(0))
    )
    return lowest_before.select(
        F.timestamp_micros(F.col("slot") * F.lit(size)).alias("interval_start"),
        "arrivals",
        (backlog_before + F.col("arrivals") - backlog).cast("long").alias("admitted"),
        backlog.cast("long").alias("backlog"),
    )
