"""Pipeline telemetry as tables: counter rates, resets, totals, gauges and histograms.

A series is (metric, stack, job, instance, le). Samples stored twice count
once and NaN readings are absent. Per-series windows are partitioned by
series, so each task orders one process's samples of one metric; their
number is bounded by the time span over the scrape step, not by traffic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstream.functions.time import interval_micros

SERIES = ["metric", "stack", "job", "instance", "le"]
TARGET = ["stack", "job", "instance"]
COUNTER_SUFFIX = r"(_total|_count|_sum|_bucket)$"

PRODUCED = "events_produced_total"
PROCESSED = "events_processed_total"
FAILED = "events_failed_total"
PROCESSING_ERRORS = "events_processing_errors_total"
DELAY_GAUGE = "stream_processing_delay_seconds"
BATCH_SIZE_BUCKETS = "batch_size_events_bucket"
SEND_LATENCY_BUCKETS = "event_production_latency_seconds_bucket"
TOTAL_METRICS = [PRODUCED, PROCESSED, FAILED]


def dedupe_metric_samples(samples: DataFrame) -> DataFrame:
    """One sample per series and scrape time; NaN readings kept as they are."""
    return samples.dropDuplicates([*SERIES, "ts"]).select(*SERIES, "ts", "value")


def clean_samples(samples: DataFrame) -> DataFrame:
    """One sample per series and scrape time, NaN readings removed."""
    return dedupe_metric_samples(samples.where(~F.isnan("value")))


def is_counter(metric: Column) -> Column:
    return metric.rlike(COUNTER_SUFFIX)


def with_increase(clean: DataFrame) -> DataFrame:
    """Add _us (ts in microseconds) and _inc: the rise since the series' previous sample.

    A fall is a counter reset, so the rise is the new value itself. The
    first sample of a series has rise 0. A null value is a time without a
    sample, and has no rise.
    """
    by_time = Window.partitionBy(*SERIES).orderBy("_us")
    prev = F.last("value", ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    inc = (
        F.when(F.col("value").isNull(), F.lit(None))
        .when(prev.isNull(), F.lit(0.0))
        .when(F.col("value") >= prev, F.col("value") - prev)
        .otherwise(F.col("value"))
    )
    return clean.withColumn("_us", F.unix_micros("ts")).withColumn("_inc", inc)


def rate_from_group(inc: Column, ts_us: Column) -> tuple[Column, ...]:
    """Aggregates giving a rate over the samples of one group (one series, one range).

    The first sample's rise points outside the range and is subtracted.
    Null with fewer than two samples.
    """
    n = F.count(F.lit(1))
    rise = F.sum(inc) - F.min_by(inc, ts_us)
    seconds = (F.max(ts_us) - F.min(ts_us)) / 1_000_000.0
    return n, rise, seconds


def _rate(n: Column, rise: Column, seconds: Column) -> Column:
    return F.when(n >= 2, rise / seconds)


def counter_rate(samples: DataFrame, range_: str = "60 seconds", metrics: list[str] | None = None) -> DataFrame:
    """Per counter series and sample time: per-second and per-minute rate over the trailing range."""
    clean = clean_samples(samples).where(is_counter(F.col("metric")))
    if metrics:
        clean = clean.where(F.col("metric").isin(metrics))
    return trailing_rates(clean, range_)


def trailing_rates(clean: DataFrame, range_: str) -> DataFrame:
    """The rate at every row's time; rows with a null value ask for a rate and add no sample."""
    inc = with_increase(clean)
    frame = Window.partitionBy(*SERIES).orderBy("_us").rangeBetween(-(interval_micros(range_) - 1), 0)
    sampled = F.when(F.col("value").isNotNull(), F.col("_us"))
    n = F.count("value").over(frame)
    rise = F.sum("_inc").over(frame) - F.first("_inc", ignorenulls=True).over(frame)
    seconds = (F.max(sampled).over(frame) - F.min(sampled).over(frame)) / 1_000_000.0
    rate = _rate(n, rise, seconds)
    return inc.select(*SERIES, "ts", rate.alias("rate"), (rate * 60.0).alias("rate_per_minute"))


def counter_resets(samples: DataFrame) -> DataFrame:
    """Samples of a counter series whose value is below the previous sample's."""
    clean = clean_samples(samples).where(is_counter(F.col("metric")))
    by_time = Window.partitionBy(*SERIES).orderBy("ts")
    with_prev = clean.withColumn("previous_ts", F.lag("ts").over(by_time)).withColumn(
        "previous_value", F.lag("value").over(by_time)
    )
    return with_prev.where(F.col("value") < F.col("previous_value")).select(
        *SERIES, "ts", "value", "previous_ts", "previous_value"
    )


def latest_per_series(clean: DataFrame) -> DataFrame:
    return clean.groupBy(*SERIES).agg(F.max("ts").alias("ts"), F.max_by("value", "ts").alias("value"))


def latest_gauge(samples: DataFrame, metric: str = DELAY_GAUGE) -> DataFrame:
    """Last non-missing value of each series of a gauge, in its unit and in thousandths."""
    latest = latest_per_series(clean_samples(samples).where(F.col("metric") == metric))
    return latest.select(*SERIES, "ts", "value", (F.col("value") * 1000.0).alias("value_ms"))


def counter_totals(samples: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """Per deployment and counter: each series' latest value, summed over the deployment's series."""
    wanted = metrics or TOTAL_METRICS
    latest = latest_per_series(clean_samples(samples).where(F.col("metric").isin(wanted)))
    return latest.groupBy("stack", "metric").agg(F.sum("value").alias("total"))


def success_rate(samples: DataFrame) -> DataFrame:
    """Processed as a percentage of produced events per deployment."""
    totals = counter_totals(samples, [PRODUCED, PROCESSED])
    per_stack = totals.groupBy("stack").agg(
        F.max(F.when(F.col("metric") == PRODUCED, F.col("total"))).alias("produced_total"),
        F.max(F.when(F.col("metric") == PROCESSED, F.col("total"))).alias("processed_total"),
    )
    return per_stack.withColumn(
        "success_pct", F.try_divide(F.col("processed_total") * 100.0, F.col("produced_total"))
    )


def rate_summary(samples: DataFrame, minutes: int = 30) -> DataFrame:
    """Mean and largest one-minute rate of each _total series over the last minutes of data."""
    end = samples.agg(F.max("ts")).first()[0]
    since = F.lit(end).cast("timestamp") - F.make_dt_interval(mins=F.lit(minutes))
    # A rate looks back one minute, so that no earlier sample matters.
    needed = samples.where(F.col("metric").endswith("_total") & (F.col("ts") >= since - F.expr("INTERVAL 1 MINUTE")))
    recent = counter_rate(needed).where(F.col("rate").isNotNull() & (F.col("ts") >= since))
    return recent.groupBy("metric", "stack", "job", "instance").agg(
        F.avg("rate").alias("mean_rate"), F.max("rate").alias("max_rate"), F.count("rate").alias("samples")
    )


def rate_by_label(
    samples: DataFrame,
    metric: str = PRODUCED,
    label: str = "stack",
    range_: str = "300 seconds",
    step: str = "15 seconds",
) -> DataFrame:
    """Rate of a counter summed per label value on a fixed time grid, with each value's share.

    Each sample is copied to the grid points whose range covers it (range /
    step copies), then rates are grouped per (series, grid point): a plain
    aggregation with partial combining, no window over the grid.
    """
    size = interval_micros(range_)
    step_us = interval_micros(step)
    clean = clean_samples(samples).where(F.col("metric") == metric)
    max_us = clean.agg(F.max(F.unix_micros("ts")).alias("m")).first()["m"]
    if max_us is None:
        return samples.sparkSession.createDataFrame([], f"ts timestamp, {label} string, rate double, share_pct double")
    inc = with_increase(clean)
    first_point = F.ceil(F.col("_us") / F.lit(step_us)) * F.lit(step_us)
    copies = (size + step_us - 1) // step_us
    spread = inc.withColumn("_g", F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))).withColumn(
        "_g", first_point + F.col("_g") * F.lit(step_us)
    )
    spread = spread.where((F.col("_g") < F.col("_us") + F.lit(size)) & (F.col("_g") <= F.lit(max_us)))
    n, rise, seconds = rate_from_group(F.col("_inc"), F.col("_us"))
    series = spread.groupBy("_g", *SERIES).agg(_rate(n, rise, seconds).alias("rate")).where(
        F.col("rate").isNotNull()
    )
    per_label = series.groupBy("_g", label).agg(F.sum("rate").alias("rate"))
    total = F.sum("rate").over(Window.partitionBy("_g"))
    return per_label.select(
        F.timestamp_micros("_g").alias("ts"),
        label,
        "rate",
        F.try_divide(F.col("rate") * 100.0, total).alias("share_pct"),
    )


# Over ``_buckets`` (array of (le, rate) sorted by le): the first bucket, with its
# 0-based index, whose cumulative rate reaches ``_rank``; null when none does.
_FIRST_REACHING = (
    "try_element_at(filter(transform(_buckets, (b, i) -> named_struct('i', i, 'le', b.le, 'rate', b.rate)), "
    "b -> b.rate >= _rank), 1)"
)

# Linear interpolation inside the bucket ``_hit``; its predecessor is element_at(_buckets, _hit.i)
# (1-based), and the first bucket starts at 0. The infinite bucket yields the highest finite bound.
_INTERPOLATED = """
CASE
  WHEN _nulls > 0 OR _total IS NULL OR _total = 0 OR _hit IS NULL THEN NULL
  WHEN _hit.le = double('infinity') THEN IF(_hit.i = 0, NULL, element_at(_buckets, _hit.i).le)
  ELSE IF(_hit.i = 0, 0.0, element_at(_buckets, _hit.i).le)
       + (_hit.le - IF(_hit.i = 0, 0.0, element_at(_buckets, _hit.i).le))
       * try_divide(_rank - IF(_hit.i = 0, 0.0, element_at(_buckets, _hit.i).rate),
                    _hit.rate - IF(_hit.i = 0, 0.0, element_at(_buckets, _hit.i).rate))
END
"""


def histogram_quantiles(
    samples: DataFrame,
    metric: str = BATCH_SIZE_BUCKETS,
    range_: str = "300 seconds",
    quantiles: tuple[float, ...] = (0.5, 0.95, 0.99),
) -> DataFrame:
    """Quantiles per (stack, job, instance) at each scrape, from bucket rates over the range.

    Bucket rates ordered by bound are cumulative counts. For rank = q x total
    the first bucket reaching the rank is interpolated linearly from the
    previous bound (0 for the first); the infinite bucket yields the highest
    finite bound. Null when the total is 0 or any bucket rate is null. The
    buckets of one scrape form a small array whose length is the number of
    bounds.
    """
    # A bucket without a reading at a scrape still has a rate there, from its readings before.
    readings = F.map_from_entries(F.collect_list(F.struct("le", "value")))
    clean = clean_samples(samples).where((F.col("metric") == metric) & F.col("le").isNotNull())
    scrapes = clean.groupBy("metric", *TARGET, "ts").agg(readings.alias("_readings"))
    known = F.collect_set(F.array_sort(F.map_keys("_readings"))).over(Window.partitionBy(*TARGET))
    every = scrapes.withColumn("_known", known).withColumn("le", F.explode(F.array_distinct(F.flatten("_known"))))
    rates = trailing_rates(every.withColumn("value", F.try_element_at("_readings", "le")), range_)
    per_scrape = rates.groupBy(*TARGET, "ts").agg(
        F.array_sort(F.collect_list(F.struct(F.col("le"), F.col("rate")))).alias("_buckets"),
        F.max_by("rate", "le").alias("_total"),
        F.count(F.when(F.col("rate").isNull(), 1)).alias("_nulls"),
    )
    out = per_scrape
    names = []
    for q in quantiles:
        name = f"p{int(round(q * 100))}"
        out = (
            out.withColumn("_rank", F.lit(q) * F.col("_total"))
            .withColumn("_hit", F.expr(_FIRST_REACHING))
            .withColumn(name, F.expr(_INTERPOLATED))
            .drop("_rank", "_hit")
        )
        names.append(name)
    return out.select(*TARGET, "ts", *names)


def scrape_gaps(samples: DataFrame, max_gap: str = "30 seconds", step: str = "15 seconds") -> DataFrame:
    """Gaps in each scrape target's sample times longer than ``max_gap``, with scrapes missed.

    Samples inside one ``max_gap``-long bucket are never further apart than
    that, so each target is reduced to its first and last sample time per
    bucket before the ordered window.
    """
    size = interval_micros(max_gap)
    micros = F.unix_micros("ts")
    extremes = samples.groupBy(*TARGET, F.floor(micros / F.lit(size)).alias("_b")).agg(
        F.min(micros).alias("_first"), F.max(micros).alias("_last")
    )
    pairs = extremes.select(
        *TARGET,
        F.lag("_last").over(Window.partitionBy(*TARGET).orderBy("_b")).alias("_prev"),
        F.col("_first").alias("_us"),
    )
    gaps = pairs.where(F.col("_us") - F.col("_prev") > size)
    return gaps.select(
        *TARGET,
        F.timestamp_micros("_prev").alias("gap_start"),
        F.timestamp_micros("_us").alias("gap_end"),
        (F.round((F.col("_us") - F.col("_prev")) / F.lit(interval_micros(step))) - 1).cast("long").alias(
            "missing_scrapes"
        ),
    )
