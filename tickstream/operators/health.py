"""Health verdicts: pipeline status per probe, component status, bands, incidents and uptime.

Pipeline rules, first match wins, missing metrics counting as 0: either
rate 0 is unhealthy; a delay above 5000 ms is degraded; processing below
90% of production is degraded; otherwise healthy. Failures are reported
but play no part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.functions.bands import PANEL_BANDS, band, band_for_panel
from tickstream.functions.time import interval_micros
from tickstream.operators import telemetry as tm

HEALTHY, DEGRADED, UNHEALTHY = "healthy", "degraded", "unhealthy"
DELAY_LIMIT_MS = 5000.0
KEEP_UP_RATIO = 0.9


def pipeline_status(produced, processed, delay_ms):
    p = F.coalesce(produced, F.lit(0.0))
    c = F.coalesce(processed, F.lit(0.0))
    d = F.coalesce(delay_ms, F.lit(0.0))
    return (
        F.when((p == 0) | (c == 0), UNHEALTHY)
        .when(d > DELAY_LIMIT_MS, DEGRADED)
        .when(c < p * KEEP_UP_RATIO, DEGRADED)
        .otherwise(HEALTHY)
    )


RATE_RANGE = "60 seconds"
RECENT_RANGE = "5 minutes"


def pipeline_metrics_at(samples: DataFrame, points: DataFrame) -> DataFrame:
    """Per point (point_id, stack, t): produced and processed rates, latest delay, failures.

    One pass over the samples of the four metrics: they meet the points in a
    single equi-join on (stack, five-minute bucket), each point looking at its
    own bucket and the one before. Per (point, series) the rows of the last
    60 s give the rate (counter_rate's rule with t as the end) and the rows
    of the last five minutes the latest value; per point the series are then
    summed or the latest delay taken.
    """
    metrics = [tm.PRODUCED, tm.PROCESSED, tm.DELAY_GAUGE, tm.FAILED]
    size = interval_micros(RECENT_RANGE)
    rate_us = interval_micros(RATE_RANGE)
    samples_inc = tm.with_increase(tm.clean_samples(samples).where(F.col("metric").isin(metrics)))
    samples_inc = samples_inc.withColumn("_bucket", F.floor(F.col("_us") / F.lit(size)))
    t_us = F.unix_micros(F.col("t"))
    bucket = F.floor(t_us / F.lit(size))
    probes = points.select("point_id", "stack", "t", F.explode(F.array(bucket, bucket - 1)).alias("_bucket"))
    near = samples_inc.join(probes, ["stack", "_bucket"]).where(
        (F.col("_us") > t_us - F.lit(size)) & (F.col("_us") <= t_us)
    )
    recent = F.col("_us") > F.unix_micros(F.col("t")) - F.lit(rate_us)
    inc = F.when(recent, F.col("_inc"))
    us = F.when(recent, F.col("_us"))
    per_series = near.groupBy("point_id", *tm.SERIES).agg(
        F.count(us).alias("_n"),
        (F.sum(inc) - F.min_by(inc, us)).alias("_rise"),
        ((F.max(us) - F.min(us)) / 1_000_000.0).alias("_seconds"),
        F.max("_us").alias("_last_us"),
        F.max_by("value", "_us").alias("_last"),
    ).withColumn("_rate", F.when(F.col("_n") >= 2, F.col("_rise") / F.col("_seconds")))
    metric = F.col("metric")
    delay_order = F.when(metric == tm.DELAY_GAUGE, F.struct(F.col("_last_us"), F.col("_last")))
    per_point = per_series.groupBy("point_id").agg(
        F.sum(F.when(metric == tm.PRODUCED, F.col("_rate"))).alias("events_per_second"),
        F.sum(F.when(metric == tm.PROCESSED, F.col("_rate"))).alias("processed_per_second"),
        (F.max_by(F.when(metric == tm.DELAY_GAUGE, F.col("_last")), delay_order) * 1000.0).alias(
            "processing_delay_ms"
        ),
        F.sum(F.when(metric == tm.FAILED, F.col("_last"))).alias("failed_events"),
    )
    return points.join(per_point, "point_id", "left")


def deployment_health(samples: DataFrame, probes: DataFrame) -> DataFrame:
    """Pipeline metrics and verdict of each deployment at each monitor probe."""
    points = probes.select(F.col("probe_id").alias("point_id"), "stack", F.col("ts").alias("t"))
    metrics = pipeline_metrics_at(samples, points)
    return metrics.select(
        F.col("point_id").alias("probe_id"),
        "stack",
        F.col("t").alias("ts"),
        "events_per_second",
        "processed_per_second",
        "processing_delay_ms",
        "failed_events",
        pipeline_status(
            F.col("events_per_second"), F.col("processed_per_second"), F.col("processing_delay_ms")
        ).alias("status"),
    )


def _component(failed, count):
    return F.when(failed | count.isNull() | (count == 0), UNHEALTHY).otherwise(HEALTHY)


def overall_health(samples: DataFrame, probes: DataFrame, with_details: bool = False) -> DataFrame:
    """Component statuses and the overall status per probe, as coded and in strict form.

    ``status`` is degraded when a probe raised and follows an unhealthy or
    degraded pipeline; a component that answers with 0 brokers or apps does
    not lower it. ``strict_status`` also counts such a dead component.
    """
    pipeline = deployment_health(samples, probes)
    joined = probes.join(pipeline.drop("stack", "ts").withColumnRenamed("status", "pipeline_status"), "probe_id")
    kafka = _component(F.col("kafka_probe_failed"), F.col("brokers"))
    spark = _component(F.col("spark_probe_failed"), F.col("running_apps"))
    probe_failed = F.col("kafka_probe_failed") | F.col("spark_probe_failed")
    pipe = F.col("pipeline_status")
    status = F.when(pipe == UNHEALTHY, UNHEALTHY).when((pipe == DEGRADED) | probe_failed, DEGRADED).otherwise(HEALTHY)
    dead = (F.col("kafka_status") == UNHEALTHY) | (F.col("spark_status") == UNHEALTHY)
    strict = F.when(F.col("status") == HEALTHY, F.when(dead, DEGRADED).otherwise(HEALTHY)).otherwise(F.col("status"))
    out = (
        joined.withColumn("kafka_status", kafka)
        .withColumn("spark_status", spark)
        .withColumn("status", status)
        .withColumn("strict_status", strict)
    )
    cols = ["probe_id", "stack", "ts", "kafka_status", "spark_status", "pipeline_status", "status", "strict_status"]
    if with_details:
        cols += [
            "brokers",
            "topics",
            "running_apps",
            "kafka_probe_failed",
            "spark_probe_failed",
            "batch_input",
            "batch_ms",
            "batch_status",
            "events_per_second",
            "processed_per_second",
            "processing_delay_ms",
            "failed_events",
        ]
    return out.select(*cols)


def health_snapshot(details: DataFrame) -> DataFrame:
    """The monitor's nested snapshot per probe: timestamp, status and three components."""
    return details.select(
        "probe_id",
        "stack",
        F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx").alias("timestamp"),
        "status",
        "strict_status",
        F.struct(
            F.struct(
                F.col("kafka_status").alias("status"),
                F.struct("brokers", "topics", F.col("kafka_probe_failed").alias("probe_failed")).alias("metrics"),
            ).alias("kafka"),
            F.struct(
                F.col("spark_status").alias("status"),
                F.struct(
                    "running_apps",
                    "batch_input",
                    "batch_ms",
                    "batch_status",
                    F.col("spark_probe_failed").alias("probe_failed"),
                ).alias("metrics"),
            ).alias("spark"),
            F.struct(
                F.col("pipeline_status").alias("status"),
                F.struct(
                    "events_per_second", "processed_per_second", "processing_delay_ms", "failed_events"
                ).alias("metrics"),
            ).alias("pipeline"),
        ).alias("components"),
    )


def stat_values(samples: DataFrame) -> DataFrame:
    """Per stack the values behind its stat panels, from one pass over each series' latest sample."""
    metric = F.col("metric")
    wanted = tm.clean_samples(samples).where(metric.isin([tm.DELAY_GAUGE, *tm.TOTAL_METRICS]))
    delay = F.when(metric == tm.DELAY_GAUGE, F.struct("ts", "value"))
    total = lambda name: F.sum(F.when(metric == name, F.col("value")))
    return (
        tm.latest_per_series(wanted)
        .groupBy("stack")
        .agg(
            (F.max(delay)["value"] * 1000.0).alias("delay_ms"),
            total(tm.PRODUCED).alias("produced_total"),
            total(tm.PROCESSED).alias("processed_total"),
            total(tm.FAILED).alias("failed_total"),
        )
        .withColumn("success_pct", F.try_divide(F.col("processed_total") * 100.0, F.col("produced_total")))
    )


def panel_values(samples: DataFrame) -> DataFrame:
    """Per stack and panel the value behind a stat panel, for stacks having its source row."""
    panels = F.array(*[F.struct(F.lit(p).alias("panel"), F.col(p).alias("value")) for p in PANEL_BANDS])
    counted = F.col("produced_total").isNotNull() | F.col("processed_total").isNotNull()
    rows = stat_values(samples).select("stack", counted.alias("_counted"), F.inline(panels))
    return rows.where(F.col("value").isNotNull() | ((F.col("panel") == "success_pct") & F.col("_counted"))).drop("_counted")


def threshold_bands(samples: DataFrame) -> DataFrame:
    """Each deployment's dashboard values with their severity band."""
    values = panel_values(samples)
    return values.select("stack", "panel", "value", band_for_panel(F.col("value"), F.col("panel")).alias("band"))


def dashboard_panels(samples: DataFrame) -> DataFrame:
    """One row per deployment: the stat panels at the end of its data, with bands."""
    ends = samples.groupBy("stack").agg(F.max("ts").alias("t"))
    points = ends.select(F.col("stack").alias("point_id"), "stack", "t")
    rates = pipeline_metrics_at(samples, points).select(
        F.col("point_id").alias("stack"),
        (F.col("events_per_second") * 60.0).alias("events_per_minute"),
        (F.col("processed_per_second") * 60.0).alias("processed_per_minute"),
    )
    out = ends.select("stack").join(rates, "stack", "left").join(stat_values(samples), "stack", "left")
    return out.select(
        "stack",
        "events_per_minute",
        "processed_per_minute",
        "delay_ms",
        "produced_total",
        "processed_total",
        "failed_total",
        "success_pct",
        band(F.col("delay_ms"), "delay_ms").alias("delay_band"),
        band(F.col("failed_total"), "failed_total").alias("failed_band"),
        band(F.col("success_pct"), "success_pct").alias("success_band"),
    )


def health_incidents(overall: DataFrame) -> DataFrame:
    """Maximal runs of consecutive non-healthy snapshots per deployment."""
    order = Window.partitionBy("stack").orderBy("ts", "probe_id")
    bad = F.col("status") != HEALTHY
    marked = overall.withColumn("_pos", F.row_number().over(order)).withColumn(
        "_last", F.count(F.lit(1)).over(Window.partitionBy("stack"))
    )
    runs = marked.withColumn(
        "_run", F.col("_pos") - F.row_number().over(Window.partitionBy("stack", bad).orderBy("ts", "probe_id"))
    ).where(bad)
    grouped = runs.groupBy("stack", "_run").agg(
        F.min_by("ts", F.struct("ts", "probe_id")).alias("start_ts"),
        F.max_by("ts", F.struct("ts", "probe_id")).alias("end_ts"),
        F.count(F.lit(1)).alias("snapshots"),
        F.max(F.when(F.col("status") == UNHEALTHY, 1).otherwise(0)).alias("_worst"),
        F.max("_pos").alias("_end_pos"),
        F.max("_last").alias("_last"),
    )
    return grouped.select(
        "stack",
        "start_ts",
        "end_ts",
        "snapshots",
        F.when(F.col("_worst") == 1, UNHEALTHY).otherwise(DEGRADED).alias("worst"),
        (F.col("_end_pos") < F.col("_last")).alias("recovered"),
    )


def health_uptime(overall: DataFrame) -> DataFrame:
    """Share of healthy, degraded and unhealthy snapshots per deployment and UTC day."""
    counts = overall.groupBy("stack", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("snapshots"),
        *[F.count(F.when(F.col("status") == s, 1)).alias(s) for s in (HEALTHY, DEGRADED, UNHEALTHY)],
    )
    return counts.withColumn("healthy_pct", F.col(HEALTHY) * 100.0 / F.col("snapshots"))
