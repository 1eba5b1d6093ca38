"""Learned baselines: arrival-rate forecasts and price anomaly alerts.

Both learn from the history with plain aggregates and per-symbol windows
over one-minute or one-hour bars, so their cost grows with the number of
bars, not with the number of trades behind them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.functions.time import hour_of
from tickstream.operators import bars
from tickstream.session import checkpointed

# The consumer admits at most 10,000 records per 30-second trigger.
DEFAULT_CAP_RECORDS = 10_000
DEFAULT_TRIGGER_SECONDS = 30


def _hour_of_week(ts):
    # 0 = Monday 00:00 UTC ... 167 = Sunday 23:00 UTC
    return (F.weekday(ts) * 24 + F.hour(ts)).cast("int")


def arrival_rate_forecast(
    trades: DataFrame,
    horizon_hours: int = 24,
    cap_records: int = DEFAULT_CAP_RECORDS,
    trigger_seconds: int = DEFAULT_TRIGGER_SECONDS,
) -> DataFrame:
    """Per symbol and forecast hour: expected trades, set against the consumer's admission ceiling.

    A symbol's rate for an hour-of-week is its trades in that hour-of-week
    divided by how often the hour-of-week occurs in the observed span, so
    quiet hours count as zero. An hour-of-week the history never covered
    falls back to the same hour of day. Every symbol seen gets every hour of
    the horizon after the last observed hour.
    """
    spark = trades.sparkSession
    # A row per symbol and hour, kept for the several ways in which it is used.
    hourly = checkpointed(trades.groupBy("symbol", hour_of(F.col("event_time")).alias("hour")).agg(F.count("*").alias("trades")))
    span = hourly.agg(F.min("hour").alias("first"), F.max("hour").alias("last")).first()
    if span is None or span["first"] is None:
        schema = (
            "forecast_hour timestamp, symbol string, expected_trades double, expected_per_second double, "
            "total_expected_per_second double, ceiling_per_second double, utilization_pct double, over_ceiling boolean"
        )
        return spark.createDataFrame([], schema)
    # One row per hour of the observed span: bounded by the span, not by traffic.
    hours = spark.range(1).select(
        F.explode(F.sequence(F.lit(span["first"]), F.lit(span["last"]), F.expr("INTERVAL 1 HOUR"))).alias("hour")
    )
    how_seen = hours.groupBy(_hour_of_week(F.col("hour")).alias("how")).agg(F.count(F.lit(1)).alias("how_occurrences"))
    hod_seen = hours.groupBy(F.hour("hour").alias("hod")).agg(F.count(F.lit(1)).alias("hod_occurrences"))
    by_how = hourly.groupBy(F.col("symbol").alias("how_symbol"), _hour_of_week(F.col("hour")).alias("how")).agg(F.sum("trades").alias("how_trades"))
    by_hod = hourly.groupBy(F.col("symbol").alias("hod_symbol"), F.hour("hour").alias("hod")).agg(F.sum("trades").alias("hod_trades"))
    future = (
        hourly.select("symbol")
        .distinct()
        .select(
            "symbol",
            F.explode(
                F.sequence(
                    F.lit(span["last"]) + F.expr("INTERVAL 1 HOUR"),
                    F.lit(span["last"]) + F.make_dt_interval(F.lit(0), F.lit(horizon_hours)),
                    F.expr("INTERVAL 1 HOUR"),
                )
            ).alias("forecast_hour"),
        )
        .withColumn("how", _hour_of_week(F.col("forecast_hour")))
        .withColumn("hod", F.hour("forecast_hour"))
    )
    joined = (
        future.join(by_how, F.col("symbol").eqNullSafe(F.col("how_symbol")) & (future["how"] == by_how["how"]), "left")
        .drop(by_how["how"])
        .join(by_hod, F.col("symbol").eqNullSafe(F.col("hod_symbol")) & (future["hod"] == by_hod["hod"]), "left")
        .drop(by_hod["hod"])
        .join(how_seen, "how", "left")
        .join(hod_seen, "hod", "left")
    )
    expected = F.when(
        F.col("how_occurrences") > 0, F.coalesce(F.col("how_trades"), F.lit(0)) / F.col("how_occurrences")
    ).otherwise(F.coalesce(F.try_divide(F.coalesce(F.col("hod_trades"), F.lit(0)), F.col("hod_occurrences")), F.lit(0.0)))
    ceiling = cap_records / float(trigger_seconds)
    per_hour = F.sum("expected_trades").over(Window.partitionBy("forecast_hour")) / 3600.0
    return joined.withColumn("expected_trades", expected.cast("double")).select(
        "forecast_hour",
        "symbol",
        "expected_trades",
        (F.col("expected_trades") / 3600.0).alias("expected_per_second"),
        per_hour.alias("total_expected_per_second"),
        F.lit(ceiling).alias("ceiling_per_second"),
        (per_hour * 100.0 / ceiling).alias("utilization_pct"),
        (per_hour > ceiling).alias("over_ceiling"),
    )


def price_anomaly_alerts(
    trades: DataFrame,
    lookback_minutes: int = 60,
    min_history: int = 20,
    z_threshold: float = 4.0,
) -> DataFrame:
    """One-minute windows whose open-to-close return departs from the symbol's recent normal.

    The normal is the mean and standard deviation of the symbol's previous
    ``lookback_minutes`` one-minute returns (bars with trades only). A window
    alerts when its z-score exceeds the threshold and enough history exists.
    """
    returns = bars.price_returns(trades, bars.ONE_MINUTE).where(F.col("price_change_pct").isNotNull())
    departure = F.col("price_change_pct") - F.col("baseline_mean_pct")
    history = Window.partitionBy("symbol").orderBy("window_start").rowsBetween(-lookback_minutes, -1)
    scored = (
        returns.withColumn("baseline_mean_pct", F.avg("price_change_pct").over(history))
        .withColumn("baseline_stddev_pct", F.stddev_samp("price_change_pct").over(history))
        .withColumn("history_windows", F.count("price_change_pct").over(history))
        .withColumn(
            "zscore",
            # After a flat history any other return is infinitely many deviations away.
            F.when(
                F.col("baseline_stddev_pct") == 0,
                F.when(departure == 0, 0.0).otherwise(F.signum(departure) * F.lit(float("inf"))),
            ).otherwise(F.try_divide(departure, F.col("baseline_stddev_pct"))),
        )
    )
    alerts = scored.where(
        (F.col("history_windows") >= min_history) & (F.abs(F.col("zscore")) > z_threshold)
    )
    return alerts.select(
        "symbol",
        "window_start",
        "window_end",
        "open_price",
        "close_price",
        "price_change_pct",
        "baseline_mean_pct",
        "baseline_stddev_pct",
        "zscore",
        F.when(F.col("zscore") > 0, "up").otherwise("down").alias("direction"),
    )
