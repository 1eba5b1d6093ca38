"""History from the raw archive instead of the topic.

The consumer's raw archive already holds every record parsed, so history
jobs that read it skip JSON decoding, read only the columns they use, and
push time-range filters into the Parquet scan (and prune date partitions
when the archive is written partitioned by ``event_date``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.operators import bars
from tickstream.session import use_utc


def archived_trades(
    spark: SparkSession,
    archive: str,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
) -> DataFrame:
    """Rows of the raw archive with an event time in [start, end), ready for the trade aggregates."""
    use_utc(spark)
    rows = spark.read.parquet(archive).where(F.col("event_time").isNotNull())
    if start is not None:
        rows = rows.where(F.col("event_time") >= F.lit(start))
        if "event_date" in rows.columns:
            rows = rows.where(F.col("event_date") >= F.lit(start.date()))
    if end is not None:
        rows = rows.where(F.col("event_time") < F.lit(end))
        if "event_date" in rows.columns:
            rows = rows.where(F.col("event_date") <= F.lit(end.date()))
    return rows


def trade_metrics_from_archive(
    spark: SparkSession,
    archive: str,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
    length: str = bars.ONE_MINUTE,
) -> DataFrame:
    """One-minute trade metrics recomputed from the archive over a time range."""
    return bars.trade_metrics(archived_trades(spark, archive, start, end), length)
