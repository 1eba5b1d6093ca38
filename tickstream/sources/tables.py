"""Batch readers for the stored raw tables.

Each table lives at ``<folder>/<name>.parquet``. Readers return the table
unchanged; operators select the columns they need, so Catalyst prunes the
Parquet scan down to those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from tickstream.session import join_path, use_utc

WIRE_RECORDS = "wire_records"
FEED_MESSAGES = "feed_messages"
QUERY_PROGRESS = "query_progress"
METRIC_SAMPLES = "metric_samples"
METER_EVENTS = "meter_events"
PROBE_OBSERVATIONS = "probe_observations"
OFFSET_COMMITS = "offset_commits"


def table_path(folder: str, name: str) -> str:
    return join_path(folder, f"{name}.parquet")


def as_instants(df: DataFrame) -> DataFrame:
    """Read wall-clock (NTZ) timestamp columns as UTC instants; other columns pass through."""
    cols = [
        F.col(f.name).cast("timestamp").alias(f.name) if isinstance(f.dataType, TimestampNTZType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table as stored, with timestamps as UTC instants (the session zone is set to UTC)."""
    use_utc(spark)
    return as_instants(spark.read.parquet(table_path(folder, name)))


def wire_records(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records: key, value, topic, partition, offset, timestamp, timestampType."""
    return read_table(spark, folder, WIRE_RECORDS)


def feed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Landed exchange frames: message, received_at, connection."""
    return read_table(spark, folder, FEED_MESSAGES)


def query_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Polled progress records of the streaming queries."""
    return read_table(spark, folder, QUERY_PROGRESS)


def metric_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Scraped metric samples: metric, stack, job, instance, le, ts, value."""
    return read_table(spark, folder, METRIC_SAMPLES)


def meter_events(spark: SparkSession, folder: str) -> DataFrame:
    """One row per instrumented event: event_ts, stack, instance, metric, amount, attempt_id."""
    return read_table(spark, folder, METER_EVENTS)


def probe_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Monitor probes of broker and Spark per deployment."""
    return read_table(spark, folder, PROBE_OBSERVATIONS)


def offset_commits(spark: SparkSession, folder: str) -> DataFrame:
    """Positions the streaming queries committed: committed_at, query, topic, partition, committed_offset."""
    return read_table(spark, folder, OFFSET_COMMITS)
