"""Append-only Parquet sinks with one folder and one checkpoint per query name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickstream.session import join_path

DEFAULT_TRIGGER = "30 seconds"


def parquet_stream_sink(
    stream: DataFrame,
    name: str,
    output_root: str,
    checkpoint_root: str,
    trigger: str = DEFAULT_TRIGGER,
    available_now: bool = False,
    partition_by: list[str] | None = None,
) -> StreamingQuery:
    """Start appending ``stream`` to ``<output_root>/<name>`` with checkpoint ``<checkpoint_root>/<name>``.

    The file sink commits each micro-batch through its own log, so a restart
    on the same checkpoint neither loses nor repeats rows.
    """
    writer = (
        stream.writeStream.format("parquet")
        .queryName(name)
        .outputMode("append")
        .option("path", join_path(output_root, name))
        .option("checkpointLocation", join_path(checkpoint_root, name))
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def drain(queries: list[StreamingQuery]) -> None:
    """Wait until every query has stopped; a failed query raises instead of being hidden."""
    for query in queries:
        query.awaitTermination()
    for query in queries:
        error = query.exception()
        if error is not None:
            raise RuntimeError(f"streaming query {query.name} failed: {error}")
