"""Rewrites the many small files of a streamed table into few, grouped by date.

The stream's own folder is left as it is, so that its query goes on appending there. Beside it, ``<table>_by_date`` holds
the same rows by date. A run reads only the stream's files that no run has taken in yet, and rewrites only the dates that
these have rows of.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField

from tickstream.streaming.parts import PartedTable, with_part


def compact_by_date(table: str, history: DataFrame, time: str = "event_time", rows_per_file: int = 5_000_000) -> DataFrame:
    """Take new rows of the streamed table at ``table`` into its copy by date, and return that copy.

    ``history`` is the table as Spark reads it. The copy has one column more, event_date: the UTC date of ``time``, null
    without one. No row is dropped or merged, repeated ones included. A second run without new rows changes nothing.
    """
    spark = history.sparkSession
    copy = PartedTable(spark, f"{table.rstrip('/')}_by_date", with_part(history.schema, StructField("event_date", DateType())), "event_date")
    fresh_files = sorted(set(history.inputFiles()) - copy.taken())
    if fresh_files:
        fresh = spark.read.schema(history.schema).parquet(*fresh_files).withColumn("event_date", F.to_date(time))
        dates = copy.part_names(fresh)
        copy.replace(fresh.unionByName(copy.read(dates)), dates, fresh_files, time, rows_per_file)
    return copy.read()
