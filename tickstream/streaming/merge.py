"""Replace a whole Parquet table, or correct rows of it by key.

A replaced table is written beside the old one, then the folders are swapped by rename; the old version is kept under
``_replaced-<token>`` for audit or rollback.

Corrections leave the table's own files alone, so that a stream may go on appending to it. They are written to
``<table>_corrections``, one numbered folder for each merge, and the latest row of a key counts when both are read.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from tickstream.streaming import files
from tickstream.streaming.batches import commit_folder


def _swap_in(spark: SparkSession, staged: str, table: str, token: str) -> None:
    parent, name = table.rstrip("/").rsplit("/", 1)
    if files.exists(spark, table):
        files.rename(spark, table, f"{parent}/_replaced-{name}-{token}")
    files.rename(spark, staged, table)


def replace_table(df: DataFrame, table: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as the Parquet table at ``table``, keeping any earlier version beside it."""
    spark = df.sparkSession
    token = uuid.uuid4().hex[:12]
    parent, name = table.rstrip("/").rsplit("/", 1)
    staged = f"{parent}/_new-{name}-{token}"
    writer = df.write.mode("error")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staged)
    _swap_in(spark, staged, table, token)


def read_merged(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    """The table with its corrections: one row per key."""
    rows = spark.read.parquet(table)
    if not files.exists(spark, f"{table}_corrections"):
        return rows
    corrections = spark.read.option("recursiveFileLookup", "true").parquet(f"{table}_corrections")
    every = rows.withColumn("_merge", F.lit(-1)).unionByName(corrections)
    values = [c for c in rows.columns if c not in keys]
    latest = every.groupBy(*keys).agg(F.max_by(F.struct(*values), "_merge").alias("_latest"))
    return latest.select(*[F.col(c) if c in keys else F.col(f"_latest.{c}").alias(c) for c in rows.columns])


def _alike(field: StructField, new: Column, old: Column) -> Column:
    """Whether two values are equal, null to null; decimal fractions up to a relative difference of 1e-12."""
    if not isinstance(field.dataType, (DoubleType, FloatType)):
        return new.eqNullSafe(old)
    return new.eqNullSafe(old) | F.coalesce(F.abs(new - old) <= 1e-12 * F.greatest(F.abs(new), F.abs(old)), F.lit(False))


def merge_by_key(spark: SparkSession, table: str, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Upsert ``updates`` into the Parquet table at ``table`` by ``keys``; returns the table with all its corrections.

    A row with a key of ``updates`` is replaced, new keys are inserted, and every other row is kept. Only rows that
    change something are written, so that merging the same updates again leaves everything as it is. Sums of decimals
    depend on the order of their parts in the last digits, and such differences change nothing.
    """
    current = read_merged(spark, table, keys)
    old = current.select(*[F.col(c).alias(f"_old_{c}") for c in current.columns])
    same = reduce(and_, [_alike(f, F.col(f.name), F.col(f"_old_{f.name}")) for f in current.schema])
    changed = updates.select(*current.columns).join(old, same, "left_anti").persist()
    if not changed.isEmpty():
        merges = [int(n[1:]) for n in files.list_names(spark, f"{table}_corrections") if n.startswith("b")]
        number = max(merges, default=-1) + 1
        commit_folder(changed.withColumn("_merge", F.lit(number)), f"{table}_corrections", number)
    changed.unpersist()
    return read_merged(spark, table, keys)
