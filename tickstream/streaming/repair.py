"""Moves repaired trades out of the quarantine table, each exactly once.

The quarantine stream goes on appending to its own table, whose files no one else may change. What has been repaired is
therefore marked by the repaired table itself: the quarantine is read without the records found there. One rename publishes
a run's repairs, and with it takes them out of the quarantine, so that a stop at any point loses and repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstream.operators.repair import RECORD, repaired_trades
from tickstream.session import join_path
from tickstream.streaming import files
from tickstream.streaming.batches import commit_folder

REPAIRED = "repaired_trades"


def read_repaired(spark: SparkSession, output_root: str, quarantined: DataFrame) -> DataFrame:
    """All trades repaired so far. ``quarantined`` gives the schema where there are none yet."""
    schema, table = repaired_trades(quarantined).schema, join_path(output_root, REPAIRED)
    if not any(n.startswith("b") for n in files.list_names(spark, table)):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(table)


def remaining(quarantined: DataFrame, repaired: DataFrame) -> DataFrame:
    """The quarantined records that haven't been repaired."""
    return quarantined.join(repaired.select(*RECORD), RECORD, "left_anti")


def repair_quarantine(quarantined: DataFrame, output_root: str) -> DataFrame:
    """Repair what can be repaired of the quarantine table, and return all repaired trades.

    A second run finds nothing left to repair, and writes nothing. One repair may run at a time.
    """
    spark, table = quarantined.sparkSession, join_path(output_root, REPAIRED)
    fresh = repaired_trades(remaining(quarantined, read_repaired(spark, output_root, quarantined))).persist()
    if not fresh.isEmpty():
        runs = [int(n[1:]) for n in files.list_names(spark, table) if n.startswith("b")]
        commit_folder(fresh, table, max(runs, default=-1) + 1)
    fresh.unpersist()
    return read_repaired(spark, output_root, quarantined)
