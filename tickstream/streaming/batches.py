"""Idempotent micro-batch output for ``foreachBatch`` functions.

A micro-batch may run again after a failure. Its rows are first written to a staging folder of the attempt, and then
renamed into the table as one folder named for the batch. The folder marks the batch as done, so that a rerun writes
nothing. Readers ignore staging, since its name starts with an underscore. Renames of folders must be atomic, as they are
on HDFS and local disks.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from tickstream.session import join_path
from tickstream.streaming import files


def commit_folder(
    rows: DataFrame, table: str, batch_id: int, form: str = "parquet", in_order: bool = False, **options: int
) -> None:
    """Publish a micro-batch of any size at once. Readers of the table need ``recursiveFileLookup``.

    With ``in_order``, a file stream will admit the files in the order of the rows' partitions. ``options`` are those of
    the writer for the format.
    """
    spark = rows.sparkSession
    target = join_path(table, f"b{batch_id:012d}")
    if files.exists(spark, target):
        return
    staged = join_path(table, "_staging", f"{batch_id}-{uuid.uuid4().hex[:12]}")
    rows.write.mode("error").format(form).options(**options).save(staged)
    if in_order:
        files.date_in_order(spark, staged)
    if not files.rename(spark, staged, target):
        raise RuntimeError(f"could not publish {staged} as {target}")


def write_note(spark: SparkSession, folder: str, batch_id: int, note: dict) -> None:
    """Keep a few numbers of a batch. Each attempt writes its own folder, so that nothing is overwritten."""
    path = join_path(folder, str(batch_id), uuid.uuid4().hex[:12])
    spark.createDataFrame([(json.dumps(note),)], "value string").coalesce(1).write.mode("error").text(path)


def read_note(spark: SparkSession, folder: str, batch_id: int) -> dict | None:
    """The note of a batch; None if no attempt finished one."""
    batch_folder = join_path(folder, str(batch_id))
    for attempt in sorted(files.list_names(spark, batch_folder)):
        path = join_path(batch_folder, attempt)
        if files.exists(spark, join_path(path, "_SUCCESS")):
            return json.loads(spark.read.text(path).first()["value"])
    return None


def read_note_before(spark: SparkSession, folder: str, batch_id: int) -> dict | None:
    """The note of the latest batch before ``batch_id`` that has one."""
    note = read_note(spark, folder, batch_id - 1) if batch_id > 0 else None
    if note is None:  # ids normally follow one another; only otherwise is the folder listed
        earlier = [int(n) for n in files.list_names(spark, folder) if n.isdigit() and int(n) < batch_id - 1]
        found = (read_note(spark, folder, i) for i in sorted(earlier, reverse=True))
        note = next((n for n in found if n is not None), None)
    return note
