"""Idempotent micro-batch commits survive a crash at any step."""

import os
import tempfile

from tickstream.streaming.batches import commit_folder, read_note_before, write_note


def _rows(spark, n):
    return spark.range(n).withColumnRenamed("id", "x").repartition(3)


def _count(spark, table):
    return spark.read.option("recursiveFileLookup", "true").parquet(table).count()


def test_rerun_of_done_batch_writes_nothing(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="commit-"), "t")
    commit_folder(_rows(spark, 10), table, 0)
    commit_folder(_rows(spark, 10), table, 0)
    assert _count(spark, table) == 10


def test_crash_before_the_rename_writes_again(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="commit-"), "t")
    staged = os.path.join(table, "_staging", "0-earlier")
    _rows(spark, 10).write.parquet(staged)
    commit_folder(_rows(spark, 10), table, 0)
    assert _count(spark, table) == 10
    assert os.path.isdir(staged)  # left in place: this attempt did not make it


def test_crash_during_staging_restages(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="commit-"), "t")
    staged = os.path.join(table, "_staging", "0-earlier")
    _rows(spark, 10).write.parquet(staged)
    os.remove(os.path.join(staged, "_SUCCESS"))  # the earlier write never completed
    commit_folder(_rows(spark, 10), table, 0)
    assert _count(spark, table) == 10
    assert os.path.isdir(staged)


def test_the_latest_finished_note_counts(spark):
    notes = os.path.join(tempfile.mkdtemp(prefix="notes-"), "n")
    assert read_note_before(spark, notes, 0) is None
    write_note(spark, notes, 0, {"n": 1})
    write_note(spark, notes, 3, {"n": 2})
    assert read_note_before(spark, notes, 3) == {"n": 1} and read_note_before(spark, notes, 4) == {"n": 2}
