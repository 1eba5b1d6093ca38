"""Every event of the producer is metered once for each attempt. The frames are made up for the test."""

import glob
import json
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tickstream.streaming import producer
from tickstream.streaming.producer import PRODUCER_METERS, ProduceBatch, sends_by_connection


def test_a_failed_send_and_its_retry(spark):
    good = [json.dumps({"data": {"s": "BTCUSDT", "t": i, "p": "1.5", "q": "2", "T": 1, "m": True}}) for i in range(5)]
    frames = spark.createDataFrame(
        [(m, "2026-05-04 00:00:00", "a") for m in good] + [("no json", "2026-05-04 00:00:00", "b")],
        "message string, received_at string, connection string",
    ).withColumn("received_at", F.col("received_at").cast("timestamp"))
    out = tempfile.mkdtemp(prefix="producer-")
    with pytest.raises(Exception, match="kafka"):  # no such connector is installed
        ProduceBatch(out, bootstrap_servers="nowhere:1")(frames, 0)
    for _ in range(2):  # a batch that runs again after it was done adds nothing
        ProduceBatch(out)(frames, 0)
    meters = spark.read.option("recursiveFileLookup", "true").parquet(os.path.join(out, PRODUCER_METERS))
    got = {r["connection"]: r for r in sends_by_connection(meters, frames).collect()}
    assert (got["a"]["produced"], got["a"]["failed"], got["a"]["timed_sends"]) == (5, 5, 10)
    assert (got["b"]["produced"], got["b"]["failed"], got["b"]["timed_sends"]) == (0, 1, 0)
    assert got["a"]["latency_seconds"] >= 0


@pytest.mark.parametrize("records_per_task", [10, 50])
def test_a_large_topic_partition_is_written_in_order_by_several_tasks(spark, monkeypatch, records_per_task):
    monkeypatch.setattr(producer, "RECORDS_PER_TASK", records_per_task)
    frames = spark.range(200).select(
        F.format_string('{"data": {"s": "BTCUSDT", "t": %d, "p": "1.5", "q": "2", "T": 1, "m": true}}', "id").alias("message"),
        F.timestamp_seconds("id").alias("received_at"), F.lit("a").alias("connection"),
    )
    out = tempfile.mkdtemp(prefix="producer-")
    ProduceBatch(out)(frames, 0)
    written = sorted(glob.glob(os.path.join(out, producer.PUBLISHED, "b*", "*.parquet")))
    ids = [pq.read_table(path)["trade_id"].to_pylist() for path in written]
    assert [i for part in ids for i in part] == list(range(200)) and max(map(len, ids)) < 40


def test_the_frames_of_one_large_file_are_shared_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(producer, "RECORDS_PER_TASK", 10)
    frames = spark.range(200).coalesce(1).select(
        F.format_string("no json %d", "id").alias("message"), F.timestamp_seconds("id").alias("received_at"), F.lit("a").alias("connection")
    )
    out = tempfile.mkdtemp(prefix="producer-")
    ProduceBatch(out)(frames, 0)
    sizes = [pq.read_metadata(path).num_rows for path in glob.glob(os.path.join(out, producer.REJECTED, "b*", "*.parquet"))]
    assert sum(sizes) == 200 and max(sizes) < 20
