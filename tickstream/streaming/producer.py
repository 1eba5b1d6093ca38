"""The producer: landed feed frames to keyed topic records.

Frames stream in landing order. Each micro-batch is classified; rejected
frames go to a reject table with their outcome; ok frames are normalized,
narrowed to the watched pairs, encoded and published. Publishing keeps
per-key order: records are partitioned by key and sorted by landing time
inside each partition, so one topic partition receives one key's records
in input order. With a broker configured the records go to Kafka
(acks=all, retries, one request in flight, gzip); otherwise they land as
Parquet topic records, which is how the consumer's tests read the topic.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from tickstream.operators.feed import normalize_trades, record_key, trade_json, watched_only, with_outcome
from tickstream.session import join_path, use_utc
from tickstream.streaming.batches import commit_folder
from tickstream.streaming.sinks import DEFAULT_TRIGGER
from tickstream.streaming.topic import landed_stream

TOPIC_PARTITIONS = 8
#: Frames that one task classifies, and records that it sorts and writes to a landed topic, about.
RECORDS_PER_TASK = 250_000
PUBLISHED = "published_trades"
REJECTED = "rejected_frames"
TOPIC = "topic_records"
PRODUCER_METERS = "producer_meters"
METER_SCHEMA = "event_ts timestamp, stack string, instance string, metric string, amount double, attempt_id long"
PRODUCED_EVENTS, FAILED_EVENTS = "events_produced_total", "events_failed_total"
SEND_LATENCY = "event_production_latency_seconds"

# Landed frames store the landing time as a wall-clock (UTC) timestamp.
FEED_SCHEMA = StructType(
    [
        StructField("message", StringType()),
        StructField("received_at", TimestampNTZType()),
        StructField("connection", StringType()),
    ]
)

# Producer settings for at-least-once, per-key ordered publishing.
KAFKA_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.max.in.flight.requests.per.connection": "1",
    "kafka.compression.type": "gzip",
    "kafka.linger.ms": "10",
    "kafka.batch.size": "16384",
}


def feed_stream(spark: SparkSession, folder: str, name: str = "feed_messages") -> DataFrame:
    use_utc(spark)
    stream = landed_stream(spark, folder, name, FEED_SCHEMA)
    return stream.withColumn("received_at", F.col("received_at").cast("timestamp"))


def keyed_for_topic(trades: DataFrame, partitions: int = TOPIC_PARTITIONS, tasks: int | None = None) -> DataFrame:
    """Trades with their record key, JSON value and topic partition, ordered per key by landing time.

    One task holds all of a topic partition, as a broker needs it, or, with ``tasks``, one stretch of time of it: the
    order then goes on from each task's file to the next.
    """
    encoded = trades.withColumn("key", record_key(F.col("symbol"))).withColumn(
        "value", trade_json(trades).cast("binary")
    )
    partition = F.pmod(F.xxhash64(F.col("key")), F.lit(partitions)).cast("int")
    placed = encoded.withColumn("partition", partition)
    dealt = placed.repartitionByRange(tasks, "partition", "timestamp") if tasks else placed.repartition(partitions, "partition")
    return dealt.sortWithinPartitions("partition", "timestamp")


def publish_to_kafka(records: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Send key/value records to the topic with at-least-once producer settings."""
    writer = records.select("key", "value").write.format("kafka")
    for key, value in {**KAFKA_PRODUCER_OPTIONS, "kafka.bootstrap.servers": bootstrap_servers, "topic": topic}.items():
        writer = writer.option(key, value)
    writer.save()


class ProduceBatch:
    """``foreachBatch`` function: classify, keep rejects, normalize, select, encode, publish, count.

    Every event is metered by itself, in the shape of the meter-events table (event_ts, stack, instance, metric, amount,
    attempt_id), with the connection it came from as the instance. A rejected frame counts as failed once. A trade counts
    as failed, with its latency, at each attempt to send it that fails, and as produced when one succeeds.
    """

    def __init__(
        self,
        output_root: str,
        bootstrap_servers: str | None = None,
        topic: str = "market-trades",
        stack: str = "local",
        partitions: int = TOPIC_PARTITIONS,
    ):
        self.output_root = output_root
        self.bootstrap_servers = bootstrap_servers
        self.topic = topic
        self.stack = stack
        self.partitions = partitions

    def _meters(self, events: DataFrame, amounts: dict[str, float]) -> DataFrame:
        attempt = F.xxhash64(F.lit(uuid.uuid4().hex), F.monotonically_increasing_id())
        metrics = [F.struct(F.lit(m).alias("metric"), F.lit(float(x)).alias("amount")) for m, x in amounts.items()]
        rows = events.select(F.col("connection").alias("instance"), attempt.alias("attempt_id"), F.explode(F.array(*metrics)).alias("m"))
        return rows.select(
            F.current_timestamp().alias("event_ts"), F.lit(self.stack).alias("stack"), "instance", "m.metric", "m.amount", "attempt_id"
        )

    def __call__(self, frames: DataFrame, batch_id: int) -> None:
        # Landed files may be few and large, so that the frames are dealt anew before they are kept for the steps below.
        tasks = frames.count() // RECORDS_PER_TASK + 1
        cores = frames.sparkSession.sparkContext.defaultParallelism
        frames = (frames.repartition(max(tasks, cores)) if tasks > 1 else frames).persist()
        classified = with_outcome(frames)
        rejects = classified.where(F.col("outcome") != "ok").select("message", "received_at", "connection", "outcome")
        commit_folder(rejects, join_path(self.output_root, REJECTED), batch_id)
        watched = watched_only(normalize_trades(frames, keep=("connection",)))
        # A busy symbol may hold most records of a large batch, so that a landed topic is dealt by time as well.
        stretches = None if self.bootstrap_servers or tasks == 1 else max(tasks, self.partitions)
        keyed = keyed_for_topic(watched, self.partitions, stretches).persist()
        meters = join_path(self.output_root, PRODUCER_METERS)
        started = time.time()
        try:
            if self.bootstrap_servers:
                publish_to_kafka(keyed, self.bootstrap_servers, self.topic)
            commit_folder(keyed, join_path(self.output_root, PUBLISHED), batch_id)
        except Exception:
            failed = self._meters(keyed, {FAILED_EVENTS: 1, SEND_LATENCY: time.time() - started})
            failed.write.mode("error").parquet(join_path(meters, f"failed-{uuid.uuid4().hex[:12]}"))
            raise
        sent = self._meters(keyed, {PRODUCED_EVENTS: 1, SEND_LATENCY: time.time() - started})
        invalid = self._meters(rejects.where(F.col("outcome") != "ignored"), {FAILED_EVENTS: 1})
        commit_folder(sent.unionByName(invalid), meters, batch_id)
        keyed.unpersist()
        frames.unpersist()


def sends_by_connection(meters: DataFrame, frames: DataFrame) -> DataFrame:
    """For every connection of the frames: events produced and failed, and how many sends took how long in all."""
    of = lambda metric: F.when(F.col("metric") == metric, F.col("amount"))
    sums = meters.groupBy("instance").agg(
        F.sum(of(PRODUCED_EVENTS)).alias("produced"),
        F.sum(of(FAILED_EVENTS)).alias("failed"),
        F.count(of(SEND_LATENCY)).alias("timed_sends"),
        F.sum(of(SEND_LATENCY)).alias("latency_seconds"),
    )
    connections = frames.select("connection").distinct()
    joined = connections.join(sums, F.col("connection").eqNullSafe(F.col("instance")), "left")
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("produced", "failed", "timed_sends")]
    return joined.select("connection", *counts, F.coalesce("latency_seconds", F.lit(0.0)).alias("latency_seconds"))


def start_producer(
    frames: DataFrame,
    output_root: str,
    checkpoint_root: str,
    bootstrap_servers: str | None = None,
    trigger: str = DEFAULT_TRIGGER,
    available_now: bool = False,
    partitions: int = TOPIC_PARTITIONS,
) -> StreamingQuery:
    """Start publishing. ``partitions``: how many the topic has; each of them is written in order by one task."""
    writer = (
        frames.writeStream.queryName("producer")
        .foreachBatch(ProduceBatch(output_root, bootstrap_servers, partitions=partitions))
        .option("checkpointLocation", join_path(checkpoint_root, "producer"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()
