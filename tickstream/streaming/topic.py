"""The trade topic as a stream: a Kafka subscription, or a landed copy of the topic in Parquet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tickstream.session import join_path, use_utc
from tickstream.streaming.files import is_dir
from tickstream.streaming.ordered import ordered_stream, write_in_order

DEFAULT_MAX_RECORDS_PER_TRIGGER = 10_000
DEFAULT_MAX_BYTES_PER_TRIGGER = 10 << 30
RECORD_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]

# Landed topic records store the broker time as a wall-clock (UTC) timestamp.
LANDED_RECORD_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampNTZType()),
        StructField("timestampType", IntegerType()),
    ]
)


def _landed(spark: SparkSession, reader: DataFrameReader | DataStreamReader, folder: str, name: str) -> DataFrame:
    """The ``<name>.parquet`` folder when it is one, else the ``<name>*.parquet`` files directly in ``folder``."""
    table = join_path(folder, f"{name}.parquet")
    if is_dir(spark, table):
        return reader.parquet(table)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(folder)


def landed_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int = DEFAULT_MAX_BYTES_PER_TRIGGER,
) -> DataFrame:
    """File stream of a landed table, paced by files if a number of them is given, else by their size."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return _landed(spark, reader, folder, name)


def landed_ends(spark: SparkSession, folder: str, name: str = "wire_records") -> dict[str, int]:
    """The last landed offset of each of the topic's partitions, named ``topic/partition``."""
    ends = _landed(spark, spark.read.schema(LANDED_RECORD_SCHEMA), folder, name).groupBy(partition_name().alias("p"))
    return {r["p"]: r["end"] for r in ends.agg(F.max("offset").alias("end")).collect()}


def partition_name() -> Column:
    return F.concat_ws("/", "topic", F.col("partition").cast("string"))


def kafka_topic_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = "market-trades",
    max_records_per_trigger: int = DEFAULT_MAX_RECORDS_PER_TRIGGER,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """Subscribe to the topic from its first offset, pacing each trigger and skipping lost offsets."""
    use_utc(spark)
    stream = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("maxOffsetsPerTrigger", max_records_per_trigger)
        .option("failOnDataLoss", "false")
        .load()
    )
    return stream.select(*RECORD_COLUMNS)


def landed_topic_stream(
    spark: SparkSession,
    folder: str,
    name: str = "wire_records",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream landed topic records (``<folder>/<name>*.parquet``) with the topic source's columns.

    A file is the smallest unit a file source admits, so pacing is by files
    or bytes rather than by records; ``paced_topic_stream`` paces by records. Files are admitted in modification-time
    order; those of one partition must be written in offset order.
    """
    use_utc(spark)
    stream = landed_stream(spark, folder, name, LANDED_RECORD_SCHEMA, max_files_per_trigger)
    return stream.select(*[F.col(c).cast("timestamp").alias(c) if c == "timestamp" else F.col(c) for c in RECORD_COLUMNS])


def paced_topic_stream(
    spark: SparkSession, folder: str, staging: str, name: str = "wire_records", max_records_per_trigger: int = DEFAULT_MAX_RECORDS_PER_TRIGGER
) -> DataFrame:
    """Stream landed topic records in order of arrival, at most ``max_records_per_trigger`` at each trigger.

    ``paced_topic_shares`` gives several such streams. Records are first copied to ``staging``, in files of that length. Calling it again with the same folders adds what has
    landed since, which a query on its old checkpoint then reads. Within a partition, later records have higher offsets.
    """
    return ordered_stream(_stage(spark, folder, staging, name, max_records_per_trigger), staging)


def paced_topic_shares(
    spark: SparkSession, folder: str, staging: str, name: str = "wire_records", max_records_per_trigger: int = DEFAULT_MAX_RECORDS_PER_TRIGGER
) -> list[DataFrame]:
    """Like ``paced_topic_stream``, as ten streams that hold every record once together, for queries side by side.

    Each is in order of arrival and takes at most ``max_records_per_trigger`` records at each trigger.
    """
    landed = _stage(spark, folder, staging, name, max_records_per_trigger)
    return [ordered_stream(landed, staging, share) for share in range(10)]


def _stage(spark: SparkSession, folder: str, staging: str, name: str, records_per_file: int) -> DataFrame:
    """Copy the landed records that ``staging`` lacks there, in order; returns a table with their columns."""
    use_utc(spark)
    landed = _landed(spark, spark.read.schema(LANDED_RECORD_SCHEMA), folder, name).select(*RECORD_COLUMNS)
    landed = landed.withColumn("timestamp", F.col("timestamp").cast("timestamp"))
    if is_dir(spark, staging):
        there = spark.read.schema(landed.schema).option("recursiveFileLookup", "true").parquet(staging)
        ends = there.groupBy("topic", "partition").agg(F.max("offset").alias("end"))
        landed = landed.join(ends, ["topic", "partition"], "left").where("end IS NULL OR offset > end").select(*RECORD_COLUMNS)
    write_in_order(landed, "timestamp", staging, records_per_file)
    return landed
