"""The consumer: topic records to the raw archive and windowed trade tables.

Two stages handle late trades by arrival order.

1. ``TradeTagger`` (``foreachBatch``) parses each micro-batch and gives every
   record its watermark: the largest event time of all records that arrived
   before it, minus the delay. Partitions may be read at different paces: while
   one is behind, the others' later records wait for it. The largest event time
   so far is carried between batches in a small note. Tagged rows are committed
   idempotently to the ``tagged_trades`` table.
2. Each windowed table streams the tagged table, leaves out trades whose
   window had already closed at their watermark, and aggregates with Spark's
   own event-time watermark and state store in append mode. A kept trade's
   window always ends after Spark's watermark, so Spark drops nothing more,
   and each window is written once, when Spark's watermark passes its end.

The raw archive is a plain parse of every record into a Parquet file sink.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickstream.functions.time import shift
from tickstream.operators import bars
from tickstream.operators.arrival import decode_with_arrival, late_for, with_seen_before
from tickstream.operators.parse import parse_events
from tickstream.operators.topic import quarantine_rejects
from tickstream.session import join_path
from tickstream.streaming.batches import commit_folder, read_note, read_note_before, write_note
from tickstream.streaming.sinks import DEFAULT_TRIGGER, parquet_stream_sink
from tickstream.streaming.files import make_dirs
from tickstream.streaming.topic import LANDED_RECORD_SCHEMA, partition_name

TAGGED = "tagged_trades"
RAW_EVENTS = "raw_events"
QUARANTINE = "quarantine"
DEFAULT_DELAY = "1 minute"
#: Records of a micro-batch that one task decodes or writes, about.
RECORDS_PER_TASK = 100_000


@dataclass(frozen=True)
class WindowedTable:
    """A windowed trade table: the operator and its window length."""

    build: Callable[[DataFrame, str], DataFrame]
    length: str


# The consumer's tables and the extra closed-window tables it can maintain.
CONSUMER_TABLES = {
    "trade_metrics": WindowedTable(bars.trade_metrics, bars.ONE_MINUTE),
    "price_changes": WindowedTable(bars.price_changes, bars.FIVE_MINUTES),
    "buy_sell_pressure": WindowedTable(bars.buy_sell_pressure, bars.ONE_MINUTE),
}
EXTRA_TABLES = {
    "ohlc_candles": WindowedTable(bars.ohlc_candles, bars.FIVE_MINUTES),
    "net_pressure": WindowedTable(bars.net_pressure, bars.ONE_MINUTE),
    "price_returns": WindowedTable(bars.price_returns, bars.ONE_MINUTE),
    "big_price_moves": WindowedTable(lambda t, n: bars.big_price_moves(t, 2.0, n), bars.ONE_MINUTE),
    "vwap_bars": WindowedTable(bars.vwap_bars, bars.ONE_MINUTE),
}


class TradeTagger:
    """``foreachBatch`` function of stage 1: parse, give each record its watermark, commit.

    Partitions may be read at different paces. While one is behind, records that arrived after what is read of it wait in a
    table of their own, each written there once at most. A partition is behind until it reaches its offset in ``ends``, if
    that is given. Of a live topic no ends are known, but the source's ``limit`` of records per trigger tells as much: it
    shares the limit among the partitions that have records left, so that a micro-batch below the limit has left none, and
    one at the limit may have left some in each partition that it holds. If the topic falls silent just after a full
    micro-batch, the waiting records follow with the next one.
    """

    def __init__(
        self, table: str, state: str, delay: str = DEFAULT_DELAY, ends: dict[str, int] | None = None, limit: int | None = None
    ):
        self.table = table
        self.waiting = join_path(state, "waiting")
        self.notes = join_path(state, "notes")
        self.delay = delay
        self.ends = ends or {}
        self.limit = limit

    def _decide(self, batch: DataFrame, earlier: dict) -> dict:
        """Up to which arrival time records are ready (``until``), and whether later ones wait."""
        newest = batch.groupBy(partition_name().alias("p")).agg(
            F.max("offset").alias("offset"), F.max(arrival_us()).alias("at"), F.count("*").alias("n")
        )
        newest = newest.collect()
        read = earlier["read"] | {r["p"]: (r["offset"], r["at"] or 0) for r in newest}
        behind = [read.get(p, (-1, 0))[1] for p, end in self.ends.items() if read.get(p, (-1, 0))[0] < end]
        # Shares are rounded down, by less than one record for each partition.
        if self.limit and sum(r["n"] for r in newest) > self.limit - len(newest):
            behind += [r["at"] or 0 for r in newest]
        last = max((at for _, at in read.values()), default=0)
        until = max(earlier["until"], min(behind) if behind else last + 1)
        return {"read": read, "until": until, "waits": last >= until}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        start = {"read": {}, "until": 0, "waits": False, "event_us": None}
        earlier = read_note_before(spark, self.notes, batch_id) or start
        # Landed files may be few and large, so that the batch is dealt anew before it is kept for the steps below.
        tasks = batch.count() // RECORDS_PER_TASK + 1
        batch = (batch.repartition(tasks, "topic", "partition", "offset") if tasks > 1 else batch).persist()
        waiting = batch.limit(0)
        if earlier["waits"]:
            held = spark.read.schema(batch.schema.add("batch_id", "long")).option("recursiveFileLookup", "true").parquet(self.waiting)
            waiting = held.where((F.col("batch_id") < batch_id) & (arrival_us() >= earlier["until"])).drop("batch_id")
        # Decided once and kept, so that a rerun divides the records in the same way.
        note = read_note(spark, self.notes, batch_id)
        decided = note or self._decide(batch, earlier)
        # Values are parsed once, for the largest event time and for the steps below.
        ready = decode_with_arrival(batch.unionByName(waiting).where(arrival_us() < decided["until"])).persist()
        latest, count = ready.agg(F.max(F.unix_micros("event_time")), F.count("*")).first()
        if note is None:
            latest = max((v for v in (earlier["event_us"], latest) if v is not None), default=None)
            write_note(spark, self.notes, batch_id, decided | {"event_us": latest})
        numbered = F.lit(batch_id).cast("long")
        if decided["waits"]:
            commit_folder(batch.where(arrival_us() >= decided["until"]).withColumn("batch_id", numbered), self.waiting, batch_id)
        batch.unpersist()
        carried = None if earlier["event_us"] is None else F.timestamp_micros(F.lit(earlier["event_us"]))
        seen = with_seen_before(ready, carried=carried, materialize=False, tasks=count // RECORDS_PER_TASK + 1)
        tagged = seen.withColumn("watermark", shift(F.col("seen_before"), self.delay, sign=-1))
        # One rename makes the whole batch visible at once, so a windowed table never admits
        # part of a batch and advances its watermark past trades still to come.
        commit_folder(tagged.withColumn("batch_id", numbered).drop("seen_before"), self.table, batch_id)
        ready.unpersist()


def arrival_us() -> Column:
    """A topic record's broker time in microseconds; 0 without one."""
    return F.coalesce(F.unix_micros("timestamp"), F.lit(0))


def tagged_schema(spark: SparkSession) -> StructType:
    """Schema of the tagged_trades table: decoded records plus watermark and batch_id (no data read)."""
    empty = spark.createDataFrame([], LANDED_RECORD_SCHEMA).withColumn("timestamp", F.col("timestamp").cast("timestamp"))
    decoded = decode_with_arrival(empty)
    return decoded.withColumn("watermark", F.col("event_time")).withColumn("batch_id", F.lit(0).cast("long")).schema


def start_tagger(
    records: DataFrame,
    output_root: str,
    checkpoint_root: str,
    delay: str = DEFAULT_DELAY,
    trigger: str = DEFAULT_TRIGGER,
    available_now: bool = False,
    ends: dict[str, int] | None = None,
    limit: int | None = None,
) -> StreamingQuery:
    """Tag the topic's records. While partitions are read back, they wait for one another (see ``TradeTagger``).

    ``ends``: offsets up to which they are read back, as known for a landed topic. ``limit``: the most records that a live
    topic's source takes at each trigger. With neither, micro-batches are taken to follow broker time.
    """
    table = join_path(output_root, TAGGED)
    tagger = TradeTagger(table, join_path(checkpoint_root, TAGGED, "state"), delay, ends, limit)
    writer = (
        records.writeStream.queryName(TAGGED)
        .foreachBatch(tagger)
        .option("checkpointLocation", join_path(checkpoint_root, TAGGED, "query"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def tagged_stream(spark: SparkSession, output_root: str) -> DataFrame:
    """The tagged trades as a file stream; the folder is created if the tagger has not written yet."""
    table = join_path(output_root, TAGGED)
    make_dirs(spark, table)
    return spark.readStream.schema(tagged_schema(spark)).option("recursiveFileLookup", "true").parquet(table)


def tick(spark: SparkSession, output_root: str) -> None:
    """Commit an empty file to the tagged table.

    A restarted stateful query runs no batch until new input arrives, so
    windows its restored watermark has already passed stay unwritten until
    then. An empty commit gives it a batch in which to write them; it adds
    no rows.
    """
    empty = spark.createDataFrame([], tagged_schema(spark)).coalesce(1)
    empty.write.mode("append").parquet(join_path(output_root, TAGGED))


def kept_trades(tagged: DataFrame, length: str, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Trades not late for windows of ``length``, with Spark's event-time watermark set."""
    trades = tagged.where(F.col("event_time").isNotNull() & ~late_for(length))
    return trades.withWatermark("event_time", delay)


def closed_windows(tagged: DataFrame, table: WindowedTable, delay: str = DEFAULT_DELAY) -> DataFrame:
    return table.build(kept_trades(tagged, table.length, delay), table.length)


def start_raw_archive(
    records: DataFrame,
    output_root: str,
    checkpoint_root: str,
    trigger: str = DEFAULT_TRIGGER,
    available_now: bool = False,
    by_event_date: bool = False,
) -> StreamingQuery:
    """Archive every parsed record: late, malformed and repeated rows included.

    With ``by_event_date`` the archive is partitioned by the UTC date of
    event_time (an extra ``event_date`` column), so history jobs prune dates.
    """
    rows = parse_events(records)
    partition_by = None
    if by_event_date:
        rows = rows.withColumn("event_date", F.to_date("event_time"))
        partition_by = ["event_date"]
    return parquet_stream_sink(rows, RAW_EVENTS, output_root, checkpoint_root, trigger, available_now, partition_by)


def start_quarantine(
    records: DataFrame,
    output_root: str,
    checkpoint_root: str,
    trigger: str = DEFAULT_TRIGGER,
    available_now: bool = False,
) -> StreamingQuery:
    """Write every record whose value cannot give a valid trade, with the first failing check."""
    return parquet_stream_sink(
        quarantine_rejects(records), QUARANTINE, output_root, checkpoint_root, trigger, available_now
    )


def start_windowed_tables(
    spark: SparkSession,
    names: list[str],
    output_root: str,
    checkpoint_root: str,
    delay: str = DEFAULT_DELAY,
    trigger: str = DEFAULT_TRIGGER,
    available_now: bool = False,
) -> list[StreamingQuery]:
    tables = {**CONSUMER_TABLES, **EXTRA_TABLES}
    tagged = tagged_stream(spark, output_root)
    return [
        parquet_stream_sink(
            closed_windows(tagged, tables[name], delay), name, output_root, checkpoint_root, trigger, available_now
        )
        for name in names
    ]
