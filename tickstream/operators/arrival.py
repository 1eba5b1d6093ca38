"""Operators that depend on the order in which records reached the topic.

Arrival order is (timestamp, partition, offset) of the topic record. Two
questions need it: what event time had already been seen when a record
arrived (the event-time watermark a streaming consumer would hold), and
which record of a repeated delivery came first.

The running maximum of event time in arrival order is computed without a
global sort. Records are cut into arrival slices (default one second); the
maximum of each slice is rolled up per hour, and prefix maxima are taken
over hours, then over slices within an hour, then over records within a
slice. Each step is partitioned, and the only unpartitioned window runs
over one row per hour of history. The slice maxima come from a light pass
that reads only each value's timestamp; that small table is checkpointed so
the full decode of the records happens once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstream.functions.time import hour_of, interval_micros, seconds_between, shift
from tickstream.operators.parse import decode, event_times
from tickstream.session import checkpointed

ARRIVAL_COLUMNS = ["topic", "partition", "offset", "arrival_ts"]
UNBOUNDED = Window.unboundedPreceding


def arrival_order() -> list[Column]:
    return [F.col("arrival_ts"), F.col("partition"), F.col("offset")]


def with_arrival(records: DataFrame) -> DataFrame:
    """Topic records with the broker timestamp renamed to arrival_ts.

    The trade payload has its own ``timestamp`` field (the producer's clock);
    the rename keeps the two apart once the value is decoded.
    """
    return records.withColumnRenamed("timestamp", "arrival_ts")


def arrival_event_times(records: DataFrame) -> DataFrame:
    """(arrival_ts, event_time) per record, reading only the timestamp of each value."""
    return event_times(with_arrival(records), keep=["arrival_ts"])


def decode_with_arrival(records: DataFrame, extra: list[str] | None = None) -> DataFrame:
    return decode(with_arrival(records), keep=[*ARRIVAL_COLUMNS, *(extra or [])], with_key=False)


def with_seen_before(
    rows: DataFrame,
    slice_length: str = "1 second",
    carried=None,
    times: DataFrame | None = None,
    materialize: bool = True,
    tasks: int | None = None,
) -> DataFrame:
    """Add ``seen_before``: the largest event_time among all earlier records in arrival order.

    ``rows`` needs arrival_ts, partition, offset and event_time (null allowed;
    such rows add nothing to the maximum). ``carried`` is the largest event
    time of records that came before ``rows`` altogether (earlier
    micro-batches of a stream); None when there were none. ``times``
    optionally gives (arrival_ts, event_time) of the same records from a
    cheaper read, used for the per-slice maxima. ``materialize`` checkpoints
    the small slice table so the input behind it is read once; a caller whose
    input is already persisted (a micro-batch) can skip that. ``tasks`` share
    the records, if given; else as many as the session shuffles to.
    """
    slice_us = interval_micros(slice_length)
    hour_us = interval_micros("1 hour")

    def keyed(df: DataFrame) -> DataFrame:
        arrival_us = F.unix_micros(F.col("arrival_ts"))
        return df.withColumn("_slice", F.floor(arrival_us / F.lit(slice_us))).withColumn(
            "_hour", F.floor(arrival_us / F.lit(hour_us))
        )

    source = times if times is not None else rows.select("arrival_ts", "event_time")
    # One row per non-empty arrival slice: the table is bounded by the time span, not by traffic.
    slices = keyed(source).groupBy("_hour", "_slice").agg(F.max("event_time").alias("_slice_max"))
    if materialize:
        slices = checkpointed(slices)
    in_hour = Window.partitionBy("_hour").orderBy("_slice")
    slices = slices.select(
        "_hour",
        "_slice",
        "_slice_max",
        F.max("_slice_max").over(in_hour.rowsBetween(UNBOUNDED, -1)).alias("_before_slice_in_hour"),
        F.max("_slice_max").over(Window.partitionBy("_hour")).alias("_hour_max"),
    )
    hours = slices.groupBy("_hour").agg(F.max("_hour_max").alias("_hour_max"))
    before_hour = hours.select(
        "_hour",
        F.max("_hour_max").over(Window.orderBy("_hour").rowsBetween(UNBOUNDED, -1)).alias("_before_hour"),
    )
    before_slice = slices.join(before_hour, "_hour").select(
        "_slice", F.greatest("_before_hour", "_before_slice_in_hour").alias("_before_slice")
    )

    in_slice = Window.partitionBy("_slice").orderBy(*arrival_order()).rowsBetween(UNBOUNDED, -1)
    dealt = keyed(rows).repartition(tasks, "_slice") if tasks else keyed(rows)
    with_prior = dealt.withColumn("_before_in_slice", F.max("event_time").over(in_slice))
    return (
        with_prior.join(before_slice, "_slice")
        .withColumn(
            "seen_before",
            F.greatest("_before_slice", "_before_in_slice", F.lit(carried).cast("timestamp")),
        )
        .drop("_slice", "_hour", "_before_slice", "_before_in_slice")
    )


def late_for(length: str, watermark: Column | None = None) -> Column:
    """True when the trade's window of ``length`` ended at or before its watermark."""
    size = interval_micros(length)
    micros = F.unix_micros(F.col("event_time"))
    end_us = micros - F.pmod(micros, F.lit(size)) + F.lit(size)
    wm = watermark if watermark is not None else F.col("watermark")
    return F.coalesce(end_us <= F.unix_micros(wm), F.lit(False))


def tag_late(
    rows: DataFrame,
    delay: str = "1 minute",
    length: str = "1 minute",
    slice_length: str = "1 second",
    times: DataFrame | None = None,
) -> DataFrame:
    """Add watermark, window_start and late to parsed records that carry arrival columns.

    A record's watermark is ``seen_before - delay``. A trade is late when its
    window [start, start + length) ended at or before that watermark: a
    streaming aggregate would already have emitted and dropped that window.
    Being behind the watermark inside a still-open window is not late.
    """
    size = interval_micros(length)
    seen = with_seen_before(rows, slice_length, times=times)
    micros = F.unix_micros(F.col("event_time"))
    start_us = micros - F.pmod(micros, F.lit(size))
    watermark = shift(F.col("seen_before"), delay, sign=-1)
    return (
        seen.withColumn("watermark", watermark)
        .withColumn("window_start", F.timestamp_micros(start_us))
        .withColumn("late", late_for(length))
    )


def watermark_trades(records: DataFrame, delay: str = "1 minute", length: str = "1 minute") -> DataFrame:
    """The trades an event-time watermark leaves out of window aggregates, one row per record."""
    parsed = decode_with_arrival(records)
    tagged = tag_late(parsed, delay, length, times=arrival_event_times(records))
    return tagged.where(F.col("event_time").isNotNull() & F.col("late")).select(
        "topic", "partition", "offset", "symbol", "trade_id", "event_time", "window_start", "watermark"
    )


def late_arrival_profile(records: DataFrame, delay: str = "1 minute", length: str = "1 minute") -> DataFrame:
    """Per arrival hour: trades, how many arrived behind the event time already seen, and drops."""
    parsed = decode_with_arrival(records)
    tagged = tag_late(parsed, delay, length, times=arrival_event_times(records)).where(F.col("event_time").isNotNull())
    behind = seconds_between(F.col("seen_before"), F.col("event_time"))
    lag = F.when(behind > 0, behind)
    return tagged.groupBy(hour_of(F.col("arrival_ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("trades"),
        F.count(lag).alias("behind"),
        F.count(F.when(lag > 60, lag)).alias("behind_over_1m"),
        F.max(lag).alias("max_behind_seconds"),
        F.count(F.when(F.col("late"), 1)).alias("dropped"),
    )


def _first_arrival() -> Column:
    return F.min(F.struct(*arrival_order()))


DEDUPED_COLUMNS = [
    "symbol",
    "trade_id",
    "event_id",
    "price",
    "quantity",
    "trade_time",
    "event_time",
    "buyer_is_maker",
    "topic",
    "partition",
    "offset",
]


def dedupe_trades(records: DataFrame) -> DataFrame:
    """One row per (symbol, trade_id), all fields from its earliest-arriving record.

    A grouped ``min_by`` keeps map-side partial aggregation, so a symbol or
    trade id delivered very many times is collapsed before the shuffle.
    """
    parsed = decode_with_arrival(records).where(F.col("symbol").isNotNull() & F.col("trade_id").isNotNull())
    payload = [c for c in DEDUPED_COLUMNS if c not in ("symbol", "trade_id")]
    first = parsed.groupBy("symbol", "trade_id").agg(
        F.min_by(F.struct(*payload), F.struct(*arrival_order())).alias("_first")
    )
    return first.select("symbol", "trade_id", *[F.col(f"_first.{c}").alias(c) for c in payload])


def duplicate_deliveries(records: DataFrame) -> DataFrame:
    """Per symbol and arrival hour: first deliveries, byte-identical repeats and replays.

    The first arrival of each value and of each (symbol, trade_id) is found
    by grouped aggregation, then joined back; a record is a repeat when it is
    not that first arrival.
    """
    # Values are compared by a 128-bit digest, so the shuffles carry 16 bytes
    # per record instead of the whole value; a collision among even 10^12
    # distinct values has a probability near 10^-15.
    digest = F.unhex(F.md5(F.col("value")))
    parsed = decode_with_arrival(records.withColumn("_digest", digest), extra=["_digest"]).where(
        F.col("symbol").isNotNull()
    )
    arrival = F.struct(*arrival_order())
    rows = parsed.select("symbol", "trade_id", "_digest", arrival.alias("_arrival"))
    # Identical bytes parse alike, so the first copy of each value is found on
    # the raw records without decoding them.
    raw = with_arrival(records).where(F.col("value").isNotNull()).withColumn("_digest", digest)
    first_by_value = raw.groupBy("_digest").agg(F.min(arrival).alias("_first_value"))
    first_by_trade = (
        rows.where(F.col("trade_id").isNotNull())
        .groupBy("symbol", "trade_id")
        .agg(F.min("_arrival").alias("_first_trade"))
    )
    joined = rows.join(first_by_value, "_digest").join(first_by_trade, ["symbol", "trade_id"], "left")
    exact = F.col("_arrival") != F.col("_first_value")
    replay = ~exact & F.col("_first_trade").isNotNull() & (F.col("_arrival") != F.col("_first_trade"))
    kind = F.when(exact, "exact").when(replay, "replay").otherwise("first")
    classified = joined.select("symbol", hour_of(F.col("_arrival.arrival_ts")).alias("hour"), kind.alias("_kind"))
    return classified.groupBy("symbol", "hour").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("_kind") == "first", 1)).alias("first_deliveries"),
        F.count(F.when(F.col("_kind") == "exact", 1)).alias("exact_repeats"),
        F.count(F.when(F.col("_kind") == "replay", 1)).alias("replays"),
    )
