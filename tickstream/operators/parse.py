"""Decode topic records into typed trades.

``parse_events`` is the consumer's parse step: it keeps every record, so
malformed and late rows reach the raw archive; ``trades`` narrows to rows
with an event time, which is what every windowed aggregate consumes.

The JSON value is parsed once per record. The parse sits behind a Generate
(``inline`` of a one-element array) so that Catalyst cannot push a later
filter on a parsed field below it and repeat the parse inside the filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.functions.trade_json import (
    TRADE_FIELDS,
    TRADE_SCHEMA,
    instant_from_text,
    json_elements,
    only_object,
    typed_field,
)

PARSED_COLUMNS = ["key", *TRADE_FIELDS, "event_time", "processing_time"]


def decode(records: DataFrame, keep: list[str] | None = None, with_key: bool = True) -> DataFrame:
    """Record columns in ``keep``, optionally key text, the nine trade fields and event_time."""
    keep = list(keep or [])
    fields = [F.col(c).alias(c) for c in keep]
    if with_key:
        fields.append(F.col("key").cast("string").alias("key"))
    text = F.col("value").cast("string")
    fields.append(json_elements(text, TRADE_SCHEMA.simpleString()).alias("_parsed"))
    # The text rides along for the rare fields whose JSON type needs a second look.
    fields.append(text.alias("_text"))
    decoded = records.select(F.inline(F.array(F.struct(*fields))))
    trade = only_object(F.col("_parsed"))
    typed = decoded.select(
        *keep,
        *(["key"] if with_key else []),
        *[typed_field(trade, F.col("_text"), f).alias(f) for f in TRADE_FIELDS],
    )
    return typed.withColumn("event_time", instant_from_text(F.col("timestamp")))


def parse_events(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """key text, the nine trade fields, event_time and processing_time; one row per record.

    ``keep`` names extra record columns (such as topic, partition, offset,
    timestamp) to carry in front of the parsed fields.
    """
    return decode(records, keep).withColumn("processing_time", F.current_timestamp())


def trades(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parsed rows that carry an event time: the input of every trade aggregate."""
    return decode(records, keep, with_key=False).where(F.col("event_time").isNotNull())


def trades_on_exchange_time(records: DataFrame) -> DataFrame:
    """Parsed rows timed by the exchange's trade_time (epoch ms) instead of the producer's clock."""
    parsed = decode(records, with_key=False)
    # Times beyond the year 9999, such as epoch nanoseconds, are no times.
    in_range = F.abs(F.col("trade_time")) < 253_402_300_800_000
    return parsed.withColumn("event_time", F.when(in_range, F.timestamp_millis(F.col("trade_time")))).where(F.col("event_time").isNotNull())


def event_times(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Record columns in ``keep`` and event_time, reading only the timestamp key of each value.

    Gives the same event_time as ``decode`` (a value that is not a JSON
    object, or whose timestamp is not ISO-8601 text, gives null) at a
    fraction of the cost, for passes that need nothing else.
    """
    keep = list(keep or [])
    parsed = json_elements(F.col("value").cast("string"), "struct<timestamp:string>").alias("_parsed")
    read = records.select(F.inline(F.array(F.struct(*keep, parsed))))
    return read.select(*keep, instant_from_text(only_object(F.col("_parsed"))["timestamp"]).alias("event_time"))
