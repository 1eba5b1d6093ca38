"""Topic-level views of raw records: offsets, partition load, key sets and rejects."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstream.functions.time import hour_of
from tickstream.functions.trade_json import (
    REQUIRED_FIELDS,
    TRADE_FIELDS,
    TRADE_SCHEMA,
    instant_from_text,
    json_elements,
    json_object,
    only_object,
    typed_field,
)

INVALID_KEY_SET = "<invalid>"
REJECT_REASONS = ["null_value", "invalid_json", "missing_field", "bad_type", "bad_timestamp"]


def topic_offsets(records: DataFrame) -> DataFrame:
    """Per topic partition: first, last and next offset, record count and offsets missing inside."""
    per_partition = records.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("records"),
    )
    return per_partition.select(
        "topic",
        "partition",
        "first_offset",
        "last_offset",
        (F.col("last_offset") + 1).alias("next_offset"),
        "records",
        (F.col("last_offset") + 1 - F.col("first_offset") - F.col("records")).alias("missing_offsets"),
    )


def partition_load(records: DataFrame) -> DataFrame:
    """Records, value bytes and distinct keys per topic partition and hour, with each partition's share."""
    load = records.groupBy("topic", "partition", hour_of(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("long").alias("value_bytes"),
        F.count_distinct("key").alias("distinct_keys"),
    )
    hour_total = F.sum("records").over(Window.partitionBy("topic", "hour"))
    return load.withColumn("share_pct", F.col("records") * 100.0 / hour_total)


def _value_text() -> Column:
    return F.col("value").cast("string")


def key_set(value_text: Column) -> Column:
    """Sorted, comma-joined distinct top-level keys of a JSON object; '<invalid>' otherwise."""
    keys = F.array_distinct(F.map_keys(json_object(value_text, "map<string,string>")))
    return F.coalesce(F.array_join(F.array_sort(keys), ","), F.lit(INVALID_KEY_SET))


def schema_drift(records: DataFrame) -> DataFrame:
    """Per arrival hour, each set of top-level keys the values carry and how many records carry it."""
    expected = ",".join(sorted(TRADE_FIELDS))
    sets = records.select(hour_of(F.col("timestamp")).alias("hour"), key_set(_value_text()).alias("key_set"))
    return sets.groupBy("hour", "key_set").agg(F.count(F.lit(1)).alias("records")).withColumn(
        "expected", F.col("key_set") == F.lit(expected)
    )


def with_reject_reason(records: DataFrame) -> DataFrame:
    """Add ``reason``: the first check the value fails, or null for a valid trade.

    Checks in order: null_value, invalid_json (not a JSON object),
    missing_field (a required key absent or JSON null), bad_type (a present
    field of the wrong JSON type), bad_timestamp (timestamp text that does
    not read as an ISO-8601 instant). Values are never range-checked.
    """
    text = _value_text()
    raw, typed = json_elements(text, "map<string,string>"), json_elements(text, TRADE_SCHEMA.simpleString())
    parsed = records.select("*", F.inline(F.array(F.struct(raw.alias("_keys"), typed.alias("_trade"), text.alias("_text")))))
    keys, trade = only_object(F.col("_keys")), only_object(F.col("_trade"))
    typed = {f: typed_field(trade, F.col("_text"), f) for f in TRADE_FIELDS}
    staged = parsed.select(
        *records.columns,
        keys.isNotNull().alias("_object"),
        *[F.try_element_at(keys, F.lit(f)).isNotNull().alias(f"_has_{f}") for f in TRADE_FIELDS],
        *[value.isNotNull().alias(f"_valid_{f}") for f, value in typed.items()],
        instant_from_text(typed["timestamp"]).isNotNull().alias("_timed"),
    )
    missing = reduce(or_, [~F.col(f"_has_{f}") for f in REQUIRED_FIELDS])
    wrong_type = reduce(or_, [F.col(f"_has_{f}") & ~F.col(f"_valid_{f}") for f in TRADE_FIELDS])

    reason = (
        F.when(F.col("value").isNull(), "null_value")
        .when(~F.col("_object"), "invalid_json")
        .when(missing, "missing_field")
        .when(wrong_type, "bad_type")
        .when(~F.col("_timed"), "bad_timestamp")
    )
    # Behind a Generate of its own, the reason is computed once, also where rows are filtered by it.
    return staged.select(*records.columns, F.inline(F.array(F.struct(reason.alias("reason")))))


def quarantine_rejects(records: DataFrame) -> DataFrame:
    """Records whose value cannot give a valid trade, with the first reason and readable text."""
    checked = with_reject_reason(records).where(F.col("reason").isNotNull())
    return checked.select(
        "topic",
        "partition",
        "offset",
        F.make_valid_utf8(F.col("key").cast("string")).alias("key"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("value"),
        "reason",
    )


def parse_failure_report(records: DataFrame) -> DataFrame:
    """Per arrival hour: all records, accepted ones and rejects by first failing check."""
    checked = with_reject_reason(records)
    reason = F.col("reason")
    return checked.groupBy(hour_of(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(reason.isNull(), 1)).alias("accepted"),
        *[F.count(F.when(reason == r, 1)).alias(r) for r in REJECT_REASONS],
    )
