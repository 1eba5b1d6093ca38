"""The fixed trade schema carried in topic record values, and its parsing.

A record value is UTF-8 JSON with nine keys. Parsing is strict about JSON
types: a quoted price is not a number, 1.0 is not an integer, "true" is not
a boolean. Such a field becomes null on its own; the other fields survive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The nine keys of a trade value, in the order the producer writes them.
TRADE_FIELDS = [
    "event_id",
    "event_type",
    "symbol",
    "price",
    "quantity",
    "trade_time",
    "timestamp",
    "buyer_is_maker",
    "trade_id",
]

TRADE_SCHEMA = StructType(
    [
        StructField("event_id", StringType()),
        StructField("event_type", StringType()),
        StructField("symbol", StringType()),
        StructField("price", DoubleType()),
        StructField("quantity", DoubleType()),
        StructField("trade_time", LongType()),
        StructField("timestamp", StringType()),
        StructField("buyer_is_maker", BooleanType()),
        StructField("trade_id", LongType()),
    ]
)

# Fields that must be present and non-null for a value to be a valid trade.
REQUIRED_FIELDS = ["event_id", "event_type", "symbol", "price", "quantity", "trade_time", "timestamp"]

# Bare NaN / Infinity tokens are read as numbers, as Python's json module writes
# and reads them. Jackson would also turn a quoted "NaN" into a number;
# ``numeric_field`` undoes that, since a quoted price is text.
JSON_OPTIONS = {"allowNonNumericNumbers": "true", "mode": "PERMISSIVE"}
NUMERIC_FIELDS = ["price", "quantity"]

# ISO-8601 date-time with an optional fraction of up to six digits and an offset.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})\z"

# The producer's clock as text: microseconds and an explicit UTC offset.
TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"


def json_elements(text: Column, schema: str) -> Column:
    """What ``only_object`` needs of a text. Behind a Generate, the text is parsed once for all later uses."""
    elements = lambda end: F.from_json(F.concat(F.lit("["), text, F.lit(end)), f"array<{schema}>", JSON_OPTIONS)
    # A text that closes the array itself is found out by one more element put after it.
    alone = ~text.contains("]") | (F.size(elements(",null]")) == 2)
    return F.struct(elements("]").alias("all"), alone.alias("alone"))


def only_object(elements: Column) -> Column:
    """The JSON object that a text is; null for any other text, such as an object with text after it.

    The parser stops at the end of the first value. As an array's only element, the object must be all there is.
    """
    return F.when(elements["alone"] & (F.size(elements["all"]) == 1), elements["all"][0])


def json_object(text: Column, schema: str) -> Column:
    """The JSON object that a text is, read by ``schema``; null for any other text."""
    return only_object(json_elements(text, schema))


def parse_trade(value_text: Column) -> Column:
    """Struct of the nine trade fields; all null when the text is not a JSON object."""
    return json_object(value_text, TRADE_SCHEMA.simpleString())


STRING_FIELDS = ["event_id", "event_type", "symbol", "timestamp"]

# Parsed text that a non-string JSON value (number, boolean, object, array) would also produce.
LITERAL_LOOKING = r'^(-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$|true$|false$|"?[+-]?(NaN|INF|Infinity)"?$|\{|\[)'


_JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def _json_parts(depth: int) -> str:
    """Pattern of what an object holds: its strings, and nested objects up to a depth, are passed over whole."""
    nested = r"|\{(?:" + _json_parts(depth - 1) + r")*+\}" if depth else ""
    return r'[^{}"]++|' + _JSON_STRING + nested


def _quoted_in(value_text: Column, field: str) -> Column:
    """True when the value's own ``field``, not one of a nested object, is a JSON string."""
    return value_text.rlike(r"^\s*\{(?:" + _json_parts(5) + rf')*?"{field}"\s*:\s*"')


def string_field(parsed: Column, value_text: Column, field: str) -> Column:
    """A parsed string field, null when the JSON value was not a string.

    The parser renders a number, boolean, object or array as its text; only
    text that looks like such a literal is checked against the value text.
    """
    suspicious = parsed.rlike(LITERAL_LOOKING)
    return F.when(suspicious & ~_quoted_in(value_text, field), F.lit(None).cast("string")).otherwise(parsed)


def numeric_field(parsed: Column, value_text: Column, field: str) -> Column:
    """A parsed double field, null when the JSON value was a quoted non-finite string."""
    finite = ~F.isnan(parsed) & (F.abs(parsed) != F.lit(float("inf")))
    return F.when(parsed.isNull() | finite, parsed).when(_quoted_in(value_text, field), F.lit(None)).otherwise(parsed)


def typed_field(parsed_struct: Column, value_text: Column, field: str) -> Column:
    """One field of ``parse_trade`` output with JSON types enforced."""
    parsed = parsed_struct[field]
    if field in STRING_FIELDS:
        return string_field(parsed, value_text, field)
    if field in NUMERIC_FIELDS:
        return numeric_field(parsed, value_text, field)
    return parsed


def bare_non_finite(json_text: Column) -> Column:
    """Write quoted NaN / Infinity numbers of a generated trade JSON as bare tokens."""
    return F.regexp_replace(json_text, r',"(price|quantity)":"(NaN|Infinity|-Infinity)"', ',"$1":$2')


def instant_from_text(text: Column) -> Column:
    """Timestamp from ISO-8601 text with an offset; any other text gives null."""
    return F.when(text.rlike(ISO_INSTANT), F.try_to_timestamp(text))


def instant_to_text(ts: Column) -> Column:
    """The producer's text form of an instant, always six fraction digits."""
    return F.date_format(ts, TIMESTAMP_TEXT_FORMAT)
