"""Mends rejected trade values whose numbers or time came in another form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.functions.trade_json import REQUIRED_FIELDS, TRADE_FIELDS, instant_from_text, json_object, parse_trade, typed_field

RECORD = ["topic", "partition", "offset"]
REPAIRED_COLUMNS = [*RECORD, "event_id", "event_type", "symbol", "price", "quantity", "trade_time", "buyer_is_maker", "trade_id", "event_time"]

#: Texts that hold exactly a JSON number, and those of them without a fraction or an exponent.
NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
WHOLE_NUMBER = r"\A-?(0|[1-9][0-9]*)\z"
#: Seconds since 1970, with up to six digits of a fraction.
EPOCH_SECONDS = r"\A[0-9]+(\.[0-9]{1,6})?\z"
END_OF_9999 = 253_402_300_800

QUOTED_NUMBERS = {"price": (NUMBER, "double"), "quantity": (NUMBER, "double"), "trade_time": (WHOLE_NUMBER, "long"), "trade_id": (WHOLE_NUMBER, "long")}


def epoch_time(text: Column) -> Column:
    """The time that a text of epoch seconds gives, within the years 1970 to 9999."""
    seconds = F.when(text.rlike(EPOCH_SECONDS), text.try_cast("decimal(38,6)"))
    return F.when(seconds < END_OF_9999, F.timestamp_micros((seconds * 1_000_000).cast("long")))


def repaired_trades(quarantined: DataFrame) -> DataFrame:
    """The quarantined records that become valid trades once their numbers and time are mended.

    ``quarantined``: topic, partition, offset and value (text). A number given as text is read as that number, and a
    timestamp of epoch seconds as that time. Everything else must be valid as it is.
    """
    text = F.col("value")
    raw, typed = json_object(text, "map<string,string>"), parse_trade(text)
    read = quarantined.select(F.inline(F.array(F.struct(*RECORD, raw.alias("raw"), typed.alias("t"), text.alias("text")))))
    given = lambda field: F.try_element_at("raw", F.lit(field))

    def value(field: str) -> Column:
        valid = typed_field(F.col("t"), F.col("text"), field)
        if field not in QUOTED_NUMBERS:
            return valid
        # A number of the right form that isn't in quotes was read already, unless it is too large.
        form, kind = QUOTED_NUMBERS[field]
        return F.coalesce(valid, F.when(given(field).rlike(form), given(field).try_cast(kind)))

    mended = read.select(*RECORD, "raw", *[value(f).alias(f) for f in TRADE_FIELDS])
    mended = mended.withColumn("event_time", F.coalesce(instant_from_text(F.col("timestamp")), epoch_time(F.col("timestamp"))))
    fits = F.col("event_time").isNotNull()
    for field in TRADE_FIELDS:
        fits = fits & (F.col(field).isNotNull() if field in REQUIRED_FIELDS else F.col(field).isNotNull() | given(field).isNull())
    return mended.where(fits).select(*REPAIRED_COLUMNS)
