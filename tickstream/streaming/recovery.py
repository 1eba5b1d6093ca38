"""Finds trades that the exchange feed delivered but the topic never got, and publishes them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.functions.trade_json import TRADE_FIELDS
from tickstream.operators.feed import normalize_trades, watched_only
from tickstream.operators.parse import decode


def lost_trades(frames: DataFrame, records: DataFrame) -> DataFrame:
    """The watched trades among landed ``frames`` that none of the topic's ``records`` holds, one row each.

    A trade is known by its symbol, in upper case, and its trade_id. Of several messages with it, the one that landed first
    counts, and of those the smallest text. Trades without a trade_id, or with a price or quantity that isn't finite, can't
    be recovered. Only symbols and ids of the topic take part in the join.
    """
    finite = lambda c: ~F.isnan(c) & (F.abs(c) < float("inf"))
    landed = watched_only(normalize_trades(frames, keep=("received_at", "message"))).where(
        F.col("trade_id").isNotNull() & finite("price") & finite("quantity")
    )
    name = F.upper("symbol").alias("name")
    first = landed.groupBy(name, F.col("trade_id").alias("id")).agg(
        F.min_by(F.struct(*TRADE_FIELDS), F.struct("received_at", "message")).alias("trade")
    )
    there = decode(records, with_key=False).where("symbol IS NOT NULL AND trade_id IS NOT NULL")
    there = there.select(name, F.col("trade_id").alias("id")).distinct()
    return first.join(there, ["name", "id"], "left_anti").select("trade.*")
