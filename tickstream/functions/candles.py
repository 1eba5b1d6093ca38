"""First and last trade of a group, independent of row order.

The first trade is the earliest by (event_time, trade_id) with a null
trade_id sorting before any id; trades without a price are skipped. Any
remaining tie takes the lowest price for the open and the highest for the
close. One ordering struct gives both: ``min_by`` reads the open and
``max_by`` the close.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _trade_order() -> Column:
    price = F.col("price")
    trade_id = F.col("trade_id")
    return F.when(
        price.isNotNull(),
        F.struct(F.col("event_time"), trade_id.isNotNull(), trade_id, price),
    )


def open_price() -> Column:
    return F.min_by(F.col("price"), _trade_order())


def close_price() -> Column:
    return F.max_by(F.col("price"), _trade_order())


def vwap() -> Column:
    """sum(price * quantity) / sum(quantity) over trades with both; null if that sum is 0."""
    both = F.col("price").isNotNull() & F.col("quantity").isNotNull()
    notional = F.sum(F.when(both, F.col("price") * F.col("quantity")))
    weight = F.sum(F.when(both, F.col("quantity")))
    return F.try_divide(notional, weight)
