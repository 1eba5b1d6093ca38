"""Windowed trade aggregates per symbol.

Every operator takes trades (parsed rows with an event time) and returns
one row per epoch-aligned tumbling window [start, end) and symbol. They run
unchanged on batch or streaming input: on a stream the caller sets the
watermark first, and the ``window`` struct lets Spark evict closed windows.
Each aggregate is one partial and one final aggregation around a single
exchange on (window, symbol), so partial aggregation absorbs hot symbols
before the shuffle. Plain measures run hash-based; first/last-trade
measures order by a struct, which Spark runs sort-based.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.functions.candles import close_price, open_price, vwap

ONE_MINUTE = "1 minute"
FIVE_MINUTES = "5 minutes"


def windowed(trades: DataFrame, length: str, keys: list[str], aggs: list[Column]) -> DataFrame:
    grouped = trades.groupBy(F.window("event_time", length).alias("w"), *keys).agg(*aggs)
    return grouped.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        *[c for c in grouped.columns if c != "w"],
    )


def additive_measures() -> list[Column]:
    """Measures of trades from which those of longer windows, or of more trades, can be added up (see ``added_up``)."""
    return [
        F.count("*").alias("trade_count"),
        F.sum("quantity").alias("total_volume"),
        F.count("price").alias("priced"),
        F.sum("price").alias("price_sum"),
        F.min("price").alias("low_price"),
        F.max("price").alias("high_price"),
    ]


def added_up() -> list[Column]:
    """The additive measures of several rows that have them."""
    sums = [F.sum(c).alias(c) for c in ("trade_count", "total_volume", "priced", "price_sum")]
    return [*sums, F.min("low_price").alias("low_price"), F.max("high_price").alias("high_price")]


def mean_price() -> Column:
    return F.try_divide("price_sum", "priced")


def trade_metrics(trades: DataFrame, length: str = ONE_MINUTE) -> DataFrame:
    """trade_count (null prices included), total_volume, avg_price, low_price, high_price."""
    return windowed(
        trades,
        length,
        ["symbol"],
        [
            F.count(F.lit(1)).alias("trade_count"),
            F.sum("quantity").alias("total_volume"),
            F.avg("price").alias("avg_price"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
        ],
    )


def price_changes(trades: DataFrame, length: str = FIVE_MINUTES) -> DataFrame:
    """The legacy candle table: open is the lowest price and close the mean price."""
    return windowed(
        trades,
        length,
        ["symbol"],
        [
            F.min("price").alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            F.avg("price").alias("close_price"),
            F.sum("quantity").alias("volume"),
            F.count(F.lit(1)).alias("trade_count"),
        ],
    )


def buy_sell_pressure(trades: DataFrame, length: str = ONE_MINUTE) -> DataFrame:
    """count and volume per aggressor flag; a null flag is its own group."""
    return windowed(
        trades,
        length,
        ["symbol", "buyer_is_maker"],
        [F.count(F.lit(1)).alias("count"), F.sum("quantity").alias("volume")],
    )


def ohlc_candles(trades: DataFrame, length: str = FIVE_MINUTES) -> DataFrame:
    """True candles: open and close from the first and last priced trade."""
    return windowed(
        trades,
        length,
        ["symbol"],
        [
            open_price().alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            close_price().alias("close_price"),
            F.sum("quantity").alias("volume"),
            F.count(F.lit(1)).alias("trade_count"),
        ],
    )


def price_returns(trades: DataFrame, length: str = ONE_MINUTE) -> DataFrame:
    """open, close, close - open and its percentage of open (null for a null or zero open)."""
    bars = windowed(
        trades,
        length,
        ["symbol"],
        [open_price().alias("open_price"), close_price().alias("close_price")],
    )
    return with_change(bars)


def with_change(bars: DataFrame) -> DataFrame:
    change = F.col("close_price") - F.col("open_price")
    return bars.withColumn("price_change", change).withColumn(
        "price_change_pct", F.try_divide(change * 100.0, F.col("open_price"))
    )


def big_price_moves(trades: DataFrame, threshold_pct: float = 2.0, length: str = ONE_MINUTE) -> DataFrame:
    """Windows whose open-to-close move exceeds the threshold in either direction."""
    moves = price_returns(trades, length)
    return moves.where(F.abs(F.col("price_change_pct")) > F.lit(threshold_pct)).select(
        "window_start", "window_end", "symbol", "open_price", "close_price", "price_change_pct"
    )


def side_volumes() -> list[Column]:
    """Quantity of aggressive buys (flag false), sells (true) and trades of an unknown side (null)."""
    side, quantity = F.col("buyer_is_maker"), F.coalesce(F.col("quantity"), F.lit(0.0))
    sides = {"buy_volume": side == F.lit(False), "sell_volume": side == F.lit(True), "unknown_volume": side.isNull()}
    return [F.sum(F.when(cond, quantity).otherwise(F.lit(0.0))).alias(name) for name, cond in sides.items()]


def imbalance() -> Column:
    """(buys - sells) / (buys + sells), from -1 to 1; null without either."""
    buy, sell = F.col("buy_volume"), F.col("sell_volume")
    return F.try_divide(buy - sell, buy + sell)


def net_pressure(trades: DataFrame, length: str = ONE_MINUTE) -> DataFrame:
    """Aggressive buy, sell and unknown-side volume, and their imbalance."""
    bars = windowed(trades, length, ["symbol"], [*side_volumes(), F.count(F.lit(1)).alias("trade_count")])
    volumes = ["buy_volume", "sell_volume", "unknown_volume"]
    return bars.select("window_start", "window_end", "symbol", *volumes, imbalance().alias("imbalance"), "trade_count")


def vwap_bars(trades: DataFrame, length: str = ONE_MINUTE) -> DataFrame:
    """Volume-weighted average price, traded quantity and trade count."""
    return windowed(
        trades,
        length,
        ["symbol"],
        [vwap().alias("vwap"), F.sum("quantity").alias("volume"), F.count(F.lit(1)).alias("trade_count")],
    )


def price_volatility(trades: DataFrame, length: str = FIVE_MINUTES) -> DataFrame:
    """Sample standard deviation of prices, their mean, and the deviation as a percentage of the mean."""
    bars = windowed(
        trades,
        length,
        ["symbol"],
        [
            F.stddev_samp("price").alias("price_stddev"),
            F.avg("price").alias("mean_price"),
            F.count(F.lit(1)).alias("trade_count"),
        ],
    )
    return bars.select(
        "window_start",
        "window_end",
        "symbol",
        "price_stddev",
        "mean_price",
        F.try_divide(F.col("price_stddev") * 100.0, F.col("mean_price")).alias("relative_stddev_pct"),
        "trade_count",
    )


def daily_symbol_summary(trades: DataFrame) -> DataFrame:
    """Per UTC day and symbol: open, high, low, close, volume, trade count and VWAP."""
    return trades.groupBy(F.to_date("event_time").alias("day"), "symbol").agg(
        open_price().alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        close_price().alias("close_price"),
        F.sum("quantity").alias("volume"),
        F.count(F.lit(1)).alias("trade_count"),
        vwap().alias("vwap"),
    )


def session_activity(trades: DataFrame, gap: str = "2 minutes") -> DataFrame:
    """Bursts of trading per symbol: session windows that close after ``gap`` without a trade.

    One row per (symbol, session): start, end (last trade + gap), trade count,
    traded quantity, and the session's length in seconds.
    """
    sessions = trades.groupBy("symbol", F.session_window("event_time", gap).alias("s")).agg(
        F.count(F.lit(1)).alias("trade_count"),
        F.sum("quantity").alias("volume"),
        F.min("event_time").alias("_first"),
        F.max("event_time").alias("_last"),
    )
    return sessions.select(
        "symbol",
        F.col("s.start").alias("session_start"),
        F.col("s.end").alias("session_end"),
        "trade_count",
        "volume",
        ((F.unix_micros("_last") - F.unix_micros("_first")) / 1_000_000.0).alias("active_seconds"),
    )
