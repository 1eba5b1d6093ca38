"""Trading signals judged over the whole history: arbitrage, pressure, relative strength, symbols that move together."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.operators import bars, market
from tickstream.session import checkpointed

#: Exchange times from 1970 to the end of 9999, in milliseconds.
LAST_MS = 253_402_300_800_000
#: Symbols in a tile of the correlation matrix.
TILE = 1024


def price_ranges(trades: DataFrame, length: str = bars.ONE_MINUTE) -> DataFrame:
    """Lowest and highest price per window of exchange time and symbol, symbols trimmed and in upper case.

    Trades without a symbol, a time within years 1970 to 9999, or a positive finite price are left out.
    """
    symbol, price = F.upper(F.trim("symbol")), F.col("price")
    known = trades.where(
        (symbol != "") & F.col("trade_time").between(0, LAST_MS - 1) & (price > 0) & ~F.isnan(price) & (price < float("inf"))
    )
    timed = known.select(symbol.alias("symbol"), "price", F.timestamp_millis("trade_time").alias("event_time"))
    return bars.windowed(timed, length, ["symbol"], [F.min("price").alias("low"), F.max("price").alias("high")])


def compare_exchange_prices(first: DataFrame, second: DataFrame, length: str = bars.ONE_MINUTE) -> DataFrame:
    """Windows in which two exchanges traded a symbol, and whether one of them was cheaper throughout.

    ``buy_at`` names it, and ``gap_pct`` is by how much the other's lowest price was above its highest. Each side is
    reduced to one row per window before they meet.
    """
    a = price_ranges(first, length).select("window_start", "symbol", F.col("low").alias("first_low"), F.col("high").alias("first_high"))
    b = price_ranges(second, length).select("window_start", "symbol", F.col("low").alias("second_low"), F.col("high").alias("second_high"))
    buy_at = F.when(F.col("first_high") < F.col("second_low"), "first").when(F.col("second_high") < F.col("first_low"), "second")
    gap = (
        F.when(F.col("buy_at") == "first", F.col("second_low") / F.col("first_high"))
        .when(F.col("buy_at") == "second", F.col("first_low") / F.col("second_high"))
        .otherwise(1.0)
    )
    return a.join(b, ["window_start", "symbol"]).withColumn("buy_at", buy_at).withColumn("gap_pct", 100 * (gap - 1))


def backtest_pressure_signal(trades: DataFrame) -> DataFrame:
    """Whether a minute's imbalance of buyers and sellers foretells the symbol's price move in the next minute.

    Only minutes that follow one another are paired. Per symbol: pairs, the correlation of imbalance and next return (null
    where either never varies), and how often both had the same sign, of the pairs in which neither is 0.
    """
    minutes = bars.windowed(trades, bars.ONE_MINUTE, ["symbol"], [*bars.side_volumes(), bars.close_price().alias("close")])
    order = Window.partitionBy("symbol").orderBy("window_start")
    paired = minutes.select(
        "symbol", "close", "window_end", bars.imbalance().alias("imbalance"),
        F.lead("window_start").over(order).alias("next_start"), F.lead("close").over(order).alias("next_close"),
    ).where("next_start = window_end AND close > 0 AND NOT isnan(close) AND next_close IS NOT NULL AND imbalance IS NOT NULL")
    moves = paired.withColumn("move", F.col("next_close") / F.col("close") - 1)
    varies = lambda c: F.min(c) < F.max(c)
    # F.corr would divide by zero where a side never varies.
    correlation = F.try_divide(F.covar_pop("imbalance", "move"), F.stddev_pop("imbalance") * F.stddev_pop("move"))
    told = F.when((F.col("imbalance") != 0) & (F.col("move") != 0), (F.signum("imbalance") == F.signum("move")).cast("double"))
    return moves.groupBy("symbol").agg(
        F.count("*").alias("pairs"),
        F.when(varies("imbalance") & varies("move"), correlation).alias("correlation"),
        F.avg(told).alias("hit_rate"),
    )


def backtest_rsi_strategy(trades: DataFrame, buy_below: float = 30, sell_above: float = 70) -> DataFrame:
    """Every round trip of a rule that buys a symbol at a low relative strength index and sells it at a high one.

    Of the minutes that say buy or sell, only those count that say otherwise than the one before; a first sell says nothing.
    """
    index = F.round("rsi_14", 6)
    side = F.when(index < buy_below, "buy").when(index > sell_above, "sell")
    signals = market.rsi_indicator(trades.where("symbol != ''")).withColumn("side", side).where("side IS NOT NULL")
    order = Window.partitionBy("symbol").orderBy("window_start")
    turns = signals.withColumn("before", F.lag("side", 1, "sell").over(order)).where("side != before")
    sold = lambda c: F.lead(c).over(order)
    trips = turns.select(
        "symbol", "side", F.col("window_start").alias("entry_time"), F.col("close_price").alias("entry_price"),
        sold("window_start").alias("exit_time"), sold("close_price").alias("exit_price"),
    )
    change = 100 * (F.try_divide("exit_price", "entry_price") - 1)
    return trips.where("side = 'buy'").drop("side").withColumn("return_pct", change)


def hourly_returns(trades: DataFrame) -> DataFrame:
    """symbol, hour and return: each hour's close against that of the hour just before, rounded to nine decimals."""
    hours = bars.windowed(trades.where("symbol != ''"), "1 hour", ["symbol"], [bars.close_price().alias("close")])
    order = Window.partitionBy("symbol").orderBy("window_start")
    known = hours.where("close IS NOT NULL").select(
        "symbol", "window_start", "close", F.lag("window_end").over(order).alias("end"), F.lag("close").over(order).alias("before")
    )
    return known.where("end = window_start AND before > 0 AND NOT isnan(before)").select(
        "symbol", F.col("window_start").alias("hour"), F.round(F.col("close") / F.col("before") - 1, 9).alias("return")
    )


def correlations(names: np.ndarray, a: np.ndarray, others: np.ndarray, b: np.ndarray) -> pa.Table:
    """Correlations of rows of ``a`` with rows of ``b`` over the columns that both have, for names in order.

    Columns without a value are NaN. Where one never varies over the shared columns, the correlation is null.
    """
    has_a, has_b = ~np.isnan(a), ~np.isnan(b)
    x, y, m, n = np.nan_to_num(a), np.nan_to_num(b), has_a.astype(float), has_b.astype(float)
    count = m @ n.T
    left, right = np.nonzero((count >= 2) & (names[:, None] < others[None, :]))
    count = count[left, right]
    mean_x, mean_y = (x @ n.T)[left, right] / count, (m @ y.T)[left, right] / count
    result = np.full(len(left), np.nan)
    step = 1 + 2_000_000 // max(1, a.shape[1])
    for start in range(0, len(left), step):  # deviations are from the pair's own means
        part = slice(start, start + step)
        i, j = left[part], right[part]
        both = has_a[i] & has_b[j]
        dx, dy = np.where(both, x[i] - mean_x[part, None], 0), np.where(both, y[j] - mean_y[part, None], 0)
        varies = lambda v: np.where(both, v, -np.inf).max(axis=1) > np.where(both, v, np.inf).min(axis=1)
        fits = varies(x[i]) & varies(y[j])
        with np.errstate(invalid="ignore", divide="ignore"):
            result[part] = np.where(fits, (dx * dy).sum(axis=1) / np.sqrt((dx**2).sum(axis=1) * (dy**2).sum(axis=1)), np.nan)
    return pa.table({
        "symbol_a": pa.array(names[left], pa.string()), "symbol_b": pa.array(others[right], pa.string()),
        "hours": pa.array(count.astype(np.int64)), "correlation": pa.array(np.clip(result, -1, 1), from_pandas=True),
    })


def price_correlations(trades: DataFrame) -> DataFrame:
    """The correlation of hourly price returns for every pair of symbols with at least two hours in common.

    The result has a row per pair. It is made as a matrix in tiles: each symbol's returns become one row, symbols are dealt
    into blocks, and a task compares two blocks.
    """
    hour = F.floor(F.unix_seconds("hour") / 3600)
    returns = checkpointed(hourly_returns(trades).withColumn("hour", hour))
    first, last, symbols = returns.agg(F.min("hour"), F.max("hour"), F.count_distinct("symbol")).first()
    hours, blocks = last - first + 1 if symbols else 0, -(-symbols // TILE) or 1
    at = (F.col("hour") - F.lit(first)).cast("int").alias("at")
    rows = returns.select("symbol", F.struct(at, "return").alias("r")).groupBy("symbol").agg(F.collect_list("r").alias("returns"))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    # Both sides come from one table; names of their own keep Catalyst from taking their columns for the same.
    left = rows.select(F.col("symbol").alias("a"), F.col("returns").alias("returns_a"), F.col("block").alias("i"), every.alias("j"))
    right = rows.select(F.col("symbol").alias("b"), F.col("returns").alias("returns_b"), every.alias("i"), F.col("block").alias("j"))

    def matrix(table: pa.Table, side: str) -> tuple[np.ndarray, np.ndarray]:
        values = np.full((len(table), hours), np.nan)
        for row, cells in zip(values, table.column(f"returns_{side}").to_pylist(), strict=True):
            for cell in cells:
                row[cell["at"]] = cell["return"]
        return np.array(table.column(side).to_pylist(), object), values

    def tile(a: pa.Table, b: pa.Table) -> pa.Table:
        return correlations(*matrix(a, "a"), *matrix(b, "b"))

    schema = "symbol_a string, symbol_b string, hours long, correlation double"
    return left.groupBy("i", "j").cogroup(right.groupBy("i", "j")).applyInArrow(tile, schema)
