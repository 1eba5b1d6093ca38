"""Market analytics over trades and candles: indicators, rankings, gaps and lag statistics.

Per-symbol windows run over one-minute bars (bounded by the time span, not
by trade volume). Where raw trades of one symbol would have to be ordered,
the trades are first reduced per (symbol, bucket) so that a very hot symbol
never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstream.functions.time import hour_of, interval_micros
from tickstream.operators import bars

# The ten exchange pairs the service watches.
WATCHED_SYMBOLS = [
    "BTCUSDT",
    "ETHUSDT",
    "BNBUSDT",
    "ADAUSDT",
    "SOLUSDT",
    "XRPUSDT",
    "DOTUSDT",
    "DOGEUSDT",
    "MATICUSDT",
    "LINKUSDT",
]


def _minutes(col: str = "window_start") -> Column:
    return F.unix_micros(F.col(col))


def minute_closes(trades: DataFrame) -> DataFrame:
    candles = bars.ohlc_candles(trades, bars.ONE_MINUTE)
    return candles.where(F.col("close_price").isNotNull()).select("symbol", "window_start", "close_price")


def moving_average_prices(trades: DataFrame, span_minutes: int = 5) -> DataFrame:
    """Mean of a symbol's one-minute closes whose window starts in the trailing span."""
    closes = minute_closes(trades)
    frame = (
        Window.partitionBy("symbol")
        .orderBy(_minutes())
        .rangeBetween(-interval_micros(f"{span_minutes - 1} minutes"), 0)
    )
    return closes.select(
        "symbol",
        "window_start",
        "close_price",
        F.avg("close_price").over(frame).alias("sma_5m"),
        F.count("close_price").over(frame).cast("int").alias("minutes"),
    )


def rsi_indicator(trades: DataFrame, periods: int = 14) -> DataFrame:
    """Relative strength over the last ``periods`` close-to-close changes, plain sums."""
    closes = minute_closes(trades)
    by_time = Window.partitionBy("symbol").orderBy("window_start")
    change = F.col("close_price") - F.lag("close_price").over(by_time)
    frame = by_time.rowsBetween(-(periods - 1), 0)
    with_change = closes.withColumn("_change", change)
    gains = F.sum(F.greatest(F.col("_change"), F.lit(0.0))).over(frame)
    losses = F.sum(F.greatest(-F.col("_change"), F.lit(0.0))).over(frame)
    changes = F.count("_change").over(frame)
    rsi = F.when(changes < periods, F.lit(None).cast("double")).when(
        gains + losses == 0, F.lit(50.0)
    ).otherwise(gains * 100.0 / (gains + losses))
    return with_change.select("symbol", "window_start", "close_price", rsi.alias("rsi_14"))


def volume_spike_flags(trades: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """One-minute windows whose trade count exceeds the symbol's mean by more than ``sigmas`` deviations."""
    metrics = bars.trade_metrics(trades, bars.ONE_MINUTE).select("symbol", "window_start", "trade_count")
    stats = metrics.groupBy("symbol").agg(
        F.avg("trade_count").alias("mean_count"), F.stddev_pop("trade_count").alias("stddev_count")
    )
    joined = metrics.join(stats, metrics["symbol"].eqNullSafe(stats["symbol"])).drop(stats["symbol"])
    return joined.where(
        F.col("trade_count") > F.col("mean_count") + F.lit(sigmas) * F.col("stddev_count")
    ).select("symbol", "window_start", "trade_count", "mean_count", "stddev_count")


def hourly_counts(trades: DataFrame) -> DataFrame:
    return trades.groupBy(hour_of(F.col("event_time")).alias("hour"), "symbol").agg(
        F.count(F.lit(1)).alias("trade_count")
    )


def symbol_volume_share(trades: DataFrame) -> DataFrame:
    """Each symbol's trade count per hour and its percentage of the hour's trades."""
    counts = hourly_counts(trades)
    hour_total = F.sum("trade_count").over(Window.partitionBy("hour"))
    return counts.withColumn("share_pct", F.col("trade_count") * 100.0 / hour_total)


def top_symbols_by_trades(trades: DataFrame, k: int = 10) -> DataFrame:
    """The k most traded symbols of each hour; ties by symbol in code-point order."""
    counts = hourly_counts(trades.where(F.col("symbol").isNotNull()))
    rank = F.row_number().over(Window.partitionBy("hour").orderBy(F.desc("trade_count"), F.asc("symbol")))
    ranked = counts.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select("hour", F.col("rank").cast("int").alias("rank"), "symbol", "trade_count")


def largest_trades(deduped: DataFrame, k: int = 10) -> DataFrame:
    """The k largest trades by quantity per symbol (ties by trade id).

    The row_number filter lets Spark insert a per-partition group limit
    before the shuffle, so a hot symbol sends at most k rows per partition.
    """
    rows = deduped.where(F.col("quantity").isNotNull())
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc("quantity"), F.asc("trade_id")))
    ranked = rows.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select(
        "symbol", F.col("rank").cast("int").alias("rank"), "trade_id", "quantity", "price", "event_time"
    )


def _consecutive_gaps(points: DataFrame, key: str, value: Column, bucket_size: int) -> DataFrame:
    """Consecutive distinct values per key, found from per-bucket extremes plus in-bucket order.

    Returns key, prev, cur for every consecutive pair of distinct values.
    Pairs inside one bucket come from a window partitioned by (key, bucket);
    pairs that straddle buckets come from the bucket minima and maxima, one
    row per (key, bucket). No key is ever ordered whole in one task.
    """
    distinct = points.select(F.col(key), value.alias("_v")).where(F.col("_v").isNotNull()).distinct()
    distinct = distinct.withColumn("_b", F.floor(F.col("_v") / F.lit(bucket_size)))
    within = Window.partitionBy(key, "_b").orderBy("_v")
    inside = distinct.select(key, F.lag("_v").over(within).alias("prev"), F.col("_v").alias("cur")).where(
        F.col("prev").isNotNull()
    )
    extremes = distinct.groupBy(key, "_b").agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    across = extremes.select(
        key,
        F.lag("_hi").over(Window.partitionBy(key).orderBy("_b")).alias("prev"),
        F.col("_lo").alias("cur"),
    ).where(F.col("prev").isNotNull())
    return inside.unionByName(across)


def stale_symbols(trades: DataFrame, gap: str = "5 minutes", symbols: list[str] | None = None) -> DataFrame:
    """Silences of the watched pairs: consecutive trades more than ``gap`` apart.

    Two trades inside one bucket of length ``gap`` are never more than
    ``gap`` apart, so only the last trade of a bucket and the first of the
    next non-empty bucket can bound a silence. Trades are reduced to those
    per-bucket extremes by a grouped aggregation, and the ordered window runs
    over one row per (symbol, bucket).
    """
    watched = trades.where(F.col("symbol").isin(symbols or WATCHED_SYMBOLS))
    gap_us = interval_micros(gap)
    micros = F.unix_micros(F.col("event_time"))
    extremes = watched.groupBy("symbol", F.floor(micros / F.lit(gap_us)).alias("_b")).agg(
        F.min(micros).alias("_first"), F.max(micros).alias("_last")
    )
    pairs = extremes.select(
        "symbol",
        F.lag("_last").over(Window.partitionBy("symbol").orderBy("_b")).alias("_prev"),
        F.col("_first").alias("_cur"),
    )
    silences = pairs.where(F.col("_cur") - F.col("_prev") > gap_us)
    return silences.select(
        "symbol",
        F.timestamp_micros("_prev").alias("gap_start"),
        F.timestamp_micros("_cur").alias("gap_end"),
        ((F.col("_cur") - F.col("_prev")) / 1_000_000.0).alias("gap_seconds"),
    )


def trade_id_gaps(parsed: DataFrame, bucket_ids: int = 1 << 20) -> DataFrame:
    """Exchange trade ids missing between consecutive received ids of each symbol.

    ``missing`` is null where their number doesn't fit into 64 bits.
    """
    trade_id = F.col("trade_id")
    pairs = _consecutive_gaps(parsed.where(F.col("symbol").isNotNull()), "symbol", trade_id, bucket_ids)
    step = F.try_subtract("cur", "prev")
    gaps = pairs.where(step.isNull() | (step > 1))
    return gaps.select(
        "symbol",
        F.col("prev").alias("after_id"),
        F.col("cur").alias("before_id"),
        (step - 1).alias("missing"),
    )


def _lag_ms() -> Column:
    return F.unix_micros(F.col("event_time")) / 1000.0 - F.col("trade_time")


def ingest_lag_stats(trades: DataFrame) -> DataFrame:
    """Producer clock minus exchange time per symbol and hour: least, mean, largest, negatives."""
    lags = trades.where(F.col("trade_time").isNotNull()).withColumn("_lag", _lag_ms())
    return lags.groupBy("symbol", hour_of(F.col("event_time")).alias("hour")).agg(
        F.count(F.lit(1)).alias("trades"),
        F.min("_lag").alias("min_lag_ms"),
        F.avg("_lag").alias("avg_lag_ms"),
        F.max("_lag").alias("max_lag_ms"),
        F.count(F.when(F.col("_lag") < 0, 1)).alias("negative_lags"),
    )


# Relative rank error of percentile_approx is 1 / accuracy; 10,000 is well inside 1%.
QUANTILE_ACCURACY = 10_000


def ingest_lag_quantiles(trades: DataFrame) -> DataFrame:
    """Approximate p50, p90, p99 of trade-to-ingest lag per symbol and UTC day."""
    lags = trades.where(F.col("trade_time").isNotNull()).withColumn("_lag", _lag_ms())
    q = F.percentile_approx("_lag", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = lags.groupBy("symbol", F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("trades"), q.alias("_q")
    )
    return out.select(
        "symbol", "day", "trades", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])]
    )


def approx_price_quantiles(trades: DataFrame) -> DataFrame:
    """Approximate median and 95th percentile of price per symbol and hour."""
    priced = trades.where(F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.5, 0.95], QUANTILE_ACCURACY)
    out = priced.groupBy("symbol", hour_of(F.col("event_time")).alias("hour")).agg(
        F.count(F.lit(1)).alias("trades"), q.alias("_q")
    )
    return out.select("symbol", "hour", "trades", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def approx_distinct_trades(trades: DataFrame) -> DataFrame:
    """Estimated distinct trade ids per symbol and hour next to the exact record count.

    One theta sketch per group: exact up to its 16,384 entries, within about 1% beyond.
    """
    sketch = F.theta_sketch_agg("trade_id", 14)
    return trades.groupBy("symbol", hour_of(F.col("event_time")).alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("long").alias("distinct_trades"),
    )