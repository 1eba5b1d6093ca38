"""Trade aggregates over the whole stored topic history (batch form).

Every window appears: there is no watermark in batch. These are the
history/backfill counterparts of the streaming tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstream.operators import bars
from tickstream.operators.parse import parse_events, trades, trades_on_exchange_time
from tickstream.sources.tables import wire_records


def parsed_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic record decoded into the trade schema, nothing dropped."""
    return parse_events(wire_records(spark, folder))


def history_trades(spark: SparkSession, folder: str) -> DataFrame:
    return trades(wire_records(spark, folder))


def trade_metrics(spark: SparkSession, folder: str, length: str = bars.ONE_MINUTE) -> DataFrame:
    return bars.trade_metrics(history_trades(spark, folder), length)


def hourly_trade_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return bars.trade_metrics(history_trades(spark, folder), "1 hour")


def exchange_time_metrics(spark: SparkSession, folder: str, length: str = bars.ONE_MINUTE) -> DataFrame:
    return bars.trade_metrics(trades_on_exchange_time(wire_records(spark, folder)), length)


def price_changes(spark: SparkSession, folder: str, length: str = bars.FIVE_MINUTES) -> DataFrame:
    return bars.price_changes(history_trades(spark, folder), length)


def buy_sell_pressure(spark: SparkSession, folder: str, length: str = bars.ONE_MINUTE) -> DataFrame:
    return bars.buy_sell_pressure(history_trades(spark, folder), length)


def ohlc_candles(spark: SparkSession, folder: str, length: str = bars.FIVE_MINUTES) -> DataFrame:
    return bars.ohlc_candles(history_trades(spark, folder), length)


def price_returns(spark: SparkSession, folder: str, length: str = bars.ONE_MINUTE) -> DataFrame:
    return bars.price_returns(history_trades(spark, folder), length)


def big_price_moves(spark: SparkSession, folder: str, threshold_pct: float = 2.0) -> DataFrame:
    return bars.big_price_moves(history_trades(spark, folder), threshold_pct)


def net_pressure(spark: SparkSession, folder: str, length: str = bars.ONE_MINUTE) -> DataFrame:
    return bars.net_pressure(history_trades(spark, folder), length)


def vwap_bars(spark: SparkSession, folder: str, length: str = bars.ONE_MINUTE) -> DataFrame:
    return bars.vwap_bars(history_trades(spark, folder), length)


def price_volatility(spark: SparkSession, folder: str, length: str = bars.FIVE_MINUTES) -> DataFrame:
    return bars.price_volatility(history_trades(spark, folder), length)


def session_activity(spark: SparkSession, folder: str) -> DataFrame:
    return bars.session_activity(history_trades(spark, folder))


def daily_symbol_summary(spark: SparkSession, folder: str) -> DataFrame:
    return bars.daily_symbol_summary(history_trades(spark, folder))


# Reference SQL (DuckDB, tables registered as views by name) stating what the
# batch trade tables return; tests compare the Spark plans against it.
TRADES_SQL = r"""
WITH raw AS (SELECT *, try(decode(value)) AS v FROM wire_records),
parsed AS (
  SELECT
    topic, "partition", "offset", "timestamp" AS arrival_ts,
    CASE WHEN json_type(v, '$.event_id') = 'VARCHAR' THEN v ->> '$.event_id' END AS event_id,
    CASE WHEN json_type(v, '$.symbol') = 'VARCHAR' THEN v ->> '$.symbol' END AS symbol,
    CASE WHEN json_type(v, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN CAST(v ->> '$.price' AS DOUBLE) END AS price,
    CASE WHEN json_type(v, '$.quantity') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN CAST(v ->> '$.quantity' AS DOUBLE) END AS quantity,
    CASE WHEN json_type(v, '$.trade_time') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(v ->> '$.trade_time' AS BIGINT) END AS trade_time,
    CASE WHEN json_type(v, '$.trade_id') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(v ->> '$.trade_id' AS BIGINT) END AS trade_id,
    CASE WHEN json_type(v, '$.buyer_is_maker') = 'BOOLEAN'
         THEN CAST(v ->> '$.buyer_is_maker' AS BOOLEAN) END AS buyer_is_maker,
    CASE WHEN json_type(v, '$.timestamp') = 'VARCHAR'
          AND regexp_full_match(v ->> '$.timestamp',
                '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
         THEN timezone('UTC', CAST(v ->> '$.timestamp' AS TIMESTAMPTZ)) END AS event_time
  FROM raw
  WHERE v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT'
),
trades AS (SELECT * FROM parsed WHERE event_time IS NOT NULL)
"""


def _bars_sql(length: str, measures: str, keys: str = "symbol") -> str:
    bucket = f"time_bucket(INTERVAL '{length}', event_time, TIMESTAMP '1970-01-01')"
    return (
        TRADES_SQL
        + f"""
SELECT {bucket} AS window_start, {bucket} + INTERVAL '{length}' AS window_end, {keys}, {measures}
FROM trades GROUP BY ALL
"""
    )


TRADE_METRICS_MEASURES = (
    "count(*) AS trade_count, sum(quantity) AS total_volume, avg(price) AS avg_price, "
    "min(price) AS low_price, max(price) AS high_price"
)
TRADE_METRICS_SQL = _bars_sql("1 minute", TRADE_METRICS_MEASURES)
HOURLY_TRADE_METRICS_SQL = _bars_sql("1 hour", TRADE_METRICS_MEASURES)
PRICE_CHANGES_SQL = _bars_sql(
    "5 minutes",
    "min(price) AS open_price, max(price) AS high_price, min(price) AS low_price, avg(price) AS close_price, "
    "sum(quantity) AS volume, count(*) AS trade_count",
)
BUY_SELL_PRESSURE_SQL = _bars_sql(
    "1 minute", "count(*) AS count, sum(quantity) AS volume", keys="symbol, buyer_is_maker"
)
VWAP_BARS_SQL = _bars_sql(
    "1 minute",
    "sum(price * quantity) FILTER (WHERE price IS NOT NULL AND quantity IS NOT NULL) "
    "/ nullif(sum(quantity) FILTER (WHERE price IS NOT NULL AND quantity IS NOT NULL), 0) AS vwap, "
    "sum(quantity) AS volume, count(*) AS trade_count",
)
NET_PRESSURE_SQL = (
    "SELECT window_start, window_end, symbol, buy_volume, sell_volume, unknown_volume, "
    "(buy_volume - sell_volume) / nullif(buy_volume + sell_volume, 0) AS imbalance, trade_count FROM ("
    + _bars_sql(
        "1 minute",
        "sum(CASE WHEN buyer_is_maker = false THEN coalesce(quantity, 0) ELSE 0 END) AS buy_volume, "
        "sum(CASE WHEN buyer_is_maker = true THEN coalesce(quantity, 0) ELSE 0 END) AS sell_volume, "
        "sum(CASE WHEN buyer_is_maker IS NULL THEN coalesce(quantity, 0) ELSE 0 END) AS unknown_volume, "
        "count(*) AS trade_count",
    )
    + ")"
)


# First and last priced trade of a group: earliest / latest by (event_time, trade_id), a missing
# trade_id first, remaining ties by price.
_ORDER = "(event_time, trade_id IS NOT NULL, coalesce(trade_id, 0), price)"
OPEN_SQL = f"arg_min(price, {_ORDER}) FILTER (WHERE price IS NOT NULL)"
CLOSE_SQL = f"arg_max(price, {_ORDER}) FILTER (WHERE price IS NOT NULL)"

OHLC_CANDLES_SQL = _bars_sql(
    "5 minutes",
    f"{OPEN_SQL} AS open_price, max(price) AS high_price, min(price) AS low_price, {CLOSE_SQL} AS close_price, "
    "sum(quantity) AS volume, count(*) AS trade_count",
)

PRICE_RETURNS_SQL = (
    "SELECT window_start, window_end, symbol, open_price, close_price, close_price - open_price AS price_change, "
    "CASE WHEN open_price <> 0 THEN (close_price - open_price) * 100.0 / open_price END AS price_change_pct FROM ("
    + _bars_sql("1 minute", f"{OPEN_SQL} AS open_price, {CLOSE_SQL} AS close_price")
    + ")"
)

BIG_PRICE_MOVES_SQL = (
    "SELECT window_start, window_end, symbol, open_price, close_price, price_change_pct FROM ("
    + PRICE_RETURNS_SQL
    + ") WHERE abs(price_change_pct) > 2"
)

PRICE_VOLATILITY_SQL = (
    "SELECT window_start, window_end, symbol, price_stddev, mean_price, "
    "CASE WHEN mean_price <> 0 THEN price_stddev * 100.0 / mean_price END AS relative_stddev_pct, trade_count FROM ("
    + _bars_sql("5 minutes", "stddev_samp(price) AS price_stddev, avg(price) AS mean_price, count(*) AS trade_count")
    + ")"
)

DAILY_SYMBOL_SUMMARY_SQL = (
    TRADES_SQL
    + f"""
SELECT CAST(event_time AS DATE) AS day, symbol, {OPEN_SQL} AS open_price, max(price) AS high_price,
       min(price) AS low_price, {CLOSE_SQL} AS close_price, sum(quantity) AS volume, count(*) AS trade_count,
       sum(price * quantity) FILTER (WHERE price IS NOT NULL AND quantity IS NOT NULL)
         / nullif(sum(quantity) FILTER (WHERE price IS NOT NULL AND quantity IS NOT NULL), 0) AS vwap
FROM trades GROUP BY ALL
"""
)

EXCHANGE_TIME_METRICS_SQL = TRADES_SQL.replace(
    "trades AS (SELECT * FROM parsed WHERE event_time IS NOT NULL)",
    "trades AS (SELECT * EXCLUDE (event_time), make_timestamp(trade_time * 1000) AS event_time "
    "FROM parsed WHERE trade_time IS NOT NULL)",
) + (
    "SELECT time_bucket(INTERVAL '1 minute', event_time, TIMESTAMP '1970-01-01') AS window_start, "
    "time_bucket(INTERVAL '1 minute', event_time, TIMESTAMP '1970-01-01') + INTERVAL '1 minute' AS window_end, "
    "symbol, " + TRADE_METRICS_MEASURES + " FROM trades GROUP BY ALL"
)
