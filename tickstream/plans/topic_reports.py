"""Batch reports over the stored topic: delivery, lateness, rejects, drift and market analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstream.operators import arrival, feed, learned, market, offsets, partitioning, progress, signals, topic
from tickstream.operators.parse import decode, trades
from tickstream.plans.trade_history import CLOSE_SQL, TRADES_SQL
from tickstream.sources.tables import feed_messages, offset_commits, wire_records


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return wire_records(spark, folder)


def _trades(spark: SparkSession, folder: str) -> DataFrame:
    return trades(_records(spark, folder))


def topic_offsets(spark: SparkSession, folder: str) -> DataFrame:
    return topic.topic_offsets(_records(spark, folder))


def archive_delay(spark: SparkSession, folder: str) -> DataFrame:
    return offsets.archive_delay(_records(spark, folder), offset_commits(spark, folder))


def consumer_lag_by_partition(spark: SparkSession, folder: str) -> DataFrame:
    return offsets.consumer_lag(_records(spark, folder), offset_commits(spark, folder))


def plan_topic_partitions(spark: SparkSession, folder: str) -> DataFrame:
    return partitioning.plan_topic_partitions(_records(spark, folder))


def compare_exchange_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The topic's trades against those of the exchange feed as landed."""
    return signals.compare_exchange_prices(decode(_records(spark, folder)), feed.normalize_trades(feed_messages(spark, folder)))


def backtest_pressure_signal(spark: SparkSession, folder: str) -> DataFrame:
    return signals.backtest_pressure_signal(_trades(spark, folder))


def backtest_rsi_strategy(spark: SparkSession, folder: str) -> DataFrame:
    return signals.backtest_rsi_strategy(_trades(spark, folder))


def price_correlations(spark: SparkSession, folder: str) -> DataFrame:
    return signals.price_correlations(_trades(spark, folder))


def partition_load(spark: SparkSession, folder: str) -> DataFrame:
    return topic.partition_load(_records(spark, folder))


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    return topic.schema_drift(_records(spark, folder))


def quarantine_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return topic.quarantine_rejects(_records(spark, folder))


def parse_failure_report(spark: SparkSession, folder: str) -> DataFrame:
    return topic.parse_failure_report(_records(spark, folder))


def watermark_trades(spark: SparkSession, folder: str, delay: str = "1 minute") -> DataFrame:
    return arrival.watermark_trades(_records(spark, folder), delay)


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    return arrival.late_arrival_profile(_records(spark, folder))


def dedupe_trades(spark: SparkSession, folder: str) -> DataFrame:
    return arrival.dedupe_trades(_records(spark, folder))


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return arrival.duplicate_deliveries(_records(spark, folder))


def largest_trades(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return market.largest_trades(arrival.dedupe_trades(_records(spark, folder)), k)


def trade_id_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return market.trade_id_gaps(decode(_records(spark, folder), with_key=False))


def stale_symbols(spark: SparkSession, folder: str) -> DataFrame:
    return market.stale_symbols(_trades(spark, folder))


def moving_average_prices(spark: SparkSession, folder: str) -> DataFrame:
    return market.moving_average_prices(_trades(spark, folder))


def rsi_indicator(spark: SparkSession, folder: str) -> DataFrame:
    return market.rsi_indicator(_trades(spark, folder))


def volume_spike_flags(spark: SparkSession, folder: str) -> DataFrame:
    return market.volume_spike_flags(_trades(spark, folder))


def symbol_volume_share(spark: SparkSession, folder: str) -> DataFrame:
    return market.symbol_volume_share(_trades(spark, folder))


def top_symbols_by_trades(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return market.top_symbols_by_trades(_trades(spark, folder), k)


def ingest_lag_stats(spark: SparkSession, folder: str) -> DataFrame:
    return market.ingest_lag_stats(_trades(spark, folder))


def ingest_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return market.ingest_lag_quantiles(_trades(spark, folder))


def approx_distinct_trades(spark: SparkSession, folder: str) -> DataFrame:
    return market.approx_distinct_trades(_trades(spark, folder))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return market.approx_price_quantiles(_trades(spark, folder))


def arrival_rate_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return learned.arrival_rate_forecast(_trades(spark, folder))


def price_anomaly_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return learned.price_anomaly_alerts(_trades(spark, folder))


def backlog_at_ceiling(spark: SparkSession, folder: str) -> DataFrame:
    return progress.backlog_at_ceiling(_records(spark, folder))


# Reference SQL (DuckDB, tables registered as views by name) for the topic reports.
TOPIC_OFFSETS_SQL = """
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") + 1 AS next_offset, count(*) AS records,
       max("offset") + 1 - min("offset") - count(*) AS missing_offsets
FROM wire_records GROUP BY topic, "partition"
"""

PARTITION_LOAD_SQL = """
SELECT topic, "partition", hour, records, value_bytes, distinct_keys,
       records * 100.0 / sum(records) OVER (PARTITION BY topic, hour) AS share_pct
FROM (
  SELECT topic, "partition", date_trunc('hour', "timestamp") AS hour, count(*) AS records,
         CAST(sum(coalesce(octet_length(value), 0)) AS BIGINT) AS value_bytes,
         count(DISTINCT key) AS distinct_keys
  FROM wire_records GROUP BY ALL
)
"""

SYMBOL_VOLUME_SHARE_SQL = (
    TRADES_SQL
    + """
SELECT hour, symbol, trade_count, trade_count * 100.0 / sum(trade_count) OVER (PARTITION BY hour) AS share_pct
FROM (SELECT date_trunc('hour', event_time) AS hour, symbol, count(*) AS trade_count FROM trades GROUP BY ALL)
"""
)

TOP_SYMBOLS_BY_TRADES_SQL = (
    TRADES_SQL
    + """
SELECT hour, CAST(rank AS INTEGER) AS rank, symbol, trade_count FROM (
  SELECT hour, symbol, trade_count,
         row_number() OVER (PARTITION BY hour ORDER BY trade_count DESC, symbol COLLATE "C" ASC) AS rank
  FROM (SELECT date_trunc('hour', event_time) AS hour, symbol, count(*) AS trade_count
        FROM trades WHERE symbol IS NOT NULL GROUP BY ALL)
) WHERE rank <= 10
"""
)

INGEST_LAG_STATS_SQL = (
    TRADES_SQL
    + """
SELECT symbol, date_trunc('hour', event_time) AS hour, count(*) AS trades,
       min(lag_ms) AS min_lag_ms, avg(lag_ms) AS avg_lag_ms, max(lag_ms) AS max_lag_ms,
       count(*) FILTER (WHERE lag_ms < 0) AS negative_lags
FROM (SELECT *, epoch_us(event_time) / 1000.0 - trade_time AS lag_ms FROM trades WHERE trade_time IS NOT NULL)
GROUP BY ALL
"""
)

_MINUTE_CLOSES = f"""
closes AS (
  SELECT symbol, time_bucket(INTERVAL '1 minute', event_time, TIMESTAMP '1970-01-01') AS window_start,
         {CLOSE_SQL} AS close_price
  FROM trades GROUP BY ALL
),
kept AS (SELECT * FROM closes WHERE close_price IS NOT NULL)
"""

MOVING_AVERAGE_PRICES_SQL = (
    TRADES_SQL
    + ","
    + _MINUTE_CLOSES
    + """
SELECT symbol, window_start, close_price,
       avg(close_price) OVER w AS sma_5m, CAST(count(close_price) OVER w AS INTEGER) AS minutes
FROM kept
WINDOW w AS (PARTITION BY symbol ORDER BY window_start RANGE BETWEEN INTERVAL '4 minutes' PRECEDING AND CURRENT ROW)
"""
)

RSI_INDICATOR_SQL = (
    TRADES_SQL
    + ","
    + _MINUTE_CLOSES
    + """,
changes AS (
  SELECT *, close_price - lag(close_price) OVER (PARTITION BY symbol ORDER BY window_start) AS change FROM kept
),
sums AS (
  SELECT symbol, window_start, close_price,
         sum(greatest(change, 0)) OVER w AS gains, sum(greatest(-change, 0)) OVER w AS losses,
         count(change) OVER w AS n
  FROM changes
  WINDOW w AS (PARTITION BY symbol ORDER BY window_start ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
)
SELECT symbol, window_start, close_price,
       CASE WHEN n < 14 THEN NULL WHEN gains + losses = 0 THEN 50.0 ELSE gains * 100.0 / (gains + losses) END AS rsi_14
FROM sums
"""
)

VOLUME_SPIKE_FLAGS_SQL = (
    TRADES_SQL
    + """,
counts AS (
  SELECT symbol, time_bucket(INTERVAL '1 minute', event_time, TIMESTAMP '1970-01-01') AS window_start,
         count(*) AS trade_count
  FROM trades GROUP BY ALL
),
stats AS (
  SELECT *, avg(trade_count) OVER (PARTITION BY symbol) AS mean_count,
         stddev_pop(trade_count) OVER (PARTITION BY symbol) AS stddev_count
  FROM counts
)
SELECT symbol, window_start, trade_count, mean_count, stddev_count FROM stats
WHERE trade_count > mean_count + 3 * stddev_count
"""
)

DEDUPE_TRADES_SQL = (
    TRADES_SQL.replace("trades AS (SELECT * FROM parsed WHERE event_time IS NOT NULL)", "trades AS (SELECT * FROM parsed)")
    + """
SELECT symbol, trade_id, r.event_id AS event_id, r.price AS price, r.quantity AS quantity,
       r.trade_time AS trade_time, r.event_time AS event_time, r.buyer_is_maker AS buyer_is_maker,
       r.topic AS topic, r."partition" AS "partition", r."offset" AS "offset"
FROM (
  SELECT symbol, trade_id, arg_min(trades, (arrival_ts, "partition", "offset")) AS r
  FROM trades WHERE symbol IS NOT NULL AND trade_id IS NOT NULL GROUP BY ALL
)
"""
)

LARGEST_TRADES_SQL = (
    "SELECT symbol, CAST(rank AS INTEGER) AS rank, trade_id, quantity, price, event_time FROM ("
    "SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY quantity DESC, trade_id ASC) AS rank "
    "FROM (" + DEDUPE_TRADES_SQL + ") WHERE quantity IS NOT NULL) WHERE rank <= 10"
)

_ALL_PARSED = TRADES_SQL.replace(
    "trades AS (SELECT * FROM parsed WHERE event_time IS NOT NULL)", "trades AS (SELECT * FROM parsed)"
)

STALE_SYMBOLS_SQL = (
    TRADES_SQL
    + """
SELECT symbol, prev AS gap_start, event_time AS gap_end, epoch_us(event_time - prev) / 1e6 AS gap_seconds
FROM (
  SELECT symbol, event_time, lag(event_time) OVER (PARTITION BY symbol ORDER BY event_time) AS prev
  FROM (SELECT DISTINCT symbol, event_time FROM trades
        WHERE symbol IN ('BTCUSDT', 'ETHUSDT', 'BNBUSDT', 'ADAUSDT', 'SOLUSDT',
                         'XRPUSDT', 'DOTUSDT', 'DOGEUSDT', 'MATICUSDT', 'LINKUSDT'))
)
WHERE epoch_us(event_time - prev) > 300000000
"""
)

TRADE_ID_GAPS_SQL = (
    _ALL_PARSED
    + """
SELECT symbol, prev AS after_id, trade_id AS before_id, trade_id - prev - 1 AS missing
FROM (
  SELECT symbol, trade_id, lag(trade_id) OVER (PARTITION BY symbol ORDER BY trade_id) AS prev
  FROM (SELECT DISTINCT symbol, trade_id FROM trades WHERE symbol IS NOT NULL AND trade_id IS NOT NULL)
)
WHERE trade_id - prev > 1
"""
)

_SEEN_BEFORE = """
seen AS (
  SELECT *, max(event_time) OVER (ORDER BY arrival_ts, "partition", "offset"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_before
  FROM trades
),
tagged AS (
  SELECT *, time_bucket(INTERVAL '1 minute', event_time, TIMESTAMP '1970-01-01') AS window_start,
         seen_before - INTERVAL '1 minute' AS watermark
  FROM seen
)
"""

WATERMARK_TRADES_SQL = (
    _ALL_PARSED
    + ","
    + _SEEN_BEFORE
    + """
SELECT topic, "partition", "offset", symbol, trade_id, event_time, window_start, watermark
FROM tagged
WHERE event_time IS NOT NULL AND window_start + INTERVAL '1 minute' <= watermark
"""
)

LATE_ARRIVAL_PROFILE_SQL = (
    _ALL_PARSED
    + ","
    + _SEEN_BEFORE
    + """
SELECT date_trunc('hour', arrival_ts) AS hour, count(*) AS trades,
       count(*) FILTER (WHERE lag_s > 0) AS behind,
       count(*) FILTER (WHERE lag_s > 60) AS behind_over_1m,
       max(lag_s) FILTER (WHERE lag_s > 0) AS max_behind_seconds,
       count(*) FILTER (WHERE window_start + INTERVAL '1 minute' <= watermark) AS dropped
FROM (SELECT *, epoch_us(seen_before - event_time) / 1e6 AS lag_s FROM tagged WHERE event_time IS NOT NULL)
GROUP BY ALL
"""
)

DUPLICATE_DELIVERIES_SQL = (
    _ALL_PARSED.replace("topic, \"partition\", \"offset\", \"timestamp\" AS arrival_ts,",
                        "topic, \"partition\", \"offset\", \"timestamp\" AS arrival_ts, value,")
    + """,
ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY value ORDER BY arrival_ts, "partition", "offset") AS value_rank,
         CASE WHEN trade_id IS NOT NULL THEN row_number() OVER (
           PARTITION BY symbol, trade_id ORDER BY arrival_ts, "partition", "offset") END AS trade_rank
  FROM trades WHERE symbol IS NOT NULL
)
SELECT symbol, date_trunc('hour', arrival_ts) AS hour, count(*) AS records,
       count(*) FILTER (WHERE value_rank = 1 AND coalesce(trade_rank, 1) = 1) AS first_deliveries,
       count(*) FILTER (WHERE value_rank > 1) AS exact_repeats,
       count(*) FILTER (WHERE value_rank = 1 AND trade_rank > 1) AS replays
FROM ranked GROUP BY ALL
"""
)

QUARANTINE_REJECTS_SQL = r"""
WITH raw AS (SELECT topic, "partition", "offset", key, value, try(decode(value)) AS v FROM wire_records),
checked AS (
  SELECT *,
    CASE
      WHEN value IS NULL THEN 'null_value'
      WHEN NOT coalesce(CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' END, false) THEN 'invalid_json'
      WHEN coalesce(json_type(v, '$.event_id'), 'NULL') = 'NULL'
        OR coalesce(json_type(v, '$.event_type'), 'NULL') = 'NULL'
        OR coalesce(json_type(v, '$.symbol'), 'NULL') = 'NULL'
        OR coalesce(json_type(v, '$.price'), 'NULL') = 'NULL'
        OR coalesce(json_type(v, '$.quantity'), 'NULL') = 'NULL'
        OR coalesce(json_type(v, '$.trade_time'), 'NULL') = 'NULL'
        OR coalesce(json_type(v, '$.timestamp'), 'NULL') = 'NULL' THEN 'missing_field'
      WHEN json_type(v, '$.event_id') <> 'VARCHAR' OR json_type(v, '$.event_type') <> 'VARCHAR'
        OR json_type(v, '$.symbol') <> 'VARCHAR' OR json_type(v, '$.timestamp') <> 'VARCHAR'
        OR json_type(v, '$.price') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        OR json_type(v, '$.quantity') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        OR json_type(v, '$.trade_time') NOT IN ('BIGINT', 'UBIGINT')
        OR coalesce(json_type(v, '$.trade_id'), 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
        OR coalesce(json_type(v, '$.buyer_is_maker'), 'NULL') NOT IN ('NULL', 'BOOLEAN') THEN 'bad_type'
      WHEN NOT regexp_full_match(v ->> '$.timestamp',
             '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN 'bad_timestamp'
    END AS reason
  FROM raw
)
SELECT topic, "partition", "offset", try(decode(key)) AS key, v AS value, reason FROM checked WHERE reason IS NOT NULL
"""
