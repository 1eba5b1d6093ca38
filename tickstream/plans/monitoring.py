"""Batch jobs over the service's telemetry: progress records, metric samples, meters and probes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstream.operators import health, meters, progress, telemetry
from tickstream.operators.feed import classify_messages as _classify
from tickstream.operators.feed import encode_trades as _encode
from tickstream.operators.feed import ingest_reconciliation as _reconcile
from tickstream.operators.feed import normalize_trades as _normalize
from tickstream.operators.feed import select_symbols as _select
from tickstream.sources.tables import (
    feed_messages,
    meter_events,
    metric_samples,
    probe_observations,
    query_progress,
)


def batch_progress(spark: SparkSession, folder: str) -> DataFrame:
    return progress.batch_progress(query_progress(spark, folder))


def failed_batches(spark: SparkSession, folder: str) -> DataFrame:
    return progress.failed_batches(query_progress(spark, folder))


def query_runs(spark: SparkSession, folder: str) -> DataFrame:
    return progress.query_runs(query_progress(spark, folder))


def processing_throughput(spark: SparkSession, folder: str) -> DataFrame:
    return progress.processing_throughput(query_progress(spark, folder))


def dedupe_metric_samples(spark: SparkSession, folder: str) -> DataFrame:
    return telemetry.dedupe_metric_samples(metric_samples(spark, folder))


def counter_rate(spark: SparkSession, folder: str) -> DataFrame:
    return telemetry.counter_rate(metric_samples(spark, folder))


def counter_resets(spark: SparkSession, folder: str) -> DataFrame:
    return telemetry.counter_resets(metric_samples(spark, folder))


def counter_totals(spark: SparkSession, folder: str) -> DataFrame:
    return telemetry.counter_totals(metric_samples(spark, folder))


def latest_gauge(spark: SparkSession, folder: str) -> DataFrame:
    return telemetry.latest_gauge(metric_samples(spark, folder))


def success_rate(spark: SparkSession, folder: str) -> DataFrame:
    return telemetry.success_rate(metric_samples(spark, folder))


def rate_summary(spark: SparkSession, folder: str) -> DataFrame:
    return telemetry.rate_summary(metric_samples(spark, folder))


def rate_by_label(spark: SparkSession, folder: str) -> DataFrame:
    return telemetry.rate_by_label(metric_samples(spark, folder))


def histogram_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return telemetry.histogram_quantiles(metric_samples(spark, folder), telemetry.BATCH_SIZE_BUCKETS)


def send_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return telemetry.histogram_quantiles(metric_samples(spark, folder), telemetry.SEND_LATENCY_BUCKETS)


def scrape_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return telemetry.scrape_gaps(metric_samples(spark, folder))


def event_counters(spark: SparkSession, folder: str) -> DataFrame:
    return meters.event_counters(meter_events(spark, folder))


def histogram_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return meters.histogram_buckets(meter_events(spark, folder))


def send_latency_report(spark: SparkSession, folder: str) -> DataFrame:
    return meters.send_latency_report(meter_events(spark, folder))


def deployment_health(spark: SparkSession, folder: str) -> DataFrame:
    return health.deployment_health(metric_samples(spark, folder), probe_observations(spark, folder))


def overall_health(spark: SparkSession, folder: str) -> DataFrame:
    return health.overall_health(metric_samples(spark, folder), probe_observations(spark, folder))


def threshold_bands(spark: SparkSession, folder: str) -> DataFrame:
    return health.threshold_bands(metric_samples(spark, folder))


def dashboard_panels(spark: SparkSession, folder: str) -> DataFrame:
    return health.dashboard_panels(metric_samples(spark, folder))


def health_incidents(spark: SparkSession, folder: str) -> DataFrame:
    return health.health_incidents(overall_health(spark, folder))


def health_uptime(spark: SparkSession, folder: str) -> DataFrame:
    return health.health_uptime(overall_health(spark, folder))


def classify_messages(spark: SparkSession, folder: str) -> DataFrame:
    return _classify(feed_messages(spark, folder))


def normalize_trades(spark: SparkSession, folder: str) -> DataFrame:
    return _normalize(feed_messages(spark, folder))


def select_symbols(spark: SparkSession, folder: str) -> DataFrame:
    return _select(feed_messages(spark, folder))


def encode_trades(spark: SparkSession, folder: str) -> DataFrame:
    return _encode(_select(feed_messages(spark, folder)))


def ingest_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return _reconcile(feed_messages(spark, folder))


# Reference SQL (DuckDB, tables registered as views by name) for the telemetry reports.
DEDUPED_SAMPLES_SQL = """
SELECT DISTINCT ON (metric, stack, job, instance, le, ts) metric, stack, job, instance, le, ts, value
FROM metric_samples
"""

COUNTER_TOTALS_SQL = """
WITH clean AS (
  SELECT DISTINCT ON (metric, stack, job, instance, le, ts) * FROM metric_samples WHERE NOT isnan(value)
),
latest AS (
  SELECT metric, stack, job, instance, le, arg_max(value, ts) AS value FROM clean
  WHERE metric IN ('events_produced_total', 'events_processed_total', 'events_failed_total')
  GROUP BY ALL
)
SELECT stack, metric, sum(value) AS total FROM latest GROUP BY stack, metric
"""

LATEST_DELAY_GAUGE_SQL = """
WITH clean AS (
  SELECT DISTINCT ON (metric, stack, job, instance, le, ts) * FROM metric_samples WHERE NOT isnan(value)
)
SELECT metric, stack, job, instance, le, max(ts) AS ts, arg_max(value, ts) AS value,
       arg_max(value, ts) * 1000 AS value_ms
FROM clean WHERE metric = 'stream_processing_delay_seconds' GROUP BY ALL
"""

BATCH_PROGRESS_SQL = """
WITH polls AS (
  SELECT *, CAST(strptime("timestamp", '%Y-%m-%dT%H:%M:%S.%gZ') AS TIMESTAMP) AS batch_time FROM query_progress
),
chosen AS (
  SELECT id, "runId", "batchId", arg_max(polls, (batch_time, "numInputRows", name IS NOT NULL)) AS r
  FROM polls GROUP BY ALL
)
SELECT r.name AS name, id, "runId", "batchId", r.batch_time AS batch_time,
       coalesce(r."numInputRows", 0) AS input_rows,
       r."durationMs"['triggerExecution'] / 1000.0 AS delay_seconds,
       r.exception IS NOT NULL AS failed
FROM chosen
"""

COUNTER_RESETS_SQL = """
WITH clean AS (
  SELECT DISTINCT ON (metric, stack, job, instance, le, ts) * FROM metric_samples
  WHERE NOT isnan(value) AND regexp_matches(metric, '(_total|_count|_sum|_bucket)$')
),
prev AS (
  SELECT *, lag(ts) OVER w AS previous_ts, lag(value) OVER w AS previous_value FROM clean
  WINDOW w AS (PARTITION BY metric, stack, job, instance, le ORDER BY ts)
)
SELECT metric, stack, job, instance, le, ts, value, previous_ts, previous_value FROM prev WHERE value < previous_value
"""

SUCCESS_RATE_SQL = (
    "SELECT stack, produced_total, processed_total, "
    "CASE WHEN produced_total <> 0 THEN processed_total * 100.0 / produced_total END AS success_pct FROM ("
    "SELECT stack, max(total) FILTER (WHERE metric = 'events_produced_total') AS produced_total, "
    "max(total) FILTER (WHERE metric = 'events_processed_total') AS processed_total FROM ("
    + COUNTER_TOTALS_SQL
    + ") WHERE metric IN ('events_produced_total', 'events_processed_total') GROUP BY stack)"
)

SCRAPE_GAPS_SQL = """
WITH times AS (SELECT DISTINCT stack, job, instance, ts FROM metric_samples),
pairs AS (SELECT *, lag(ts) OVER (PARTITION BY stack, job, instance ORDER BY ts) AS prev FROM times)
SELECT stack, job, instance, prev AS gap_start, ts AS gap_end,
       CAST(round(epoch_us(ts - prev) / 15000000.0) - 1 AS BIGINT) AS missing_scrapes
FROM pairs WHERE epoch_us(ts - prev) > 30000000
"""

PROCESSING_THROUGHPUT_SQL = (
    "SELECT name, id, \"runId\", \"batchId\", input_rows, delay_seconds, "
    "CASE WHEN delay_seconds <> 0 THEN input_rows / delay_seconds END AS rows_per_second, "
    "input_rows >= 10000 AS at_cap, coalesce(delay_seconds > 30, false) AS overran FROM ("
    + BATCH_PROGRESS_SQL
    + ")"
)

FAILED_BATCHES_SQL = BATCH_PROGRESS_SQL.replace(
    "r.exception IS NOT NULL AS failed", "r.exception IS NOT NULL AS failed, r.exception AS exception"
).replace("FROM chosen", "FROM chosen WHERE r.exception IS NOT NULL")
FAILED_BATCHES_SQL = (
    "SELECT name, id, \"runId\", \"batchId\", batch_time, exception FROM (" + FAILED_BATCHES_SQL + ")"
)

COUNTER_RATE_SQL = """
WITH clean AS (
  SELECT DISTINCT ON (metric, stack, job, instance, le, ts) metric, stack, job, instance, le, ts, value
  FROM metric_samples
  WHERE NOT isnan(value) AND regexp_matches(metric, '(_total|_count|_sum|_bucket)$')
),
rises AS (
  SELECT *, CASE WHEN prev IS NULL THEN 0.0 WHEN value >= prev THEN value - prev ELSE value END AS rise
  FROM (SELECT *, lag(value) OVER (PARTITION BY metric, stack, job, instance, le ORDER BY ts) AS prev FROM clean)
),
framed AS (
  SELECT metric, stack, job, instance, le, ts,
         count(*) OVER w AS n, sum(rise) OVER w - first_value(rise) OVER w AS total_rise,
         epoch_us(ts) - epoch_us(first_value(ts) OVER w) AS span_us
  FROM rises
  WINDOW w AS (PARTITION BY metric, stack, job, instance, le ORDER BY ts
               RANGE BETWEEN INTERVAL '59999999 microseconds' PRECEDING AND CURRENT ROW)
)
SELECT metric, stack, job, instance, le, ts,
       CASE WHEN n >= 2 THEN total_rise / (span_us / 1e6) END AS rate,
       CASE WHEN n >= 2 THEN total_rise / (span_us / 1e6) * 60 END AS rate_per_minute
FROM framed
"""

RATE_SUMMARY_SQL = (
    "SELECT metric, stack, job, instance, avg(rate) AS mean_rate, max(rate) AS max_rate, count(rate) AS samples "
    "FROM (" + COUNTER_RATE_SQL + ") "
    "WHERE metric LIKE '%\\_total' ESCAPE '\\' AND rate IS NOT NULL "
    "AND ts >= (SELECT max(ts) FROM metric_samples) - INTERVAL '30 minutes' "
    "AND ts <= (SELECT max(ts) FROM metric_samples) "
    "GROUP BY metric, stack, job, instance"
)

CLASSIFY_MESSAGES_SQL = r"""
WITH frames AS (
  SELECT message, received_at, connection,
         coalesce(CASE WHEN json_valid(message) THEN json_type(message) = 'OBJECT' END, false) AS is_object
  FROM feed_messages
),
typed AS (
  SELECT *,
         CASE WHEN is_object THEN json_exists(message, '$.data') END AS has_data,
         CASE WHEN is_object THEN json_type(message, '$.data') = 'OBJECT' END AS data_object
  FROM frames
)
SELECT message, received_at, connection,
  CASE
    WHEN NOT is_object THEN 'invalid_json'
    WHEN NOT has_data THEN 'ignored'
    WHEN NOT data_object
      OR NOT (json_exists(message, '$.data.s') AND json_exists(message, '$.data.p')
              AND json_exists(message, '$.data.q') AND json_exists(message, '$.data.T')
              AND json_exists(message, '$.data.m') AND json_exists(message, '$.data.t')) THEN 'missing_field'
    WHEN NOT (
           json_type(message, '$.data.p') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
           OR (json_type(message, '$.data.p') = 'VARCHAR' AND (
                 regexp_full_match(message ->> '$.data.p', '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                 OR regexp_full_match(lower(message ->> '$.data.p'), '\s*[+-]?(nan|inf|infinity)\s*'))))
      OR NOT (
           json_type(message, '$.data.q') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
           OR (json_type(message, '$.data.q') = 'VARCHAR' AND (
                 regexp_full_match(message ->> '$.data.q', '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                 OR regexp_full_match(lower(message ->> '$.data.q'), '\s*[+-]?(nan|inf|infinity)\s*'))))
      THEN 'bad_number'
    ELSE 'ok'
  END AS outcome
FROM typed
"""

INGEST_RECONCILIATION_SQL = (
    "SELECT date_trunc('hour', received_at) AS hour, count(*) AS total, "
    "count(*) FILTER (WHERE outcome = 'ok') AS ok, count(*) FILTER (WHERE outcome = 'ignored') AS ignored, "
    "count(*) FILTER (WHERE outcome = 'invalid_json') AS invalid_json, "
    "count(*) FILTER (WHERE outcome = 'missing_field') AS missing_field, "
    "count(*) FILTER (WHERE outcome = 'bad_number') AS bad_number, "
    "count(*) FILTER (WHERE CASE WHEN outcome = 'ok' THEN upper(message ->> '$.data.s') END IN ("
    "'BTCUSDT', 'ETHUSDT', 'BNBUSDT', 'ADAUSDT', 'SOLUSDT', 'XRPUSDT', 'DOTUSDT', 'DOGEUSDT', 'MATICUSDT', 'LINKUSDT'"
    ")) AS published "
    "FROM (" + CLASSIFY_MESSAGES_SQL + ") GROUP BY ALL"
)

QUERY_RUNS_SQL = (
    "WITH b AS (" + BATCH_PROGRESS_SQL + """),
runs AS (
  SELECT id, "runId", min(name) AS name, min("batchId") AS first_batch, max("batchId") AS last_batch,
         count(*) AS batches, min(batch_time) AS started, max(batch_time) AS ended,
         arg_max(failed, "batchId") AS ended_with_error
  FROM b GROUP BY id, "runId"
),
reruns AS (
  SELECT b1.id, b1."runId", count(DISTINCT b1."batchId") AS rerun_batches
  FROM b b1
  JOIN runs r1 ON b1.id = r1.id AND b1."runId" = r1."runId"
  JOIN b b2 ON b1.id = b2.id AND b1."batchId" = b2."batchId" AND b1."runId" <> b2."runId"
  JOIN runs r2 ON b2.id = r2.id AND b2."runId" = r2."runId"
  WHERE r2.started < r1.started
  GROUP BY b1.id, b1."runId"
)
SELECT name, runs.id, runs."runId", first_batch, last_batch, batches, started, ended,
       coalesce(rerun_batches, 0) AS rerun_batches, ended_with_error
FROM runs LEFT JOIN reruns ON runs.id = reruns.id AND runs."runId" = reruns."runId"
"""
)

HISTOGRAM_BUCKETS_SQL = """
WITH wanted AS (
  SELECT * FROM meter_events WHERE metric IN ('event_production_latency_seconds', 'batch_size_events')
),
observed AS (
  SELECT stack, instance, metric, amount FROM wanted WHERE attempt_id IS NULL
  UNION ALL
  SELECT stack, instance, metric, amount FROM (
    SELECT DISTINCT ON (attempt_id, metric) * FROM wanted WHERE attempt_id IS NOT NULL
    ORDER BY attempt_id, metric, event_ts
  )
),
bounds(metric, le) AS (
  VALUES
    ('event_production_latency_seconds', 0.005), ('event_production_latency_seconds', 0.01),
    ('event_production_latency_seconds', 0.025), ('event_production_latency_seconds', 0.05),
    ('event_production_latency_seconds', 0.075), ('event_production_latency_seconds', 0.1),
    ('event_production_latency_seconds', 0.25), ('event_production_latency_seconds', 0.5),
    ('event_production_latency_seconds', 0.75), ('event_production_latency_seconds', 1.0),
    ('event_production_latency_seconds', 2.5), ('event_production_latency_seconds', 5.0),
    ('event_production_latency_seconds', 7.5), ('event_production_latency_seconds', 10.0),
    ('event_production_latency_seconds', 'Infinity'::DOUBLE),
    ('batch_size_events', 100.0), ('batch_size_events', 500.0), ('batch_size_events', 1000.0),
    ('batch_size_events', 2500.0), ('batch_size_events', 5000.0), ('batch_size_events', 10000.0),
    ('batch_size_events', 'Infinity'::DOUBLE)
),
totals AS (
  SELECT stack, instance, metric, count(*) AS observation_count, sum(amount) AS observation_sum
  FROM observed GROUP BY ALL
)
SELECT t.stack, t.instance, t.metric, CAST(b.le AS DOUBLE) AS le,
       (SELECT count(*) FROM observed o
        WHERE o.stack = t.stack AND o.instance = t.instance AND o.metric = t.metric AND o.amount <= b.le
       ) AS cumulative_count,
       t.observation_count, t.observation_sum
FROM totals t JOIN bounds b ON t.metric = b.metric
"""

EVENT_COUNTERS_SQL = """
WITH wanted AS (
  SELECT * FROM meter_events
  WHERE metric IN ('events_produced_total', 'events_failed_total', 'events_processed_total',
                   'events_processing_errors_total')
),
counted AS (
  SELECT stack, instance, metric, event_ts, amount FROM wanted WHERE attempt_id IS NULL
  UNION ALL
  SELECT stack, instance, metric, event_ts, amount FROM (
    SELECT DISTINCT ON (attempt_id, metric) * FROM wanted WHERE attempt_id IS NOT NULL
    ORDER BY attempt_id, metric, event_ts
  )
),
stepped AS (
  SELECT *, CAST(ceil(epoch_us(event_ts) / 15000000.0) AS BIGINT) * 15000000 AS step_us FROM counted
),
spans AS (SELECT stack, instance, metric, min(step_us) AS lo, max(step_us) AS hi FROM stepped GROUP BY ALL),
grid AS (
  SELECT stack, instance, metric, unnest(range(lo, hi + 15000000, 15000000)) AS step_us FROM spans
),
sums AS (SELECT stack, instance, metric, step_us, sum(amount) AS amount FROM stepped GROUP BY ALL)
SELECT g.stack, g.instance, g.metric, make_timestamp(g.step_us) AS ts,
       sum(coalesce(s.amount, 0)) OVER (PARTITION BY g.stack, g.instance, g.metric ORDER BY g.step_us
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
FROM grid g LEFT JOIN sums s USING (stack, instance, metric, step_us)
"""
