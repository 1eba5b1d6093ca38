"""tickstream: trade-stream analytics on Spark.

Turns keyed topic records of exchange trades into typed trades, windowed
bars, candles and buy/sell pressure, both over stored history (batch) and
live (Structured Streaming), and analyses the pipeline's own telemetry:
counter rates, histogram quantiles, success rates and health verdicts.

Layout:
  sources/    readers for topic records, feed frames and telemetry tables
  functions/  column expressions shared by operators (JSON fields, windows, bands)
  operators/  DataFrame -> DataFrame building blocks (batch and streaming)
  plans/      batch jobs: each takes (spark, folder) and returns a DataFrame
  streaming/  streaming jobs: sinks, consumer, producer, replay
"""

__version__ = "0.1.0"
