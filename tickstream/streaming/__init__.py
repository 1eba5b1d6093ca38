"""Structured Streaming jobs: topic source, Parquet sinks, the consumer, producer and replay."""
