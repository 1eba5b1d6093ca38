"""The long-running consumer: start every output query, then watch them while any is active.

``start_consumer`` starts the raw archive, the tagger and the windowed
tables on processing-time triggers; they run side by side, the windowed
tables reading the tagged trades as they land. Each tagged micro-batch
lands as one folder, in order, so the windowed tables admit whole batches in
arrival order and their watermark never passes a trade still to come. ``watch`` polls the queries
from the driver's main thread, appends new progress events to the progress
table, and raises as soon as a query fails, so a failing output is reported
rather than hidden.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickstream.streaming import consumer
from tickstream.streaming.progress import ProgressLog
from tickstream.streaming.sinks import DEFAULT_TRIGGER


def start_consumer(
    spark: SparkSession,
    records: DataFrame,
    output_root: str,
    checkpoint_root: str,
    tables: list[str] | None = None,
    trigger: str = DEFAULT_TRIGGER,
    by_event_date: bool = False,
    ends: dict[str, int] | None = None,
    limit: int | None = None,
) -> list[StreamingQuery]:
    """Start the raw archive, the tagger and the windowed tables; returns the running queries.

    ``ends``: offsets up to which the topic's partitions are read back; ``limit``: the most records per trigger of a live
    topic's source (see ``start_tagger``).
    """
    names = list(consumer.CONSUMER_TABLES) if tables is None else tables
    queries = [
        consumer.start_raw_archive(records, output_root, checkpoint_root, trigger, by_event_date=by_event_date),
        consumer.start_tagger(records, output_root, checkpoint_root, trigger=trigger, ends=ends, limit=limit),
    ]
    if names:
        queries.extend(consumer.start_windowed_tables(spark, names, output_root, checkpoint_root, trigger=trigger))
    return queries


def watch(
    log: ProgressLog,
    queries: list[StreamingQuery],
    interval_seconds: float = 30.0,
    until: Callable[[], bool] | None = None,
) -> None:
    """Record new progress events every interval while any query is active; raise on a failure.

    ``log`` must have been listening since the queries were started. Watching stops when ``until`` returns true.
    """
    while True:
        log.write(queries)
        failed = [q for q in queries if not q.isActive and q.exception() is not None]
        if failed:
            raise RuntimeError(f"streaming query {failed[0].name} failed: {failed[0].exception()}")
        if not any(q.isActive for q in queries) or (until is not None and until()):
            return
        time.sleep(interval_seconds)
