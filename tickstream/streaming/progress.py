"""Per-batch progress of streaming queries, kept as a table.

Each query's progress events carry its name, id, run id, batch id, trigger time, input rows and phase durations. They are
written in the shape of the polled progress table, so that the progress operators (batch_progress, query_runs,
processing_throughput) read the service's own runs.
"""

from __future__ import annotations

import math
import threading

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from tickstream.session import join_path

PROGRESS_SCHEMA = (
    "name string, id string, runId string, batchId long, timestamp string, numInputRows long, "
    "inputRowsPerSecond double, processedRowsPerSecond double, durationMs map<string,long>, exception string"
)


def _finite(value: float | None) -> float | None:
    return value if value is not None and math.isfinite(value) else None


class ProgressLog(StreamingQueryListener):
    """Hears every progress event of a session's queries, however many there are, until it is written.

    Use it as a context around the start of the queries. A query that fails adds a last row with its error.
    """

    def __init__(self, spark: SparkSession, output_root: str):
        self.spark = spark
        self.path = join_path(output_root, "query_progress")
        self.rows: dict[str, list[tuple]] = {}
        self.ended: set[str] = set()
        self.changed = threading.Condition()

    def __enter__(self) -> ProgressLog:
        self.spark.streams.addListener(self)
        return self

    def __exit__(self, *_) -> None:
        self.spark.streams.removeListener(self)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        p = event.progress
        rates = _finite(p.inputRowsPerSecond), _finite(p.processedRowsPerSecond)
        durations = {k: int(v) for k, v in (p.durationMs or {}).items()}
        row = (p.name, str(p.id), str(p.runId), p.batchId, p.timestamp, p.numInputRows, *rates, durations, None)
        with self.changed:
            self.rows.setdefault(str(p.runId), []).append(row)

    def onQueryTerminated(self, event) -> None:
        run = str(event.runId)
        with self.changed:
            if event.exception and self.rows.get(run):
                self.rows[run].append((*self.rows[run][-1][:-1], event.exception))
            self.ended.add(run)
            self.changed.notify_all()

    def write(self, queries: list[StreamingQuery], wait_seconds: float = 60.0) -> None:
        """Append what was heard of these queries as JSON lines; of a query that has stopped, all events."""
        runs = {str(q.runId) for q in queries}
        stopped = {str(q.runId) for q in queries if not q.isActive}
        with self.changed:
            if not self.changed.wait_for(lambda: stopped <= self.ended, wait_seconds):
                raise TimeoutError(f"no end was reported within {wait_seconds} s for runs {sorted(stopped - self.ended)}")
            rows = [row for run in runs for row in self.rows.pop(run, [])]
        if rows:
            self.spark.createDataFrame(rows, PROGRESS_SCHEMA).coalesce(1).write.mode("append").json(self.path)
