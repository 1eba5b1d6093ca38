"""What several corpus operators share: intermediate tables, Arrow batches in slices, text as bytes."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tickstream.session import run_dir
from tickstream.sources.tables import table_path
from tickstream.streaming.files import delete_own


#: Spark's limit to what it hands a Python worker at once, and the one set here. By default only rows are limited, to 10,000,
#: so that an executor holds several copies of 10,000 whole texts for each of its tasks, outside the heap.
BATCH_LIMIT, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 4_000_000

#: Folders that ``saved`` has written in this run, by their own names, which are never used twice.
_WRITTEN: dict[str, str] = {}


def limit_batches(spark: SparkSession) -> None:
    """Hand Python workers texts in small batches, unless the session has a limit of its own."""
    if spark.conf.get(BATCH_LIMIT, None) is None:
        spark.conf.set(BATCH_LIMIT, BATCH_BYTES)


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write a table once under the cluster's shared folder and read it back.

    Later steps read the files, so that neither a lost executor nor a second use computes the input again.
    """
    limit_batches(df.sparkSession)
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    _WRITTEN[path.rsplit("/", 1)[-1]] = path
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(table: DataFrame) -> None:
    """Delete a table that ``saved`` wrote in this run, once nothing will read it again."""
    for name in {file.rsplit("/", 2)[-2] for file in table.inputFiles()} & _WRITTEN.keys():
        delete_own(table.sparkSession, _WRITTEN.pop(name))


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    limit_batches(spark)
    return spark.read.parquet(table_path(folder, name))


def slices(batches: Iterator[pa.RecordBatch], text: str, most_bytes: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``most_bytes`` of the text column, or a single longer row."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(text)).to_pylist()
        start = held = 0
        for i, n in enumerate(sizes):
            if held and held + (n or 0) > most_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += n or 0
        if start < len(sizes):
            yield batch.slice(start)


def as_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; a null text is empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def lower_ascii(column: pa.Array) -> list[bytes]:
    """Like ``as_bytes``, with A-Z lower-cased and every other character as it is."""
    return [x.lower() for x in as_bytes(column)]
