"""The current price of every symbol, kept as a stored table that each micro-batch brings up to date.

A micro-batch is reduced to one trade per symbol, merged with the table as it was, and published as the table's next
version by one rename. Readers so always see one whole version, with one row per symbol. A micro-batch that runs again
after a failure finds its version there, or merges the same rows into the version before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickstream.operators.parse import decode
from tickstream.session import join_path
from tickstream.streaming import files
from tickstream.streaming.batches import commit_folder
from tickstream.streaming.sinks import DEFAULT_TRIGGER

LATEST_PRICES = "latest_prices"
SCHEMA = "symbol string, price double, trade_time long, trade_id long"


def latest_prices(trades: DataFrame) -> DataFrame:
    """One row per symbol: the price of its newest trade.

    Trades are ordered by (trade_time, trade_id), without a trade_id first; of equal ones the highest price counts. Trades
    without a symbol, a price or a trade_time are left out. The order of rows, and repeated rows, change nothing.
    """
    known = trades.where(F.col("symbol").isNotNull() & F.col("price").isNotNull() & F.col("trade_time").isNotNull())
    newest = F.max(F.struct("trade_time", F.col("trade_id").isNotNull().alias("has_id"), "trade_id", "price")).alias("newest")
    return known.groupBy("symbol").agg(newest).select("symbol", "newest.price", "newest.trade_time", "newest.trade_id")


def versions(spark: SparkSession, table: str) -> list[str]:
    return sorted(n for n in files.list_names(spark, table) if n.startswith("b"))


def read_latest_prices(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """The table's newest version, or the newest one older than the micro-batch ``before``."""
    there = [v for v in versions(spark, table) if before is None or int(v[1:]) < before]
    return spark.read.schema(SCHEMA).parquet(join_path(table, there[-1])) if there else spark.createDataFrame([], SCHEMA)


class LatestPriceWriter:
    """``foreachBatch`` function that merges topic records into the table at ``table``."""

    def __init__(self, table: str):
        self.table = table
        self.written: list[str] = []

    def __call__(self, records: DataFrame, batch_id: int) -> None:
        spark = records.sparkSession
        fresh = latest_prices(decode(records, with_key=False)).select("symbol", "price", "trade_time", "trade_id")
        # One row per symbol, whatever the length of the stream.
        commit_folder(latest_prices(read_latest_prices(spark, self.table, batch_id).unionByName(fresh)), self.table, batch_id)
        self.written.append(join_path(self.table, f"b{batch_id:012d}"))
        # The version before stays, for readers that have begun and for a rerun of this batch.
        while len(self.written) > 2:
            files.delete_own(spark, self.written.pop(0))


def start_latest_prices(
    records: DataFrame, output_root: str, checkpoint_root: str, trigger: str = DEFAULT_TRIGGER, available_now: bool = False
) -> StreamingQuery:
    """Keep ``<output_root>/latest_prices`` up to date with the topic's records; read it by ``read_latest_prices``."""
    writer = (
        records.writeStream.queryName(LATEST_PRICES)
        .foreachBatch(LatestPriceWriter(join_path(output_root, LATEST_PRICES)))
        .option("checkpointLocation", join_path(checkpoint_root, LATEST_PRICES))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()
