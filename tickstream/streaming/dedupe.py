"""Streaming removal of repeated deliveries: the first arrival of each (symbol, trade_id), for ever.

No watermark bounds "ever seen", and an entry for every trade would grow without end. Exchange ids of a symbol rise one by
one, but for lost messages. The ids seen are therefore kept as ranges in Spark's state store, in blocks of neighbouring
ids: a block costs one range and another for each gap in it. The tagged trades come in order of arrival, so that the first
row met of an id is its first arrival.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType, TimestampType

from tickstream.operators.arrival import DEDUPED_COLUMNS
from tickstream.streaming.sinks import DEFAULT_TRIGGER, parquet_stream_sink

DEDUPED = "deduped_trades"
#: Ids in a block are those that agree in all bits above these.
BLOCK_BITS = 20
SEEN = "firsts array<long>, lasts array<long>"


def unseen(ids: np.ndarray, firsts: np.ndarray, lasts: np.ndarray) -> np.ndarray:
    """Which of the ids lie in none of the ranges. Ranges are sorted and apart."""
    at = np.searchsorted(firsts, ids, side="right") - 1
    return (at < 0) | (ids > lasts[np.maximum(at, 0)]) if len(firsts) else np.ones(len(ids), bool)


def with_ids(ids: np.ndarray, firsts: np.ndarray, lasts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges with more ids, none of which they hold yet; neighbours become one range."""
    firsts, lasts = np.sort(np.concatenate([firsts, ids])), np.sort(np.concatenate([lasts, ids]))
    apart = lasts[:-1] != firsts[1:] - 1
    return firsts[np.r_[True, apart]], lasts[np.r_[apart, True]]


def _first_in_block(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    rows = pd.concat(list(parts)).sort_values(["arrived", "partition", "offset"]).drop_duplicates("trade_id")
    firsts, lasts = (np.array(x, np.int64) for x in (state.get if state.exists else ([], [])))
    fresh = unseen(rows["trade_id"].to_numpy(), firsts, lasts)
    if fresh.any():
        firsts, lasts = with_ids(rows["trade_id"].to_numpy()[fresh], firsts, lasts)
        state.update((firsts.tolist(), lasts.tolist()))
        yield rows[fresh].drop(columns=["block", "arrived"])


def first_arrivals(tagged: DataFrame) -> DataFrame:
    """The first of the stream's rows for each symbol and trade_id; rows without either are left out."""
    types = StructType([tagged.schema[c] for c in DEDUPED_COLUMNS])
    exact = ["symbol", "trade_id", "partition", "offset"]
    # Other values pass Python as text, in which nulls and numbers of any size stay what they are.
    text = lambda c: (F.unix_micros(c) if isinstance(types[c].dataType, TimestampType) else F.col(c)).cast("string").alias(c)

    def value(c: str) -> Column:
        if isinstance(types[c].dataType, TimestampType):
            return F.timestamp_micros(F.col(c).cast("long")).alias(c)
        return F.col(c).cast(types[c].dataType).alias(c)

    rows = tagged.where(F.col("symbol").isNotNull() & F.col("trade_id").isNotNull()).select(
        F.shiftright("trade_id", BLOCK_BITS).alias("block"),
        F.coalesce(F.unix_micros("arrival_ts"), F.lit(0)).alias("arrived"),
        *[F.col(c) if c in exact else text(c) for c in DEDUPED_COLUMNS],
    )
    output = StructType([f for f in rows.schema if f.name in DEDUPED_COLUMNS])
    first = rows.groupBy("symbol", "block").applyInPandasWithState(
        _first_in_block, output, SEEN, "append", GroupStateTimeout.NoTimeout
    )
    return first.select(*[value(c) for c in DEDUPED_COLUMNS])


def start_dedupe(
    tagged: DataFrame, output_root: str, checkpoint_root: str, trigger: str = DEFAULT_TRIGGER, available_now: bool = False
) -> StreamingQuery:
    """Append the first arrivals to ``<output_root>/deduped_trades``, each once."""
    return parquet_stream_sink(first_arrivals(tagged), DEDUPED, output_root, checkpoint_root, trigger, available_now)
