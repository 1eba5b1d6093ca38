"""How a topic keyed by symbol would spread over more partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COUNTS = (3, 6, 12, 24, 48)

# Constants of the 32-bit MurmurHash2 by which producers place keys.
SEED, FACTOR = 0x9747B28C, 0x5BD1E995
LOW = 0xFFFFFFFF


def _times(value: Column) -> Column:
    return (value * FACTOR).bitwiseAND(F.lit(LOW))


def _mixed(value: Column, bits: int) -> Column:
    return value.bitwiseXOR(F.shiftrightunsigned(value, bits))


def _byte(key: Column, at: Column) -> Column:
    """The byte at a place counted from 0; 0 beyond the end."""
    return F.coalesce(F.conv(F.nullif(F.hex(F.substring(key, at + 1, F.lit(1))), F.lit("")), 16, 10).cast("long"), F.lit(0))


def _word(key: Column, at: Column) -> Column:
    """Four bytes from a place on, the first one lowest."""
    return sum((_byte(key, at + i) * (1 << 8 * i) for i in range(1, 4)), _byte(key, at))


def key_hash(key: Column) -> Column:
    """The producer's hash of a key's bytes, without its top bit."""
    size = F.octet_length(key)
    whole = F.floor(size / 4).cast("int")
    words = F.when(whole > 0, F.transform(F.sequence(F.lit(0), whole - 1), lambda i: _word(key, i * 4))).otherwise(F.array().cast("array<long>"))
    start = F.lit(SEED).bitwiseXOR(size.cast("long"))
    hashed = F.aggregate(words, start, lambda h, k: _times(h).bitwiseXOR(_times(_mixed(_times(k), 24))))
    rest = _word(key, whole * 4)
    # Each step stands in an array of one, so that its expression is written into the next step once.
    then = lambda value, step: F.transform(F.array(value), step)[0]
    hashed = F.when(size % 4 > 0, then(hashed, lambda h: _times(h.bitwiseXOR(rest)))).otherwise(hashed)
    return then(then(hashed, lambda h: _times(_mixed(h, 13))), lambda h: _mixed(h, 15)).bitwiseAND(F.lit(0x7FFFFFFF))


def plan_topic_partitions(records: DataFrame, counts: tuple[int, ...] = COUNTS) -> DataFrame:
    """For each partition count: every partition's records, keys, share, and most records within a minute.

    Records are first counted by key and minute, so that a key with very many is no burden, and each key is hashed once.
    """
    minutes = records.where("key IS NOT NULL").groupBy("key", F.date_trunc("minute", "timestamp").alias("minute"))
    minutes = minutes.agg(F.count("*").alias("n"))
    hashes = minutes.select("key").distinct().withColumn("hash", key_hash(F.col("key")))
    plans = F.explode(F.array(*map(F.lit, counts))).alias("partitions")
    dealt = minutes.join(hashes, "key").select("key", "minute", "n", "hash", plans).withColumn("partition", (F.col("hash") % F.col("partitions")).cast("int"))
    cell = ["partitions", "partition"]
    # Counts of a key, then of a partition: distinct keys need no second look at the records.
    keys = dealt.groupBy(*cell, "key").agg(F.sum("n").alias("n")).groupBy(*cell).agg(F.sum("n").alias("records"), F.count("*").alias("distinct_keys"))
    peaks = dealt.where("minute IS NOT NULL").groupBy(*cell, "minute").agg(F.sum("n").alias("n")).groupBy(*cell).agg(F.max("n").alias("peak"))
    grid = records.sparkSession.createDataFrame([(n, p) for n in counts for p in range(n)], "partitions int, partition int")
    total = minutes.agg(F.sum("n").alias("total"))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    return grid.join(keys, cell, "left").join(peaks, cell, "left").join(F.broadcast(total)).select(
        *cell, zero("records").alias("records"), zero("distinct_keys").alias("distinct_keys"),
        (100 * zero("records") / F.col("total")).alias("share_pct"), zero("peak").alias("peak_per_minute"),
    )
