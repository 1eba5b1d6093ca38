"""How far a consumer is behind its topic, from the records landed and the offsets it committed.

A commit's offset is the next one to read: everything below it is done. After a restart a consumer first commits an older
position again, so that only the furthest commit up to a time counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.functions.time import hour_of, seconds_between

PARTITION = ["topic", "partition"]
#: Offsets in a range that one task orders.
RANGE_BITS = 16


def _done(commits: DataFrame, query: str) -> DataFrame:
    """``query``'s commits as topic, partition, the last offset done, and when."""
    own = commits.where((F.col("query") == query) & (F.col("committed_offset") > 0) & F.col("committed_at").isNotNull())
    return own.select(*PARTITION, (F.col("committed_offset") - 1).alias("offset"), F.col("committed_at").alias("at"))


def archive_delay(records: DataFrame, commits: DataFrame, query: str = "raw_events") -> DataFrame:
    """Per partition and hour of landing: how long records waited until ``query`` had written them.

    A record is written at the earliest commit that covers its offset. Offsets are cut into ranges. Within one, records and
    commits are put in order together; what later ranges have comes from one row for each range. No partition is so ever
    ordered whole, and no record meets more than one commit.
    """
    number = F.shiftright("offset", RANGE_BITS).alias("range")
    # Many commits of one position, such as repeated ones, count as the earliest.
    done = _done(commits, query).groupBy(*PARTITION, "offset").agg(F.min("at").alias("at"))
    landed = records.select(*PARTITION, "offset", F.col("timestamp").alias("landed"))
    both = done.select(*PARTITION, number, "offset", "at", F.lit(None).cast("timestamp").alias("landed"), F.lit(False).alias("record"))
    both = both.unionByName(landed.select(*PARTITION, number, "offset", F.lit(None).cast("timestamp").alias("at"), "landed", F.lit(True).alias("record")))
    above = Window.partitionBy(*PARTITION, "range").orderBy(F.desc("offset"), "record").rowsBetween(Window.unboundedPreceding, 0)
    covered = both.withColumn("here", F.min("at").over(above)).where("record")

    ranges = done.groupBy(*PARTITION, number).agg(F.min("at").alias("at"))
    ranges = ranges.unionByName(landed.select(*PARTITION, number, F.lit(None).cast("timestamp").alias("at")).distinct())
    ranges = ranges.groupBy(*PARTITION, "range").agg(F.min("at").alias("at"))
    later = Window.partitionBy(*PARTITION).orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(*PARTITION, "range", F.min("at").over(later).alias("later"))

    waited = covered.join(ranges, [*PARTITION, "range"]).select(
        *PARTITION, hour_of(F.col("landed")).alias("hour"), seconds_between(F.least("here", "later"), F.col("landed")).alias("wait")
    )
    return waited.groupBy(*PARTITION, "hour").agg(
        F.count("*").alias("records"),
        F.count_if(F.col("wait").isNull()).alias("waiting"),
        F.avg("wait").alias("mean_wait_seconds"),
        F.max("wait").alias("max_wait_seconds"),
    )


def consumer_lag(records: DataFrame, commits: DataFrame, query: str = "raw_events") -> DataFrame:
    """Per partition and minute, without gaps: the newest offset landed, the newest that ``query`` wrote, and the difference.

    A partition's minutes begin with its first record; all end with the last record or commit of any. Both sides are first
    reduced to one row for each minute, and carried forward over the minutes between.
    """
    minute = lambda column: F.date_trunc("minute", column)
    landed = records.where(F.col("timestamp").isNotNull()).groupBy(*PARTITION, minute("timestamp").alias("minute"))
    landed = landed.agg(F.max("offset").alias("landed"), F.min("offset").alias("lowest"))
    done = _done(commits, query).groupBy(*PARTITION, minute("at").alias("minute")).agg(F.max("offset").alias("archived"))
    starts = landed.groupBy(*PARTITION).agg(F.min("minute").alias("start"), F.min("lowest").alias("first"))
    end = landed.select("minute").unionByName(done.select("minute")).agg(F.max("minute").alias("end"))
    # The last minute is a single row.
    grid = starts.join(F.broadcast(end)).select(*PARTITION, "start", "first", F.explode(F.expr("sequence(start, end, interval 1 minute)")).alias("minute"))
    # Commits before a partition's first record count from its first minute on.
    early = done.join(starts, PARTITION).groupBy(*PARTITION, F.greatest("minute", "start").alias("minute")).agg(F.max("archived").alias("archived"))
    so_far = Window.partitionBy(*PARTITION).orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    carried = grid.join(landed, [*PARTITION, "minute"], "left").join(early, [*PARTITION, "minute"], "left").select(
        *PARTITION, "minute", "first", F.max("landed").over(so_far).alias("newest_landed"), F.max("archived").over(so_far).alias("newest_archived")
    )
    return carried.select(
        *PARTITION, "minute", "newest_landed", "newest_archived",
        (F.col("newest_landed") - F.coalesce("newest_archived", F.col("first") - 1)).alias("lag"),
    )
