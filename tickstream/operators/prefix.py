"""Running aggregates in a global order without funnelling all rows through one task.

Rows are grouped into ordered buckets (for instance days of a time column).
A bucket's prefix comes from one row per bucket (a tiny table), and the
prefix inside a bucket from a window partitioned by bucket; the two are
combined after an equi-join on the bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_COMBINE = {
    "sum": lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)),
    "max": F.greatest,
    "min": F.least,
}
_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


def running(
    df: DataFrame,
    value: str,
    order: list[str],
    bucket: Column,
    how: str = "sum",
    name: str | None = None,
    inclusive: bool = True,
) -> DataFrame:
    """Add ``name``: the running ``how`` of ``value`` over rows up to each row.

    The row itself counts when ``inclusive``; otherwise only rows before it
    do, and the first row overall gets null (0 for a sum).

    ``order`` must be a total order and ``bucket`` a non-decreasing function of it.
    """
    name = name or f"running_{how}_{value}"
    agg = _AGG[how]
    keyed = df.withColumn("_bucket", bucket)
    totals = keyed.groupBy("_bucket").agg(agg(value).alias("_bucket_total"))
    before = totals.select(
        "_bucket",
        agg("_bucket_total")
        .over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_before_bucket"),
    )
    last = 0 if inclusive else -1
    inside = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, last)
    with_inside = keyed.withColumn("_inside", agg(value).over(inside))
    return (
        with_inside.join(before, "_bucket")
        .withColumn(name, _COMBINE[how](F.col("_before_bucket"), F.col("_inside")))
        .drop("_bucket", "_before_bucket", "_inside")
    )
