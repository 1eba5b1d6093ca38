"""Connected components of a graph given as links, by distributed union-find."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.llm.shared import discard, saved

#: A task's union-find hands on its links, and starts anew, when it holds so many nodes.
MOST_NODES = 1_000_000


class Forest:
    """Union-find over numbers: the root of a tree is its smallest node."""

    def __init__(self):
        self.parent: dict[int, int] = {}

    def root(self, node: int) -> int:
        above = self.parent.setdefault(node, node)
        while above != (top := self.parent[above]):
            self.parent[node] = top
            node, above = above, top
        return above

    def union(self, a: int, b: int) -> None:
        a, b = self.root(a), self.root(b)
        self.parent[max(a, b)] = min(a, b)

    def links(self) -> tuple[list[int], list[int]]:
        """Each node that isn't a root, and its root."""
        below = [n for n, above in self.parent.items() if n != above]
        return below, [self.root(n) for n in below]


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's links as stars around the smallest node of each of its components."""
    forest = Forest()

    def stars() -> pa.RecordBatch:
        below, roots = forest.links()
        return pa.RecordBatch.from_arrays([pa.array(below, pa.int64()), pa.array(roots, pa.int64())], names=["a", "b"])

    for batch in batches:
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), strict=True):
            forest.union(a, b)
        if len(forest.parent) > MOST_NODES:
            yield stars()
            forest = Forest()
    yield stars()


def _star(links: DataFrame) -> DataFrame:
    """Move every node's larger neighbours to its smallest neighbour, then its smaller ones too.

    Links are (a, b) with a > b. Both moves keep the components; repeated, they end in one star for each. Only the
    smallest neighbour of a node is aggregated, so that a node with very many links is no burden to one task.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    large = both.join(least, "a").filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    large = large.filter(F.col("a") != F.col("b")).distinct()
    low = large.groupBy("a").agg(F.min("b").alias("low"))
    small = large.join(low, "a").select(F.explode(F.array(F.struct("b", "low"), F.struct(F.col("a").alias("b"), "low"))).alias("x"))
    return small.select(F.col("x.b").alias("a"), F.col("x.low").alias("b")).filter(F.col("a") != F.col("b")).distinct()


def _only_stars(links: DataFrame) -> bool:
    """Whether every node with a smaller neighbour has no other neighbour."""
    ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("n"), F.lit(1).alias("up")), F.struct(F.col("b").alias("n"), F.lit(0).alias("up")))).alias("x"))
    return ends.groupBy("x.n").agg(F.sum("x.up").alias("up"), F.count("*").alias("all")).filter("up > 0 AND all > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """For every node that isn't its component's smallest: the node and that smallest node (``a``, ``b``).

    ``links``: pairs of numbers in columns a and b, in either order, repeated or not. Tasks first join what they hold;
    the stars left are then merged over all tasks, and written after each round, until only stars are left.
    """
    now = saved(links.select("a", "b").filter("a != b").mapInArrow(_contract, "a long, b long").distinct(), "links")
    while not _only_stars(now):
        before, now = now, saved(_star(now), "links")
        discard(before)
    return now
