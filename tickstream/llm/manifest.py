"""A Merkle manifest of a table: one root digest for all rows, and a proof for every row.

Rows are leaves, ordered by key within their group. While a group has several nodes, each two neighbours become the digest
of both; a last node without a neighbour becomes its own digest's. The roots of all groups, in order, are the leaves of
one more tree, whose root stands for the table.

A tree is stored in blocks, each an aligned subtree of ``HEIGHT`` levels over neighbouring nodes; the roots of a tree's
blocks are the lowest nodes of the next blocks. Within a block, nodes lie in van Emde Boas order: the upper half of the
levels first, then each subtree below it, and all of them ordered in the same way. A path from leaf to root so touches few
stretches of memory, whatever their size. ``address`` gives a node's place, both to build a block and to look up siblings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickstream.llm.shared import saved

#: Levels of a block above its lowest nodes; a block has up to 2 ** HEIGHT of these.
HEIGHT = 12
#: Bytes of a step of a proof: which side the sibling is on, and its digest.
STEP = 33
NO_SIBLING, RIGHT, LEFT = 0, 1, 2


def address(depth: int, index: np.ndarray, levels: int) -> np.ndarray:
    """Places, in van Emde Boas order, of the nodes ``index`` of one depth in a full binary tree of ``levels`` levels."""
    place = np.zeros(len(index), np.int64)
    while levels > 1:
        upper = levels // 2
        lower = levels - upper
        if depth < upper:
            levels = upper
            continue
        depth -= upper
        place += (1 << upper) - 1 + (index >> depth) * ((1 << lower) - 1)
        index, levels = index & ((1 << depth) - 1), lower
    return place


def joined_digest(digests: list[str]) -> str:
    """The digest of digests, given and returned as lower-case hexadecimal text."""
    return sha256("".join(digests).encode()).hexdigest()


def build_block(leaves: list[str], height: int) -> np.ndarray:
    """The nodes of a subtree of ``height`` levels above its leaves; nodes with nothing below them stay zero."""
    nodes = np.zeros(((2 << height) - 1, 32), np.uint8)
    for depth in range(height, -1, -1):
        raw = np.frombuffer(bytes.fromhex("".join(leaves)), np.uint8).reshape(-1, 32)
        nodes[address(depth, np.arange(len(leaves)), height + 1)] = raw
        leaves = [joined_digest(leaves[i : i + 2]) for i in range(0, len(leaves), 2)]
    return nodes


def block_proofs(nodes: np.ndarray, height: int, places: np.ndarray) -> np.ndarray:
    """For each of the block's lowest nodes at ``places``, its siblings up to the block's root, ``STEP`` bytes a level."""
    steps = np.zeros((len(places), height, STEP), np.uint8)
    for up in range(height):
        index = places >> up
        siblings = nodes[address(height - up, index ^ 1, height + 1)]
        steps[:, up, 1:] = siblings
        steps[:, up, 0] = np.where(siblings.any(axis=1), np.where(index & 1, LEFT, RIGHT), NO_SIBLING)
    return steps.reshape(len(places), -1)


def siblings_of(proof: bytes) -> list[tuple[int, str]]:
    """A proof's steps from the leaf up: the sibling's side and its digest."""
    text = proof.hex()
    return [(proof[i], text[2 * i + 2 : 2 * i + 2 * STEP]) for i in range(0, len(proof), STEP)]


def folded(leaf: str, proof: list[tuple[int, str]]) -> str:
    """The root that a leaf and its proof lead to."""
    for side, sibling in proof:
        leaf = joined_digest([leaf] if side == NO_SIBLING else [leaf, sibling] if side == RIGHT else [sibling, leaf])
    return leaf


def row_digest(*columns: str) -> Column:
    """SHA-256 of a row: each value as its UTF-8 byte count, a colon and itself, or ``-`` for null."""
    text = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text)), 256)


def _in_order(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with ``tree`` (a number for each group, rising in their order) and ``place`` (from 0 within the group).

    Rows are sorted over all tasks by ranges, so that no task gets a whole group. Counts of each task's share of a group,
    of which there are about as many as tasks and groups, give the places. Nulls come first, texts are ordered by bytes.
    """
    ordered = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    ordered = saved(ordered.withColumn("at", F.monotonically_increasing_id()), "ordered-leaves")
    shares = ordered.groupBy(F.col(group).alias("of"), F.shiftright("at", 33).alias("share")).agg(F.count("*").alias("n"), F.min("at").alias("first"))
    whole = Window.partitionBy("of")
    before = F.sum("n").over(whole.orderBy("share")) - F.col("n")
    shares = shares.withColumns({"before": before, "tree": F.min("first").over(whole)})
    on = F.col(group).eqNullSafe(F.col("of")) & (F.shiftright("at", 33) == F.col("share"))
    return ordered.join(shares, on).withColumn("place", F.col("before") + F.col("at") - F.col("first")).select(*rows.columns, "tree", "place")


@dataclass(frozen=True)
class Forest:
    """Trees as ``blocks`` (tree, level, block, height, nodes), and their ``roots`` (tree, n leaves, root)."""

    blocks: DataFrame
    roots: DataFrame


def build_forest(leaves: DataFrame) -> Forest:
    """Merkle trees of ``leaves``: tree, place (from 0, without gaps), digest."""

    def build(table: pa.Table) -> pa.Table:
        tree, block, n = (table.column(c)[0].as_py() for c in ("tree", "block", "n"))
        height = min(HEIGHT, (n - 1).bit_length())
        nodes = build_block(table.sort_by("place").column("digest").to_pylist(), height)
        return pa.table({"tree": [tree], "block": [block], "n": [n], "height": pa.array([height], pa.int32()), "nodes": [nodes.tobytes()]})

    levels, roots, nodes = [], [], leaves
    sizes = saved(leaves.groupBy("tree").agg(F.count("*").alias("n")), "tree-sizes")
    left = sizes
    while not levels or not nodes.isEmpty():
        blocks = nodes.join(left, "tree").withColumn("block", F.shiftright("place", HEIGHT)).groupBy("tree", "block")
        built = saved(blocks.applyInArrow(build, "tree long, block long, n long, height int, nodes binary"), "tree-blocks")
        levels.append(built.select("tree", F.lit(len(levels)).alias("level"), "block", "height", "nodes"))
        # A block's root comes first in it. Roots are the leaves of the next level, except that of a tree's only block.
        nodes = built.select("tree", F.col("block").alias("place"), F.lower(F.hex(F.substring("nodes", 1, 32))).alias("digest"), "n")
        roots.append(nodes.filter(F.col("n") <= 1 << HEIGHT).select("tree", F.col("digest").alias("root")))
        nodes = nodes.filter(F.col("n") > 1 << HEIGHT).drop("n")
        left = nodes.groupBy("tree").agg(F.count("*").alias("n"))
    return Forest(reduce(DataFrame.unionByName, levels), saved(sizes.join(reduce(DataFrame.unionByName, roots), "tree"), "tree-roots"))


def _below(blocks: DataFrame) -> DataFrame:
    """The whole proof of each of the blocks' lowest nodes. ``blocks``: tree, block, height, nodes, above (its root's proof)."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                nodes, height = np.frombuffer(row["nodes"], np.uint8).reshape(-1, 32), row["height"]
                lowest = nodes[address(height, np.arange(1 << height), height + 1)]
                places = np.flatnonzero(lowest.any(axis=1))
                proofs = [p.tobytes() + row["above"] for p in block_proofs(nodes, height, places)]
                columns = [[row["tree"]] * len(places), (row["block"] << HEIGHT) + places, proofs]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary()), strict=True)],
                    names=["tree", "node", "above"],
                )

    return blocks.select("tree", "block", "height", "nodes", "above").mapInArrow(spread, "tree long, node long, above binary")


def lowest_blocks(forest: Forest, over: DataFrame) -> DataFrame:
    """The blocks that hold the trees' leaves, with ``above``: the proof of each block's root up to its tree's root, and from
    there on what ``over`` (tree, above) has."""
    known, level = None, forest.blocks.agg(F.max("level")).first()[0] or 0
    while level >= 0:
        # Trees whose root lies in a block of this level have no higher block.
        least, most = 1 << HEIGHT * level if level else 0, 1 << HEIGHT * (level + 1)
        tops = forest.roots.filter((F.col("n") > least) & (F.col("n") <= most)).select("tree", F.lit(0).cast("long").alias("block")).join(over, "tree")
        known = tops if known is None else tops.unionByName(_below(known).withColumnRenamed("node", "block"))
        known = forest.blocks.filter(F.col("level") == level).join(known, ["tree", "block"])
        level -= 1
    return known


@dataclass(frozen=True)
class Manifest:
    """``entries`` (key, tree, place, leaf), the groups' trees, the tree over their roots, and the table's root."""

    entries: DataFrame
    groups: Forest
    table: Forest
    root: str | None


def build_manifest(rows: DataFrame, key: str, group: str, columns: list[str]) -> Manifest:
    """The manifest of ``rows``: leaves are digests of ``columns``, in trees by ``group``, ordered by ``key``.

    Null groups and keys come first; rows that repeat a key are ordered by their digests, and each is a leaf. Other columns
    are ignored. An empty table has no root.
    """
    leaves = rows.select(F.col(key).alias("key"), F.col(group).alias("part"), row_digest(*columns).alias("leaf"))
    entries = saved(_in_order(leaves, "part", "key", "leaf").select("key", "tree", "place", "leaf"), "manifest-entries")
    groups = build_forest(entries.select("tree", "place", F.col("leaf").alias("digest")))
    subroots = groups.roots.select(F.lit(0).alias("all"), F.col("tree").alias("group"), F.col("root").alias("digest"))
    table = build_forest(_in_order(subroots, "all", "group").select("tree", "place", "digest"))
    root = table.roots.first()
    return Manifest(entries, groups, table, root and root["root"])


def verify(rows: DataFrame, manifest: Manifest, key: str, columns: list[str]) -> DataFrame:
    """Check rows, as they are now, against a manifest.

    One row per leaf of the manifest: key, leaf, subroot (its group's root), root, proof_sha256 (of the siblings on the way
    to the root), folded_root (what the row's present digest and these siblings lead to) and verified. A row that is gone
    has a null folded_root and isn't verified. Of rows that repeat a key, those equal to a leaf are checked as such, and any
    other leaf of that key against the row of the smallest digest. Rows of unknown keys change nothing. An empty manifest
    gives an empty result.
    """
    now = saved(rows.select(F.col(key).alias("now_key"), row_digest(*columns).alias("now")).distinct(), "present-digests")
    least = now.groupBy(F.col("now_key").alias("least_key")).agg(F.min("now").alias("least"))
    found = manifest.entries.join(now, F.col("key").eqNullSafe(F.col("now_key")) & (F.col("leaf") == F.col("now")), "left")
    found = found.join(least, F.col("key").eqNullSafe(F.col("least_key")), "left")
    found = found.select("key", "place", "tree", "leaf", F.coalesce("now", "least").alias("now"), F.shiftright("place", HEIGHT).alias("block"))

    # The proofs of the groups' roots in the tree over them go on from those of the leaves in their groups.
    order = _in_order(manifest.groups.roots.select(F.lit(0).alias("all"), F.col("tree").alias("group"), "root"), "all", "group")
    over = _below(lowest_blocks(manifest.table, manifest.table.roots.select("tree", F.lit(b"").alias("above"))))
    over = order.select("group", "place", F.col("root").alias("subroot")).join(over, F.col("place") == F.col("node"))
    over = saved(over.select(F.col("group").alias("tree"), "subroot", "above"), "group-proofs")
    blocks = lowest_blocks(manifest.groups, over.select("tree", "above")).join(over.select("tree", "subroot"), "tree")
    root = manifest.root

    def check(leaves: pa.Table, block: pa.Table) -> pa.Table:
        there = block.to_pylist()[0]
        nodes = np.frombuffer(there["nodes"], np.uint8).reshape(-1, 32)
        proofs = block_proofs(nodes, there["height"], leaves.column("place").to_numpy() & ((1 << HEIGHT) - 1))
        above, proof_digests, roots = siblings_of(there["above"]), [], []
        for leaf, steps in zip(leaves.column("now").to_pylist(), proofs, strict=True):
            proof = siblings_of(steps.tobytes()) + above
            proof_digests.append(joined_digest([sibling for side, sibling in proof if side != NO_SIBLING]))
            roots.append(leaf and folded(leaf, proof))
        columns = [[there["subroot"]] * len(leaves), [root] * len(leaves), proof_digests, roots, [r == root for r in roots]]
        types = [pa.string()] * 4 + [pa.bool_()]
        return pa.Table.from_arrays(
            [leaves.column("key"), leaves.column("leaf"), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
            names=["key", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"],
        )

    kind = manifest.entries.schema["key"].dataType.simpleString()
    result = f"key {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return found.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(check, result)
