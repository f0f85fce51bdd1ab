"""Merkle manifest of a dataset: one root digest, and a proof for every row.

The rows of each group form a tree whose nodes have up to 16 children; the
groups' roots form one more tree. A tree is cut at half its height into an
upper part and aligned subtrees, and those again, until a block has at most two
levels below its root. Blocks are rows of a table. Within a block, the digests
lie in the same recursive order (van Emde Boas layout), so their addresses are
computed, not looked up, both when a block is built and when siblings are read.
The roots of all blocks are the leaves of the blocks above, so a tree of any
size takes a few rounds, each over far fewer rows than the one before.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.session import store_step

FAN_OUT = 16
#: Levels below the root of a stored block: at most 256 leaves.
BLOCK_LEVELS = 2
#: Levels of the largest tree, of 16**15 leaves.
_MOST_LEVELS = 15
_BLOCK = T.StructType().add("nodes", "binary").add("digest", "string")
_PROOFS = T.StructType().add("proofs", T.ArrayType(T.StringType())).add("roots", T.ArrayType(T.StringType()))


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row: each value with its length in bytes, ``-`` for null, so that no two rows read alike."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*fields).cast("binary"), 256)


def block_heights(levels: int) -> list[int]:
    """Heights of the blocks of a tree, lowest first, when it is split at half height again and again."""
    if levels <= BLOCK_LEVELS:
        return [levels]
    return block_heights(levels // 2) + block_heights(levels - levels // 2)


@lru_cache
def addresses(height: int) -> list[np.ndarray]:
    """Address of each node of a full tree, level by level from the leaves to the root.

    The upper half of the levels comes first, then each subtree below it, all
    of them laid out in the same way.
    """
    if height == 0:
        return [np.zeros(1, np.int64)]
    lower = addresses((height - 1) // 2)
    upper = addresses(height - len(lower))
    size = sum(map(len, lower))
    first = sum(map(len, upper)) + size * np.arange(FAN_OUT * len(upper[0]))
    return [(first[:, None] + level).ravel() for level in lower] + upper


def build_block(leaves: list[str], height: int) -> bytes:
    """All digests of a block at their addresses; its root comes first."""
    places = addresses(height)
    nodes = np.zeros((sum(map(len, places)), 32), np.uint8)
    for level in places:
        nodes[level[: len(leaves)]] = np.frombuffer(bytes.fromhex("".join(leaves)), np.uint8).reshape(-1, 32)
        leaves = [digest("".join(leaves[k : k + FAN_OUT])) for k in range(0, len(leaves), FAN_OUT)]
    return nodes.tobytes()


def sibling_path(nodes: bytes, height: int, size: int, leaf: int) -> str:
    """``left|right/`` for each level of a block of ``size`` leaves: the digests on both sides of a leaf's ancestor."""
    path = []
    for level in addresses(height)[:-1]:
        first = leaf - leaf % FAN_OUT
        run = [nodes[32 * a : 32 * a + 32].hex() for a in level[first : min(first + FAN_OUT, size)]]
        own = leaf - first
        path.append("".join(run[:own]) + "|" + "".join(run[own + 1 :]) + "/")
        leaf, size = leaf // FAN_OUT, -(-size // FAN_OUT)
    return "".join(path)


def fold(leaf: str, path: str) -> str:
    """The root that a leaf digest and its siblings lead to."""
    for level in path.split("/")[:-1]:
        left, right = level.split("|")
        leaf = digest(left + leaf + right)
    return leaf


def number_rows(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Adds ``place``, each row's number in its tree by ``order``, and ``size``, the tree's number of rows.

    Rows are dealt out by range, so a tree may span many partitions; only the
    number of rows per tree and partition is summed up.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(parts, tree, *order).sortWithinPartitions(tree, *order)
    ranged = store_step(
        ranged.withColumn("place", F.monotonically_increasing_id()).withColumn("part", F.spark_partition_id())
    )
    own = Window.partitionBy(tree)
    before = own.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        ranged.groupBy(tree, "part")
        .agg(F.min("place").alias("first"), F.count("*").alias("rows"))
        .select(
            tree,
            "part",
            (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"),
            F.sum("rows").over(own).alias("size"),
        )
    )
    numbered = ranged.join(shifts, [tree, "part"]).withColumn("place", F.col("place") + F.col("shift"))
    return numbered.drop("part", "shift")


def _levels(size: str) -> Column:
    """Levels above the leaves of a tree of ``size`` leaves."""
    return sum((F.col(size) > FAN_OUT**k).cast("int") for k in range(_MOST_LEVELS))


def build_trees(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Blocks of the trees over (tree, place, size, digest), and their roots (tree, digest).

    The k-th table holds the k-th blocks from below: (tree, block, height, top, leaves, nodes).
    """
    splits = F.array(*(F.array(*map(F.lit, block_heights(k))) for k in range(_MOST_LEVELS + 1)))
    nodes = leaves.select("tree", "place", "digest", F.get(splits, _levels("size")).alias("heights"))

    @F.pandas_udf(_BLOCK)
    def built(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for digests, heights in batches:
            blocks = [build_block(list(d), h) for d, h in zip(digests, heights, strict=True)]
            yield pd.DataFrame({"nodes": blocks, "digest": [b[:32].hex() for b in blocks]})

    tiers: list[DataFrame] = []
    roots = None
    while True:
        height = F.get("heights", F.lit(len(tiers)))
        members = (
            nodes.withColumn("height", height)
            .groupBy("tree", "heights", "height", F.expr("shiftright(place, 4 * height)").alias("block"))
            .agg(F.sort_array(F.collect_list(F.struct("place", "digest")))["digest"].alias("digests"))
        )
        tier = store_step(
            members.select(
                "tree", "block", "heights", "height", F.size("digests").alias("leaves"),
                (F.size("heights") == len(tiers) + 1).alias("top"), built("digests", "height").alias("built"),
            ).select("*", "built.*").drop("built")
        )
        tiers.append(tier.drop("heights", "digest"))
        done = tier.where("top").select("tree", "digest")
        roots = done if roots is None else roots.union(done)
        nodes = tier.where(~F.col("top")).select("tree", F.col("block").alias("place"), "digest", "heights")
        if nodes.isEmpty():
            return tiers, roots


def _leaf_paths(blocks: DataFrame) -> DataFrame:
    """(tree, place, path) for each leaf of ``blocks`` (as given by ``lowest_blocks``)."""

    def paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for r in rows.itertuples():
                first = r.block * FAN_OUT**r.height
                own = [sibling_path(r.nodes, r.height, r.leaves, k) + r.path for k in range(r.leaves)]
                yield pd.DataFrame({"tree": r.tree, "place": first + np.arange(r.leaves), "path": own})

    columns = blocks.select("tree", "block", "height", "leaves", "nodes", "path")
    return columns.mapInPandas(paths, "tree string, place long, path string")


def lowest_blocks(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """The blocks of the lowest tier with ``path``, the siblings from their roots up.

    ``above`` (tree, path) continues the path beyond each tree's root.
    """
    found = None
    for tier in reversed(tiers):
        blocks = tier.where("top").join(above, "tree")
        if found is not None:
            inner = _leaf_paths(found).withColumnRenamed("place", "block")
            blocks = blocks.unionByName(tier.where(~F.col("top")).join(inner, ["tree", "block"]))
        found = blocks
    return found


@F.pandas_udf(_PROOFS)
def _checked(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
    """For all copies of a block: the digest of their siblings, and the root that they lead to."""
    for blocks in batches:
        out = []
        for nodes, height, size, above, places, copies in zip(*blocks, strict=True):
            paths = [sibling_path(nodes, height, size, p % FAN_OUT**height) + above for p in places]
            proofs = [digest(p.replace("|", "").replace("/", "")) for p in paths]
            out.append((proofs, [fold(c, p) for c, p in zip(copies, paths, strict=True)]))
        yield pd.DataFrame(out, columns=_PROOFS.names)


def audit(rows: DataFrame, id_col: str, group_col: str, digest_col: str, copy_col: str) -> DataFrame:
    """Build the manifest of ``rows`` and check a copy of every row against it.

    ``digest_col`` is a row's digest when the manifest is made, and ``copy_col``
    that of the copy to check. Returns (id, leaf, subroot, root, proof_sha256,
    folded_root, verified): ``proof_sha256`` sums up the siblings from the leaf
    to the root, ``folded_root`` is the root that the copy leads to with them,
    and ``verified`` tells whether that is the manifest's root. Within a group,
    rows go by id, null ids first, and rows with equal ids by their digests; the group
    null comes first, the others follow in byte order. An empty table gives no
    rows.
    """
    group = F.col(group_col).cast("string")
    rows = store_step(
        rows.select(
            F.col(id_col).alias("id"),
            group.alias("source"),
            F.coalesce(F.concat(F.lit("="), group), F.lit("-")).alias("tree"),
            F.col(digest_col).alias("digest"),
            F.col(copy_col).alias("copy"),
        )
    )
    leaves = store_step(number_rows(rows, "tree", ["id", "digest", "copy"]))
    tiers, subroots = build_trees(leaves)
    sources = leaves.where(F.col("place") == 0).select("source", F.col("tree").alias("group"))
    tops = sources.join(subroots.withColumnRenamed("tree", "group"), "group").withColumn("tree", F.lit(""))
    tops = store_step(number_rows(tops, "tree", ["source"]))
    top_tiers, root = build_trees(tops)

    upward = _leaf_paths(lowest_blocks(top_tiers, root.select("tree", F.lit("").alias("path"))))
    above = tops.join(upward, ["tree", "place"]).select(F.col("group").alias("tree"), "path")
    heights = F.array(*(F.lit(block_heights(k)[0]) for k in range(_MOST_LEVELS + 1)))
    members = (
        leaves.withColumn("height", F.get(heights, _levels("size")))
        .groupBy("tree", F.expr("shiftright(place, 4 * height)").alias("block"))
        .agg(F.collect_list(F.struct("place", "copy", "id", "digest")).alias("members"))
    )
    checked = (
        lowest_blocks(tiers, above)
        .join(members, ["tree", "block"])
        .withColumn("f", _checked("nodes", "height", "leaves", "path", "members.place", "members.copy"))
        .select("tree", F.explode(F.arrays_zip("members", "f.proofs", "f.roots")).alias("m"))
    )
    return (
        checked.join(subroots.withColumnRenamed("digest", "subroot"), "tree")
        .join(F.broadcast(root.select(F.col("digest").alias("root"))))
        .select(
            "m.members.id",
            F.col("m.members.digest").alias("leaf"),
            "subroot",
            "root",
            F.col("m.proofs").alias("proof_sha256"),
            F.col("m.roots").alias("folded_root"),
            (F.col("m.roots") == F.col("root")).alias("verified"),
        )
    )
