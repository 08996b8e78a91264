"""Merkle manifest of a dataset: digests that prove which rows it holds.

Every row is a leaf digest. The leaves of a group stand in order; runs of
``FANOUT`` neighbours are hashed into one node, level by level, until one node is
left, the group's subroot. The subroots are reduced to the dataset's root in the
same way. The proof of a row lists, level by level, the run it stands in, so anyone
who holds the row and its proof can compute the root without the other rows.

The tree is cut into superblocks of ``LEVELS`` levels. Their nodes form a tree
of their own that is thousands of times smaller, which gives each superblock the proof
of its node. Leaves and that outer proof are then cogrouped by superblock, where one
task finishes the local levels, joins the proofs and folds them. No task holds more
than a superblock, however large a group is.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortclimate.llm.storage import written
from cohortclimate.operators.joins import bounded_broadcast

FANOUT, LEVELS = 8, 4
# Marks the place of the proven node within its run, and separates the runs of a proof.
OWN, NEXT = "_", " "


def leaf_digest(*columns: str) -> Column:
    """SHA-256 of the values of a row; lengths in bytes keep their borders apart and ``-`` stands for null."""
    def part(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*(part(name) for name in columns)), 256)


def manifest(leaves: DataFrame, group: str, order: str, leaf: str = "leaf", claimed: str | None = None,
             levels: int = LEVELS) -> DataFrame:
    """One row per input row: ``group``, ``order``, ``leaf``, ``subroot``, ``root``, ``proof``, ``folded_root``.

    Groups are ordered by name, null first, and the leaves of a group by ``order``,
    null first, then by digest; repeated rows are leaves of their own. ``proof``
    holds the runs from the leaf up to the root, separated by spaces, with ``_`` in
    place of the node on the leaf's own path. ``folded_root`` is what the proof
    gives for the digest in column ``claimed``, by default the leaf itself: it
    equals ``root`` only if the row is unchanged. An empty table gives no rows.
    A superblock has ``levels`` levels, which changes no result.
    """
    named = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = leaves.select(named.alias("tree"), F.col(order).alias("place"), F.col(leaf).alias("digest"),
                         F.col(claimed or leaf).alias("claimed"), F.col(group).alias("member"))
    placed = _numbered(rows, "place", "digest", "claimed")
    inner = _proofs(placed, levels)
    subroots = written(inner.select("tree", "root").distinct())
    outer = _proofs(_numbered(subroots.select(
        F.lit("").alias("tree"), F.col("tree").alias("place"), F.col("root").alias("digest"),
        F.col("root").alias("claimed"), F.lit(None).cast("string").alias("member")), "place"), levels)
    top = outer.select(F.col("place").alias("tree"), F.col("proof").alias("outer"), F.col("root").alias("top"))
    joined = inner.join(bounded_broadcast(top), "tree")
    whole = F.concat_ws(NEXT, F.nullif("proof", F.lit("")), F.nullif("outer", F.lit("")))
    return joined.select(
        F.col("member").alias(group), F.col("place").alias(order), F.col("digest").alias(leaf),
        F.col("root").alias("subroot"), F.col("top").alias("root"), whole.alias("proof"),
        _folded(F.col("folded"), F.col("outer")).alias("folded_root"))


def proof_siblings(proof: Column) -> Column:
    """The other nodes of all runs of a proof, from left to right, as one string."""
    return F.replace(F.replace(proof, F.lit(NEXT), F.lit("")), F.lit(OWN), F.lit(""))


def _folded(digest: Column, proof: Column) -> Column:
    """The node that a proof leads to from a digest."""
    runs = F.filter(F.split(proof, NEXT), lambda run: run != "")
    return F.aggregate(runs, digest, lambda node, run: F.sha2(F.replace(run, F.lit(OWN), node), 256))


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``position``, the place of a row in its tree from 0, and ``size``, the rows of the tree.

    Rows are sorted by ranges and written; each file then needs only the number of
    rows that earlier files hold of the same tree.
    """
    ranged = (rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
              .withColumn("part", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()))
    ranged = written(ranged)
    pieces = ranged.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.select("tree", "part", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                           F.sum("n").over(Window.partitionBy("tree")).alias("size"))
    return (ranged.join(bounded_broadcast(starts), ["tree", "part"])
            .withColumn("position", F.col("row") - F.col("first") + F.col("before")).drop("part", "row", "first", "before"))


def _proofs(nodes: DataFrame, levels: int) -> DataFrame:
    """Proof up to the root of its tree of every numbered node, as ``root``, ``proof`` and ``folded``."""
    width = FANOUT ** levels
    nodes = nodes.withColumn("block", F.floor(F.col("position") / width))
    columns = "tree string, position long, size long, digest string"
    largest = nodes.agg(F.max("size")).first()[0] or 0
    heads = nodes.select("tree", "block", "position", "size", "digest").groupBy("tree", "block").applyInPandas(
        lambda rows: _block_head(rows, levels), columns)
    if largest > width:
        # The nodes above the superblocks are a tree too, so the same steps prove them.
        above = _proofs(written(heads).withColumns({"claimed": F.col("digest"), "place": F.lit(None).cast("string"),
                                                    "member": F.lit(None).cast("string")}), levels)
        outer = above.select("tree", F.col("position").alias("block"), "proof", "root")
    else:
        outer = heads.select("tree", F.col("position").alias("block"), F.lit("").alias("proof"),
                             F.col("digest").alias("root"))
    place = dict(nodes.dtypes)["place"]
    return nodes.groupBy("tree", "block").cogroup(outer.groupBy("tree", "block")).applyInPandas(
        lambda rows, above: _finished(rows, above, levels), f"tree string, place {place}, member string, position long, size long, digest string, root string, "
                   "proof string, folded string")


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _local_levels(digests: list[str], size: int, levels: int) -> list[list[str]]:
    """The nodes of a superblock of a tree with ``size`` nodes, level by level up to a single one."""
    local = [digests]
    while size > 1 and len(local) <= levels:
        below = local[-1]
        local.append([_hash("".join(below[k:k + FANOUT])) for k in range(0, len(below), FANOUT)])
        size = -(-size // FANOUT)
    return local


def _block_head(rows: pd.DataFrame, levels: int) -> pd.DataFrame:
    """The node above a superblock, numbered within the tree of these nodes."""
    rows = rows.sort_values("position")
    first = rows.iloc[0]
    return pd.DataFrame({"tree": [first["tree"]], "position": [first["block"]], "size": [-(-first["size"] // FANOUT ** levels)],
                         "digest": [_local_levels(rows["digest"].tolist(), int(first["size"]), levels)[-1][0]]})


def _finished(rows: pd.DataFrame, outer: pd.DataFrame, levels: int) -> pd.DataFrame:
    """Reduce a superblock, put the outer proof behind the local one and fold every claimed digest."""
    rows = rows.sort_values("position")
    local = _local_levels(rows["digest"].tolist(), int(rows["size"].iloc[0]), levels)
    above = [run for run in outer["proof"].iloc[0].split(NEXT) if run]
    proofs, folded = [], []
    for k, claimed in enumerate(rows["claimed"]):
        runs = []
        for level in local[:-1]:
            start = k - k % FANOUT
            runs.append("".join([*level[start:k], OWN, *level[k + 1:start + FANOUT]]))
            k //= FANOUT
        runs += above
        for run in runs:
            claimed = _hash(run.replace(OWN, claimed))
        proofs.append(NEXT.join(runs))
        folded.append(claimed)
    return pd.DataFrame({**{name: rows[name] for name in ("tree", "place", "member", "position", "size", "digest")},
                         "root": outer["root"].iloc[0], "proof": proofs, "folded": folded})
