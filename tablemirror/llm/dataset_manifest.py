"""Merkle manifest of a dataset, and the inclusion proofs of all its rows in one pass.

Rows are leaves, ranked within their tree (one per group, such as a language). Every node carries
the interval of leaf ranks that it covers. ``FANOUT`` neighbours make a parent, up to one root per
tree, and the tree roots make one more tree above them. A proof needs each ancestor's other children:
nodes are joined with the level above by the bucket of ranks that a parent covers and by
containment, from the top down, so that a level has an eighth of the rows of the one below it. The
parent's interval without the node's own is what its siblings cover, before and after it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemirror.functions.text import quoted
from tablemirror.llm.scratch import stored, stored_at
from tablemirror.operators.joins import bounded_broadcast
from tablemirror.operators.lists import number_large_groups
from tablemirror.session import new_run_folder, partitions_for
from tablemirror.sources import fs

#: Neighbouring nodes that make one parent.
FANOUT = 8
DIGEST_BYTES = 32


def row_digest(*values: Column) -> Column:
    """SHA-256 (lowercase hex) of a row's values: each one's length in UTF-8 bytes, ``:`` and the
    value as text, or ``-`` for null, one after another."""

    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[part(v) for v in values]), 256)


def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


@dataclass
class Manifest:
    """The leaves, and per level the parents with their children's digests in rank order.

    ``leaves``: _row, _tree, _lo (rank from 0), _size (leaves of the tree), _digest.
    ``levels``, from the bottom: _tree, _lo, _hi, _size, _digest, _children.
    """

    leaves: DataFrame
    levels: list[DataFrame]

    def roots(self) -> DataFrame:
        """One row per tree: _tree and _digest, its root."""
        width, found = 1, self.leaves.where("_size = 1").select("_tree", "_digest")
        for level in self.levels:
            width *= FANOUT
            found = found.unionByName(level.where(F.col("_size") <= width).select("_tree", "_digest"))
        return found


def build(rows: DataFrame, tree: Column, order: Column, digest: Column, label: str = "manifest") -> Manifest:
    """Rank the rows of every tree in ``order`` and hash them level by level.

    ``digest`` is a row's hex digest, which also breaks ties in ``order``. Each level is written once
    to the shared folder. An empty table gives no trees.
    """
    spark, path = rows.sparkSession, new_run_folder(rows.sparkSession, f"{label}-leaves")
    # whole rows travel in one column, so that no name of theirs can clash
    row = F.struct(*[F.col(quoted(c)) for c in rows.columns])
    leaves = stored_at(rows.select(row.alias("_row"), tree.alias("_tree"), order.alias("_order"), F.unhex(digest).alias("_digest")), path)
    # trees are few and large, so their leaves are ranked by range partitions, not one task a tree
    order = [F.col("_order").asc_nulls_first(), F.col("_digest").asc()]
    ranked = number_large_groups(leaves, ["_tree"], order, "_lo", "_size", partitions_for(spark, fs.size_bytes(spark, path)))
    nodes = base = stored(ranked.drop("_order").withColumn("_lo", F.col("_lo") - 1), f"{label}-ranks")
    largest = base.agg(F.max("_size")).first()[0] or 0
    width, levels = 1, []
    while width < largest:
        parent = (F.col("_lo") / (width * FANOUT)).cast("long")
        runs = nodes.where(F.col("_size") > width).groupBy("_tree", parent.alias("_bucket"))
        width *= FANOUT
        families = runs.agg(F.max("_size").alias("_size"), F.expr("listagg(_digest) WITHIN GROUP (ORDER BY _lo)").alias("_children")).select(
            "_tree",
            (F.col("_bucket") * width).alias("_lo"),
            F.least((F.col("_bucket") + 1) * width, F.col("_size")).alias("_hi"),
            "_size",
            F.unhex(F.sha2(_hex(F.col("_children")), 256)).alias("_digest"),
            "_children",
        )
        nodes = stored(families, f"{label}-level")
        levels.append(nodes)
    return Manifest(base, levels)


def _attached(nodes: DataFrame, parents: DataFrame, width: int) -> DataFrame:
    """Nodes of ``width`` leaves with ``_path``: their own siblings, then those of each ancestor."""
    above = parents.select(
        F.col("_tree").alias("_ptree"), F.col("_lo").alias("_plo"), F.col("_hi").alias("_phi"), "_children", F.col("_path").alias("_above")
    ).withColumn("_bucket", (F.col("_plo") / (width * FANOUT)).cast("long"))
    contained = (
        (F.col("_tree") == F.col("_ptree"))
        & ((F.col("_lo") / (width * FANOUT)).cast("long") == F.col("_bucket"))
        & (F.col("_plo") <= F.col("_lo"))
        & (F.col("_lo") < F.col("_phi"))
    )
    start = ((F.col("_lo") - F.col("_plo")) / width).cast("int") * DIGEST_BYTES
    siblings = F.struct(
        F.substring(F.col("_children"), F.lit(1), start).alias("before"),
        F.substring(F.col("_children"), start + DIGEST_BYTES + 1, F.octet_length("_children")).alias("after"),
    )
    path = F.when(F.col("_ptree").isNotNull(), F.concat(F.array(siblings), F.col("_above"))).otherwise(_no_path())
    own = nodes.columns
    return nodes.withColumnRenamed("_children", "_own").join(above, contained, "left").select(*[F.col("_own" if c == "_children" else quoted(c)).alias(c) for c in own], path.alias("_path"))


def _no_path() -> Column:
    return F.array().cast("array<struct<before:binary,after:binary>>")


def with_paths(manifest: Manifest) -> DataFrame:
    """Every leaf with ``_path``, its siblings on each level of its tree from the bottom up: an array
    of (before, after), the digests left and right of it, each of 32 bytes, one after another."""
    if not manifest.levels:
        return manifest.leaves.withColumn("_path", _no_path())
    width = FANOUT ** (len(manifest.levels) - 1)
    parents = manifest.levels[-1].withColumn("_path", _no_path())
    for level in reversed([manifest.leaves, *manifest.levels[:-1]]):
        parents = _attached(level, parents, width)
        width //= FANOUT
    return parents


def siblings_digest(path: Column) -> Column:
    """SHA-256 over the hex digests of all siblings of a path, in its order."""
    joined = F.aggregate(path, F.lit(""), lambda text, s: F.concat(text, _hex(s["before"]), _hex(s["after"])))
    return F.sha2(joined, 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's hex digest and its siblings give."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(_hex(s["before"]), node, _hex(s["after"])), 256))


def prove(rows: DataFrame, digest: str, tree: str, order: str, label: str = "manifest") -> DataFrame:
    """Every row with its place in the manifest: subroot, root (hex) and path up to the root.

    ``digest`` names the column with the row's hex digest, ``tree`` the text column by which rows fall into
    trees (null is a tree of its own and comes first) and ``order`` the column that ranks them in it,
    nulls first; rows equal in it are ranked by digest, so repeated rows give equal trees whatever
    their order. Other columns stay; columns of these names are replaced.
    """
    kept = rows.drop("subroot", "root", "path")
    # '-' sorts before '=', so that null comes first and texts keep their byte order
    name = F.coalesce(F.concat(F.lit("="), F.col(quoted(tree)).cast("string")), F.lit("-"))
    leaves = build(kept, name, F.col(quoted(order)), F.col(quoted(digest)), label)
    subroots = leaves.roots().select(F.col("_tree").alias("name"), _hex(F.col("_digest")).alias("subroot"))
    top = build(subroots, F.lit("top"), F.col("name"), F.col("subroot"), f"{label}-top")
    root = top.roots().select(_hex(F.col("_digest")).alias("root"))  # one row, none for an empty table
    upper = with_paths(top).crossJoin(F.broadcast(root)).select("_row.*", "root", F.col("_path").alias("_upper"))
    joined = with_paths(leaves).join(bounded_broadcast(stored(upper, f"{label}-roots")), F.col("_tree") == F.col("name"))
    return joined.select("_row.*", "subroot", "root", F.concat("_path", "_upper").alias("path"))
