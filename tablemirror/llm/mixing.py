"""Mix sources to target weights through a tree such as domain, language, source.

A token budget is split among the branches of each node by their weights. A branch that cannot use
its share (all its texts repeated as often as allowed) passes the rest to its siblings; only what
a whole subtree cannot use goes to the subtree's own siblings. Each leaf then fills its budget with
complete epochs of its documents and the beginning of one more, in an order seeded per epoch.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablemirror.llm.scratch import stored

#: Parts into which a leaf's order is cut to find where its budget ends; only one of them is sorted.
PARTS = 4096
#: Leaves up to which their plan is broadcast (a row is under 200 bytes).
BROADCAST_LEAVES = 20_000


@dataclass
class Level:
    """One level of the tree: its name, how a document's branch is told, and the branches' weights."""

    name: str
    branch: Column
    weights: dict[str, float] = field(default_factory=dict)
    other: float = 1.0

    def weight(self) -> Column:
        column = F.col(self.name)
        return F.coalesce(*[F.when(column == k, F.lit(float(w))) for k, w in self.weights.items()], F.lit(float(self.other)))


def split_budget(nodes: DataFrame, parents: list[str]) -> DataFrame:
    """Share each parent's ``budget`` among its ``nodes`` by ``weight``, none above its ``capacity``.

    Nodes are filled in the order of capacity per weight. ``level`` is what a unit of weight would
    get if all nodes before were full; it is highest at the true level.
    """
    group = Window.partitionBy(*parents)
    before = group.orderBy(F.col("capacity") / F.col("weight"), "name").rowsBetween(Window.unboundedPreceding, -1)
    used, weighed = (F.coalesce(F.sum(c).over(before), F.lit(0.0)) for c in ("capacity", "weight"))
    left = F.sum("weight").over(group) - weighed
    # the floor on the remaining weight only guards against rounding
    level = (F.col("budget") - used) / F.greatest(left, F.col("weight"))
    return nodes.withColumn("_level", level).withColumn("budget", F.least(F.col("capacity"), F.col("weight") * F.greatest(F.lit(0.0), F.max("_level").over(group)))).drop("_level")


def leaf_budgets(leaves: DataFrame, levels: list[Level], budget_share: float, most_epochs: int) -> DataFrame:
    """Budget per leaf from the ``tokens`` that each has. ``budget_share`` is the total, as a share of
    all tokens there are."""
    names = [level.name for level in levels]
    budgets = leaves.agg((F.sum("tokens") * budget_share).cast("double").alias("budget")).withColumn("_root", F.lit(0))
    leaves = leaves.withColumn("_root", F.lit(0))
    for depth, level in enumerate(levels):
        parents = ["_root", *names[:depth]]
        nodes = leaves.groupBy(*parents, level.name).agg((F.sum("tokens") * most_epochs).cast("double").alias("capacity"))
        nodes = nodes.withColumn("weight", level.weight()).withColumn("name", F.col(level.name)).where("weight > 0").join(budgets, parents)
        budgets = split_budget(nodes, parents).select(*parents, level.name, "budget")
    return leaves.join(budgets, ["_root", *names]).drop("_root")


def mix_sources(docs: DataFrame, levels: list[Level], tokens: Column, budget_share: float = 1.0, most_epochs: int = 4, seed: int = 0) -> DataFrame:
    """``docs`` with a column ``epochs``: how often each document is to be used, 0 for never.

    Null branches count as one branch named ``unknown``; documents without tokens are used in complete
    epochs. Rows that repeat a doc_id are kept and decided alike. The last document a leaf takes
    may exceed its budget by its own length.
    """
    names = [f"_{level.name}" for level in levels]
    tree = [Level(n, level.branch, level.weights, level.other) for n, level in zip(names, levels, strict=True)]
    branches = [F.coalesce(level.branch.cast("string"), F.lit("unknown")).alias(level.name) for level in tree]
    narrow = stored(docs.select("doc_id", *branches, F.coalesce(tokens, F.lit(0)).cast("long").alias("tokens")), "mixing-documents")
    leaves = narrow.groupBy(names).agg(F.sum("tokens").alias("tokens"))
    full = F.floor(F.col("budget") / F.greatest("tokens", F.lit(1)) + 1e-9)
    plan = leaf_budgets(leaves, tree, budget_share, most_epochs).select(*names, full.alias("_full"), (F.col("budget") - full * F.col("tokens")).alias("_rest"))
    plan = stored(plan, "mixing-budgets")

    def planned(df: DataFrame, leaf_plan: DataFrame) -> DataFrame:
        return df.join(F.broadcast(leaf_plan) if small else leaf_plan, names, "left")

    small = plan.count() <= BROADCAST_LEAVES
    place = F.pmod(F.xxhash64("doc_id", F.lit(seed), "_full"), F.lit(1 << 40))
    part = F.floor(place / ((1 << 40) // PARTS))
    placed = planned(narrow, plan).where("_rest > 0.5").select(*names, "_rest", "tokens", place.alias("_place"), part.alias("_part"))
    sums = placed.groupBy(*names, "_rest", "_part").agg(F.sum("tokens").alias("tokens"))
    before = F.coalesce(F.sum("tokens").over(Window.partitionBy(names).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    last = sums.withColumn("_before", before).where(F.col("_before") < F.col("_rest")).groupBy(names).agg(F.max_by(F.struct("_part", "_before"), "_part").alias("_last"))
    last = last.select(*names, "_last.*")
    inside = placed.join(F.broadcast(last) if small else last, [*names, "_part"])
    sofar = F.coalesce(F.sum("tokens").over(Window.partitionBy(names).orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ends = inside.withColumn("_before", F.col("_before") + sofar).where(F.col("_before") < F.col("_rest")).groupBy(names).agg(F.max("_place").alias("_end"))
    plan = stored(plan.join(ends, names, "left"), "mixing-plan")
    epochs = F.coalesce(F.col("_full") + F.when(place <= F.col("_end"), 1).otherwise(0), F.lit(0)).cast("int")
    return planned(docs.select("*", *branches), plan).select(*docs.columns, epochs.alias("epochs"))
