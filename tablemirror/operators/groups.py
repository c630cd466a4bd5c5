"""Groups of rows that belong together because they match, directly or through others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemirror.functions.text import quoted
from tablemirror.session import ensure_checkpoint_dir


def connected_groups(links: DataFrame) -> DataFrame:
    """From links (a, b) between ids of any ordered type to (a, b), where b is the smallest id that a reaches.

    Smallest ids themselves are left out. Every id keeps a pointer to its smallest neighbour, whose other
    neighbours then point there too, and pointers jump to where their target points; so even a long chain takes few
    rounds. Each round is a few aggregations and joins, checkpointed: no group is gathered in one task.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while True:
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        hooked = links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"), F.lit(True).alias("moved"))
        further = least.select(F.col("a").alias("least"), F.col("least").alias("further"))
        jumped = least.join(further, "least", "left").select("a", F.coalesce("further", "least").alias("b"), F.col("further").isNotNull().alias("moved"))
        rounds = hooked.unionByName(jumped).groupBy("a", "b").agg(F.max("moved").alias("moved")).checkpoint()
        links = rounds.select("a", "b")
        if rounds.where("moved").isEmpty():
            return links


def _comparable(df: DataFrame, column: str) -> Column:
    """Texts without outer spaces and case; null if nothing is left, so that it agrees with nothing."""
    value = F.col(quoted(column))
    if df.schema[column].dataType.typeName() != "string":
        return value.cast("string")
    return F.nullif(F.lower(F.trim(value)), F.lit(""))


def matching_groups(df: DataFrame, key: str, same: list[str], any_of: list[str]) -> DataFrame:
    """Rows in groups of two or more that agree in all of ``same`` and in at least one of ``any_of``.

    Matches carry over: rows that a chain of matches connects are one group. Output, one row per row of ``df`` in a
    group: ``key``, ``group_key`` (the group's smallest key) and ``group_rows``. Rows are reduced to one link each to the
    first row they agree with, so a value that very many rows share makes no pairs.
    """
    values = [_comparable(df, c).alias(f"_same{i}") for i, c in enumerate(same)]
    ways = F.array(*[F.struct(F.lit(i).alias("way"), _comparable(df, c).alias("value")) for i, c in enumerate(any_of)])
    keyed = df.select(F.col(quoted(key)).alias("a"), *values, F.explode(F.filter(ways, lambda w: w["value"].isNotNull())).alias("_way"))
    by = [f"_same{i}" for i in range(len(same))] + ["_way"]
    keyed = keyed.dropna(subset=by[:-1])
    shared = keyed.groupBy(by).agg(F.min("a").alias("b"), F.count(F.lit(1)).alias("_rows")).where("_rows > 1").drop("_rows")
    ensure_checkpoint_dir(df.sparkSession)
    links = keyed.join(shared, by).select("a", "b").distinct().checkpoint()
    first = connected_groups(links).select("a", F.col("b").alias("_first"))
    members = links.select("a").distinct().join(first, "a", "left").select("a", F.coalesce("_first", "a").alias("group_key"))
    rows = df.select(F.col(quoted(key)).alias("a")).join(members, "a")
    sizes = rows.groupBy("group_key").agg(F.count(F.lit(1)).alias("group_rows"))
    return rows.join(sizes, "group_key").select(F.col("a").alias(key), "group_key", "group_rows")
