"""Change feeds: what turns one extract of a table into the next, and applying it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemirror.functions.text import quoted

INSERT, UPDATE, DELETE = "insert", "update", "delete"


def paired(earlier: DataFrame, later: DataFrame, key: str) -> DataFrame:
    """Both extracts' rows per ``key``, as structs ``earlier`` and ``later``, null where one has none.

    Keys are unique in each extract and not null. Rows meet in one aggregation; there is no join.
    """
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.col(quoted(key)).alias("_key"), F.struct(*[F.col(quoted(c)) for c in earlier.columns]).alias(name))

    both = side(earlier, "earlier").unionByName(side(later, "later"), allowMissingColumns=True)
    return both.groupBy("_key").agg(F.max("earlier").alias("earlier"), F.max("later").alias("later")).drop("_key")


def change_feed(pairs: DataFrame) -> DataFrame:
    """The rows that differ, with ``change`` in front: the later row as inserted or updated, the earlier one as deleted.

    Values compare exactly, and null equals null.
    """
    change = F.when(F.col("earlier").isNull(), INSERT).when(F.col("later").isNull(), DELETE).otherwise(UPDATE)
    differing = pairs.where(~F.col("earlier").eqNullSafe(F.col("later")))
    return differing.select(change.alias("change"), F.coalesce("later", "earlier").alias("_row")).select("change", "_row.*")


def apply_changes(extract: DataFrame, feed: DataFrame, key: str) -> DataFrame:
    """The extract after the changes: changed and deleted rows leave it, inserted and updated ones join it."""
    gone = feed.where(F.col("change") != INSERT).select(F.col(quoted(key)).alias("_gone"))
    kept = extract.join(gone, F.col(quoted(key)) == F.col("_gone"), "left_anti")
    return kept.unionByName(feed.where(F.col("change") != DELETE).drop("change"))
