"""Versioned history tables: exact de-duplication and latest-version selection.

The enrolment extract is a change log: exact repeats, and later versions of a row under the
same id with a later record time. All operators here are aggregations with map-side partial
results, so repeated or hot keys are reduced before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemirror.functions.text import quoted


def distinct_rows(df: DataFrame) -> DataFrame:
    """Every distinct row once (all columns compared, NULL equal to NULL)."""
    return df.dropDuplicates()


def latest_by(df: DataFrame, keys: list[str], order: list[str], columns: list[str] | None = None) -> DataFrame:
    """Per key, the row that is greatest in ``order`` (compared left to right).

    Rows with a NULL in any order column are not candidates. Implemented as
    ``max(struct(order…, columns…))`` per key: one aggregation, partial results map-side,
    so a key repeated on a third of all rows still spreads over every task. Ties in
    ``order`` go to the greatest remaining columns, which makes the pick deterministic.
    """
    cols = columns if columns is not None else [c for c in df.columns]
    candidates = df
    for o in order:
        candidates = candidates.where(F.col(quoted(o)).isNotNull())
    packed = F.struct(
        *[F.col(quoted(o)).alias(f"_o{i}") for i, o in enumerate(order)],
        *[F.col(quoted(c)).alias(f"_c{i}") for i, c in enumerate(cols)],
    )
    best = candidates.groupBy(*[F.col(quoted(k)) for k in keys]).agg(F.max(packed).alias("_best"))
    return best.select(*[F.col(f"_best._c{i}").alias(c) for i, c in enumerate(cols)])


def latest_version(df: DataFrame, key: str, version: str) -> DataFrame:
    """Merge a change log into its current state: per ``key`` the row with the greatest
    ``version``. Rows equal in (key, version) are copies, so the pick is unique."""
    return latest_by(df, [key], [version])
