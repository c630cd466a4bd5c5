"""The replication control table: which tables each cadence loads.

``replication_control(id, table_name, <flag>…)`` holds one boolean column per cadence
(``half``, ``hourly``, ``daily``); NULL means not set. Names are free-written: they compare
with source tables ignoring case and trailing spaces, and may repeat.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablemirror.functions.text import ci_key, quoted
from tablemirror.operators.frames import small_frame


def cadence_columns(control: DataFrame) -> list[str]:
    """The flag columns of the control table: every boolean column is a cadence."""
    return [f.name for f in control.schema.fields if isinstance(f.dataType, T.BooleanType)]


def cadence_column(control: DataFrame, cadence: str) -> str:
    """The flag column a cadence name refers to (case ignored); unknown names fail."""
    for name in cadence_columns(control):
        if name.lower() == cadence.strip().lower():
            return name
    raise KeyError(f"unknown cadence {cadence!r}; the control table has {cadence_columns(control)}")


def is_set(flag: str) -> F.Column:
    return F.coalesce(F.col(quoted(flag)), F.lit(False))


def cadence_table_lists(control: DataFrame) -> DataFrame:
    """Per cadence, the upper-case, comma-separated list of its tables (what a run loads).

    Names are ordered by their lower-case form in code-point order, upper-cased, not trimmed,
    and repeats stay; rows with a NULL name are skipped. A cadence without tables has a NULL
    list. One aggregation over the control table for all cadences at once.
    """
    flags = cadence_columns(control)
    name = F.col("table_name")
    aggs = [
        F.expr(
            f"listagg(CASE WHEN coalesce({quoted(flag)}, false) THEN upper(table_name) END, ',') "
            f"WITHIN GROUP (ORDER BY lower(table_name))"
        ).alias(flag)
        for flag in flags
    ]
    wide = control.where(name.isNotNull()).agg(*aggs)
    pairs = ", ".join(f"'{flag}', {quoted(flag)}" for flag in flags)
    return wide.select(F.expr(f"stack({len(flags)}, {pairs}) AS (cadence, table_list)"))


def source_table_keys(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    return small_frame(spark, [(n, n.rstrip(" ").lower()) for n in names], "source_table string, _src_key string")


def effective_schedule(control: DataFrame, sources: DataFrame) -> DataFrame:
    """One schedule row per source table named in the control table.

    ``sources`` is :func:`source_table_keys`. Rows match source tables ignoring case and
    trailing spaces; each flag is true when any matching row sets it; ``control_rows``
    counts the matching rows, exact repeats included.
    """
    flags = cadence_columns(control)
    matched = control.join(sources, ci_key("table_name") == F.col("_src_key"), "inner")
    return matched.groupBy(F.col("source_table").alias("table_name")).agg(
        *[F.max(is_set(f).cast("int")).cast("boolean").alias(f) for f in flags],
        F.count(F.lit(1)).alias("control_rows"),
    )


def control_validation(control: DataFrame, sources: DataFrame) -> DataFrame:
    """Problems in the control table that would make a run fail or load a table twice.

    null_name (per row), unknown_table (per distinct stored name), repeated_table (per
    source table on several rows), repeated_id (per id on several rows), no_cadence (per
    distinct id and name with no flag set). ``rows`` counts the control rows involved.
    """
    flags = cadence_columns(control)
    long_null = F.lit(None).cast("long")
    str_null = F.lit(None).cast("string")
    null_name = control.where(F.col("table_name").isNull()).select(
        F.lit("null_name").alias("problem"), F.col("id").cast("long").alias("id"), str_null.alias("table_name"),
        F.lit(1).cast("long").alias("rows"),
    )
    named = control.where(F.col("table_name").isNotNull()).join(
        sources, ci_key("table_name") == F.col("_src_key"), "left"
    )
    unknown = (
        named.where(F.col("source_table").isNull())
        .groupBy("table_name")
        .agg(F.min("id").cast("long").alias("id"), F.count(F.lit(1)).alias("rows"))
        .select(F.lit("unknown_table").alias("problem"), "id", "table_name", "rows")
    )
    repeated_table = (
        named.where(F.col("source_table").isNotNull())
        .groupBy("source_table")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(F.lit("repeated_table").alias("problem"), long_null.alias("id"), F.col("source_table").alias("table_name"), "rows")
    )
    repeated_id = (
        control.groupBy("id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(F.lit("repeated_id").alias("problem"), F.col("id").cast("long").alias("id"), str_null.alias("table_name"), "rows")
    )
    any_flag = F.lit(False)
    for f in flags:
        any_flag = any_flag | is_set(f)
    no_cadence = (
        control.where(F.col("table_name").isNotNull() & ~any_flag)
        .groupBy("id", "table_name")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("no_cadence").alias("problem"), F.col("id").cast("long").alias("id"), "table_name", "rows")
    )
    return null_name.unionByName(unknown).unionByName(repeated_table).unionByName(repeated_id).unionByName(no_cadence)


def flagged_table_names(control: DataFrame, cadence: str) -> list[str]:
    """The non-null table names a cadence selects, as written, in name order (driver side;
    the control table is a small configuration table)."""
    flag = cadence_column(control, cadence)
    rows = control.where(is_set(flag) & F.col("table_name").isNotNull()).select("table_name").collect()
    return sorted({r["table_name"] for r in rows}, key=lambda s: (s.lower(), s))
