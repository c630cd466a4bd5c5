"""Data-quality and summary reports over the source and snapshot tables.

Each report is one or two aggregations. Group keys that compare ignoring case use the
binary key of :func:`tablemirror.functions.ci_key`, so aggregation stays hash based with
map-side partial results; distinct counts are planned by Spark as a two-level aggregation,
which spreads a hot group over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemirror.functions.text import ci_key, ci_equals, quoted
from tablemirror.operators.joins import bounded_broadcast
from tablemirror.operators.lists import ordered_concat


def duplicate_ids(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """(table_name, key, rows) for every non-null id on more than one row of its table."""
    out = None
    for table, (df, key) in tables.items():
        part = (
            df.where(F.col(quoted(key)).isNotNull())
            .groupBy(F.col(quoted(key)).alias("key"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
            .select(F.lit(table).alias("table_name"), "key", "rows")
        )
        out = part if out is None else out.unionByName(part)
    return out


def shared_values(
    df: DataFrame, value: str, holder: str, count_name: str, list_name: str, partitions: int | None = None
) -> DataFrame:
    """Values held by two or more rows, with the holders joined in code-point order.

    Values are counted first, so only rows of shared ones are sorted. Lists and counts come from
    one segment-wise pass of :func:`ordered_concat`, so a value held by a third of all rows is
    still sorted by many tasks.
    """
    held = df.where(F.col(quoted(value)).isNotNull())
    shared = held.groupBy(quoted(value)).agg(F.count(F.lit(1)).alias("_holders")).where("_holders >= 2").select(quoted(value))
    held = held.join(shared, value, "left_semi")
    lists = ordered_concat(
        held, F.col(quoted(holder)), F.col(quoted(holder)), [value], ",", list_name, partitions=partitions, count_name=count_name
    )
    return lists.where(F.col(count_name) >= 2)


def ci_counts(df: DataFrame, value: str, name: str, count_name: str, min_rows: int = 1, skip_nulls: bool = False) -> DataFrame:
    """Rows per class of values equal ignoring case and trailing spaces.

    The class is reported as its lower-case value with trailing spaces removed.
    """
    src = df.where(F.col(quoted(value)).isNotNull()) if skip_nulls else df
    out = src.groupBy(ci_key(value).alias(name)).agg(F.count(F.lit(1)).alias(count_name))
    return out.where(F.col(count_name) >= min_rows) if min_rows > 1 else out


def with_status(df: DataFrame, status: str, value: str) -> DataFrame:
    """Rows whose ``status`` equals ``value`` ignoring case and trailing spaces."""
    return df.where(ci_equals(status, value))


def code_counts(items: DataFrame, holder: str, item: str) -> DataFrame:
    """Per code (items equal ignoring case and trailing spaces): distinct holders and items."""
    return items.groupBy(ci_key(item).alias("code")).agg(
        F.count_distinct(F.col(quoted(holder))).alias("students"),
        F.count(F.lit(1)).alias("occurrences"),
    )


def group_volume(df: DataFrame, key: str, member: str, lookup: DataFrame, lookup_key: str, lookup_value: str, value_name: str) -> DataFrame:
    """Rows and distinct non-null members per ``key`` (NULL is one group), with a looked-up
    name. The lookup is a small dimension table, broadcast behind a size check."""
    counts = df.groupBy(F.col(quoted(key))).agg(
        F.count(F.lit(1)).alias("enrollment_rows"),
        F.count_distinct(F.col(quoted(member))).alias("students"),
    )
    names = bounded_broadcast(lookup.select(F.col(quoted(lookup_key)).alias("_lk"), F.col(quoted(lookup_value)).alias(value_name)))
    return counts.join(names, counts[quoted(key)] == names["_lk"], "left").select(
        quoted(key), value_name, "enrollment_rows", "students"
    )


def approx_members(df: DataFrame, key: str, member: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct non-null members per non-null ``key``, with a DataSketches HLL sketch.

    Each task keeps one fixed-size, mergeable sketch per group (partial aggregation), so a
    hot group costs no more than any other. Small groups stay in the sketch's exact coupon
    list; large ones switch to HLL registers with a relative standard error of about
    0.8% at ``lg_config_k = 14``, so 5% is about six standard errors. (Spark's
    ``approx_count_distinct`` has no exact small-count mode and can miss by one on a
    dozen members.) A group whose members are all NULL estimates 0.
    """
    sketch = F.hll_sketch_agg(F.col(quoted(member)), lg_config_k)
    return (
        df.where(F.col(quoted(key)).isNotNull())
        .groupBy(F.col(quoted(key)))
        .agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias("students_estimate"))
    )


def interval_members(
    intervals: DataFrame,
    as_of: str,
    start: str,
    end: str,
    status: str,
    status_value: str,
    key: str,
    member: str,
) -> DataFrame:
    """Distinct members per key among intervals in the given status covering ``as_of``."""
    day = F.lit(as_of).cast("date")
    return (
        intervals.where(ci_equals(status, status_value) & (F.col(quoted(start)) <= day) & (day <= F.col(quoted(end))))
        .where(F.col(quoted(key)).isNotNull())
        .groupBy(F.col(quoted(key)))
        .agg(F.count_distinct(F.col(quoted(member))).alias("members"))
    )


def count_where(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def dangling_references(child: DataFrame, column: str, target: DataFrame, target_key: str, small_target: bool = False) -> DataFrame:
    """Rows of ``child`` whose ``column`` names no ``target`` row, and rows where it is NULL.

    The child's ids are first reduced to (id, rows) with map-side partial counts, so a hot id
    is one row before any join; the distinct ids are then anti-joined with the target's keys
    (broadcast when the target is proven small). Output: one row with dangling_rows,
    dangling_ids and null_rows.
    """
    per_id = child.groupBy(F.col(quoted(column)).alias("_id")).agg(F.count(F.lit(1)).alias("_rows"))
    keys = target.select(F.col(quoted(target_key)).alias("_key")).where(F.col("_key").isNotNull())
    keys = F.broadcast(keys) if small_target else keys.distinct()
    missing = per_id.where(F.col("_id").isNotNull()).join(keys, F.col("_id") == F.col("_key"), "left_anti")
    nulls = per_id.where(F.col("_id").isNull()).select(F.lit(0).cast("long").alias("_d"), F.lit(0).cast("long").alias("_i"), F.col("_rows").alias("_n"))
    dangling = missing.select(F.col("_rows").alias("_d"), F.lit(1).cast("long").alias("_i"), F.lit(0).cast("long").alias("_n"))
    return dangling.unionByName(nulls).agg(
        F.coalesce(F.sum("_d"), F.lit(0)).cast("long").alias("dangling_rows"),
        F.coalesce(F.sum("_i"), F.lit(0)).cast("long").alias("dangling_ids"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("null_rows"),
    )


def column_usage(tables: dict[str, DataFrame]) -> DataFrame:
    """Per column that holds any filled value: table_name, column_name, filled_rows, distinct_values, all exact.

    Filled means not null and, for text, not empty or spaces only. Rows become (column, value) pairs that each
    task counts before anything is shuffled; long values travel as their SHA-256 digest.
    """
    parts = []
    for name, df in tables.items():
        pairs = []
        for field in df.schema.fields:
            value = F.col(quoted(field.name)).cast("string")
            filled = F.trim(value) != "" if field.dataType.typeName() == "string" else value.isNotNull()
            # texts of 64 bytes or more cannot be mistaken for a digest, since none of them stays as it is
            pairs.append(F.when(filled, F.struct(F.lit(field.name).alias("column_name"), F.when(F.octet_length(value) < 64, value).otherwise(F.sha2(value, 256)).alias("value"))))
        found = F.explode(F.filter(F.array(*pairs), lambda p: p.isNotNull())).alias("_p")
        parts.append(df.select(found).select(F.lit(name).alias("table_name"), "_p.*"))
    values = reduce(DataFrame.unionByName, parts).groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("_rows"))
    return values.groupBy("table_name", "column_name").agg(F.sum("_rows").alias("filled_rows"), F.count(F.lit(1)).alias("distinct_values"))


def changed_values(before: DataFrame, after: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per key and column, the values that differ between two snapshots of one table.

    Rows are matched on ``key`` (a full outer join, so keys present on one side only show
    every column as changed from or to NULL); values compare exactly, NULL equal to NULL,
    and are reported as text. Output: key, column_name, before, after.
    """
    b = before.select(F.col(quoted(key)).alias("_kb"), *[F.col(quoted(c)).cast("string").alias(f"_b{i}") for i, c in enumerate(columns)])
    a = after.select(F.col(quoted(key)).alias("_ka"), *[F.col(quoted(c)).cast("string").alias(f"_a{i}") for i, c in enumerate(columns)])
    joined = b.join(a, F.col("_kb") == F.col("_ka"), "full_outer")
    changes = F.array(*[
        F.when(~F.col(f"_b{i}").eqNullSafe(F.col(f"_a{i}")) | F.col("_kb").isNull() | F.col("_ka").isNull(),
               F.struct(F.lit(c).alias("column_name"), F.col(f"_b{i}").alias("before"), F.col(f"_a{i}").alias("after")))
        for i, c in enumerate(columns)
    ])
    return joined.select(
        F.coalesce("_kb", "_ka").alias(key), F.explode(F.filter(changes, lambda x: x.isNotNull())).alias("_c")
    ).select(key, "_c.column_name", "_c.before", "_c.after")
