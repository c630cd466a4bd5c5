"""Join-driven updates of a target table, in the manner of ``UPDATE … FROM … JOIN``.

Spark tables are immutable, so each update returns a new DataFrame with the target's rows
and column order unchanged. The source side is always reduced to at most one row per join
key first (or proven unique), so a join never multiplies target rows, and an explicit match
marker decides the update, so a matched NULL overwrites while a miss keeps the old value.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemirror.functions.text import quoted


class DuplicateKeyError(ValueError):
    """A lookup key occurs more than once, so an update would be ambiguous."""


@dataclass(frozen=True)
class Lookup:
    """A lookup table joined to the target on ``target_key = key``."""

    frame: DataFrame
    target_key: str
    key: str
    name: str


def _keep_type(new: Column, old_name: str, df: DataFrame) -> Column:
    return new.cast(df.schema[old_name].dataType)


def update_from_lookup(target: DataFrame, lookups: list[Lookup], assignments: dict[str, tuple[str, str]]) -> DataFrame:
    """Overwrite target columns from lookup tables, all or nothing.

    ``assignments`` maps a target column to (lookup name, lookup column). A target row is
    updated only when *every* lookup matches it (inner-join semantics); then each assigned
    column takes the lookup's value, NULL included. Otherwise all assigned columns keep
    their value. Lookup keys must be unique.

    A row with a NULL in any lookup key cannot match, so such rows bypass the joins and are
    added back unchanged: a key that is NULL on a third of the rows never piles those rows
    into the one task that would own the NULL hash.
    """
    any_null = None
    for lk in lookups:
        c = F.col(quoted(lk.target_key)).isNull()
        any_null = c if any_null is None else any_null | c
    bypass = target.where(any_null)
    out = target.where(~any_null)
    matched: Column | None = None
    renamed: dict[tuple[str, str], str] = {}
    for i, lk in enumerate(lookups):
        needed = sorted({col for (name, col) in assignments.values() if name == lk.name})
        side = lk.frame.select(
            F.col(quoted(lk.key)).alias(f"_k{i}"),
            F.lit(True).alias(f"_m{i}"),
            *[F.col(quoted(c)).alias(f"_v{i}_{j}") for j, c in enumerate(needed)],
        )
        for j, c in enumerate(needed):
            renamed[(lk.name, c)] = f"_v{i}_{j}"
        out = out.join(side, out[quoted(lk.target_key)] == side[f"_k{i}"], "left")
        hit = F.coalesce(F.col(f"_m{i}"), F.lit(False))
        matched = hit if matched is None else matched & hit
    cols = []
    for name in target.columns:
        if name in assignments:
            src = F.col(renamed[assignments[name]])
            cols.append(F.when(matched, _keep_type(src, name, target)).otherwise(F.col(quoted(name))).alias(name))
        else:
            cols.append(F.col(quoted(name)))
    return out.select(*cols).unionByName(bypass)


def flag_active_interval(
    target: DataFrame,
    intervals: DataFrame,
    target_key: str,
    interval_key: str,
    start: str,
    end: str,
    as_of: str,
    flag: str,
    value: int = 1,
) -> DataFrame:
    """Set ``flag`` to ``value`` for target rows with an interval covering ``as_of``.

    An interval qualifies when ``start <= as_of <= end`` (both inclusive; a NULL bound never
    qualifies). Qualifying keys are reduced to distinct values before the join, so several
    or repeated intervals still give one target row. Other rows keep their flag: it is only
    ever set, never cleared.
    """
    day = F.lit(as_of).cast("date")
    hits = (
        intervals.where((F.col(quoted(start)) <= day) & (day <= F.col(quoted(end))) & F.col(quoted(interval_key)).isNotNull())
        .select(F.col(quoted(interval_key)).alias("_hit_key"))
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    joined = target.join(hits, target[quoted(target_key)] == hits["_hit_key"], "left")
    cols = [
        (F.when(F.col("_hit"), _keep_type(F.lit(value), n, target)).otherwise(F.col(quoted(n))).alias(n) if n == flag else F.col(quoted(n)))
        for n in target.columns
    ]
    return joined.select(*cols)


def latest_value(history: DataFrame, keys: list[str], date: str, value: str, since: str | None = None) -> DataFrame:
    """Per key, the ``value`` of the row with the latest ``date``; ties go to the smallest
    value in code-point order with NULLs last (so NULL only if all tied values are NULL).

    Rows with a NULL key or date, or dated before ``since``, are not candidates. One
    aggregation with map-side partial results, so a hot key never gathers its rows in one
    task. Output: the keys, ``_value`` and ``_found`` (always true).
    """
    h = history
    for k in keys:
        h = h.where(F.col(quoted(k)).isNotNull())
    h = h.where(F.col(quoted(date)).isNotNull())
    if since is not None:
        h = h.where(F.col(quoted(date)) >= F.lit(since).cast("date"))
    v = F.col(quoted(value)).cast("string")
    order = F.struct((-F.unix_date(F.col(quoted(date)))).alias("d"), v.isNull().alias("n"), v.alias("v"))
    return h.groupBy(*[F.col(quoted(k)) for k in keys]).agg(
        F.min(order)["v"].alias("_value"), F.lit(True).alias("_found")
    )


def update_from_history(
    target: DataFrame,
    history: DataFrame,
    on: list[tuple[str, str]],
    date: str,
    value: str,
    assign_to: str,
    since: str | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Copy into ``assign_to`` the value of the most recent matching history row.

    ``on`` pairs target and history columns (all must be equal, exactly). Only target rows
    satisfying ``where`` are updated, from history rows dated on or after ``since``; the
    latest date wins, ties by smallest value (NULLs last). Other rows keep their value.
    """
    hkeys = [h for _, h in on]
    best = latest_value(history, hkeys, date, value, since)
    renames = {h: f"_h{i}" for i, h in enumerate(hkeys)}
    best = best.select(*[F.col(quoted(h)).alias(renames[h]) for h in hkeys], "_value", "_found")
    cond = None
    for t, h in on:
        c = target[quoted(t)] == best[renames[h]]
        cond = c if cond is None else cond & c
    joined = target.join(best, cond, "left")
    hit = F.coalesce(F.col("_found"), F.lit(False))
    if where is not None:
        hit = hit & F.coalesce(where, F.lit(False))
    cols = [
        (F.when(hit, _keep_type(F.col("_value"), n, target)).otherwise(F.col(quoted(n))).alias(n) if n == assign_to else F.col(quoted(n)))
        for n in target.columns
    ]
    return joined.select(*cols)
