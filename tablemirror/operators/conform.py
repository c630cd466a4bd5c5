"""Conforming a table: one projection that keeps, renames and re-collates columns.

Case-insensitive comparison of text columns is given by Spark's ``UTF8_LCASE`` collation,
which is accent-sensitive and keeps values unchanged. Key columns (name contains 'OID')
keep binary comparison so that joins on ids stay exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablemirror.functions.text import ci_key, has_key_marker, quoted
from tablemirror.operators.dictionary import ColumnRule, plan_columns

# The collation that makes text compare, group and sort without regard to case.
CASE_INSENSITIVE = "UTF8_LCASE"


def needs_collation(name: str, dtype: T.DataType, collation: str = CASE_INSENSITIVE) -> bool:
    """A string column without the key marker whose collation is not yet ``collation``."""
    return (
        isinstance(dtype, T.StringType)
        and not has_key_marker(name)
        and getattr(dtype, "collation", "UTF8_BINARY") != collation
    )


def normalize_collation(df: DataFrame, collation: str = CASE_INSENSITIVE) -> DataFrame:
    """Give every non-key string column the case-insensitive collation; values unchanged.

    Columns already so collated, key columns and non-string columns pass through, so a
    second run changes nothing.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(quoted(f.name))
        cols.append(F.collate(c, collation).alias(f.name) if needs_collation(f.name, f.dataType, collation) else c)
    return df.select(*cols)


def collation_candidates(table: str, schema: T.StructType, collation: str = CASE_INSENSITIVE) -> list[tuple[str, str, int]]:
    """(table, column, 1-based position) of the columns :func:`normalize_collation` changes."""
    return [
        (table, f.name, pos)
        for pos, f in enumerate(schema.fields, start=1)
        if needs_collation(f.name, f.dataType, collation)
    ]


def apply_rules(df: DataFrame, rules: list[ColumnRule], collation: str | None = CASE_INSENSITIVE) -> DataFrame:
    """The single projection a conform plan describes.

    Kept columns appear in source order under their output names; with ``collation``, kept
    string columns whose *source* name lacks the key marker take that collation.
    """
    cols: list[Column] = []
    for r in rules:
        if not r.kept:
            continue
        c = F.col(quoted(r.source))
        if collation and needs_collation(r.source, r.data_type, collation):
            c = F.collate(c, collation)
        cols.append(c.alias(r.output))
    return df.select(*cols)


def select_active_fields(df: DataFrame, table: str, fields: list) -> DataFrame:
    """Keep the columns whose dictionary field is system or enabled, under physical names.

    ``fields`` are the table's resolved :class:`~tablemirror.operators.dictionary.FieldInfo`
    rows; a table without fields keeps every column. Source order, types and rows stay.
    """
    return apply_rules(df, plan_columns(table, df.schema, fields, select=True, rename=False), collation=None)


def rename_columns(df: DataFrame, table: str, fields: list) -> DataFrame:
    """Give every column with a qualifying active label its cleaned label; drop nothing.

    All renames happen in one projection, so swapped names cannot clash; two labels for one
    column or two equal output names raise before any data is read.
    """
    return apply_rules(df, plan_columns(table, df.schema, fields, select=False, rename=True), collation=None)


def collated_join(left: DataFrame, right: DataFrame, left_on: str, right_on: str, how: str = "inner") -> DataFrame:
    """Equi-join on text compared ignoring case and trailing spaces.

    Both sides join on a binary ``lower(rtrim(key))``, so the join stays a hash or sort-merge
    join; NULL keys match nothing. Values come out unchanged.
    """
    lk, rk = "_lk_" + left_on, "_rk_" + right_on
    l2 = left.withColumn(lk, ci_key(left_on))
    r2 = right.withColumn(rk, ci_key(right_on))
    return l2.join(r2, l2[lk] == r2[rk], how).drop(lk, rk)


def extend_snapshot(
    df: DataFrame,
    slots: list[tuple[str, str]],
    load_time_column: str,
    loaded_at: str,
) -> DataFrame:
    """All columns of ``df`` unchanged, then typed empty slots and the load time.

    ``slots`` lists (name, Spark SQL type) in order; the slot named ``load_time_column`` is
    filled with ``loaded_at`` (a 'yyyy-MM-dd HH:mm:ss' timestamp without zone), the others
    are NULL.
    """
    cols = [F.col(quoted(n)) for n in df.columns]
    for name, dtype in slots:
        value = F.lit(loaded_at).cast("timestamp_ntz") if name == load_time_column else F.lit(None).cast(dtype)
        cols.append(value.alias(name))
    return df.select(*cols)
