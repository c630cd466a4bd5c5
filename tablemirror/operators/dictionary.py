"""The data dictionary: which columns a replica keeps and what they are called.

Three dictionary tables drive replication: ``data_table`` (one row per table, its physical
name), ``data_field`` (one row per column: physical name, system-use flag) and
``data_field_config`` (the field's short label and enabled flag). A field is *active* when it
is system or enabled (NULL means not set). An active field is *renamed* to its cleaned label
unless the label is NULL, starts with 'Field', contains 'OID' or equals 'ID' (case ignored).

The dictionary is small and does not grow with the data, so per-table resolution is collected
once per run and turned into one ``select`` per table on the driver.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablemirror.functions.text import ci_key, clean_label, clean_label_text
from tablemirror.operators.frames import small_frame

RESOLVED_COLUMNS = [
    "table_name", "TBL_DATABASE_NAME", "TBL_OID", "FLD_OID", "FLD_DATABASE_NAME",
    "FLD_SYSTEM_USE_ONLY_IND", "FDD_OID", "FDD_USER_NAME_SHORT", "FDD_ENABLED_IND",
]


class DictionaryError(ValueError):
    """The dictionary would break a load: a field with two labels or a name collision."""


def source_names_frame(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    """The source tables' names as a one-column frame, keyed the way names compare."""
    return small_frame(spark, [(n,) for n in names], "table_name string")


def is_active(system: Column, enabled: Column) -> Column:
    """System or enabled; NULL counts as false."""
    return F.coalesce(system, F.lit(False)) | F.coalesce(enabled, F.lit(False))


def is_rename_label(label: Column) -> Column:
    """Whether a label names the column: not NULL, not 'Field…', no 'OID', not 'ID'."""
    low = F.lower(label)
    return (
        label.isNotNull()
        & ~low.startswith("field")
        & ~low.contains("oid")
        & (ci_key(label) != F.lit("id"))
    )


def is_rename_label_text(label: str | None) -> bool:
    if label is None:
        return False
    low = label.lower()
    return not low.startswith("field") and "oid" not in low and label.rstrip(" ").lower() != "id"


def resolve_dictionary(tables: DataFrame, fields: DataFrame, configs: DataFrame, source_names: DataFrame) -> DataFrame:
    """One row per (field, label) pair of the tables the source actually has.

    ``data_table`` rows are matched to source tables by name ignoring case and trailing
    spaces; fields join their table and their config rows on exact ids. Fields without a
    config row drop out; a field with two config rows appears twice.
    """
    names = source_names.select(F.col("table_name"), ci_key("table_name").alias("_name_key"))
    tbl = tables.join(names, ci_key("TBL_DATABASE_NAME") == F.col("_name_key"), "inner")
    return (
        fields.join(tbl, fields["FLD_TBL_OID"] == tbl["TBL_OID"], "inner")
        .join(configs, fields["FLD_OID"] == configs["FDD_FLD_OID"], "inner")
        .select(*RESOLVED_COLUMNS)
    )


def rename_candidates(resolved: DataFrame) -> DataFrame:
    """Active fields whose label qualifies as a column name."""
    return resolved.where(
        is_active(F.col("FLD_SYSTEM_USE_ONLY_IND"), F.col("FDD_ENABLED_IND"))
        & is_rename_label(F.col("FDD_USER_NAME_SHORT"))
    ).select("table_name", "FLD_DATABASE_NAME", "FDD_OID", "FDD_USER_NAME_SHORT")


def clean_names(configs: DataFrame) -> DataFrame:
    """Every label with the identifier it turns into."""
    return configs.select("FDD_OID", "FDD_USER_NAME_SHORT", clean_label(F.col("FDD_USER_NAME_SHORT")).alias("clean_name"))


# ---------------------------------------------------------------------------------------
# Driver-side planning of one table's projection
# ---------------------------------------------------------------------------------------


@dataclass(frozen=True)
class FieldInfo:
    """One resolved (field, label) row, as held on the driver."""

    field_oid: str
    column: str
    system: bool | None
    label: str | None
    enabled: bool | None

    @property
    def active(self) -> bool:
        return bool(self.system) or bool(self.enabled)


@dataclass(frozen=True)
class ColumnRule:
    """What the replica does with one source column."""

    position: int
    source: str
    data_type: T.DataType
    kept: bool
    output: str | None
    renamed: bool


def collect_fields(resolved: DataFrame) -> dict[str, list[FieldInfo]]:
    """The resolved dictionary, grouped by source table (a few hundred rows at most)."""
    out: dict[str, list[FieldInfo]] = {}
    for r in resolved.select(
        "table_name", "FLD_OID", "FLD_DATABASE_NAME", "FLD_SYSTEM_USE_ONLY_IND", "FDD_USER_NAME_SHORT", "FDD_ENABLED_IND"
    ).collect():
        out.setdefault(r["table_name"], []).append(
            FieldInfo(r["FLD_OID"], r["FLD_DATABASE_NAME"], r["FLD_SYSTEM_USE_ONLY_IND"], r["FDD_USER_NAME_SHORT"], r["FDD_ENABLED_IND"])
        )
    return out


def plan_columns(
    table: str,
    schema: T.StructType,
    fields: list[FieldInfo],
    select: bool = True,
    rename: bool = True,
) -> list[ColumnRule]:
    """Decide, per source column, whether it is kept and under which name.

    Fields match columns by name ignoring case; fields naming absent columns are ignored.
    With ``select``, a table that has fields keeps only columns with an active field (a
    table without fields keeps everything). With ``rename``, a column with an active field
    whose label qualifies takes the cleaned label. Raises :class:`DictionaryError` when a
    renamed column has two labels or two output names are equal ignoring case.
    """
    by_column: dict[str, list[FieldInfo]] = {}
    for f in fields:
        by_column.setdefault(f.column.lower(), []).append(f)
    rules: list[ColumnRule] = []
    for pos, sf in enumerate(schema.fields, start=1):
        matches = by_column.get(sf.name.lower(), [])
        active = [f for f in matches if f.active]
        kept = (not select) or (not fields) or bool(active)
        output, renamed = sf.name, False
        labels = {f.label for f in matches if f.label is not None}
        if rename and len(labels) > 1:
            raise DictionaryError(f"{table}.{sf.name}: field has more than one label {sorted(labels)}")
        if rename and active:
            named = {clean_label_text(f.label) for f in active if is_rename_label_text(f.label)}
            if named:
                output, renamed = named.pop(), True
        rules.append(ColumnRule(pos, sf.name, sf.dataType, kept, output if kept else None, renamed))
    seen: dict[str, str] = {}
    for rule in rules:
        if not rule.kept:
            continue
        key = rule.output.lower()
        if key in seen:
            raise DictionaryError(f"{table}: columns {seen[key]} and {rule.source} both end up named {rule.output!r}")
        seen[key] = rule.source
    return rules


def name_map_rows(table: str, rules: list[ColumnRule]) -> list[tuple]:
    return [(table, r.source, r.position, r.kept, r.output) for r in rules]


NAME_MAP_SCHEMA = "table_name string, column_name string, position int, kept boolean, output_name string"


def dictionary_name_map(spark: SparkSession, plans: dict[str, list[ColumnRule]]) -> DataFrame:
    """Per source column: whether the replica keeps it and under which name."""
    rows = [row for table, rules in plans.items() for row in name_map_rows(table, rules)]
    return small_frame(spark, rows, NAME_MAP_SCHEMA)


def dictionary_validation(
    tables: DataFrame,
    fields: DataFrame,
    configs: DataFrame,
    source_names: DataFrame,
    source_columns: DataFrame,
) -> DataFrame:
    """Dictionary problems that would break or silently change a load.

    ``source_columns`` holds (table_name, column_name) for every column of every source
    table. Problems: unknown_table, missing_column, no_config, orphan_config, two_labels,
    name_collision; ``rows`` counts the dictionary rows involved.
    """
    names = source_names.select(F.col("table_name").alias("_src"), ci_key("table_name").alias("_name_key"))
    tbl = tables.join(names, ci_key("TBL_DATABASE_NAME") == F.col("_name_key"), "left").select(
        "TBL_OID", "TBL_DATABASE_NAME", "_src"
    )
    unknown = tbl.where(F.col("_src").isNull()).select(
        F.lit("unknown_table").alias("problem"), F.col("TBL_DATABASE_NAME").alias("table_name"),
        F.col("TBL_DATABASE_NAME").alias("name"), F.lit(1).cast("long").alias("rows"),
    )
    fld = fields.join(tbl, fields["FLD_TBL_OID"] == tbl["TBL_OID"], "left")
    cols = source_columns.select(F.col("table_name").alias("_ctable"), F.lower("column_name").alias("_ccol")).distinct()
    missing = (
        fld.where(F.col("_src").isNotNull())
        .join(cols, (F.col("_src") == F.col("_ctable")) & (F.lower("FLD_DATABASE_NAME") == F.col("_ccol")), "left_anti")
        .select(F.lit("missing_column").alias("problem"), "TBL_DATABASE_NAME",
                F.col("FLD_DATABASE_NAME").alias("name"), F.lit(1).cast("long").alias("rows"))
    )
    no_config = (
        fld.join(configs, fld["FLD_OID"] == configs["FDD_FLD_OID"], "left_anti")
        .select(F.lit("no_config").alias("problem"), "TBL_DATABASE_NAME",
                F.col("FLD_DATABASE_NAME").alias("name"), F.lit(1).cast("long").alias("rows"))
    )
    orphan = configs.join(fields, configs["FDD_FLD_OID"] == fields["FLD_OID"], "left_anti").select(
        F.lit("orphan_config").alias("problem"), F.lit(None).cast("string").alias("TBL_DATABASE_NAME"),
        F.col("FDD_OID").alias("name"), F.lit(1).cast("long").alias("rows"),
    )
    labelled = fld.join(configs, fld["FLD_OID"] == configs["FDD_FLD_OID"], "inner")
    two_labels = (
        labelled.groupBy("FLD_OID", "TBL_DATABASE_NAME", "FLD_DATABASE_NAME")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            (F.count_distinct("FDD_USER_NAME_SHORT") + F.max(F.col("FDD_USER_NAME_SHORT").isNull().cast("int"))).alias("_labels"),
        )
        .where(F.col("_labels") > 1)
        .select(F.lit("two_labels").alias("problem"), "TBL_DATABASE_NAME", F.col("FLD_DATABASE_NAME").alias("name"), "rows")
    )
    with_label = fld.join(configs, fld["FLD_OID"] == configs["FDD_FLD_OID"], "left")
    label = F.col("FDD_USER_NAME_SHORT")
    output = F.when(is_rename_label(label), clean_label(label)).otherwise(F.col("FLD_DATABASE_NAME"))
    collision = (
        with_label.where(is_active(F.col("FLD_SYSTEM_USE_ONLY_IND"), F.col("FDD_ENABLED_IND")))
        .select("FLD_OID", "FLD_TBL_OID", "TBL_DATABASE_NAME", F.lower(output).alias("_out"))
        .groupBy("FLD_TBL_OID", "TBL_DATABASE_NAME", "_out")
        .agg(F.count_distinct("FLD_OID").alias("rows"))
        .where(F.col("rows") > 1)
        .select(F.lit("name_collision").alias("problem"), "TBL_DATABASE_NAME", F.col("_out").alias("name"), "rows")
    )
    out = unknown.unionByName(missing.withColumnRenamed("TBL_DATABASE_NAME", "table_name"))
    for part in (no_config, orphan, two_labels, collision):
        out = out.unionByName(part.withColumnRenamed("TBL_DATABASE_NAME", "table_name"))
    return out.select("problem", "table_name", "name", "rows")
