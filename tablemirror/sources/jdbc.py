"""Parallel extraction of source tables straight from the operational database over JDBC.

Object ids are strings, so the usual numeric range partitioning of ``spark.read.jdbc`` does
not apply. Instead each table is read as ``partitions`` disjoint slices chosen by a hash of
its key column, evaluated by the database; every slice is one Spark task, so the extract
runs in parallel and a lost task re-reads only its slice. The declared schema is enforced
exactly as for file extracts.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tablemirror.sources.catalog import SOURCE_TABLES, check_schema

# Hash-slice predicate for SQL Server, the usual host of the source system; {col}, {n} and
# {i} are the key column, the number of slices and the slice number.
SQLSERVER_SLICE = "ABS(CAST(CHECKSUM({col}) AS BIGINT)) % {n} = {i}"
# Other databases take their own template, e.g. "MOD(ABS(HASHTEXT({col})), {n}) = {i}" for
# PostgreSQL.


def slice_predicates(key: str, partitions: int, template: str = SQLSERVER_SLICE) -> list[str]:
    """One WHERE predicate per slice; together they cover every row exactly once.

    Rows whose key is NULL fall in no hash slice, so a last predicate picks them up.
    """
    if partitions < 1:
        raise ValueError("partitions must be at least 1")
    preds = [template.format(col=key, n=partitions, i=i) for i in range(partitions)]
    preds.append(f"{key} IS NULL")
    return preds


@dataclass
class JdbcSource:
    """A live source database: where it is and how to slice each table."""

    url: str
    properties: dict = field(default_factory=dict)
    schema_prefix: str = "dbo."
    partitions: int = 64
    slice_template: str = SQLSERVER_SLICE
    fetch_size: int = 10_000

    def read(self, spark: SparkSession, name: str, key: str | None = None) -> DataFrame:
        """Read one source table in parallel slices, checked against its declared schema."""
        declared = SOURCE_TABLES[name]
        key = key or declared.fields[0].name
        props = {"fetchsize": str(self.fetch_size), **self.properties}
        df = spark.read.jdbc(
            self.url,
            f"{self.schema_prefix}{name}",
            predicates=slice_predicates(key, self.partitions, self.slice_template),
            properties=props,
        )
        check_schema(name, df.schema, declared)
        return df.select(*[df[f"`{f.name}`"] for f in declared.fields])
