"""Replicas kept current from streams of source rows, conformed by the dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemirror.operators.conform import apply_rules
from tablemirror.operators.frames import small_frame
from tablemirror.plans.replication import MANIFEST_SCHEMA, Replicator
from tablemirror.sources.fs import glob_escape


def stream_replicas(
    replicator: Replicator,
    tables: list[str],
    replica_root: str,
    checkpoint_root: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Append the conformed rows of each table's stream to its replica folder.

    The dictionary is resolved once, before any stream starts (failing on an unknown table,
    a field with two labels or a name collision). Each table runs one query with Spark's
    Parquet file sink and its own checkpoint, until every available file is processed; a
    restart resumes from the checkpoint, so no row is lost or written twice.
    """
    plans = replicator.plans(replicator.catalog.require(tables))
    queries = []
    for name, rules in plans.items():
        stream = replicator.catalog.read_stream(name, max_files_per_trigger)
        queries.append(
            apply_rules(stream, rules)
            .writeStream.format("parquet")
            .option("path", f"{replica_root}/{name}")
            .option("checkpointLocation", f"{checkpoint_root}/{name}")
            .trigger(availableNow=True)
            .start()
        )
    for q in queries:
        q.awaitTermination()


def replica_manifest(spark: SparkSession, replica_root: str, tables: list[str]) -> DataFrame:
    """(table_name, row_count, column_count) read back from streamed replica folders."""
    parts = []
    for name in tables:
        replica = spark.read.parquet(glob_escape(f"{replica_root}/{name}"))
        parts.append(
            replica.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count", F.lit(len(replica.columns)).alias("column_count")
            )
        )
    if not parts:
        return small_frame(spark, [], MANIFEST_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
