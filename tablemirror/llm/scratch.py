"""Intermediate tables in the shared folder, so that no lineage is computed twice and lost
executors cost only their running tasks."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tablemirror.session import new_run_folder

#: Rows that Python functions get at once while a table is made. Texts and shingle sets take kilobytes each.
ROWS_AT_ONCE = 2000
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Hand rows to Python functions in small batches, since Spark and the worker each hold several. The session's
    own setting comes back afterwards."""
    before = spark.conf.get(BATCH_SETTING)
    if not 0 < int(before) <= ROWS_AT_ONCE:
        spark.conf.set(BATCH_SETTING, str(ROWS_AT_ONCE))
    try:
        yield
    finally:
        spark.conf.set(BATCH_SETTING, before)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the cluster's shared folder and reread it."""
    return stored_at(df, new_run_folder(df.sparkSession, label))


def stored_at(df: DataFrame, path: str) -> DataFrame:
    """:func:`stored` in a new folder of the caller's choice."""
    with small_batches(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
