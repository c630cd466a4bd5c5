"""The keyed table: merges rewrite the buckets they touch, once."""

import os

import pytest
from pyspark.sql import functions as F

from tablemirror.operators.history import latest_version
from tablemirror.sources.keyed import KeyedTable
from tablemirror.sources.store import ReplicaStore
from tablemirror.streaming import incremental as inc


def combine(rows):
    return latest_version(rows, "id", "v")


def test_merges_rewrite_touched_buckets_only(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", "id", buckets=32)
    first = spark.range(2000).select("id", F.lit(1).alias("v"), F.lit("old").alias("x"))
    assert table.merge(first, "a", combine) == 32
    change = spark.createDataFrame([(7, 2, "new"), (7, 1, "late"), (9, 0, "older"), (5000, 1, "added"), (None, 9, "no id")], "id long, v int, x string")
    assert 0 < table.merge(change, "b", combine) <= 3
    rows = {r.id: (r.v, r.x) for r in table.read().collect()}
    assert len(rows) == table.read().count() == 2001
    assert (rows[7], rows[9], rows[5000], rows[8]) == ((2, "new"), (1, "old"), (1, "added"), (1, "old"))


def test_empty_and_repeated_merges_write_nothing(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", "id", buckets=4)
    rows = spark.range(10).select("id", F.lit(1).alias("v"))
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.merge(rows.limit(0), "a", combine) == 0 and not table.exists()
    assert table.merge(rows, "b", combine) == 4
    files = sorted(os.listdir(f"{scratch}/t/merges"))
    assert table.merge(rows, "b", combine) == table.merge(rows.limit(0), "c", combine) == 0
    assert sorted(os.listdir(f"{scratch}/t/merges")) == files and len(table.states()) == 1


def test_stopped_merge_stays_invisible(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", "id", buckets=4)
    rows = spark.range(100).select("id", F.lit(1).alias("v"))
    table.merge(rows, "a", combine)
    stopped = F.when(F.col("id") == 42, F.raise_error(F.lit("stopped"))).otherwise(F.lit(2)).cast("int")
    with pytest.raises(Exception, match="stopped"):
        table.merge(rows.withColumn("v", stopped), "b", combine)
    assert {r.v for r in table.read().collect()} == {1}
    assert table.merge(rows.withColumn("v", F.lit(3)), "b", combine) == 4 and {r.v for r in table.read().collect()} == {3}


def test_stream_run_without_new_rows_writes_nothing(spark, scratch):
    live, store = f"{scratch}/live", ReplicaStore(spark, f"{scratch}/store")
    spark.range(50).select("id", F.lit(1).alias("v")).write.parquet(live)

    def run():
        stream = spark.readStream.schema("id long, v int").parquet(live)
        inc.upsert_latest_versions(stream, store, "t", "id", "v", f"{scratch}/ckpt")
        return sorted(os.path.join(d, f) for d, _, files in os.walk(f"{scratch}/store") for f in files)

    assert run() == run()
