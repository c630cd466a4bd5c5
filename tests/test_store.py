"""The replica store: atomic replacement, appends, idempotent segments, run records."""

import pytest
from pyspark.sql import functions as F

from tablemirror.sources.store import ReplicaStore


def test_replace_reads_back_new_content_only(spark, scratch):
    store = ReplicaStore(spark, scratch)
    store.replace(spark.range(5), "t")
    store.replace(store.read("t").where("id >= 3"), "t")   # a query over the table it replaces
    assert sorted(r.id for r in store.read("t").collect()) == [3, 4]


def test_failed_replacement_keeps_previous_content(spark, scratch):
    store = ReplicaStore(spark, scratch)
    store.replace(spark.range(3), "t")
    failing = spark.range(100).select(F.when(F.col("id") == 42, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        store.replace(failing, "t")
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 2]


def test_append_keeps_duplicates(spark, scratch):
    store = ReplicaStore(spark, scratch)
    store.replace(spark.createDataFrame([(1,), (1,)], "x int"), "t")
    store.append(spark.createDataFrame([(1,), (2,)], "x int"), "t")
    assert sorted(r.x for r in store.read("t").collect()) == [1, 1, 1, 2]


def test_named_segment_is_written_once(spark, scratch):
    store = ReplicaStore(spark, scratch)
    df = spark.createDataFrame([(1,)], "x int")
    assert store.append(df, "t", segment="batch-7") is True
    assert store.append(df, "t", segment="batch-7") is False
    assert store.read("t").count() == 1


def test_empty_replacement_keeps_schema(spark, scratch):
    store = ReplicaStore(spark, scratch)
    store.replace(spark.createDataFrame([("a", 1)], "s string collate UTF8_LCASE, n int").limit(0), "t")
    back = store.read("t")
    assert back.count() == 0 and back.schema.simpleString() == "struct<s:string collate UTF8_LCASE,n:int>"


def test_run_records(spark, scratch):
    store = ReplicaStore(spark, scratch)
    assert store.done_tables("run-1") == set()
    store.mark_done("run-1", "person")
    store.mark_done("run-1", "school")
    assert store.done_tables("run-1") == {"person", "school"}
    assert store.done_tables("run-2") == set()


def test_missing_table_fails(spark, scratch):
    with pytest.raises(FileNotFoundError):
        ReplicaStore(spark, scratch).read("nothing")


def test_store_root_with_glob_characters(spark, scratch):
    store = ReplicaStore(spark, f"{scratch}/odd [name] {{x}}")
    store.replace(spark.range(3), "t")
    store.append(spark.range(2), "t")
    assert store.read("t").count() == 5


def test_earlier_versions_stay_readable(spark, scratch):
    store = ReplicaStore(spark, scratch)
    store.replace(spark.range(3), "t")
    store.replace(spark.range(5), "t")
    first, second = store.versions("t")
    assert store.read("t", first).count() == 3
    assert store.read("t", second).count() == 5 == store.read("t").count()
    with pytest.raises(FileNotFoundError):
        store.read("t", "v-missing")


def test_history_lists_versions_with_sizes(spark, scratch):
    store = ReplicaStore(spark, scratch)
    store.replace(spark.range(3), "t")
    store.replace(spark.range(5).selectExpr("id", "id * 2 AS x"), "t")
    rows = store.history("t").collect()
    assert [(r.row_count, r.column_count) for r in rows] == [(3, 1), (5, 2)]
    assert rows[0].written_at <= rows[1].written_at
