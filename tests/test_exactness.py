"""Differences and failures that must not pass unnoticed. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablemirror.plans import student as stu
from tablemirror.plans.jobs import _row_digests
from tablemirror.sources.catalog import SourceCatalog
from tablemirror.sources.store import ReplicaStore
from tablemirror.streaming import incremental as inc

from .conftest import data


def test_rows_a_microsecond_apart_differ(spark):
    rows = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 0, 0, 1),), (dt.datetime(2024, 1, 1, 0, 0, 0, 2),)], "t timestamp_ntz")
    assert _row_digests(rows, 1).select("_row").distinct().count() == 2


def test_write_without_marker_fails(spark, scratch):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        with pytest.raises(OSError, match="marker"):
            ReplicaStore(spark, scratch).replace(spark.range(3), "t")
    finally:
        conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")


def test_stream_flags_follow_the_date_of_reading(spark, scratch):
    cat, store = SourceCatalog(spark, data("sf0.001")), ReplicaStore(spark, f"{scratch}/store")
    inc.collect_flagged_members(cat.read_stream("student_school"), cat.read("school"), store, f"{scratch}/c")
    for day in ("2019-03-01", "2024-01-15"):
        params = stu.EnrichmentParams(as_of=day)
        snapshot = stu.student_snapshot(cat.read("student"), params.loaded_at)
        batch = stu.enrich_snapshot(snapshot, None, cat.read("school"), cat.read("student_school"), None, params, steps=("membership",))
        flagged = lambda df: {r[0] for r in df.where(F.col("Isidore") == 1).select("STD_OID").collect()}
        assert flagged(inc.membership_flag(cat.read("student"), store, params)) == flagged(batch)
