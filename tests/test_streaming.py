"""Streams resumed from their checkpoints end in the state of the batch computation."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tablemirror.operators.history import latest_version
from tablemirror.plans import jobs
from tablemirror.plans import student as stu
from tablemirror.plans.replication import Dictionary, Replicator
from tablemirror.sources.catalog import SourceCatalog
from tablemirror.sources.store import ReplicaStore
from tablemirror.streaming import incremental as inc
from tablemirror.streaming import replicas

from .compare import assert_same_rows
from .conftest import data

PARAMS = stu.EnrichmentParams()


def split_into_files(spark, df, folder, parts, column):
    """Write ``df`` as ``parts`` files into ``folder``, one write per slice (arrival order)."""
    sliced = df.withColumn("_slice", F.abs(F.xxhash64(column)) % parts)
    for i in range(parts):
        sliced.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture
def source(spark, scratch):
    """A copy of the small extract where the streamed tables are folders of several files."""
    src = SourceCatalog(spark, data("sf0.001"))
    root = f"{scratch}/source"
    for name in src.names:
        src.read(name).write.parquet(f"{root}/{name}")
    return root


def test_upsert_resumes_without_loss_or_repeat(spark, scratch, source):
    cat = SourceCatalog(spark, source)
    enr = cat.read("student_enrollment")
    staged = f"{scratch}/staged"
    split_into_files(spark, enr.unionByName(enr.limit(50)), staged, 4, "ENR_OID")   # repeated rows too
    files = sorted(p for p in os.listdir(staged) if p.endswith(".parquet"))
    live = f"{scratch}/live/student_enrollment"
    store = ReplicaStore(spark, f"{scratch}/store")
    ckpt = f"{scratch}/ckpt"
    os.makedirs(live)
    for batch in (files[:2], files[2:], []):          # stop after two files, resume, resume again
        for f in batch:
            shutil.copy(f"{staged}/{f}", f"{live}/{f}")
        stream = SourceCatalog(spark, f"{scratch}/live").read_stream("student_enrollment", max_files_per_trigger=1)
        inc.upsert_latest_versions(stream, store, "student_enrollment", "ENR_OID", "ENR_LAST_MODIFIED", ckpt)
    got = inc.read_latest_versions(store, "student_enrollment", "ENR_OID", "ENR_LAST_MODIFIED")
    expected = latest_version(enr, "ENR_OID", "ENR_LAST_MODIFIED")
    assert_same_rows(got.collect(), expected.collect(), "upsert")
    inc.compact(store, "student_enrollment", "ENR_OID", "ENR_LAST_MODIFIED")
    assert store.read("student_enrollment").count() == expected.count()


def test_arrival_and_flag_streams_equal_batch(spark, scratch, source):
    store = ReplicaStore(spark, f"{scratch}/store")
    cat = SourceCatalog(spark, source)
    inc.collect_arrival_candidates(cat.read_stream("student_enrollment", 1), store, f"{scratch}/c1", PARAMS)
    inc.collect_flagged_members(cat.read_stream("student_school", 1), cat.read("school"), store, f"{scratch}/c2", PARAMS)
    got_arrival = inc.arrival_status(cat.read("student"), store, PARAMS)
    got_flag = inc.membership_flag(cat.read("student"), store, PARAMS)
    assert_same_rows(got_arrival.collect(), jobs.arrival_status_update(spark, source).collect(), "arrival")
    assert_same_rows(got_flag.collect(), jobs.isidore_flag(spark, source).collect(), "flag")
    inc.compact_candidates(store, PARAMS)
    inc.compact_flags(store)
    assert_same_rows(inc.arrival_status(cat.read("student"), store, PARAMS).collect(), got_arrival.collect(), "compacted arrival")
    assert_same_rows(inc.membership_flag(cat.read("student"), store, PARAMS).collect(), got_flag.collect(), "compacted flag")


def test_stream_replicas_resume_to_the_batch_load(spark, scratch, source):
    cat = SourceCatalog(spark, source)
    live_root = f"{scratch}/live"
    for name in cat.names:
        shutil.copytree(f"{source}/{name}", f"{live_root}/{name}")
    person_files = sorted(f for f in os.listdir(f"{live_root}/person") if f.endswith(".parquet"))
    staged = f"{scratch}/person-extra"
    split_into_files(spark, cat.read("person"), staged, 3, "PSN_OID")
    # the live person folder starts empty of data files; the rows arrive in three files
    for f in person_files:
        os.remove(f"{live_root}/person/{f}")
    rep = Replicator(SourceCatalog(spark, live_root), Dictionary.read(spark, data("sf0.001")), ReplicaStore(spark, f"{scratch}/s"))
    extra = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    for batch in (extra[:1], extra[1:]):
        for f in batch:
            shutil.copy(f"{staged}/{f}", f"{live_root}/person/{f}")
        replicas.stream_replicas(rep, ["person", "STUDENT"], f"{scratch}/replicas", f"{scratch}/ck")
    manifest = replicas.replica_manifest(spark, f"{scratch}/replicas", ["person", "student"])
    batch_rep = Replicator(cat, Dictionary.read(spark, data("sf0.001")), ReplicaStore(spark, f"{scratch}/b"))
    assert_same_rows(manifest.collect(), batch_rep.load(["person", "student"]).collect(), "manifest")
    streamed = spark.read.parquet(f"{scratch}/replicas/person")
    assert_same_rows(streamed.collect(), batch_rep.store.read("person").collect(), "person rows")
