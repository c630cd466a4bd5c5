"""Version history of a store, and restoring what it held at a moment."""

import datetime as dt
import time

import pytest

from tablemirror.plans import jobs
from tablemirror.plans.versions import restore, version_history
from tablemirror.sources.catalog import SourceCatalog
from tablemirror.sources.store import ReplicaStore

from .conftest import data


def test_history_and_restore(spark, scratch):
    store = ReplicaStore(spark, scratch)
    store.replace(spark.range(3), "a")
    store.replace(spark.range(5).selectExpr("id", "id AS x"), "b")
    store.replace(spark.range(4), "a")
    time.sleep(0.05)
    moment = dt.datetime.now()
    time.sleep(0.05)
    store.replace(spark.range(0), "a")                       # the mistake
    rows = version_history(store, ["a", "b"]).collect()
    assert {(r.table_name, r.version, r.row_count, r.column_count, r.is_current) for r in rows} == {
        ("a", 1, 3, 1, False), ("a", 2, 4, 1, False), ("a", 3, 0, 1, True), ("b", 1, 5, 2, True)
    }
    times = [r.written_at for r in sorted(rows) if r.table_name == "a"]
    assert times == sorted(times) and times[1] <= moment <= times[2]
    assert restore(store, ["a", "b"], moment) == {"a": 2, "b": 1}
    assert store.read("a").count() == 4 and len(store.versions("a")) == 4 and len(store.versions("b")) == 1


def test_restore_fails_before_any_change(spark, scratch):
    store = ReplicaStore(spark, scratch)
    store.replace(spark.range(3), "a")
    moment = dt.datetime.now() + dt.timedelta(milliseconds=20)
    time.sleep(0.1)
    store.replace(spark.range(4), "a")
    store.replace(spark.range(4), "b")
    with pytest.raises(LookupError, match="b has no version"):
        restore(store, ["a", "b"], moment)
    assert len(store.versions("a")) == 2


def test_rollback_takes_back_the_last_good_load(spark):
    cat = SourceCatalog(spark, data("sf0.001"))
    hourly = {r.table_name for r in jobs.hourly_replication(spark, data("sf0.001")).collect()}
    found = {r.table_name: (r.restored_version, r.current_version, r.row_count) for r in jobs.replica_rollback(spark, data("sf0.001")).collect()}
    assert hourly and found == {t: (2 if t in hourly else 1, 4 if t in hourly else 3, cat.read(t).count()) for t in cat.names}
