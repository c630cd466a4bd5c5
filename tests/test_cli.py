"""The command line runs loads and the enrichment against a target store."""

from tablemirror.__main__ import main
from tablemirror.sources.store import ReplicaStore

from .conftest import data


def test_load_and_enrich_from_replicas(spark, scratch):
    src = data("sf0.001")
    assert main(["load", "--source", src, "--target", scratch, "--cadence", "daily", "--run-id", "d1"]) == 0
    store = ReplicaStore(spark, scratch)
    assert store.done_tables("d1") == {"person", "school", "student", "student_enrollment", "student_school"}
    assert main([
        "enrich", "--source", src, "--target", scratch, "--as-of", "2024-01-15",
        "--loaded-at", "2025-01-06 07:00:00", "--from-replicas",
    ]) == 0
    snapshot = store.read("student_snapshot")
    assert snapshot.count() == store.read("student").count()
    assert "Isidore" in snapshot.columns and "EnrStatus" in snapshot.columns
