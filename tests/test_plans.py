"""Physical plans: pruned scans, no Python in the hot path, no cross products, one wide shuffle.

Plans are inspected as planned before runtime statistics: the shape they keep when the data
is too large for AQE to turn shuffled joins into broadcast joins.
"""

import pytest

from tablemirror.plans import jobs
from tablemirror.plans import student as stu
from tablemirror.sources.catalog import SourceCatalog

from .conftest import data


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def exchanges_carrying(df, column: str) -> int:
    """Number of shuffle exchanges whose input rows include ``column``."""
    blocks = formatted(df).split("\n\n")
    return sum(1 for b in blocks if ") Exchange" in b.split("\n")[0] and column in b)


@pytest.fixture(scope="module")
def tables(spark):
    cat = SourceCatalog(spark, data("sf0.01"))
    return [cat.read(n) for n in ("student", "person", "school", "student_school", "student_enrollment")]


def test_enrichment_plan(spark, tables):
    text = plan(stu.enrich_student(*tables))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    # the person lookup reads only the ten columns it copies
    assert "ReadSchema: struct<PSN_OID:string,PSN_NAME_LAST:string,PSN_NAME_FIRST:string,PSN_FIELDA_001" in text
    # the wide student rows are exchanged once, in the final join on the student id
    assert exchanges_carrying(stu.enrich_student(*tables), "STD_NAME_VIEW") == 1


def test_conformed_scan_is_pruned(spark):
    rep = jobs._replicator(spark, data("sf0.01"), "plan-test")
    text = plan(rep.conformed("student"))
    assert "STD_ENROLLMENT_TYPE_CODE" not in text.split("ReadSchema:")[1]
    assert "Exchange" not in text


def test_filters_reach_the_scan(spark):
    enr = SourceCatalog(spark, data("sf0.01")).read("student_enrollment")
    text = plan(enr.where("ENR_ENROLLMENT_DATE >= date'2020-09-08'"))
    assert "PushedFilters: [IsNotNull(ENR_ENROLLMENT_DATE), GreaterThanOrEqual(ENR_ENROLLMENT_DATE" in text


def test_reports_have_partial_aggregation(spark):
    for job in (jobs.school_enrollment_counts, jobs.status_counts_ci, jobs.alert_code_counts, jobs.enrollment_latest_version):
        text = plan(job(spark, data("sf0.01")))
        assert "partial_" in text, job.__name__
        assert "BatchEvalPython" not in text


def test_hot_group_operators_range_partition(spark):
    from pyspark.sql import functions as F

    from tablemirror.operators.lists import number_rows, ordered_concat

    df = SourceCatalog(spark, data("sf0.01")).read("student_enrollment").select("ENR_STD_OID", "ENR_OID")
    concat = plan(ordered_concat(df, F.col("ENR_OID"), F.col("ENR_OID"), ["ENR_STD_OID"], partitions=16))
    assert "rangepartitioning" in concat.lower()
    numbered = number_rows(df, ["ENR_STD_OID"], [F.col("ENR_OID").asc()], partitions=16, window_rows=5)   # many students have more
    text = plan(numbered)
    assert "ExistingRDD" in text          # the numbered layout is read from its checkpoint
    # the segments' offsets are joined by broadcast, since they were counted and are few
    assert "Window" in text and "BroadcastHashJoin" in text and "NestedLoop" not in text and "Cartesian" not in text
