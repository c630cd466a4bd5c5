"""Properties: brute-force agreement, partition independence, estimate accuracy."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablemirror.functions import split_items
from tablemirror.plans import jobs
from tablemirror.plans import student as stu
from tablemirror.sources.catalog import SourceCatalog

from .compare import assert_same_rows
from .conftest import data


def split_rule(s):
    """The list-splitting rule, item by item, as plain Python."""
    if s is None:
        return None
    items = s.split(",")
    if s.endswith(","):
        items = items[:-1]
    return items


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("ab ,éZ")), max_size=12)), min_size=1, max_size=20))
def test_split_items_agrees_with_the_rule(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    got = {r.i: r.items for r in df.select("i", split_items(F.col("s")).alias("items")).collect()}
    assert [got[i] for i in range(len(values))] == [split_rule(v) for v in values]


def test_enrichment_does_not_depend_on_partitioning(spark):
    cat = SourceCatalog(spark, data("sf0.01"))
    tables = [cat.read(n) for n in ("student", "person", "school", "student_school", "student_enrollment")]
    base = stu.enrich_student(*tables).collect()
    shuffled = [t.repartition(7, F.rand(3)) for t in tables]
    assert_same_rows(stu.enrich_student(*shuffled).collect(), base, "repartitioned")


def test_distinct_estimates_within_five_percent(spark):
    approx = {r.ENR_SKL_OID: r.students_estimate for r in jobs.approx_students_per_school(spark, data("sf0.01")).collect()}
    exact = {
        r.ENR_SKL_OID: r.students
        for r in jobs.school_enrollment_counts(spark, data("sf0.01")).collect()
        if r.ENR_SKL_OID is not None
    }
    assert set(approx) == set(exact)
    for school, n in exact.items():
        assert abs(approx[school] - n) <= 0.05 * n, (school, approx[school], n)


def test_estimate_of_a_group_without_members_is_zero(spark):
    from tablemirror.operators.reports import approx_members

    df = spark.createDataFrame([("a", None), ("a", None), ("b", "x"), ("b", "x"), (None, "y")], "k string, m string")
    assert sorted(tuple(r) for r in approx_members(df, "k", "m").collect()) == [("a", 0.0), ("b", 1.0)]
