"""Numbering and ordered concatenation against brute-force Python versions."""

import random

import pytest
from pyspark.sql import functions as F

from tablemirror.operators.lists import first_rows, number_rows, ordered_concat


@pytest.mark.parametrize("window_rows", [10_000, 200, 1])   # all groups in one window; large ones apart; all apart
def test_number_rows_matches_brute_force_with_hot_and_null_groups(spark, window_rows):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        g = "hot" if i % 3 == 0 else (None if i % 11 == 0 else f"g{rnd.randint(0, 40)}")
        rows.append((g, rnd.randint(0, 50), f"k{rnd.randint(0, 9)}"))
    rows += [("dup", 1, "x")] * 5                      # exact repeats
    df = spark.createDataFrame(rows, "g string, d int, k string")
    out = number_rows(df, ["g"], [F.col("d").asc_nulls_first(), F.col("k").asc()], partitions=16, window_rows=window_rows)
    got = sorted((r.g or "", r.d, r.k, r.row_number, r.group_rows) for r in out.collect())
    expected = []
    groups = {}
    for g, d, k in rows:
        groups.setdefault(g, []).append((d, k))
    for g, items in groups.items():
        for n, (d, k) in enumerate(sorted(items), start=1):
            expected.append((g or "", d, k, n, len(items)))
    assert got == sorted(expected)


def test_number_rows_hot_group_spans_partitions(spark):
    df = spark.range(5000).select(F.lit("one").alias("g"), F.col("id"))
    out = number_rows(df, ["g"], [F.col("id").asc()], partitions=8, window_rows=1000)
    assert {(r.id + 1 == r.row_number) and r.group_rows == 5000 for r in out.collect()} == {True}


def test_ordered_concat(spark):
    df = spark.createDataFrame(
        [("a", "bob"), ("a", "Alice"), ("a", None), ("a", "bob"), ("b", None), (None, "zed")], "g string, v string"
    )
    out = ordered_concat(df, F.upper("v"), F.lower("v"), ["g"], ",", "names")
    assert {r.g: r.names for r in out.collect()} == {"a": "ALICE,BOB,BOB", "b": None, None: "ZED"}


def test_ordered_concat_hot_group_matches_brute_force(spark):
    rnd = random.Random(11)
    # made up for the test: one group holds most rows, with repeats, empty strings and NULLs
    rows = [("hot" if i % 4 else f"g{i % 7}", rnd.choice(["", None, "x"]) if i % 97 == 0 else f"n{rnd.randint(0, 999):03d}") for i in range(6000)]
    rows.append((None, "solo"))
    df = spark.createDataFrame(rows, "g string, v string")
    expected = {}
    for g, v in rows:
        expected.setdefault(g, []).append(v)
    expected = {g: (",".join(sorted(v for v in vs if v is not None)) if any(v is not None for v in vs) else None) for g, vs in expected.items()}
    for parts in (1, 16):
        out = ordered_concat(df, F.col("v"), F.col("v"), ["g"], ",", "names", partitions=parts)
        assert {r.g: r.names for r in out.collect()} == expected, parts


def test_number_rows_same_for_any_partition_count(spark):
    df = spark.range(3000).select((F.col("id") % 5).cast("string").alias("g"), (F.col("id") * 7 % 1000).alias("k"), "id")
    order = [F.col("k").asc(), F.col("id").asc()]
    one = sorted(tuple(r) for r in number_rows(df, ["g"], order, partitions=1, window_rows=100).collect())
    many = sorted(tuple(r) for r in number_rows(df, ["g"], order, partitions=13, window_rows=100).collect())
    assert one == many


def test_number_rows_takes_one_window_for_ordinary_groups(spark):
    df = spark.range(3000).select((F.col("id") % 50).alias("g"), "id")
    plan = number_rows(df, ["g"], [F.col("id").asc()])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan and "ExistingRDD" not in plan


@pytest.mark.parametrize("count", [0, 1, 3, 6, 9, 40, 100])
def test_first_rows_with_ties_and_nulls(spark, count):
    rows = [("b", 2, "x"), ("b", None, "y"), ("b", 1, "z"), ("b", 1, None), ("B", 5, "x"), (None, 4, "x"), (None, None, "x"), ("", 0, "x"), ("é", 0, "x")] * 4
    found = first_rows(spark.createDataFrame(rows, "a string, n int, c string"), count).collect()
    order = sorted(rows, key=lambda r: [(v is not None, (v.encode() if isinstance(v, str) else v) if v is not None else 0) for v in r])
    assert sorted(map(str, order[:count])) == sorted(str(tuple(r)) for r in found)


def test_first_rows_filter_reaches_the_scan(spark, scratch):
    spark.range(1000).selectExpr("lpad(id, 5, '0') AS a", "id AS wide").write.parquet(f"{scratch}/t")
    plan = first_rows(spark.read.parquet(f"{scratch}/t"), 10)._jdf.queryExecution().executedPlan().toString()
    assert "LessThanOrEqual(a,00009)" in plan
