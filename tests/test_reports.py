"""Report operators on hand-built rows."""

from tablemirror.operators.reports import changed_values, dangling_references


def test_changed_values(spark):
    # made up for the test: two snapshots of a tiny table
    before = spark.createDataFrame([("k1", "a", 1), ("k2", None, 2), ("k3", "c", 3)], "id string, s string, n int")
    after = spark.createDataFrame([("k1", "a", 1), ("k2", "b", 2), ("k4", "d", None)], "id string, s string, n int")
    got = sorted((tuple(r) for r in changed_values(before, after, "id", ["s", "n"]).collect()), key=str)
    assert got == sorted([
        ("k2", "s", None, "b"),
        ("k3", "s", "c", None), ("k3", "n", "3", None),
        ("k4", "s", None, "d"), ("k4", "n", None, None),
    ], key=str)


def test_dangling_references(spark):
    # made up for the test: child rows with missing, repeated and NULL parent ids
    child = spark.createDataFrame([("p1",), ("p9",), ("p9",), ("p8",), (None,), (None,)], "pid string")
    parent = spark.createDataFrame([("p1",), ("p2",)], "id string")
    for small in (False, True):
        r = dangling_references(child, "pid", parent, "id", small_target=small).first()
        assert (r.dangling_rows, r.dangling_ids, r.null_rows) == (3, 2, 2)
