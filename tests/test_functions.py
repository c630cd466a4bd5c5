"""Column functions: list splitting, label cleaning, case-insensitive keys, safe names."""

import pytest
from pyspark.sql import functions as F

from tablemirror.functions import ci_key, clean_label, clean_label_text, safe_identifier, split_items
from tablemirror.operators.lists import split_to_rows

SPLITS = [
    (None, None),
    ("", [""]),
    (",", [""]),
    ("a,b", ["a", "b"]),
    ("a,b,", ["a", "b"]),
    ("a,,", ["a", ""]),
    (",a", ["", "a"]),
    ("a, b", ["a", " b"]),
    ("a,b ", ["a", "b "]),
    ("Santé,é,,x", ["Santé", "é", "", "x"]),
    ("a" * 5000 + ",b", ["a" * 5000, "b"]),
]


def test_split_items_edge_cases(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(SPLITS)], "i int, s string")
    got = {r["i"]: r["items"] for r in df.select("i", split_items(F.col("s")).alias("items")).collect()}
    for i, (_, expected) in enumerate(SPLITS):
        assert got[i] == expected, SPLITS[i][0]


def test_split_to_rows_positions_and_nulls(spark):
    df = spark.createDataFrame([("k1", "a,,b,"), ("k2", None), ("k3", "")], "k string, s string")
    rows = sorted(tuple(r) for r in split_to_rows(df, ["k"], "s").collect())
    assert rows == [("k1", 1, "a"), ("k1", 2, ""), ("k1", 3, "b"), ("k3", 1, "")]


def test_split_items_quotes_regex_delimiters(spark):
    df = spark.createDataFrame([("a.b|c",)], "s string")
    assert df.select(split_items(F.col("s"), "|")).first()[0] == ["a.b", "c"]
    assert df.select(split_items(F.col("s"), ".")).first()[0] == ["a", "b|c"]


# made up for the test: dictionary labels and the names they turn into
LABELS = [
    ("Photo Consent?", "IS_Photo Consent"),
    ("Bus Route ", "Bus_Route_"),
    ("Langue parlée", "Langue_parlée"),
    ("Parent's Phone", "Parent's_Phone"),
    ("", ""),
    ("?", "IS_"),
    (None, None),
    ("What? Now", "What?_Now"),
]


@pytest.mark.parametrize("label,expected", LABELS)
def test_clean_label_text(label, expected):
    assert clean_label_text(label) == expected


def test_clean_label_column_matches_driver_rule(spark):
    df = spark.createDataFrame([(lbl,) for lbl, _ in LABELS], "l string")
    got = [r[0] for r in df.select(clean_label(F.col("l"))).collect()]
    assert got == [e for _, e in LABELS]


def test_ci_key_ignores_case_and_trailing_spaces_only(spark):
    df = spark.createDataFrame([("Active",), ("ACTIVE ",), (" Active",), ("Actíve",), (None,)], "s string")
    assert [r[0] for r in df.select(ci_key("s")).collect()] == ["active", "active", " active", "actíve", None]


def test_safe_identifier():
    assert safe_identifier("Catholic?") == "Catholic_"
    assert safe_identifier("Status in Canada") == "Status_in_Canada"
    assert safe_identifier("Langue_parlée") == "Langue_parl_e"


def test_small_frames_keep_awkward_text(spark):
    from tablemirror.operators.frames import small_frame

    # made up for the test: names with quotes, backslashes, accents and NULLs
    rows = [("it's", 1, True), ("back\\slash", None, None), ("Langue parlée?", 3, False), (None, 4, True)]
    df = small_frame(spark, rows, "name string, n int, flag boolean")
    assert [tuple(r) for r in df.collect()] == rows
    assert df.schema.simpleString() == "struct<name:string,n:int,flag:boolean>"
    assert small_frame(spark, [], "a string").count() == 0
