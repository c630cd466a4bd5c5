"""Dictionary planning: which columns are kept, how they are named, and what fails."""

import pytest
from pyspark.sql import types as T

from tablemirror.operators.conform import apply_rules
from tablemirror.operators.dictionary import DictionaryError, FieldInfo, plan_columns

S = T.StringType()
SCHEMA = T.StructType([
    T.StructField("X_OID", S), T.StructField("x_name", S), T.StructField("x_flag", T.BooleanType()),
    T.StructField("x_note", S), T.StructField("x_extra", S),
])


def f(col, system, label, enabled, oid="f1"):
    return FieldInfo(oid, col, system, label, enabled)


def rules_by_source(rules):
    return {r.source: (r.kept, r.output) for r in rules}


def test_keep_rename_and_drop():
    # made up for the test: dictionary fields of a small table
    fields = [
        f("X_OID", True, "Thing OID", False),
        f("X_NAME", None, "Full Name", True),   # matched ignoring case
        f("x_flag", False, "Done?", True),
        f("x_note", None, "Note", None),        # neither system nor enabled: dropped
        f("x_ghost", True, "Ghost", True),      # names no column: ignored
    ]
    got = rules_by_source(plan_columns("x", SCHEMA, fields))
    assert got == {
        "X_OID": (True, "X_OID"),
        "x_name": (True, "Full_Name"),
        "x_flag": (True, "IS_Done"),
        "x_note": (False, None),
        "x_extra": (False, None),               # no field at all
    }


def test_table_without_fields_keeps_everything():
    got = rules_by_source(plan_columns("x", SCHEMA, []))
    assert all(kept and out == src for src, (kept, out) in got.items())


@pytest.mark.parametrize("label", ["Field A001", "field b", "Student OID", "Void Amount", "ID", "id ", None])
def test_labels_that_do_not_rename(label):
    got = rules_by_source(plan_columns("x", SCHEMA, [f("x_name", True, label, True)]))
    assert got["x_name"] == (True, "x_name")


def test_rename_only_keeps_every_column():
    got = rules_by_source(plan_columns("x", SCHEMA, [f("x_name", True, "Full Name", True)], select=False))
    assert got["x_note"] == (True, "x_note") and got["x_name"] == (True, "Full_Name")


def test_two_labels_for_one_field_fail():
    fields = [f("x_name", True, "Full Name", True, "f1"), f("x_name", True, "Name", True, "f1")]
    with pytest.raises(DictionaryError, match="more than one label"):
        plan_columns("x", SCHEMA, fields)


def test_output_names_colliding_ignoring_case_fail():
    fields = [f("x_name", True, "Note", True, "f1"), f("x_note", True, "NOTE", True, "f2")]
    with pytest.raises(DictionaryError, match="both end up named"):
        plan_columns("x", SCHEMA, fields)


def test_swapped_names_rename_at_once(spark):
    schema = T.StructType([T.StructField("a", S), T.StructField("b", S)])
    df = spark.createDataFrame([("1", "2")], schema)
    rules = plan_columns("t", schema, [f("a", True, "b", True, "f1"), f("b", True, "a", True, "f2")])
    out = apply_rules(df, rules, collation=None)
    assert out.columns == ["b", "a"] and tuple(out.first()) == ("1", "2")


def test_labels_with_spaces_and_question_marks_survive_parquet(spark, scratch):
    schema = T.StructType([T.StructField("c1", S), T.StructField("c2", T.BooleanType())])
    df = spark.createDataFrame([("v", True)], schema)
    rules = plan_columns("t", schema, [f("c1", True, "Status in Canada", True, "f1"), f("c2", True, "Catholic?", True, "f2")])
    out = apply_rules(df, rules, collation=None)
    out.write.parquet(f"{scratch}/t")
    back = spark.read.parquet(f"{scratch}/t")
    assert back.columns == ["Status_in_Canada", "IS_Catholic"] and tuple(back.first()) == ("v", True)
