"""The control table: cadence lists, schedule and problems, on hand-built rows."""

from tablemirror.operators.control import (
    cadence_table_lists,
    control_validation,
    effective_schedule,
    flagged_table_names,
    source_table_keys,
)
from tablemirror.sources.catalog import REPLICATION_CONTROL, SOURCE_TABLES

# made up for the test: a control table with the usual mistakes
ROWS = [
    (1, "student", None, True, True),
    (2, "PERSON", None, True, True),
    (3, "School", None, None, True),
    (4, "school ", None, False, True),
    (5, "student_school", None, None, True),
    (5, "student_school", None, None, True),       # exact repeat, repeated id
    (6, None, None, True, None),                   # no name
    (7, "COURSE", None, None, None),               # unknown and without cadence
    (8, "course", None, None, True),
    (9, "STAFF", True, None, None),
]


def control(spark):
    return spark.createDataFrame(ROWS, REPLICATION_CONTROL)


def test_cadence_lists(spark):
    got = {r.cadence: r.table_list for r in cadence_table_lists(control(spark)).collect()}
    assert got == {
        "half": "STAFF",
        "hourly": "PERSON,STUDENT",
        "daily": "COURSE,PERSON,SCHOOL,SCHOOL ,STUDENT,STUDENT_SCHOOL,STUDENT_SCHOOL",
    }


def test_cadence_without_rows_has_null_list(spark):
    rows = [(1, "student", None, None, True)]
    got = {r.cadence: r.table_list for r in cadence_table_lists(spark.createDataFrame(rows, REPLICATION_CONTROL)).collect()}
    assert got == {"half": None, "hourly": None, "daily": "STUDENT"}


def test_effective_schedule(spark):
    got = {r.table_name: tuple(r)[1:] for r in effective_schedule(control(spark), source_table_keys(spark, SOURCE_TABLES)).collect()}
    assert got == {
        "student": (False, True, True, 1),
        "person": (False, True, True, 1),
        "school": (False, False, True, 2),
        "student_school": (False, False, True, 2),
    }


def test_control_problems(spark):
    got = sorted(
        (r.problem, r.id, r.table_name, r.rows)
        for r in control_validation(control(spark), source_table_keys(spark, SOURCE_TABLES)).collect()
    )
    assert got == sorted([
        ("null_name", 6, None, 1),
        ("unknown_table", 7, "COURSE", 1),
        ("unknown_table", 8, "course", 1),
        ("unknown_table", 9, "STAFF", 1),
        ("repeated_table", None, "school", 2),
        ("repeated_table", None, "student_school", 2),
        ("repeated_id", 5, None, 2),
        ("no_cadence", 7, "COURSE", 1),
    ])


def test_flagged_names_for_a_cadence(spark):
    assert flagged_table_names(control(spark), "Hourly") == ["PERSON", "student"]
