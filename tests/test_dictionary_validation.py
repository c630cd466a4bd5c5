"""Dictionary problems, on a hand-built dictionary."""

from tablemirror.operators.dictionary import dictionary_validation, resolve_dictionary, source_names_frame
from tablemirror.operators.frames import small_frame
from tablemirror.sources.catalog import DATA_FIELD, DATA_FIELD_CONFIG, DATA_TABLE, STUDENT


def test_every_kind_of_problem(spark):
    # made up for the test: a small dictionary with one of each mistake
    tables = spark.createDataFrame([("T1", "Student ", "STD", "Student"), ("T2", "COURSE", "CRS", "Course")], DATA_TABLE)
    fields = spark.createDataFrame([
        ("F1", "T1", "std_oid", True),
        ("F2", "T1", "STD_GHOST", True),          # names no column of student
        ("F3", "T1", "STD_NAME_VIEW", False),     # has no label row
        ("F4", "TX", "X_COL", True),              # its table is not in the dictionary
        ("F5", "T1", "STD_GRADE_LEVEL", False),   # two labels
        ("F6", "T1", "STD_HOMEROOM", True),       # same output name as F5, up to case
    ], DATA_FIELD)
    configs = spark.createDataFrame([
        ("C1", "F1", "Student OID", False),
        ("C2", "F2", "Ghost", None),
        ("C5a", "F5", "Grade", True),
        ("C5b", "F5", "Level", True),
        ("C6", "F6", "grade", None),
        ("C9", "F_NONE", "Orphan", True),        # points to no field
    ], DATA_FIELD_CONFIG)
    names = source_names_frame(spark, ["student", "person"])
    columns = small_frame(spark, [("student", f.name) for f in STUDENT.fields], "table_name string, column_name string")
    got = sorted(
        ((r.problem, r.table_name, r.name, r.rows) for r in dictionary_validation(tables, fields, configs, names, columns).collect()),
        key=str,
    )
    assert got == sorted([
        ("unknown_table", "COURSE", "COURSE", 1),
        ("missing_column", "Student ", "STD_GHOST", 1),
        ("no_config", "Student ", "STD_NAME_VIEW", 1),
        ("no_config", None, "X_COL", 1),
        ("orphan_config", None, "C9", 1),
        ("two_labels", "Student ", "STD_GRADE_LEVEL", 2),
        ("name_collision", "Student ", "grade", 2),
    ], key=str)
    resolved = sorted((r.table_name, r.FLD_OID, r.FDD_OID) for r in resolve_dictionary(tables, fields, configs, names).collect())
    assert resolved == [("student", f, c) for f, c in [("F1", "C1"), ("F2", "C2"), ("F5", "C5a"), ("F5", "C5b"), ("F6", "C6")]]
