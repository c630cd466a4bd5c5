"""Collation and conforming: schemas, comparison behaviour, idempotence."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablemirror.operators.conform import collated_join, normalize_collation
from tablemirror.plans import jobs

from .conftest import data

LCASE = T.StringType("UTF8_LCASE")


def test_normalize_collation_changes_only_non_key_text(spark):
    df = jobs.normalize_collation_job(spark, data("sf0.001"))
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType) and "oid" not in f.name.lower():
            assert f.dataType == LCASE, f.name
        elif isinstance(f.dataType, T.StringType):
            assert f.dataType == T.StringType(), f.name
    assert [f.name for f in df.schema.fields] == jobs._read(spark, data("sf0.001"), "student").columns
    again = normalize_collation(df)
    assert again.schema == df.schema


def test_collated_values_compare_ignoring_case_only(spark):
    df = normalize_collation(spark.createDataFrame([("Active",), ("ACTIVE",), ("Active ",), ("Actíve",)], "status string"))
    assert df.where(F.col("status") == "active").count() == 2
    assert df.groupBy("status").count().count() == 3
    assert sorted(r.status for r in df.collect()) == sorted(["Active", "ACTIVE", "Active ", "Actíve"])  # values unchanged


def test_collation_survives_parquet(spark, scratch):
    df = normalize_collation(spark.createDataFrame([("A", "x")], "A_OID string, name string"))
    df.write.parquet(f"{scratch}/t")
    assert spark.read.parquet(f"{scratch}/t").schema == df.schema


def test_replica_conform_schema(spark):
    df = jobs.replica_conform(spark, data("sf0.01"))
    expected = [
        ("STD_OID", T.StringType()), ("STD_ORG_OID_1", T.StringType()), ("STD_PSN_OID", T.StringType()),
        ("STD_SKL_OID", T.StringType()), ("Next_School", T.StringType()), ("GUID", LCASE), ("Name", LCASE),
        ("Student_Number", LCASE), ("STD_ID_STATE", LCASE), ("YOG", T.IntegerType()), ("Grade", LCASE),
        ("Homeroom", LCASE), ("EnrStatus", LCASE), ("Langue_parl_e", LCASE), ("Calendar", LCASE), ("Alerts", LCASE),
        ("Next_IEP_Review", T.DateType()), ("Migration_Date", T.DateType()), ("Graduation_Notes", LCASE),
        ("STD_FIELDA_001", LCASE), ("IS_Photo_Consent", LCASE), ("Bus_Route_", LCASE), ("STD_FIELDA_004", LCASE),
    ]
    assert [(f.name, f.dataType) for f in df.schema.fields] == expected
    assert df.count() == jobs._read(spark, data("sf0.01"), "student").count()


def test_collated_join_ignores_case_and_trailing_spaces(spark):
    left = spark.createDataFrame([(1, "school "), (2, " school"), (3, None), (4, "Écoles"), (5, "Ecoles")], "id int, n string")
    right = spark.createDataFrame([("SCHOOL", "t1"), ("écoles", "t2"), (None, "t3")], "m string, t string")
    got = sorted((r.id, r.t) for r in collated_join(left, right, "n", "m").collect())
    assert got == [(1, "t1"), (4, "t2")]   # case folds, accents and leading spaces count
