"""Copies of the source tables for people who must not see whom they are about."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemirror.session import new_run_folder
from tablemirror.sources.catalog import SourceCatalog
from tablemirror.sources.store import ReplicaStore

#: Ids of people and of rows about them; each becomes a keyed digest, the same in every table.
PERSONAL_IDS = {"STD_OID", "STD_PSN_OID", "PSN_OID", "SSK_OID", "SSK_STD_OID", "ENR_OID", "ENR_STD_OID"}
#: Columns that name or describe a person, which are emptied.
PERSONAL_DATA = {
    "STD_GUID", "STD_NAME_VIEW", "STD_ID_LOCAL", "STD_ID_STATE", "STD_GRADUATION_HISTORY_NOTES",
    "PSN_NAME_LAST", "PSN_NAME_FIRST", "PSN_NAME_MIDDLE", "PSN_FIELDA_001", "PSN_FIELDA_002", "PSN_EMAIL_01", "PSN_PHONE_01", "PSN_ADRS_VIEW",
    "ENR_USER_DESCRIPTION_TEXT",
}
BIRTH_DATES = {"PSN_DOB"}


def pseudonymous(df: DataFrame, secret: str) -> DataFrame:
    """All rows and columns, naming nobody: ids as SHA-256 of secret and id, birth dates as 1 January, personal
    data as null. Without the secret an id cannot be found by trying all ids; nulls stay null.
    """
    def column(name: str) -> Column:
        value = F.col(name)
        if name in PERSONAL_IDS:
            value = F.sha2(F.concat(F.lit(secret), value), 256)
        elif name in BIRTH_DATES:
            value = F.trunc(value, "year")
        elif name in PERSONAL_DATA:
            value = F.lit(None).cast(df.schema[name].dataType)
        return value.alias(name)

    return df.select(*[column(c) for c in df.columns])


def write_pseudonymous_copy(catalog: SourceCatalog, store: ReplicaStore, secret: str) -> None:
    """Write the copy of every source table, several at a time."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(lambda name: store.replace(pseudonymous(catalog.read(name), secret), name), catalog.names))


def pseudonymous_copy(spark: SparkSession, source_dir: str, secret: str = "example-secret") -> DataFrame:
    """Copy all source tables under pseudonyms, then join the copies: every student with the person's gender and
    birth year, and the numbers of enrolment and membership rows. Give real copies a secret of their own."""
    store = ReplicaStore(spark, new_run_folder(spark, "pseudonymous-copy"))
    write_pseudonymous_copy(SourceCatalog(spark, source_dir), store, secret)
    student, person = store.read("student"), store.read("person").select("PSN_OID", "PSN_GENDER_CODE", "PSN_DOB")

    def rows(name: str, column: str, enrollments: int) -> DataFrame:
        return store.read(name).select(F.col(column).alias("_student"), F.lit(enrollments).alias("_enr"), F.lit(1 - enrollments).alias("_ssk"))

    # one aggregation counts both tables before anything is joined
    counts = rows("student_enrollment", "ENR_STD_OID", 1).unionByName(rows("student_school", "SSK_STD_OID", 0)).groupBy("_student")
    counts = counts.agg(F.sum("_enr").alias("enrollment_rows"), F.sum("_ssk").alias("membership_rows"))
    joined = student.join(person, F.col("STD_PSN_OID") == F.col("PSN_OID"), "left").join(counts, F.col("STD_OID") == F.col("_student"), "left")
    return joined.select(
        "STD_OID", "STD_PSN_OID", "STD_SKL_OID", "STD_NAME_VIEW", "PSN_GENDER_CODE", "PSN_DOB",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("enrollment_rows", "membership_rows")],
    )
