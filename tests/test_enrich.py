"""Update semantics of the student enrichment, on small hand-built tables."""

import datetime as dt

import pytest

from tablemirror.operators.enrich import DuplicateKeyError
from tablemirror.plans import student as stu
from tablemirror.sources.catalog import PERSON, SCHOOL, STUDENT, STUDENT_ENROLLMENT, STUDENT_SCHOOL

D = dt.date
PARAMS = stu.EnrichmentParams(as_of="2024-01-15", loaded_at="2025-01-06 07:00:00", since="2020-09-08")


def student_row(oid, psn, skl, status="Active"):
    row = {f.name: None for f in STUDENT.fields}
    row.update(STD_OID=oid, STD_PSN_OID=psn, STD_SKL_OID=skl, STD_ENROLLMENT_STATUS=status)
    return row


def person_row(oid, last="Doe", legal="Legal"):
    row = {f.name: None for f in PERSON.fields}
    row.update(PSN_OID=oid, PSN_NAME_LAST=last, PSN_FIELDA_001=legal, PSN_FIELDB_001=True)
    return row


def school_row(oid, code, name):
    row = {f.name: None for f in SCHOOL.fields}
    row.update(SKL_OID=oid, SKL_SCHOOL_ID=code, SKL_SCHOOL_NAME=name)
    return row


def member_row(std, skl, status, start, end):
    return {"SSK_OID": "m", "SSK_STD_OID": std, "SSK_SKL_OID": skl, "SSK_ASSOCIATION_TYPE": "S",
            "SSK_START_DATE": start, "SSK_END_DATE": end, "SSK_FIELDA_001": status}


def enrol_row(std, skl, date, arrival, oid="e"):
    row = {f.name: None for f in STUDENT_ENROLLMENT.fields}
    row.update(ENR_OID=oid, ENR_STD_OID=std, ENR_SKL_OID=skl, ENR_ENROLLMENT_DATE=date, ENR_FIELDA_001=arrival,
               ENR_ENROLLMENT_TYPE="E", ENR_LAST_MODIFIED=dt.datetime(2024, 1, 1))
    return row


def frame(spark, schema, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)


@pytest.fixture
def world(spark):
    # made up for the test: students, persons, schools, memberships and enrolments
    students = frame(spark, STUDENT, [
        student_row("S1", "P1", "K1"),                 # both lookups match
        student_row("S2", "P1", "K9"),                 # person matches, school does not
        student_row("S3", "P3", "K1"),                 # person's value is NULL
        student_row("S4", None, None, "ACTIVE "),      # null keys
        student_row("S5", "P1", "K2", " Active"),      # leading space: not active
        student_row("S6", "P1", "K2", "inactive"),
    ])
    persons = frame(spark, PERSON, [person_row("P1"), person_row("P3", last=None)])
    schools = frame(spark, SCHOOL, [school_row("K1", "C1", "St. ISIDORE High"), school_row("K2", "C2", "Ísidore")])
    members = frame(spark, STUDENT_SCHOOL, [
        member_row("S1", "K1", "arrived ", D(2024, 1, 15), D(2024, 6, 1)),   # as_of equals start
        member_row("S1", "K1", "Arrived", D(2023, 1, 1), D(2024, 1, 15)),    # second qualifying one
        member_row("S2", "K1", "Arrived", None, D(2030, 1, 1)),              # null start
        member_row("S3", "K1", " Arrived", D(2023, 1, 1), D(2025, 1, 1)),    # leading space
        member_row("S5", "K2", "Arrived", D(2023, 1, 1), D(2025, 1, 1)),     # accented school name
        member_row("S6", "K1", "Arrived", D(2023, 1, 1), D(2024, 1, 14)),    # over before as_of
    ])
    enrols = frame(spark, STUDENT_ENROLLMENT, [
        enrol_row("S1", "K1", D(2020, 9, 8), "Arrived"),      # on the cutoff
        enrol_row("S1", "K1", D(2021, 1, 1), "pending"),
        enrol_row("S1", "K1", D(2021, 1, 1), None),           # ties: smallest value, nulls last
        enrol_row("S1", "K2", D(2023, 1, 1), "Other school"),
        enrol_row("S3", "K1", D(2020, 9, 7), "Too early"),
        enrol_row("S4", None, D(2022, 1, 1), "Null school"),
        enrol_row("S5", "K2", D(2022, 1, 1), "Not active"),
        enrol_row("S6", "K2", D(2022, 1, 1), "Inactive"),
    ])
    return students, persons, schools, members, enrols


def run(world):
    out = stu.enrich_student(*world, PARAMS)
    return {r["STD_OID"]: r.asDict() for r in out.collect()}, out


def test_row_count_and_columns_kept(world):
    got, out = run(world)
    assert sorted(got) == ["S1", "S2", "S3", "S4", "S5", "S6"]
    assert out.columns == [f.name for f in STUDENT.fields] + [n for n, _ in stu.STUDENT_SLOTS]
    assert {r["timestamp"] for r in got.values()} == {dt.datetime(2025, 1, 6, 7)}


def test_lookup_is_all_or_nothing(world):
    got, _ = run(world)
    assert got["S1"]["Surname"] == "Doe" and got["S1"]["CurrentSchool"] == "C1" and got["S1"]["Catholic?"] is True
    assert got["S2"]["Surname"] is None and got["S2"]["CurrentSchool"] is None     # school missing: nothing copied
    assert got["S3"]["Surname"] is None and got["S3"]["Legal_Surname"] == "Legal"  # matched NULL overwrites
    assert got["S4"]["Legal_Surname"] is None


def test_membership_flag(world):
    got, _ = run(world)
    assert got["S1"]["Isidore"] == 1           # boundary date, two memberships, one row
    assert got["S2"]["Isidore"] is None        # NULL bound never qualifies
    assert got["S3"]["Isidore"] is None        # leading space in the status counts
    assert got["S5"]["Isidore"] is None        # accents count
    assert got["S6"]["Isidore"] is None        # membership over


def test_arrival_status(world):
    got, _ = run(world)
    assert got["S1"]["Arrival_Status"] == "pending"   # latest date, smallest value, NULL last
    assert got["S3"]["Arrival_Status"] is None        # before the cutoff
    assert got["S4"]["Arrival_Status"] is None        # NULL school matches nothing
    assert got["S5"]["Arrival_Status"] is None        # ' Active' is not active
    assert got["S6"]["Arrival_Status"] is None


def test_enrichment_is_idempotent(world):
    first, _ = run(world)
    again, _ = run(world)
    assert first == again


def test_repeated_person_id_fails(spark, world):
    students, persons, *rest = world
    with pytest.raises(DuplicateKeyError, match="person"):
        stu.enrich_student(students, persons.unionByName(persons), *rest, PARAMS)


def test_previous_flag_is_kept(spark, world):
    students, persons, schools, members, enrols = world
    snap = stu.student_snapshot(students, PARAMS.loaded_at)
    from pyspark.sql import functions as F
    snap = snap.withColumn("Isidore", F.when(F.col("STD_OID") == "S6", 1).otherwise(F.col("Isidore")))
    out = stu.enrich_snapshot(snap, persons, schools, members, enrols, PARAMS, steps=("membership",))
    got = {r["STD_OID"]: r["Isidore"] for r in out.collect()}
    assert got["S6"] == 1 and got["S1"] == 1 and got["S2"] is None


def test_lookup_misses(world):
    students, persons, schools, *_ = world
    got = {r["STD_OID"]: (r["person_missing"], r["school_missing"]) for r in stu.lookup_misses(students, persons, schools).collect()}
    assert got == {"S2": (False, True), "S4": (True, True)}


def test_replica_names_for_the_enrichment():
    cols = stu.StudentColumns()
    name_map = {t: {c: c.lower() for c in roles.values()} for t, roles in (
        ("student", cols.student), ("person", cols.person), ("school", cols.school),
        ("student_school", cols.student_school), ("student_enrollment", cols.student_enrollment),
    )}
    renamed = cols.renamed(name_map)
    assert renamed.person["legal_last"] == "psn_fielda_001"
    del name_map["person"]["PSN_FIELDA_001"]
    with pytest.raises(KeyError, match="person replica does not keep"):
        cols.renamed(name_map)


def test_repeated_school_id_fails_and_school_rows_are_counted(spark, world):
    students, persons, schools, members, enrols = world
    assert stu.check_lookup_keys(students, persons, schools, stu.StudentColumns()) == 2
    with pytest.raises(DuplicateKeyError, match="school: id 'K1' occurs 2 times"):
        stu.enrich_student(students, persons, schools.unionByName(schools.where("SKL_OID = 'K1'")), members, enrols, PARAMS)


def test_repeated_student_id_fails(world):
    students, persons, schools, members, enrols = world
    with pytest.raises(DuplicateKeyError, match="student: id 'S1' occurs 2 times"):
        stu.enrich_student(students.unionByName(students.where("STD_OID = 'S1'")), persons, schools, members, enrols, PARAMS)
