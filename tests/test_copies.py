"""Pseudonymous copies name nobody, and join like the originals."""

import hashlib

from pyspark.sql import functions as F

from tablemirror.plans import copies
from tablemirror.sources.catalog import SourceCatalog
from tablemirror.sources.store import ReplicaStore

from .conftest import data

JOINS = [("student", "STD_PSN_OID", "person", "PSN_OID"), ("student", "STD_SKL_OID", "school", "SKL_OID"),
         ("student_school", "SSK_STD_OID", "student", "STD_OID"), ("student_enrollment", "ENR_STD_OID", "student", "STD_OID")]


def test_copy_names_nobody_and_joins_as_before(spark, scratch):
    cat, store = SourceCatalog(spark, data("sf0.001")), ReplicaStore(spark, scratch)
    copies.write_pseudonymous_copy(cat, store, "made up")
    ids = set()
    for name in cat.names:
        old, new = cat.read(name), store.read(name)
        assert old.schema == new.schema and old.count() == new.count()
        for column in copies.PERSONAL_IDS & set(old.columns):
            ids |= {r[0] for r in old.select(column).collect()} - {None}
        for column in copies.PERSONAL_DATA & set(old.columns):
            assert new.where(f"{column} IS NOT NULL").isEmpty()
    seen = {v for name in cat.names for r in store.read(name).collect() for v in r}
    assert ids and not ids & seen
    for left, a, right, b in JOINS:
        before, after = (read(left).join(read(right), on=F.col(a) == F.col(b)).count() for read in (cat.read, store.read))
        assert before == after
    person = {hashlib.sha256(f"made up{r.PSN_OID}".encode()).hexdigest(): r for r in cat.read("person").collect()}
    for r in store.read("person").collect():
        old = person[r.PSN_OID]
        assert r.PSN_DOB == (old.PSN_DOB and old.PSN_DOB.replace(month=1, day=1)) and r.PSN_GENDER_CODE == old.PSN_GENDER_CODE


def test_summary_counts_rows_of_the_copies(spark):
    src = data("sf0.001")
    enrollments = [r.ENR_STD_OID for r in SourceCatalog(spark, src).read("student_enrollment").collect()]
    found = {r.STD_OID: r for r in copies.pseudonymous_copy(spark, src, "made up").collect()}
    students = [r.STD_OID for r in SourceCatalog(spark, src).read("student").collect()]
    assert len(found) == len(students)
    assert all(found[hashlib.sha256(f"made up{s}".encode()).hexdigest()].enrollment_rows == enrollments.count(s) for s in students)
