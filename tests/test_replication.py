"""Replication runs: what is written, what fails before writing, and the round-trip check."""

import pytest
from pyspark.sql import functions as F

from tablemirror.operators.dictionary import DictionaryError
from tablemirror.plans import jobs
from tablemirror.plans.replication import Dictionary, Replicator
from tablemirror.sources import fs
from tablemirror.sources.catalog import SourceCatalog, read_steering
from tablemirror.sources.store import ReplicaStore

from .compare import assert_same_rows
from .conftest import data

SF = data("sf0.001")


@pytest.fixture
def rep(spark, scratch):
    return Replicator(SourceCatalog(spark, SF), Dictionary.read(spark, SF), ReplicaStore(spark, scratch))


def written(spark, scratch):
    return fs.list_dirs(spark, scratch)


def test_unknown_table_fails_before_any_write(spark, scratch, rep):
    with pytest.raises(KeyError):
        rep.load(["school", "course"])
    with pytest.raises(KeyError):
        rep.load_list("school, person")          # the leading space makes ' person' unknown
    with pytest.raises(KeyError):
        rep.load_group([("Feed", "school")], "Other")
    assert written(spark, scratch) == []


def test_dictionary_problem_fails_before_any_write(spark, scratch):
    d = Dictionary.read(spark, SF)
    # made up for the test: a second, different label for the person's last-name field
    extra = d.configs.where(F.col("FDD_USER_NAME_SHORT") == "Last Name").withColumn("FDD_OID", F.lit("fddDUPLICATE01")).withColumn(
        "FDD_USER_NAME_SHORT", F.lit("Family Name")
    )
    broken = Dictionary(d.tables, d.fields, d.configs.unionByName(extra))
    rep = Replicator(SourceCatalog(spark, SF), broken, ReplicaStore(spark, scratch))
    with pytest.raises(DictionaryError):
        rep.load(["school", "person"])
    assert written(spark, scratch) == []


def test_repeated_names_load_once_and_cadence_ignores_case(spark, rep):
    manifest = rep.load_cadence(read_steering(spark, SF, "replication_control"), "DAILY")
    assert sorted(r.table_name for r in manifest.collect()) == ["person", "school", "student", "student_enrollment", "student_school"]
    assert len(fs.list_dirs(spark, rep.store.table_path("school"))) == 1


def test_replica_holds_every_row_and_the_conformed_schema(spark, rep):
    rep.load(["student_enrollment"])
    replica = rep.store.read("student_enrollment")
    conformed = rep.conformed("student_enrollment")
    assert replica.schema == conformed.schema
    assert_same_rows(replica.select([F.col(f"`{c}`").cast("string") for c in replica.columns]).collect(),
                     conformed.select([F.col(f"`{c}`").cast("string") for c in conformed.columns]).collect(), "rows")


def test_top_rows_follow_column_order(spark, rep):
    rep.load_all(limit=10)
    src = SourceCatalog(spark, SF).read("school")
    first = sorted(tuple(r) for r in src.select("SKL_OID").collect())[:10]
    assert sorted(tuple(r) for r in rep.store.read("school").select("SKL_OID").collect()) == first


def test_round_trip_check_finds_differences(spark, rep):
    rep.load(["student", "school"])
    clean = {r.table_name: r for r in jobs.round_trip_check(rep, ["student", "school"]).collect()}
    assert all(r.missing_rows == 0 and r.extra_rows == 0 and r.schema_equal for r in clean.values())
    student = rep.store.read("student")
    ids = [r.STD_OID for r in student.select("STD_OID").orderBy("STD_OID").limit(2).collect()]
    first, second = (student.where(F.col("STD_OID") == i) for i in ids)
    # made up for the test: one row lost, one doubled, and one whose status is rewritten as
    # 'ACTIVE' or 'active' (differences in a case-insensitive column still count)
    plain_status = F.col("EnrStatus").cast("string")
    recased_status = F.when(plain_status == F.lit("ACTIVE"), F.lit("active")).otherwise(F.lit("ACTIVE"))
    recased = (
        student.where(~F.col("STD_OID").isin(*ids))
        .unionByName(first)
        .unionByName(first)
        .unionByName(second.withColumn("EnrStatus", F.collate(recased_status, "UTF8_LCASE")))
    )
    assert recased.count() == student.count() + 1
    rep.store.replace(recased.select(*student.columns), "student")
    after = {r.table_name: r for r in jobs.round_trip_check(rep, ["student", "school"]).collect()}
    assert after["school"].missing_rows == 0 and after["school"].extra_rows == 0
    st = after["student"]
    assert (st.source_rows, st.replica_rows) == (clean["student"].source_rows, clean["student"].source_rows + 1)
    assert st.missing_rows == 1 and st.extra_rows == 2   # the second row's old form is missing


def test_unknown_cadence_and_empty_list(spark, scratch, rep):
    with pytest.raises(KeyError, match="unknown cadence"):
        rep.load_cadence(read_steering(spark, SF, "replication_control"), "weekly")
    assert rep.load_list(",,").count() == 0
    assert written(spark, scratch) == []


def test_guarded_load_holds_back_shrunken_tables(spark, scratch):
    class Extract(SourceCatalog):
        lost: dict[str, int] = {}

        def read(self, name):
            df = super().read(name)
            return df.limit(df.count() - self.lost[name]) if name in self.lost else df

    cat, store = Extract(spark, data("sf0.001")), ReplicaStore(spark, scratch)
    rep = Replicator(cat, Dictionary.read(spark, data("sf0.001")), store)
    rows = {t: cat.read(t).count() for t in cat.names}
    assert {tuple(r) for r in rep.load_guarded(["school", "person"]).collect()} == {(t, 0, rows[t], "loaded", rows[t]) for t in ("school", "person")}
    before = store.current_version("school")
    cat.lost = {"school": 33, "person": rows["person"] // 5, "student": 5}        # a fifth of 160 schools is 32
    found = {r.table_name: tuple(r)[1:] for r in rep.load_guarded(["person", "school", "student"]).collect()}
    left = rows["person"] - rows["person"] // 5
    assert found == {
        "school": (160, 127, "held", 160), "person": (rows["person"], left, "loaded", left), "student": (0, rows["student"] - 5, "loaded", rows["student"] - 5)
    }
    assert store.current_version("school") == before
