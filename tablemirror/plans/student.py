"""The wide student snapshot and its enrichment from person, school, memberships and enrolments.

The snapshot is the student table followed by empty enrichment slots and the load time.
Three updates fill the slots; none reads a column another writes, so they fuse into one plan:

1. *lookup*: names, contact, birth date and status from ``person`` and the school code from
   ``school``, all or nothing (both lookups must match);
2. *membership flag*: ``Isidore = 1`` for students holding an arrived membership, covering
   the run date, at a school whose name contains the configured text;
3. *arrival status*: for active students, the arrival status of their latest enrolment at
   their current school since a cutoff date.

Plan shape: the updates run on a narrow frame of the student keys and the slots (person is
the only big lookup; school is broadcast behind a size check; memberships and enrolments are
pre-reduced to one row per key). The wide student rows are shuffled once, in the final 1:1
join on the student id.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemirror.functions.text import ci_equals, plain, quoted
from tablemirror.operators.conform import extend_snapshot
from tablemirror.operators.enrich import (
    DuplicateKeyError,
    Lookup,
    flag_active_interval,
    update_from_history,
    update_from_lookup,
)
from tablemirror.operators.joins import BROADCAST_ROW_LIMIT, bounded_broadcast, broadcast_if, fits_broadcast

# The enrichment slots of the student snapshot, with their types, in order. The names are
# those of the board's reporting view and are kept as written (spaces and '?' included).
STUDENT_SLOTS: list[tuple[str, str]] = [
    ("Legal_Surname", "string"),
    ("Legal_Firstname", "string"),
    ("psn_email_01", "string"),
    ("psn_gender_code", "string"),
    ("psn_dob", "date"),
    ("Catholic?", "boolean"),
    ("Status in Canada", "string"),
    ("CurrentSchool", "string"),
    ("Arrival_Status", "string"),
    ("Surname", "string"),
    ("Firstname", "string"),
    ("Isidore", "int"),
    ("timestamp", "timestamp_ntz"),
    ("Delivery Model", "string"),
    ("Extended", "string"),
]
LOAD_TIME_SLOT = "timestamp"


@dataclass(frozen=True)
class EnrichmentParams:
    """Run parameters of the enrichment.

    ``since`` is the board's cutoff for enrolments that count (2020-09-08); ``as_of`` is the
    run date the membership flag is evaluated on, and ``loaded_at`` the load time stamped on
    every row; pass both for a scheduled run (the defaults are the reporting date of the
    sample extract).
    """

    as_of: str = "2024-01-15"
    loaded_at: str = "2025-01-06 07:00:00"
    since: str = "2020-09-08"
    school_name_contains: str = "isidore"
    member_status: str = "Arrived"
    active_status: str = "Active"


@dataclass(frozen=True)
class StudentColumns:
    """Physical names of the columns the enrichment reads, per table.

    The defaults are the source extract's names; :meth:`renamed` gives the names of the same
    columns in replicas that carry dictionary names.
    """

    student: dict = field(default_factory=lambda: {
        "key": "STD_OID", "person": "STD_PSN_OID", "school": "STD_SKL_OID", "status": "STD_ENROLLMENT_STATUS",
    })
    person: dict = field(default_factory=lambda: {
        "key": "PSN_OID", "legal_last": "PSN_FIELDA_001", "legal_first": "PSN_FIELDA_002",
        "email": "PSN_EMAIL_01", "gender": "PSN_GENDER_CODE", "dob": "PSN_DOB",
        "catholic": "PSN_FIELDB_001", "status_in_canada": "PSN_FIELDA_010",
        "last": "PSN_NAME_LAST", "first": "PSN_NAME_FIRST",
    })
    school: dict = field(default_factory=lambda: {"key": "SKL_OID", "code": "SKL_SCHOOL_ID", "name": "SKL_SCHOOL_NAME"})
    student_school: dict = field(default_factory=lambda: {
        "student": "SSK_STD_OID", "school": "SSK_SKL_OID", "status": "SSK_FIELDA_001",
        "start": "SSK_START_DATE", "end": "SSK_END_DATE",
    })
    student_enrollment: dict = field(default_factory=lambda: {
        "student": "ENR_STD_OID", "school": "ENR_SKL_OID", "date": "ENR_ENROLLMENT_DATE", "arrival": "ENR_FIELDA_001",
    })

    def renamed(self, name_map: dict[str, dict[str, str]]) -> StudentColumns:
        """The same roles under replica names; ``name_map[table][source column]`` is the
        replica's name for every kept column (matching ignores case). A role whose column
        the replica does not keep is an error, raised before anything runs."""
        def tr(table: str, roles: dict) -> dict:
            m = {k.lower(): v for k, v in name_map.get(table, {}).items()}
            missing = [col for col in roles.values() if col.lower() not in m]
            if missing:
                raise KeyError(f"the {table} replica does not keep {missing}, which the enrichment reads")
            return {role: m[col.lower()] for role, col in roles.items()}
        return replace(
            self,
            student=tr("student", self.student),
            person=tr("person", self.person),
            school=tr("school", self.school),
            student_school=tr("student_school", self.student_school),
            student_enrollment=tr("student_enrollment", self.student_enrollment),
        )


# Slot <- (lookup, role) assignments of the lookup update.
LOOKUP_ASSIGNMENTS: dict[str, tuple[str, str]] = {
    "Legal_Surname": ("person", "legal_last"),
    "Legal_Firstname": ("person", "legal_first"),
    "psn_email_01": ("person", "email"),
    "psn_gender_code": ("person", "gender"),
    "psn_dob": ("person", "dob"),
    "Catholic?": ("person", "catholic"),
    "Status in Canada": ("person", "status_in_canada"),
    "CurrentSchool": ("school", "code"),
    "Surname": ("person", "last"),
    "Firstname": ("person", "first"),
}
UPDATED_SLOTS = [*LOOKUP_ASSIGNMENTS, "Arrival_Status", "Isidore"]


def student_snapshot(student: DataFrame, loaded_at: str) -> DataFrame:
    """Every student column unchanged, then the empty slots and the load time."""
    return extend_snapshot(student, STUDENT_SLOTS, LOAD_TIME_SLOT, loaded_at)


def _narrow(snapshot: DataFrame, cols: StudentColumns) -> DataFrame:
    s = cols.student
    keys = [s["key"], s["person"], s["school"], s["status"]]
    return snapshot.select(*[F.col(quoted(k)) for k in dict.fromkeys(keys)], *[F.col(quoted(n)) for n in UPDATED_SLOTS])


def lookup_update(narrow: DataFrame, person: DataFrame, school: DataFrame, cols: StudentColumns, small_school: bool | None = None) -> DataFrame:
    """Step 1: the ten person and school columns, all or nothing."""
    p, k, s = cols.person, cols.school, cols.student
    person_side = person.select(*[F.col(quoted(c)).alias(role) for role, c in p.items()])
    school_side = school.select(F.col(quoted(k["key"])).alias("key"), F.col(quoted(k["code"])).alias("code"))
    school_side = broadcast_if(school_side, fits_broadcast(school) if small_school is None else small_school)
    assignments = dict(LOOKUP_ASSIGNMENTS)
    return update_from_lookup(
        narrow,
        [Lookup(person_side, s["person"], "key", "person"), Lookup(school_side, s["school"], "key", "school")],
        assignments,
    )


def membership_flag(
    narrow: DataFrame,
    memberships: DataFrame,
    school: DataFrame,
    cols: StudentColumns,
    params: EnrichmentParams,
    small_school: bool | None = None,
) -> DataFrame:
    """Step 2: flag students with an arrived membership covering ``as_of`` at a matching school."""
    m, k = cols.student_school, cols.school
    schools = school.where(F.lower(plain(k["name"])).contains(params.school_name_contains.lower())).select(
        F.col(quoted(k["key"])).alias("_skl")
    )
    schools = broadcast_if(schools, fits_broadcast(school) if small_school is None else small_school)
    qualifying = memberships.where(ci_equals(m["status"], params.member_status)).join(
        schools, F.col(quoted(m["school"])) == F.col("_skl"), "left_semi"
    )
    return flag_active_interval(narrow, qualifying, cols.student["key"], m["student"], m["start"], m["end"], params.as_of, "Isidore")


def arrival_update(narrow: DataFrame, enrollments: DataFrame, cols: StudentColumns, params: EnrichmentParams) -> DataFrame:
    """Step 3: arrival status of the latest enrolment at the current school since the cutoff."""
    s, e = cols.student, cols.student_enrollment
    return update_from_history(
        narrow,
        enrollments,
        on=[(s["key"], e["student"]), (s["school"], e["school"])],
        date=e["date"],
        value=e["arrival"],
        assign_to="Arrival_Status",
        since=params.since,
        where=ci_equals(s["status"], params.active_status),
    )


def check_lookup_keys(student: DataFrame, person: DataFrame, school: DataFrame, cols: StudentColumns) -> int:
    """The update is undefined for repeated ids, students' included: fail before anything is written.

    One job over the three key columns only, with map-side partial counts. Returns the number
    of school rows, which the same pass counts, so the school lookup's broadcast is decided
    on a proven size without another job.
    """
    tables = {"student": (student, cols.student), "person": (person, cols.person), "school": (school, cols.school)}
    parts = [df.select(F.lit(name).alias("table"), F.col(quoted(roles["key"])).alias("key")) for name, (df, roles) in tables.items()]
    keys = reduce(DataFrame.unionByName, parts)
    per_key = keys.groupBy("table", "key").agg(F.count(F.lit(1)).alias("rows"))
    stats = per_key.groupBy("table").agg(
        F.max(F.when(F.col("key").isNotNull(), F.col("rows"))).alias("most"),
        F.max_by(F.when(F.col("key").isNotNull(), F.col("key")), F.when(F.col("key").isNotNull(), F.col("rows"))).alias("example"),
        F.sum("rows").alias("total"),
    )
    found = {r["table"]: r for r in stats.collect()}
    for table in tables:
        r = found.get(table)
        if r is not None and r["most"] is not None and r["most"] > 1:
            raise DuplicateKeyError(f"{table}: id {r['example']!r} occurs {r['most']} times")
    return int(found["school"]["total"]) if "school" in found else 0


def updated_slots(
    snapshot: DataFrame,
    person: DataFrame | None,
    school: DataFrame | None,
    memberships: DataFrame | None,
    enrollments: DataFrame | None,
    params: EnrichmentParams = EnrichmentParams(),
    cols: StudentColumns = StudentColumns(),
    steps: tuple[str, ...] = ("lookup", "membership", "arrival"),
    small_school: bool | None = None,
) -> DataFrame:
    """The student id and the enrichment slots of every snapshot row after the given steps (each
    reads only source tables). ``small_school`` says whether the school table is proven small
    enough to broadcast (checked here when not given)."""
    narrow = _narrow(snapshot, cols)
    if small_school is None:
        small_school = fits_broadcast(school) if ("lookup" in steps or "membership" in steps) else False
    if "lookup" in steps:
        narrow = lookup_update(narrow, person, school, cols, small_school)
    if "arrival" in steps:
        narrow = arrival_update(narrow, enrollments, cols, params)
    if "membership" in steps:
        narrow = membership_flag(narrow, memberships, school, cols, params, small_school)
    return narrow.select(F.col(quoted(cols.student["key"])), *[F.col(quoted(n)) for n in UPDATED_SLOTS])


def enrich_snapshot(
    snapshot: DataFrame,
    person: DataFrame | None,
    school: DataFrame | None,
    memberships: DataFrame | None,
    enrollments: DataFrame | None,
    params: EnrichmentParams = EnrichmentParams(),
    cols: StudentColumns = StudentColumns(),
    steps: tuple[str, ...] = ("lookup", "membership", "arrival"),
    small_school: bool | None = None,
) -> DataFrame:
    """The wide snapshot with the slots of :func:`updated_slots`; rows and column order stay."""
    key = cols.student["key"]
    updates = updated_slots(snapshot, person, school, memberships, enrollments, params, cols, steps, small_school)
    updates = updates.withColumnRenamed(key, "_key")
    base = snapshot.drop(*UPDATED_SLOTS)
    joined = base.join(updates, base[quoted(key)] == updates["_key"], "inner")
    return joined.select(*[F.col(quoted(c)) for c in snapshot.columns])


def enrich_student(
    student: DataFrame,
    person: DataFrame,
    school: DataFrame,
    memberships: DataFrame,
    enrollments: DataFrame,
    params: EnrichmentParams = EnrichmentParams(),
    cols: StudentColumns = StudentColumns(),
) -> DataFrame:
    """Build the snapshot from ``student`` and enrich it (fails on repeated lookup ids)."""
    school_rows = check_lookup_keys(student, person, school, cols)
    snapshot = student_snapshot(student, params.loaded_at)
    return enrich_snapshot(
        snapshot, person, school, memberships, enrollments, params, cols, small_school=school_rows <= BROADCAST_ROW_LIMIT
    )


def lookup_misses(student: DataFrame, person: DataFrame, school: DataFrame, cols: StudentColumns = StudentColumns()) -> DataFrame:
    """Students the lookup update cannot enrich, with the side that is missing.

    ``person_missing`` / ``school_missing`` are true when the student's key is NULL or equals
    no id of that table (exact comparison). Lookup ids are reduced to distinct values, which
    Spark hash-partitions once for the join.
    """
    s = cols.student
    persons = person.select(F.col(quoted(cols.person["key"])).alias("_pk")).distinct().withColumn("_p", F.lit(True))
    schools = bounded_broadcast(
        school.select(F.col(quoted(cols.school["key"])).alias("_sk")).distinct().withColumn("_s", F.lit(True))
    )
    keys = student.select(F.col(quoted(s["key"])), F.col(quoted(s["person"])), F.col(quoted(s["school"])))
    # a NULL person id is missing by definition: those rows skip the shuffle join
    no_person = keys.where(F.col(quoted(s["person"])).isNull()).withColumn("_p", F.lit(None).cast("boolean"))
    with_person = keys.where(F.col(quoted(s["person"])).isNotNull())
    with_person = with_person.join(persons, with_person[quoted(s["person"])] == persons["_pk"], "left").select(
        *[quoted(c) for c in keys.columns], "_p"
    )
    both = with_person.unionByName(no_person)
    joined = both.join(schools, both[quoted(s["school"])] == schools["_sk"], "left")
    return joined.select(
        F.col(quoted(s["key"])),
        F.col("_p").isNull().alias("person_missing"),
        F.col("_s").isNull().alias("school_missing"),
    ).where(F.col("person_missing") | F.col("school_missing"))


def arrival_conflicts(student: DataFrame, enrollments: DataFrame, cols: StudentColumns = StudentColumns(), params: EnrichmentParams = EnrichmentParams()) -> DataFrame:
    """Active students whose candidate enrolments disagree on the arrival status.

    Candidates are those of the arrival update. Enrolments are first reduced to one row per
    (student, school, value) — map-side — then joined to the active students; the second
    aggregation groups by (student, school), which the join output is already partitioned by.
    Values compare exactly and NULL counts as one value. ``chosen`` is the value the update
    copies (latest date, then smallest value, NULLs last).
    """
    s, e = cols.student, cols.student_enrollment
    day = F.col(quoted(e["date"]))
    value = F.col(quoted(e["arrival"])).cast("string")
    per_value = (
        enrollments.where(day.isNotNull() & (day >= F.lit(params.since).cast("date")))
        .where(F.col(quoted(e["student"])).isNotNull() & F.col(quoted(e["school"])).isNotNull())
        .groupBy(F.col(quoted(e["student"])).alias("_es"), F.col(quoted(e["school"])).alias("_ek"), value.alias("_v"))
        .agg(F.count(F.lit(1)).alias("_rows"), F.max(day).alias("_last"))
    )
    active = student.where(ci_equals(s["status"], params.active_status)).select(
        F.col(quoted(s["key"])).alias("_sid"), F.col(quoted(s["school"])).alias("_skl")
    )
    joined = active.join(per_value, (F.col("_sid") == F.col("_es")) & (F.col("_skl") == F.col("_ek")), "inner")
    order = F.struct((-F.unix_date("_last")).alias("d"), F.col("_v").isNull().alias("n"), F.col("_v").alias("v"))
    return (
        joined.groupBy("_sid", "_skl")
        .agg(
            F.sum("_rows").cast("long").alias("candidate_rows"),
            F.count(F.lit(1)).alias("distinct_values"),
            F.min(order)["v"].alias("chosen"),
        )
        .where(F.col("distinct_values") > 1)
        .select(F.col("_sid").alias(s["key"]), "candidate_rows", "distinct_values", "chosen")
    )
