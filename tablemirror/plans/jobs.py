"""Ready-to-run jobs over an extract folder: each takes ``(spark, source_dir)``.

``source_dir`` holds the source tables (student, person, school, student_school,
student_enrollment), the dictionary tables and the control table, one Parquet table each.
Jobs that write put their replicas and snapshots in a new folder under the session's shared
folder (``spark.checkpoint.dir``) and return what they read back. Jobs whose result goes to
consumers that need plain identifiers return columns with every character other than an
ASCII letter, digit or '_' replaced by '_'; the written tables keep the dictionary's names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablemirror.functions.text import ci_equals, plain, quoted, with_safe_names
from tablemirror.operators import dictionary as dic
from tablemirror.operators import reports
from tablemirror.operators.conform import (
    collated_join,
    collation_candidates,
    normalize_collation,
)
from tablemirror.operators.conform import rename_columns as rename_table
from tablemirror.operators.conform import select_active_fields as select_fields
from tablemirror.operators.control import (
    cadence_table_lists,
    flagged_table_names,
    control_validation as control_problems,
    effective_schedule as schedule_rows,
    source_table_keys,
)
from tablemirror.operators.frames import small_frame
from tablemirror.operators.groups import matching_groups
from tablemirror.operators.history import distinct_rows, latest_by, latest_version
from tablemirror.operators.joins import BROADCAST_ROW_LIMIT, bounded_broadcast, fits_broadcast
from tablemirror.operators.lists import number_rows, ordered_concat, split_to_rows as split_rows
from tablemirror.plans import student as stu
from tablemirror.plans.replication import Dictionary, Replicator
from tablemirror.plans.versions import last_commit, roll_back, version_history
from tablemirror.session import new_run_folder, partitions_for, shared_root
from tablemirror.sources.catalog import SOURCE_TABLES, SourceCatalog, read_steering
from tablemirror.sources.ledger import CheckedFiles
from tablemirror.sources.store import ReplicaStore
from tablemirror.streaming import incremental as inc
from tablemirror.streaming import replicas

PARAMS = stu.EnrichmentParams()
# The caller-defined feed groups used by group loads: (group, table name) pairs.
FEED_GROUPS: list[tuple[str, str]] = [
    ("Feed", "STUDENT"),
    ("Feed", "school"),
    ("Feed", "student_enrollment"),
    ("Feed", "School "),
]
FEED_GROUP = "Feed"
# An ad hoc extract list as an operator types it (mixed case, a trailing comma).
SAMPLE_EXTRACT_LIST = "school,PERSON,student_school,"


def _catalog(spark: SparkSession, source_dir: str) -> SourceCatalog:
    return SourceCatalog(spark, source_dir, checked=CheckedFiles(spark, f"{shared_root(spark)}/checked-files"))


def _read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return _catalog(spark, source_dir).read(name)


def _control(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_steering(spark, source_dir, "replication_control")


def _store(spark: SparkSession, label: str) -> ReplicaStore:
    return ReplicaStore(spark, new_run_folder(spark, label))


def _replicator(spark: SparkSession, source_dir: str, label: str) -> Replicator:
    return Replicator(_catalog(spark, source_dir), Dictionary.read(spark, source_dir), _store(spark, label))


def _source_keys(spark: SparkSession) -> DataFrame:
    return source_table_keys(spark, SOURCE_TABLES)


# -- control table -----------------------------------------------------------------------


def cadence_table_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per cadence, the upper-case comma-separated table list a scheduled run loads."""
    return cadence_table_lists(_control(spark, source_dir))


def table_list_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each cadence's table list split back into the names the loader receives."""
    lists = cadence_table_lists(_control(spark, source_dir))
    return split_rows(lists, ["cadence"], "table_list", ",")


def effective_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    """One clean schedule row per source table named in the control table."""
    return schedule_rows(_control(spark, source_dir), _source_keys(spark))


def control_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Control-table problems that would make a run fail or load a table twice."""
    return control_problems(_control(spark, source_dir), _source_keys(spark))


# -- sources and sinks ----------------------------------------------------------------------


def source_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every source table read with its declared schema: rows and columns per table."""
    cat = _catalog(spark, source_dir)
    out = None
    for name in cat.names:
        df = cat.read(name)
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count")
        )
        out = part if out is None else out.unionByName(part)
    return out


def snapshot_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write student, then replace it atomically with a query over itself (active rows)."""
    store = _store(spark, "snapshot-write")
    store.replace(_read(spark, source_dir, "student"), "student")
    current = store.read("student")
    store.replace(
        current.where(ci_equals("STD_ENROLLMENT_STATUS", PARAMS.active_status)).select(
            "STD_OID", "STD_ENROLLMENT_STATUS", "STD_SKL_OID"
        ),
        "student",
    )
    return store.read("student")


def append_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the 2019 enrolments, then append those of 2019 and 2020, keeping duplicates."""
    store = _store(spark, "append-rows")
    enr = _read(spark, source_dir, "student_enrollment")
    # date bounds reach the scan, which a year taken from the date would not
    store.replace(enr.where("ENR_ENROLLMENT_DATE BETWEEN DATE'2019-01-01' AND DATE'2019-12-31'"), "student_enrollment")
    store.append(enr.where("ENR_ENROLLMENT_DATE BETWEEN DATE'2019-01-01' AND DATE'2020-12-31'"), "student_enrollment")
    return store.read("student_enrollment")


# -- dictionary ------------------------------------------------------------------------------


def _dictionary(spark: SparkSession, source_dir: str) -> Dictionary:
    return Dictionary.read(spark, source_dir)


def resolve_dictionary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per field label of the tables the source has."""
    return _dictionary(spark, source_dir).resolve(dic.source_names_frame(spark, SOURCE_TABLES))


def rename_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dictionary fields of source tables that qualify for renaming to their label."""
    return dic.rename_candidates(resolve_dictionary(spark, source_dir))


def clean_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every dictionary label with the column identifier it becomes."""
    return dic.clean_names(read_steering(spark, source_dir, "data_field_config"))


def _table_fields(spark: SparkSession, source_dir: str, table: str):
    return dic.collect_fields(resolve_dictionary(spark, source_dir)).get(table, [])


def select_active_fields(spark: SparkSession, source_dir: str, table: str = "school") -> DataFrame:
    """A source table pruned to its system or enabled columns, physical names kept."""
    return select_fields(_read(spark, source_dir, table), table, _table_fields(spark, source_dir, table))


def rename_columns(spark: SparkSession, source_dir: str, table: str = "person") -> DataFrame:
    """A source table under its dictionary names, no column dropped."""
    return with_safe_names(rename_table(_read(spark, source_dir, table), table, _table_fields(spark, source_dir, table)))


def normalize_collation_job(spark: SparkSession, source_dir: str, table: str = "student") -> DataFrame:
    """A table whose non-key text columns compare without regard to case."""
    return normalize_collation(_read(spark, source_dir, table))


def collation_candidates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source table, the columns the collation step would change."""
    cat = _catalog(spark, source_dir)
    rows = [row for name in cat.names for row in collation_candidates(name, cat.read(name).schema)]
    return small_frame(spark, rows, "table_name string, column_name string, position int")


def replica_conform(spark: SparkSession, source_dir: str, table: str = "student") -> DataFrame:
    """One source table conformed by the dictionary (kept, renamed, re-collated)."""
    rep = _replicator(spark, source_dir, "conform")
    return with_safe_names(rep.conformed(table))


def dictionary_name_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every source column: kept by the replica or not, and under which name."""
    rep = _replicator(spark, source_dir, "name-map")
    return dic.dictionary_name_map(spark, rep.plans(rep.catalog.names))


def dictionary_field_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much data each source column holds, against whether the dictionary keeps it."""
    rep = _replicator(spark, source_dir, "field-usage")
    tables = {name: rep.catalog.read(name) for name in rep.catalog.names}
    kept = [(name, rule.source, rule.kept) for name, rules in rep.plans(tables).items() for rule in rules]
    columns = small_frame(spark, kept, "table_name string, column_name string, kept boolean")
    # both have a row per table or column at most, whatever the tables hold
    rows, usage = F.broadcast(source_scan(spark, source_dir).drop("column_count")), F.broadcast(reports.column_usage(tables))
    filled, distinct = (F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("filled_rows", "distinct_values"))
    out = columns.join(rows, "table_name").join(usage, ["table_name", "column_name"], "left")
    finding = F.when(F.col("kept") & (F.col("filled_rows") == 0), "kept but empty").when(~F.col("kept") & (F.col("filled_rows") > 0), "dropped but filled")
    return out.select("table_name", "column_name", "kept", "row_count", filled, distinct).withColumn("finding", finding)


def dictionary_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dictionary problems that would break or silently change a load."""
    cat = _catalog(spark, source_dir)
    d = _dictionary(spark, source_dir)
    columns = small_frame(
        spark,
        [(name, f.name) for name in cat.names for f in cat.read(name).schema.fields],
        "table_name string, column_name string",
    )
    return dic.dictionary_validation(d.tables, d.fields, d.configs, dic.source_names_frame(spark, cat.names), columns)


def collated_join_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Control rows matched to dictionary tables ignoring case and trailing spaces."""
    joined = collated_join(_control(spark, source_dir), read_steering(spark, source_dir, "data_table"), "table_name", "TBL_DATABASE_NAME")
    return joined.select("id", "table_name", "TBL_OID", "TBL_DATABASE_NAME")


# -- student snapshot ----------------------------------------------------------------------------

_OUTPUT_SLOTS = ["STD_OID", *[n for n, _ in stu.STUDENT_SLOTS]]


def _inputs(spark: SparkSession, source_dir: str):
    cat = _catalog(spark, source_dir)
    return (cat.read(n) for n in ("student", "person", "school", "student_school", "student_enrollment"))


def student_view_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide student snapshot with empty slots, written as one table and read back."""
    store = _store(spark, "student-view")
    store.replace(stu.student_snapshot(_read(spark, source_dir, "student"), PARAMS.loaded_at), "student_snapshot")
    return with_safe_names(store.read("student_snapshot"))


def _one_step(spark: SparkSession, source_dir: str, step: str, columns: list[str]) -> DataFrame:
    student, person, school, ssk, enr = _inputs(spark, source_dir)
    small_school = None
    if step == "lookup":
        small_school = stu.check_lookup_keys(student, person, school, stu.StudentColumns()) <= BROADCAST_ROW_LIMIT
    snap = stu.student_snapshot(student, PARAMS.loaded_at)
    out = stu.updated_slots(snap, person, school, ssk, enr, PARAMS, steps=(step,), small_school=small_school)
    return with_safe_names(out.select(*[F.col(quoted(c)) for c in ["STD_OID", *columns]]))


def student_lookup_update(spark: SparkSession, source_dir: str) -> DataFrame:
    """Names, contact, birth date and status from person and the school code, all or nothing."""
    return _one_step(spark, source_dir, "lookup", list(stu.LOOKUP_ASSIGNMENTS))


def isidore_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag students with an arrived membership covering the run date at an Isidore school."""
    return _one_step(spark, source_dir, "membership", ["Isidore"])


def arrival_status_update(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrival status of an active student's latest enrolment at the current school."""
    return _one_step(spark, source_dir, "arrival", ["Arrival_Status"])


def enrich_and_write(store: ReplicaStore, tables, params: stu.EnrichmentParams = PARAMS, cols: stu.StudentColumns = stu.StudentColumns()) -> DataFrame:
    """Enrich the student snapshot and replace the store's ``student_snapshot`` with it."""
    student, person, school, ssk, enr = tables
    enriched = stu.enrich_student(student, person, school, ssk, enr, params, cols)
    store.replace(enriched, "student_snapshot")
    return store.read("student_snapshot")


def student_enrichment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagship: the enriched student snapshot, written whole and read back."""
    store = _store(spark, "student-enrichment")
    written = enrich_and_write(store, tuple(_inputs(spark, source_dir)))
    return with_safe_names(written.select(*[F.col(quoted(c)) for c in _OUTPUT_SLOTS]))


# The run date of the following nightly run, compared with the default one.
NEXT_RUN = stu.EnrichmentParams(as_of="2024-06-17", loaded_at="2025-01-07 07:00:00")


def enrichment_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What two nightly enrichments changed: the snapshot is written for one run date, then
    replaced for the next, and the two stored versions are compared column by column
    (the load time, which changes on every run, is left out)."""
    store = _store(spark, "enrichment-changes")
    tables = tuple(_inputs(spark, source_dir))
    enrich_and_write(store, tables, PARAMS)
    enrich_and_write(store, tables, NEXT_RUN)
    first, second = store.versions("student_snapshot")[-2:]
    compared = [n for n, _ in stu.STUDENT_SLOTS if n != stu.LOAD_TIME_SLOT]
    return reports.changed_values(
        store.read("student_snapshot", first), store.read("student_snapshot", second), "STD_OID", compared
    )


def lookup_miss_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Students the person and school lookup cannot enrich, and which side is missing."""
    student, person, school, _, _ = _inputs(spark, source_dir)
    return stu.lookup_misses(student, person, school)


def arrival_conflict_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active students whose recent enrolments disagree on arrival status."""
    student, _, _, _, enr = _inputs(spark, source_dir)
    return stu.arrival_conflicts(student, enr, params=PARAMS)


def students_per_current_school(spark: SparkSession, source_dir: str) -> DataFrame:
    """The enriched snapshot summarised by current school code."""
    student, person, school, ssk, enr = _inputs(spark, source_dir)
    small_school = stu.check_lookup_keys(student, person, school, stu.StudentColumns()) <= BROADCAST_ROW_LIMIT
    snap = stu.student_snapshot(student, PARAMS.loaded_at)
    enriched = stu.updated_slots(snap, person, school, ssk, enr, PARAMS, small_school=small_school)
    return enriched.groupBy("CurrentSchool").agg(
        F.count(F.lit(1)).alias("students"),
        reports.count_where(F.col("Isidore") == 1).alias("isidore_flagged"),
        reports.count_where(F.col("Arrival_Status").isNotNull()).alias("with_arrival_status"),
    )


# -- enrolment history ------------------------------------------------------------------------


def latest_enrollment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per (student, school), the most recent enrolment row."""
    enr = _read(spark, source_dir, "student_enrollment").where(
        F.col("ENR_STD_OID").isNotNull() & F.col("ENR_SKL_OID").isNotNull()
    )
    cols = ["ENR_STD_OID", "ENR_SKL_OID", "ENR_OID", "ENR_ENROLLMENT_DATE", "ENR_ENROLLMENT_TYPE", "ENR_FIELDA_001", "ENR_LAST_MODIFIED"]
    return latest_by(enr, ["ENR_STD_OID", "ENR_SKL_OID"], ["ENR_ENROLLMENT_DATE", "ENR_LAST_MODIFIED", "ENR_OID"], cols)


def enrollment_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The enrolment extract without exact repeats; every distinct version stays."""
    return distinct_rows(_read(spark, source_dir, "student_enrollment"))


def enrollment_latest_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """The enrolment extract merged to one row per id: its latest recorded version."""
    return latest_version(_read(spark, source_dir, "student_enrollment"), "ENR_OID", "ENR_LAST_MODIFIED")


def enrollment_sequence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each student's enrolment rows numbered in date order, with the group's size."""
    enr = _read(spark, source_dir, "student_enrollment").select(
        "ENR_STD_OID", "ENR_OID", "ENR_ENROLLMENT_DATE", "ENR_LAST_MODIFIED"
    )
    order = [
        F.col("ENR_ENROLLMENT_DATE").asc_nulls_first(),
        F.col("ENR_LAST_MODIFIED").asc_nulls_first(),
        F.col("ENR_OID").asc_nulls_first(),
    ]
    parts = partitions_for(spark, _catalog(spark, source_dir).size_bytes("student_enrollment"))
    return number_rows(enr, ["ENR_STD_OID"], order, partitions=parts)


# -- summaries ---------------------------------------------------------------------------------


def school_enrollment_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrolment rows and distinct students per school, with the school's name."""
    enr = _read(spark, source_dir, "student_enrollment")
    school = _read(spark, source_dir, "school")
    return reports.group_volume(enr, "ENR_SKL_OID", "ENR_STD_OID", school, "SKL_OID", "SKL_SCHOOL_NAME", "school_name")


def approx_students_per_school(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct students per school (mergeable sketches, well within 5%)."""
    return reports.approx_members(_read(spark, source_dir, "student_enrollment"), "ENR_SKL_OID", "ENR_STD_OID")


def school_membership_on_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Students holding an arrived membership on the run date, per school."""
    ssk = _read(spark, source_dir, "student_school")
    school = _read(spark, source_dir, "school")
    members = reports.interval_members(
        ssk, PARAMS.as_of, "SSK_START_DATE", "SSK_END_DATE", "SSK_FIELDA_001", PARAMS.member_status, "SSK_SKL_OID", "SSK_STD_OID"
    )
    schools = bounded_broadcast(school.select("SKL_OID", "SKL_SCHOOL_NAME"))
    return members.join(schools, members["SSK_SKL_OID"] == schools["SKL_OID"], "inner").select(
        "SKL_OID", "SKL_SCHOOL_NAME", "members"
    )


def status_counts_ci(spark: SparkSession, source_dir: str) -> DataFrame:
    """Students per enrolment status, case and trailing spaces ignored."""
    return reports.ci_counts(_read(spark, source_dir, "student"), "STD_ENROLLMENT_STATUS", "status", "students")


def active_students(spark: SparkSession, source_dir: str) -> DataFrame:
    """Students whose status is 'Active', case and trailing spaces ignored."""
    return reports.with_status(_read(spark, source_dir, "student"), "STD_ENROLLMENT_STATUS", PARAMS.active_status).select(
        "STD_OID", "STD_ENROLLMENT_STATUS", "STD_SKL_OID"
    )


def duplicate_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    """E-mail addresses shared by several person rows, compared as the replica compares."""
    return reports.ci_counts(_read(spark, source_dir, "person"), "PSN_EMAIL_01", "email", "persons", min_rows=2, skip_nulls=True)


def duplicate_person_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Person records that probably describe one individual, with the students that use each."""
    cat = _catalog(spark, source_dir)
    groups = matching_groups(cat.read("person"), "PSN_OID", ["PSN_NAME_LAST", "PSN_NAME_FIRST"], ["PSN_DOB", "PSN_EMAIL_01", "PSN_PHONE_01"])
    students = cat.read("student").groupBy(F.col("STD_PSN_OID").alias("PSN_OID")).agg(F.count(F.lit(1)).alias("students"))
    return groups.join(students, "PSN_OID", "left").select(
        "PSN_OID", F.col("group_key").alias("group_oid"), "group_rows", F.coalesce("students", F.lit(0)).cast("long").alias("student_rows")
    )


def duplicate_lookup_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids the enrichment joins on that occur more than once."""
    student, person, school, _, _ = _inputs(spark, source_dir)
    return reports.duplicate_ids({"student": (student, "STD_OID"), "person": (person, "PSN_OID"), "school": (school, "SKL_OID")})


def duplicate_student_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Local student numbers shared by several students, with the students holding each."""
    cat = _catalog(spark, source_dir)
    return reports.shared_values(
        cat.read("student"), "STD_ID_LOCAL", "STD_OID", "students", "student_ids",
        partitions=partitions_for(spark, cat.size_bytes("student")),
    )


def split_to_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each student's alert list as one row per item, with its position."""
    return split_rows(_read(spark, source_dir, "student"), ["STD_OID"], "STD_ALERT_VIEW", ",")


def alert_code_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Students and occurrences per alert code, case and trailing spaces ignored."""
    items = split_rows(_read(spark, source_dir, "student"), ["STD_OID"], "STD_ALERT_VIEW", ",")
    return reports.code_counts(items, "STD_OID", "item")


def school_student_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per home school, its students' display names upper-cased, in name order."""
    cat = _catalog(spark, source_dir)
    return ordered_concat(
        cat.read("student"), F.upper("STD_NAME_VIEW"), F.lower("STD_NAME_VIEW"), ["STD_SKL_OID"], ",", "names",
        partitions=partitions_for(spark, cat.size_bytes("student")),
    )


# References between source tables: (child table, id column, target table, target key).
REFERENCES: list[tuple[str, str, str, str]] = [
    ("student", "STD_PSN_OID", "person", "PSN_OID"),
    ("student", "STD_SKL_OID", "school", "SKL_OID"),
    ("student_school", "SSK_STD_OID", "student", "STD_OID"),
    ("student_school", "SSK_SKL_OID", "school", "SKL_OID"),
    ("student_enrollment", "ENR_STD_OID", "student", "STD_OID"),
    ("student_enrollment", "ENR_SKL_OID", "school", "SKL_OID"),
]
# Days between an enrolment and its recording beyond which the row counts as late.
LATE_AFTER_DAYS = 30


def dangling_reference_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per reference between source tables, the rows whose id names no existing row."""
    cat = _catalog(spark, source_dir)
    small = {name: fits_broadcast(cat.read(name)) for name in {t for _, _, t, _ in REFERENCES}}
    out = None
    for child, column, target, key in REFERENCES:
        part = reports.dangling_references(cat.read(child), column, cat.read(target), key, small[target]).select(
            F.lit(child).alias("table_name"), F.lit(column).alias("column_name"), F.lit(target).alias("target_table"),
            "dangling_rows", "dangling_ids", "null_rows",
        )
        out = part if out is None else out.unionByName(part)
    return out


def membership_interval_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Memberships the date-range tests ignore: no start date, or an end before the start.

    One row per distinct membership row, with ``copies`` counting its exact repeats.
    """
    ssk = _read(spark, source_dir, "student_school")
    start, end = F.col("SSK_START_DATE"), F.col("SSK_END_DATE")
    problem = F.when(start.isNull(), F.lit("no_start")).when(end < start, F.lit("end_before_start"))
    return (
        ssk.select("SSK_OID", "SSK_STD_OID", "SSK_SKL_OID", "SSK_START_DATE", "SSK_END_DATE", problem.alias("problem"))
        .where(F.col("problem").isNotNull())
        .groupBy("SSK_OID", "SSK_STD_OID", "SSK_SKL_OID", "SSK_START_DATE", "SSK_END_DATE", "problem")
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def late_enrollment_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per school and month of recording: enrolment rows, rows recorded 30 or more days after
    their enrolment date, and the longest delay in days."""
    enr = _read(spark, source_dir, "student_enrollment")
    delay = F.datediff(F.to_date("ENR_LAST_MODIFIED"), F.col("ENR_ENROLLMENT_DATE"))
    return enr.groupBy(
        "ENR_SKL_OID", F.trunc(F.to_date("ENR_LAST_MODIFIED"), "month").alias("recorded_month")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        reports.count_where(delay >= LATE_AFTER_DAYS).alias("late_rows"),
        F.max(delay).alias("max_delay_days"),
    )


# -- replication runs -----------------------------------------------------------------------


def full_replication(spark: SparkSession, source_dir: str) -> DataFrame:
    """Initial full load of every source table."""
    return _replicator(spark, source_dir, "full").load_all()


def schema_only_replication(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every replica initialised empty with its conformed schema."""
    return _replicator(spark, source_dir, "schema-only").load_all(limit=0)


def top10_replication(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every replica initialised with its first ten rows."""
    return _replicator(spark, source_dir, "top10").load_all(limit=10)


def list_replication(spark: SparkSession, source_dir: str, table_list: str = SAMPLE_EXTRACT_LIST) -> DataFrame:
    """The tables of a comma-separated list."""
    return _replicator(spark, source_dir, "list").load_list(table_list)


def group_replication(spark: SparkSession, source_dir: str, groups=FEED_GROUPS, group: str = FEED_GROUP) -> DataFrame:
    """The tables of one downstream feed's group."""
    return _replicator(spark, source_dir, "group").load_group(groups, group)


def hourly_replication(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scheduled hourly load of the tables the control table flags hourly."""
    return _replicator(spark, source_dir, "hourly").load_cadence(_control(spark, source_dir), "Hourly")


def daily_replication(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scheduled daily load of the tables the control table flags daily."""
    return _replicator(spark, source_dir, "daily").load_cadence(_control(spark, source_dir), "daily")


def _row_digests(df: DataFrame, side: int) -> DataFrame:
    """One SHA-256 digest per row, tagged by side.

    The row is encoded as JSON of its positional values (text with collations removed, so
    comparison is exact; NULL fields kept), so equal rows give equal digests and different
    rows collide with probability about 2^-256. Only 32 bytes per row are shuffled.
    """
    def exact(name: str) -> Column:
        kind = df.schema[name].dataType
        if isinstance(kind, T.StringType):
            return plain(name)
        # JSON keeps milliseconds only, a timestamp's text all its microseconds
        return F.col(quoted(name)).cast("string") if isinstance(kind, (T.TimestampType, T.TimestampNTZType)) else F.col(quoted(name))

    cols = [exact(c).alias(f"c{i}") for i, c in enumerate(df.columns)]
    encoded = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
    return df.select(F.unhex(F.sha2(encoded, 256)).alias("_row"), F.lit(side).alias("_side"))


def round_trip_check(replicator: Replicator, tables: list[str]) -> DataFrame:
    """Compare each replica with the conformed copy of its source as multisets of rows.

    Per table, one aggregation: both sides' row digests (see :func:`_row_digests`), tagged by
    side, are counted per digest with map-side partial counts; ``missing_rows`` and
    ``extra_rows`` are the surplus counts of each side, with multiplicity. When the schemas
    differ no row can be equal, so every row counts as missing and extra.
    """
    parts = []
    for t in tables:
        src = replicator.conformed(t)
        rep = replicator.store.read(t)
        schema_equal = [(f.name, f.dataType) for f in src.schema.fields] == [(f.name, f.dataType) for f in rep.schema.fields]
        if schema_equal:
            both = _row_digests(src, 1).unionByName(_row_digests(rep, -1))
            grouped = both.groupBy("_row").agg(
                F.sum((F.col("_side") == 1).cast("long")).alias("_s"),
                F.sum((F.col("_side") == -1).cast("long")).alias("_r"),
            )
            missing = F.sum(F.greatest(F.col("_s") - F.col("_r"), F.lit(0)))
            extra = F.sum(F.greatest(F.col("_r") - F.col("_s"), F.lit(0)))
        else:
            grouped = src.select(F.lit(1).cast("long").alias("_s"), F.lit(0).cast("long").alias("_r")).unionByName(
                rep.select(F.lit(0).cast("long").alias("_s"), F.lit(1).cast("long").alias("_r"))
            )
            missing, extra = F.sum("_s"), F.sum("_r")
        part = grouped.agg(
            F.coalesce(F.sum("_s"), F.lit(0)).cast("long").alias("source_rows"),
            F.coalesce(F.sum("_r"), F.lit(0)).cast("long").alias("replica_rows"),
            F.coalesce(missing, F.lit(0)).cast("long").alias("missing_rows"),
            F.coalesce(extra, F.lit(0)).cast("long").alias("extra_rows"),
        ).select(F.lit(t).alias("table_name"), "source_rows", "replica_rows", "missing_rows", "extra_rows", F.lit(schema_equal).alias("schema_equal"))
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def replica_round_trip_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run a full load, then verify every replica equals its conformed source."""
    rep = _replicator(spark, source_dir, "round-trip")
    rep.load_all()
    return round_trip_check(rep, rep.catalog.names)


def nightly_student_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily load, then the enriched student snapshot built from the fresh replicas."""
    rep = _replicator(spark, source_dir, "nightly")
    rep.load_cadence(_control(spark, source_dir), "daily")
    cols = stu.StudentColumns().renamed(rep.name_map())
    tables = tuple(rep.store.read(n) for n in ("student", "person", "school", "student_school", "student_enrollment"))
    written = enrich_and_write(rep.store, tables, PARAMS, cols)
    key = cols.student["key"]
    out = written.select(F.col(quoted(key)).alias("STD_OID"), *[F.col(quoted(n)) for n, _ in stu.STUDENT_SLOTS])
    return with_safe_names(out)


def replica_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The versions that three loads of one store leave: schemas only, all tables, then the hourly ones."""
    rep = _replicator(spark, source_dir, "version-history")
    rep.load_all(limit=0)
    rep.load_all()
    rep.load_cadence(_control(spark, source_dir), "hourly")
    return version_history(rep.store, rep.catalog.names)


def replica_rollback(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take back a load made by mistake: after a full and an hourly load, one of schemas only empties every replica."""
    rep = _replicator(spark, source_dir, "rollback")
    rep.load_all()
    rep.load_cadence(_control(spark, source_dir), "hourly")
    good = last_commit(rep.store, rep.catalog.names)
    rep.load_all(limit=0)
    return roll_back(rep.store, rep.catalog.names, good)


# -- streams --------------------------------------------------------------------------------------


def _stream_folders(spark: SparkSession, label: str) -> tuple[str, ReplicaStore]:
    folder = new_run_folder(spark, label)
    return folder, ReplicaStore(spark, f"{folder}/store")


def enrollment_stream_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """The enrolment table read as a stream and upserted into a replica keyed by id."""
    folder, store = _stream_folders(spark, "enrollment-upsert")
    cat = _catalog(spark, source_dir)
    # a bucket for every 64 MB, so that one task merges it
    buckets = partitions_for(spark, cat.size_bytes("student_enrollment"), 64 * 2**20)
    stream = cat.read_stream("student_enrollment")
    inc.upsert_latest_versions(stream, store, "student_enrollment", "ENR_OID", "ENR_LAST_MODIFIED", f"{folder}/checkpoints/upsert", buckets)
    return inc.read_latest_versions(store, "student_enrollment", "ENR_OID", "ENR_LAST_MODIFIED")


def enrollment_stream_arrival_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Students' arrival status kept current while enrolment rows stream in."""
    folder, store = _stream_folders(spark, "arrival-stream")
    stream = _catalog(spark, source_dir).read_stream("student_enrollment")
    inc.collect_arrival_candidates(stream, store, f"{folder}/checkpoints/arrival", PARAMS)
    return inc.arrival_status(_read(spark, source_dir, "student"), store, PARAMS)


def membership_stream_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """The Isidore flag kept current while membership rows stream in."""
    folder, store = _stream_folders(spark, "membership-stream")
    stream = _catalog(spark, source_dir).read_stream("student_school")
    inc.collect_flagged_members(stream, _read(spark, source_dir, "school"), store, f"{folder}/checkpoints/flag", PARAMS)
    return inc.membership_flag(_read(spark, source_dir, "student"), store, PARAMS)


def hourly_stream_replication(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hourly replicas kept current from streams of the hourly tables."""
    folder = new_run_folder(spark, "hourly-stream")
    rep = Replicator(_catalog(spark, source_dir), Dictionary.read(spark, source_dir), ReplicaStore(spark, f"{folder}/store"))
    tables = rep.catalog.require(flagged_table_names(_control(spark, source_dir), "hourly"))
    replicas.stream_replicas(rep, tables, f"{folder}/replicas", f"{folder}/checkpoints")
    return replicas.replica_manifest(spark, f"{folder}/replicas", tables)
