"""Jobs on the enrolment history: stays, headcounts on count days, and changes between extracts.

Each job takes ``(spark, source_dir)``, where ``source_dir`` holds the extract; the functions behind
them take DataFrames and parameters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablemirror.functions.text import ci_equals
from tablemirror.operators.changes import change_feed
from tablemirror.operators.history import latest_version
from tablemirror.operators.stays import last_places, places_on, stays
from tablemirror.session import new_run_folder
from tablemirror.sources.catalog import SourceCatalog
from tablemirror.sources.store import ReplicaStore

STUDENT, SCHOOL, DAY, TYPE, RECORDED, ID = "ENR_STD_OID", "ENR_SKL_OID", "ENR_ENROLLMENT_DATE", "ENR_ENROLLMENT_TYPE", "ENR_LAST_MODIFIED", "ENR_OID"
#: Yearly count days, and the moment until which enrolments recorded for each were reported.
COUNT_DAYS = [f"{year}-10-31" for year in range(2016, 2027)]
DEADLINES = [f"{year}-11-30 00:00:00" for year in range(2016, 2027)]
#: Bytes of the stored enrolment table whose stays one task derives.
TASK_BYTES = 8 * 2**20


def _enrollments(spark: SparkSession, source_dir: str) -> DataFrame:
    return SourceCatalog(spark, source_dir).read("student_enrollment")


def stay_tasks(spark: SparkSession, source_dir: str) -> int:
    """Tasks that derive stays; more for a larger extract, so that none needs more memory."""
    stored = SourceCatalog(spark, source_dir).size_bytes("student_enrollment")
    return max(spark.sparkContext.defaultParallelism, -(-stored // TASK_BYTES))


def _moves(rows: DataFrame) -> DataFrame:
    """Entries and withdrawals of a known student, school and day."""
    known = F.col(STUDENT).isNotNull() & F.col(SCHOOL).isNotNull() & F.col(DAY).isNotNull()
    return rows.where(known & (ci_equals(TYPE, "E") | ci_equals(TYPE, "W")))


def student_stays(enrollments: DataFrame, tasks: int | None = None) -> DataFrame:
    """Stays of every student at a school, from the latest version of each enrolment row."""
    moves = _moves(latest_version(enrollments.select(ID, STUDENT, SCHOOL, DAY, TYPE, RECORDED), ID, RECORDED))
    return stays(moves, STUDENT, SCHOOL, DAY, [RECORDED, ID], ci_equals(TYPE, "E"), tasks)


def enrollment_stays(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each student entered and left each school."""
    return student_stays(_enrollments(spark, source_dir), stay_tasks(spark, source_dir))


def restated_headcounts(enrollments: DataFrame, days: list[str], deadlines: list[str], tasks: int | None = None) -> DataFrame:
    """Per count day and school, the students counted as known at the day's deadline and as known now.

    The headcount known now comes from all stays in one pass. What was known at a deadline can only
    differ for students with a row recorded later, or with an older version of a row then, so
    only those students' events are looked at again, for the days in question.
    """
    columns = [ID, STUDENT, SCHOOL, DAY, TYPE, RECORDED]
    versions = enrollments.select(columns).groupBy(ID, RECORDED).agg(*[F.first(c).alias(c) for c in (STUDENT, SCHOOL, DAY, TYPE)])
    versions = _moves(versions.withColumn("_replaced", F.lead(RECORDED).over(Window.partitionBy(ID).orderBy(RECORDED))))
    counts = F.array(*[F.struct(F.lit(d).cast("date").alias("day"), F.lit(t).cast("timestamp_ntz").alias("deadline")) for d, t in zip(days, deadlines)])

    def known(count: Column) -> Column:
        """The version that was the latest at the deadline."""
        return (F.col(RECORDED) < count["deadline"]) & (F.col("_replaced").isNull() | (F.col("_replaced") >= count["deadline"]))

    current = F.col("_replaced").isNull()
    differing = versions.select(
        F.col(STUDENT).alias("_student"), F.explode(F.filter(counts, lambda c: (F.col(DAY) <= c["day"]) & (known(c) != current))).alias("count")
    ).distinct()
    again = versions.join(differing, (F.col(STUDENT) == F.col("_student")) & (F.col(DAY) <= F.col("count.day")))

    def places(rows: DataFrame, side: str) -> DataFrame:
        time = F.struct(DAY, RECORDED, ID)
        found = last_places(rows, [STUDENT, "count"], SCHOOL, time, ci_equals(TYPE, "E"))
        return found.select(F.col(STUDENT).alias("_student"), F.col("count.day").alias("count_date"), F.col(SCHOOL).alias(side))

    # a student of no known row on one side is nowhere there
    both = places(again.where(current), "_now").unionByName(places(again.where(known(F.col("count"))), "_then"), allowMissingColumns=True)
    moved = both.groupBy("_student", "count_date").agg(F.max("_now").alias("_now"), F.max("_then").alias("_then")).where(~F.col("_now").eqNullSafe(F.col("_then")))

    def counted(rows: DataFrame, school: str, column: str) -> DataFrame:
        per_school = rows.where(F.col(school).isNotNull()).groupBy("count_date", F.col(school).alias(SCHOOL)).agg(F.count(F.lit(1)).alias("_n"))
        return per_school.select("count_date", SCHOOL, *[(F.col("_n") if c == column else F.lit(0).cast("long")).alias(c) for c in ("students_current", "added", "removed")])

    now = places_on(days, student_stays(enrollments, tasks), [SCHOOL])
    parts = counted(now, SCHOOL, "students_current").unionByName(counted(moved, "_now", "added")).unionByName(counted(moved, "_then", "removed"))
    total = parts.groupBy("count_date", SCHOOL).agg(*[F.sum(c).alias(c) for c in ("students_current", "added", "removed")])
    return total.select("count_date", SCHOOL, (F.col("students_current") + F.col("removed") - F.col("added")).alias("students_reported"), "students_current", "added", "removed")


def headcount_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each school's yearly headcount as known at the reporting deadline and as known now, with the
    students that late and corrected enrolments added or removed."""
    return restated_headcounts(_enrollments(spark, source_dir), COUNT_DAYS, DEADLINES, stay_tasks(spark, source_dir))


def transfer_flows(stays: DataFrame, days: list[str]) -> DataFrame:
    """Students per school on one count day and school on the next, null for nowhere. ``days`` ascend.

    A stay covers count days in a row, so it knows where its student was on the next day, and on the day
    before, from the neighbouring stays. Only the flows themselves are aggregated, not students by day.
    """
    listed = F.array(*[F.lit(d).cast("date") for d in days])
    first = F.size(F.filter(listed, lambda d: d < F.col("start_date")))
    beyond = F.when(F.col("end_date").isNull(), len(days)).otherwise(F.size(F.filter(listed, lambda d: d < F.col("end_date"))))
    covering = stays.select(STUDENT, "stay_number", SCHOOL, first.alias("_first"), beyond.alias("_beyond")).where("_first < _beyond")
    by_stay = Window.partitionBy(STUDENT).orderBy("stay_number")
    around = covering.select(
        SCHOOL, "_first", "_beyond", F.lag("_beyond").over(by_stay).alias("_before"),
        F.when(F.lead("_first").over(by_stay) == F.col("_beyond"), F.lead(SCHOOL).over(by_stay)).alias("_next"),
    )

    def flow(day: Column, origin: Column, destination: Column) -> Column:
        return F.struct(day.cast("int").alias("day"), origin.alias("from_school"), destination.alias("to_school"))

    nowhere = F.lit(None).cast("string")
    onward = F.transform(F.sequence("_first", F.col("_beyond") - 1), lambda k: flow(k, F.col(SCHOOL), F.when(k + 1 < F.col("_beyond"), F.col(SCHOOL)).otherwise(F.col("_next"))))
    joined = F.when(~F.col("_before").eqNullSafe(F.col("_first")), F.array(flow(F.col("_first") - 1, nowhere, F.col(SCHOOL)))).otherwise(F.array())
    flows = around.select(F.explode(F.concat(onward, joined)).alias("flow")).where(F.col("flow.day").between(0, len(days) - 2))
    counted = flows.groupBy("flow.day", "flow.from_school", "flow.to_school").agg(F.count(F.lit(1)).alias("students"))
    return counted.select(F.element_at(listed, F.col("day") + 1).alias("from_date"), "from_school", "to_school", "students")


def school_transfer_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many students stayed, moved, joined or left from one yearly count day to the next."""
    return transfer_flows(student_stays(_enrollments(spark, source_dir), stay_tasks(spark, source_dir)), COUNT_DAYS)


#: The earlier extract holds rows first recorded before this moment; the source had purged older days by the later one.
FIRST_EXTRACT = "2025-01-01 00:00:00"
PURGED_BEFORE = "2017-09-01"


def extract_changes(enrollments: DataFrame, first_extract: str, purged_before: str) -> DataFrame:
    """Changes from the extract with each id's first version, if recorded before ``first_extract``, to the one
    with its latest version, unless its day is before ``purged_before``.

    One aggregation per id finds both versions, so the extracts need no join.
    """
    columns = enrollments.columns
    row = F.struct(F.col(RECORDED).alias("_recorded"), F.struct(*columns).alias("row"))
    ends = enrollments.groupBy(F.col(ID).alias("_id")).agg(F.min(row).alias("first"), F.max(row).alias("last"))
    earlier = F.when(F.col("first._recorded") < F.lit(first_extract).cast("timestamp_ntz"), F.col("first.row"))
    purged = F.coalesce(F.col(f"last.row.{DAY}") < F.lit(purged_before).cast("date"), F.lit(False))
    return change_feed(ends.select(earlier.alias("earlier"), F.when(~purged, F.col("last.row")).alias("later")))


def enrollment_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inserts, updates and deletes between two successive enrolment extracts, written as a table."""
    store = ReplicaStore(spark, new_run_folder(spark, "change-feed"))
    store.replace(extract_changes(_enrollments(spark, source_dir), FIRST_EXTRACT, PURGED_BEFORE), "enrollment_changes")
    return store.read("enrollment_changes")
