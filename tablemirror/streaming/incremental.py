"""Incremental enrolment and membership state, maintained from streams.

The enrolment replica has one row per id, and a batch rewrites only the buckets that hold its ids.

For the arrival status and the membership flag, each micro-batch is reduced to at most one row per key
and appended to the store as a segment named by its batch id; reading merges the segments with the same
rule that reduced the batch (associative and order independent), so the state after the whole stream
equals the batch computation over the whole table, whatever the batch sizes or arrival order.

Segments accumulate one per micro-batch. The stream's own writer, where batches run one at a time,
replaces them by their merged state every ``COMPACT_EVERY`` batches, and once more at the end of
a run that added any, so no batch can slip in between. A batch replayed after a compaction may add its
rows again, which the merge absorbs (best candidate and interval are idempotent). ``compact_candidates``
and ``compact_flags`` must not be called while a stream writes to the same table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablemirror.functions.text import ci_equals, plain, quoted
from tablemirror.operators.history import latest_version
from tablemirror.operators.joins import bounded_broadcast
from tablemirror.plans import student as stu
from tablemirror.sources.keyed import KeyedTable
from tablemirror.sources.store import ReplicaStore


COMPACT_EVERY = 50


def _started(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> StreamingQuery:
    """A foreachBatch query over everything available now."""
    return stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def _run(stream: DataFrame, handler: Callable[[DataFrame, int], None], compacted: Callable[[], None], checkpoint: str) -> None:
    """Run the query, then stop and compact what it added; a run without new data writes nothing."""
    open_batches = 0

    def handle(batch: DataFrame, batch_id: int) -> None:
        nonlocal open_batches
        handler(batch, batch_id)
        open_batches += 1
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            compacted()
            open_batches = 0

    _started(stream, handle, checkpoint).awaitTermination()
    if open_batches:
        compacted()


def _segment(batch_id: int) -> str:
    return f"batch-{batch_id:012d}"


# -- enrolment replica keyed by id ------------------------------------------------------------


def keyed_replica(store: ReplicaStore, table: str, key: str, buckets: int = 64) -> KeyedTable:
    """The replica that :func:`upsert_latest_versions` keeps beside the store's own versions."""
    return KeyedTable(store.spark, f"{store.table_path(table)}/keyed", key, buckets)


def upsert_latest_versions(stream: DataFrame, store: ReplicaStore, table: str, key: str, version: str, checkpoint: str, buckets: int = 64) -> None:
    """Merge a stream of versioned rows into a replica keyed by ``key``.

    A row is inserted when its key is new and replaces the stored row only when its
    ``version`` is later. Each batch rewrites only the ``buckets`` that hold its keys; a run without
    new rows writes nothing. Readers use :func:`read_latest_versions`.
    """
    replica = keyed_replica(store, table, key, buckets)

    def handle(batch: DataFrame, batch_id: int) -> None:
        replica.merge(batch, _segment(batch_id), lambda rows: latest_version(rows, key, version))

    _started(stream, handle, checkpoint).awaitTermination()


def read_latest_versions(store: ReplicaStore, table: str, key: str, version: str) -> DataFrame:
    """The replica's current state: the latest version per key."""
    return keyed_replica(store, table, key).read()


def compact(store: ReplicaStore, table: str, key: str, version: str) -> None:
    """Publish the current state as a version of the store's ``table``, which readers of the store see."""
    store.replace(read_latest_versions(store, table, key, version), table)


# -- arrival status -----------------------------------------------------------------------------

CANDIDATES = "arrival_candidates"


def _best_candidates(rows: DataFrame, params: stu.EnrichmentParams, cols: stu.StudentColumns) -> DataFrame:
    """Per (student, school), the candidate the arrival update would pick among ``rows``."""
    e = cols.student_enrollment
    day = F.col(quoted(e["date"]))
    value = F.col(quoted(e["arrival"])).cast("string")
    order = F.struct((-F.unix_date(day)).alias("d"), value.isNull().alias("n"), value.alias("v"), day.alias("day"))
    return rows.groupBy(quoted(e["student"]), quoted(e["school"])).agg(F.min(order).alias("_b")).select(
        quoted(e["student"]), quoted(e["school"]), F.col("_b.day").alias(e["date"]), F.col("_b.v").alias(e["arrival"]),
    )


def collect_arrival_candidates(stream: DataFrame, store: ReplicaStore, checkpoint: str, params: stu.EnrichmentParams = stu.EnrichmentParams(), cols: stu.StudentColumns = stu.StudentColumns()) -> None:
    """Keep, per (student, school), the enrolment that the arrival update would pick.

    Each batch is reduced to its best candidate per key (latest date on or after the cutoff,
    then the smallest value, NULLs last). Since the best of bests is the overall best, the
    segments together pick exactly what the batch update picks over the whole table.
    """
    e = cols.student_enrollment

    def handle(batch: DataFrame, batch_id: int) -> None:
        day = F.col(quoted(e["date"]))
        rows = batch.where(day >= F.lit(params.since).cast("date")).where(
            F.col(quoted(e["student"])).isNotNull() & F.col(quoted(e["school"])).isNotNull()
        )
        store.append(_best_candidates(rows, params, cols), CANDIDATES, segment=_segment(batch_id))
    _run(stream, handle, lambda: compact_candidates(store, params, cols), checkpoint)


def compact_candidates(store: ReplicaStore, params: stu.EnrichmentParams = stu.EnrichmentParams(), cols: stu.StudentColumns = stu.StudentColumns()) -> None:
    """Replace the collected candidates by one row per (student, school), atomically."""
    store.replace(_best_candidates(store.read(CANDIDATES), params, cols), CANDIDATES)


def arrival_status(student: DataFrame, store: ReplicaStore, params: stu.EnrichmentParams = stu.EnrichmentParams(), cols: stu.StudentColumns = stu.StudentColumns()) -> DataFrame:
    """STD_OID and Arrival_Status for every student, from the collected candidates."""
    snap = stu.student_snapshot(student, params.loaded_at)
    candidates = store.read(CANDIDATES) if store.exists(CANDIDATES) else None
    if candidates is None:
        return snap.select(cols.student["key"], "Arrival_Status")
    out = stu.updated_slots(snap, None, None, None, candidates, params, cols, steps=("arrival",))
    return out.select(cols.student["key"], "Arrival_Status")


# -- membership flag ----------------------------------------------------------------------------

FLAGGED = "member_intervals"


def collect_flagged_members(stream: DataFrame, school: DataFrame, store: ReplicaStore, checkpoint: str, params: stu.EnrichmentParams = stu.EnrichmentParams(), cols: stu.StudentColumns = stu.StudentColumns()) -> None:
    """Keep the intervals of qualifying memberships, as memberships stream in.

    A qualifying membership is arrived and at a school whose name contains the configured text
    (schools are a small static table, broadcast behind a size check). The date is applied on
    reading, so a stream resumed on a later day flags what the batch job flags for that day.
    """
    m, k = cols.student_school, cols.school
    schools = bounded_broadcast(
        school.where(F.lower(plain(k["name"])).contains(params.school_name_contains.lower())).select(
            F.col(quoted(k["key"])).alias("_skl")
        )
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        hits = (
            batch.where(ci_equals(m["status"], params.member_status))
            .where(F.col(quoted(m["start"])) <= F.col(quoted(m["end"])))
            .join(schools, F.col(quoted(m["school"])) == F.col("_skl"), "left_semi")
            .select(F.col(quoted(m["student"])).alias("student_id"), F.col(quoted(m["start"])).alias("start"), F.col(quoted(m["end"])).alias("end"))
            .where(F.col("student_id").isNotNull())
            .distinct()
        )
        store.append(hits, FLAGGED, segment=_segment(batch_id))
    _run(stream, handle, lambda: compact_flags(store), checkpoint)


def compact_flags(store: ReplicaStore) -> None:
    """Replace the collected intervals by the distinct ones, atomically."""
    store.replace(store.read(FLAGGED).distinct(), FLAGGED)


def membership_flag(student: DataFrame, store: ReplicaStore, params: stu.EnrichmentParams = stu.EnrichmentParams(), cols: stu.StudentColumns = stu.StudentColumns()) -> DataFrame:
    """STD_OID and Isidore for every student on ``as_of``, from the collected intervals."""
    key = cols.student["key"]
    if not store.exists(FLAGGED):
        return student.select(key, F.lit(None).cast("int").alias("Isidore"))
    day = F.lit(params.as_of).cast("date")
    flagged = store.read(FLAGGED).where((F.col("start") <= day) & (day <= F.col("end"))).select("student_id").distinct().withColumn("_hit", F.lit(1))
    joined = student.select(key).join(flagged, F.col(quoted(key)) == F.col("student_id"), "left")
    return joined.select(key, F.col("_hit").cast("int").alias("Isidore"))
