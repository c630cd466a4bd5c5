"""Stays, headcounts and flows against plain loops over each student's events."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from tablemirror.operators import changes
from tablemirror.plans import enrollment
from tablemirror.sources.catalog import STUDENT_ENROLLMENT, SourceCatalog

from .compare import assert_same_rows
from .conftest import data

FIELDS = [f.name for f in STUDENT_ENROLLMENT.fields]


def latest(rows):
    found = {}
    for r in rows:
        if r["ENR_OID"] not in found or r["ENR_LAST_MODIFIED"] > found[r["ENR_OID"]]["ENR_LAST_MODIFIED"]:
            found[r["ENR_OID"]] = r
    return found.values()


def stays(rows):
    """(student, number, school, start, end), event by event."""
    events = defaultdict(list)
    for r in latest(rows):
        kind = r["ENR_ENROLLMENT_TYPE"].rstrip(" ").upper()
        if kind in ("E", "W") and None not in (r["ENR_STD_OID"], r["ENR_SKL_OID"], r["ENR_ENROLLMENT_DATE"]):
            events[r["ENR_STD_OID"]].append((r["ENR_ENROLLMENT_DATE"], r["ENR_LAST_MODIFIED"], r["ENR_OID"], kind, r["ENR_SKL_OID"]))
    out = []
    for student, own in events.items():
        done, current = [], None
        for day, _, _, kind, school in sorted(own):
            if kind == "E" and (current is None or current[0] != school):
                if current:
                    current[2] = day
                current = [school, day, None]
                done.append(current)
            elif kind == "W" and current and current[0] == school:
                current[2], current = day, None
        out += [(student, n, *stay) for n, stay in enumerate(done, start=1)]
    return out


def places(rows, day):
    return {student: school for student, _, school, start, end in stays(rows) if start <= day and (end is None or end > day)}


def headcounts(rows):
    out = set()
    for year in range(2016, 2027):
        day = dt.date(year, 10, 31)
        now = places(rows, day)
        then = places([r for r in rows if r["ENR_LAST_MODIFIED"] < dt.datetime(year, 11, 30)], day)
        a, b = Counter(then.values()), Counter(now.values())
        added, removed = (Counter(x[s] for s in x if y.get(s) != x[s]) for x, y in ((now, then), (then, now)))
        out |= {(day, k, a[k], b[k], added[k], removed[k]) for k in a.keys() | b.keys()}
    return out


def flows(rows):
    out = Counter()
    for year in range(2016, 2026):
        a, b = (places(rows, dt.date(y, 10, 31)) for y in (year, year + 1))
        out.update((dt.date(year, 10, 31), a.get(s), b.get(s)) for s in a.keys() | b.keys())
    return {(*k, n) for k, n in out.items()}


def random_rows(seed):
    """Made up for the test: few students and schools, many ties, late rows, corrected versions and nulls."""
    rng, rows = random.Random(seed), []
    start = dt.date(2016, 9, 1)
    for i in range(1500):
        day = start + dt.timedelta(days=rng.choice([rng.randrange(3700), 60 + 365 * rng.randrange(10), 61, 60]))
        modified = dt.datetime.combine(day, dt.time()) + dt.timedelta(days=rng.choice([0, 0, 1, 29, 30, 45, 400, 900]))
        row = dict.fromkeys(FIELDS) | {
            "ENR_OID": f"E{rng.randrange(10**6)}", "ENR_STD_OID": rng.choice([f"s{i % 90}"] * 30 + [None]), "ENR_SKL_OID": rng.choice(["A", "B", "b", "C", "C", None]),
            "ENR_ENROLLMENT_DATE": day if i % 50 else None, "ENR_ENROLLMENT_TYPE": rng.choice(["E", "E ", "e", "W", "W", "w", "S", " E"]), "ENR_LAST_MODIFIED": modified,
        }
        rows.append(row)
        if i % 6 == 0:      # a later version, which may change any part of the event
            change = {k: rows[rng.randrange(len(rows))][k] for k in rng.sample(["ENR_STD_OID", "ENR_SKL_OID", "ENR_ENROLLMENT_DATE", "ENR_ENROLLMENT_TYPE"], 2)}
            rows.append(row | change | {"ENR_LAST_MODIFIED": modified + dt.timedelta(days=rng.choice([1, 100, 800]))})
        if i % 9 == 0:
            rows.append(row)
    return rows


def check(df, rows):
    assert sorted(map(str, stays(rows))) == sorted(str(tuple(r)) for r in enrollment.student_stays(df).collect())
    found = [tuple(r) for r in enrollment.restated_headcounts(df, enrollment.COUNT_DAYS, enrollment.DEADLINES).collect()]
    assert len(found) == len(set(found)) and set(found) == headcounts(rows)
    assert {tuple(r) for r in enrollment.transfer_flows(enrollment.student_stays(df), enrollment.COUNT_DAYS).collect()} == flows(rows)


@pytest.mark.parametrize("seed", [1, 2])
def test_random_events(spark, seed):
    rows = random_rows(seed)
    check(spark.createDataFrame([tuple(r[f] for f in FIELDS) for r in rows], STUDENT_ENROLLMENT), rows)


@pytest.mark.parametrize("extract", ["sf0.001", "odd"])
def test_extract(spark, extract):
    df = SourceCatalog(spark, data(extract)).read("student_enrollment")
    check(df, [r.asDict() for r in df.collect()])


def test_no_events(spark):
    check(spark.createDataFrame([], STUDENT_ENROLLMENT), [])


def test_stays_take_one_shuffle_by_student(spark):
    plan = enrollment.enrollment_stays(spark, data("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(_member") == 1 and "Python" not in plan and "Arrow" not in plan


def test_larger_extracts_take_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(enrollment, "TASK_BYTES", 100)
    stored = SourceCatalog(spark, data("sf0.001")).size_bytes("student_enrollment")
    flows = enrollment.school_transfer_flows(spark, data("sf0.001"))
    plan = flows._jdf.queryExecution().executedPlan().toString()
    (by_student,) = [line for line in plan.splitlines() if "Exchange hashpartitioning(_member" in line]
    assert f", {-(-stored // 100)})" in by_student


def test_change_feed_turns_one_extract_into_the_next(spark):
    rows = random_rows(3)
    df = spark.createDataFrame([tuple(r[f] for f in FIELDS) for r in rows], STUDENT_ENROLLMENT)
    first_extract, purged = "2022-01-01 00:00:00", "2017-09-01"
    earlier, later = {}, {r["ENR_OID"]: r for r in latest(rows)}
    for r in rows:
        if r["ENR_OID"] not in earlier or r["ENR_LAST_MODIFIED"] < earlier[r["ENR_OID"]]["ENR_LAST_MODIFIED"]:
            earlier[r["ENR_OID"]] = r
    earlier = {k: r for k, r in earlier.items() if r["ENR_LAST_MODIFIED"] < dt.datetime(2022, 1, 1)}
    later = {k: r for k, r in later.items() if r["ENR_ENROLLMENT_DATE"] is None or r["ENR_ENROLLMENT_DATE"] >= dt.date(2017, 9, 1)}
    expected = {k: "insert" if k not in earlier else "delete" if k not in later else "update" for k in earlier.keys() | later.keys() if earlier.get(k) != later.get(k)}
    feed = enrollment.extract_changes(df, first_extract, purged)
    assert {r.ENR_OID: r.change for r in feed.collect()} == expected and set(expected.values()) == {"insert", "update", "delete"}
    frames = [spark.createDataFrame([tuple(r[f] for f in FIELDS) for r in side.values()], STUDENT_ENROLLMENT) for side in (earlier, later)]
    assert_same_rows(changes.apply_changes(frames[0], feed, "ENR_OID").collect(), frames[1].collect())
    assert_same_rows(changes.change_feed(changes.paired(*frames, "ENR_OID")).collect(), feed.collect())
    assert changes.change_feed(changes.paired(frames[0], frames[0], "ENR_OID")).count() == 0
