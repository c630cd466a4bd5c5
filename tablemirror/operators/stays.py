"""Stays derived from entry and withdrawal events: who was where, and when.

A member is at one place at a time. An entry opens a stay there and closes an open one elsewhere; an
entry to the place of the open stay changes nothing. A withdrawal closes the open stay if it names
its place, else it changes nothing. So only the latest entry matters for where a member is, and
the first withdrawal from that place after it for when the stay ended: no state has to be carried
from event to event, and windows and aggregations say it all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablemirror.functions.text import quoted


def stays(events: DataFrame, member: str, place: str, day: str, order: list[str], entry: Column, tasks: int | None = None) -> DataFrame:
    """One row per stay: ``member``, stay_number (from 1 in order of opening), ``place``, start_date and
    end_date (null while open).

    ``events`` holds entries and, where ``entry`` is false, withdrawals, none with a null member, place
    or ``day``. A member's events run by ``day`` and then by ``order``. All steps share one shuffle by member, to
    ``tasks`` tasks if given: each sorts its events several times, so its memory follows their number.
    """
    by_time = Window.partitionBy("_member").orderBy("_day", *[f"_o{i}" for i in range(len(order))])
    ordered = events.select(
        F.col(quoted(member)).alias("_member"), F.col(quoted(place)).alias("_place"), F.col(quoted(day)).alias("_day"),
        *[F.col(quoted(o)).alias(f"_o{i}") for i, o in enumerate(order)], entry.alias("_entry"),
    )
    if tasks:
        ordered = ordered.repartition(tasks, "_member")
    # every entry starts a section, which holds the events up to the next entry
    sections = (
        ordered.withColumn("_section", F.count(F.when(F.col("_entry"), 1)).over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_at", F.last(F.when(F.col("_entry"), F.col("_place")), ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
        .where(F.col("_section") > 0)
        .groupBy("_member", "_section", "_at")
        .agg(
            F.min("_day").alias("_start"),
            F.min(F.when(~F.col("_entry") & (F.col("_place") == F.col("_at")), F.col("_day"))).alias("_left"),
        )
    )
    by_section = Window.partitionBy("_member").orderBy("_section")
    goes_on = (F.lag("_at").over(by_section) == F.col("_at")) & F.lag("_left").over(by_section).isNull()
    opened = sections.withColumn("_opens", ~F.coalesce(goes_on, F.lit(False)))
    ended = F.when(F.lead("_opens").over(by_section), F.lead("_start").over(by_section))
    numbered = opened.withColumn("_number", F.count(F.when(F.col("_opens"), 1)).over(by_section.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        numbered.withColumn("_end", F.coalesce("_left", ended))
        .groupBy("_member", "_number", "_at")
        .agg(F.min("_start").alias("start_date"), F.max("_end").alias("end_date"))
        .select(F.col("_member").alias(member), F.col("_number").alias("stay_number"), F.col("_at").alias(place), "start_date", "end_date")
    )


def places_on(days: list[str], stays: DataFrame, columns: list[str]) -> DataFrame:
    """One row per stay and day of ``days`` that it covers (start on or before it, end after it or open):
    ``columns`` and count_date. Each stay lists its own days, so that no join is needed."""
    listed = F.array(*[F.lit(d).cast("date") for d in days])
    covered = F.filter(listed, lambda d: (F.col("start_date") <= d) & (F.col("end_date").isNull() | (F.col("end_date") > d)))
    return stays.select(*[quoted(c) for c in columns], F.explode(covered).alias("count_date"))


def last_places(events: DataFrame, by: list[str], place: str, time: Column, entry: Column) -> DataFrame:
    """Where each group of ``by`` is after all of its events: ``by`` and ``place``, null for nowhere.

    Equals the open stay of :func:`stays`, without the stays before it: per place the latest entry and
    withdrawal, then the place with the latest entry. Both steps aggregate before they shuffle.
    """
    keys = [quoted(b) for b in by]
    latest = events.groupBy(*keys, quoted(place)).agg(F.max(F.when(entry, time)).alias("_in"), F.max(F.when(~entry, time)).alias("_out"))
    last = latest.groupBy(*keys).agg(F.max(F.when(F.col("_in").isNotNull(), F.struct("_in", F.col(quoted(place)).alias("_place"), "_out"))).alias("_last"))
    present = F.col("_last._out").isNull() | (F.col("_last._out") < F.col("_last._in"))
    return last.select(*keys, F.when(present, F.col("_last._place")).alias(place))
