"""Jobs over the versions that a replica store keeps: history, and taking back an earlier state."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemirror.sources.store import ReplicaStore


def _commit_times(store: ReplicaStore, name: str) -> list[tuple[str, float]]:
    """The table's versions, oldest first, with their commit times. A clock set back never puts a
    version before its predecessor."""
    out: list[tuple[str, float]] = []
    for version in store.versions(name):
        out.append((version, max(store.committed_at(name, version), out[-1][1] if out else 0.0)))
    return out


def version_history(store: ReplicaStore, tables: list[str]) -> DataFrame:
    """One row per committed version of each table: table_name, version (from 1), written_at, row_count,
    column_count, is_current. Rows are counted from Parquet footers, in one Spark job."""
    parts = []
    for name in tables:
        commits = _commit_times(store, name)
        for number, (version, seconds) in enumerate(commits, start=1):
            df = store.read(name, version)
            parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), F.lit(number).alias("version"), F.timestamp_millis(F.lit(round(seconds * 1000))).alias("written_at"),
                "row_count", F.lit(len(df.columns)).alias("column_count"), F.lit(number == len(commits)).alias("is_current"),
            ))
    if not parts:
        raise FileNotFoundError(f"no committed replica of {tables} under {store.root}")
    return reduce(DataFrame.unionByName, parts)


def last_commit(store: ReplicaStore, tables: list[str]) -> dt.datetime:
    """The moment by which all present versions were committed, on the storage's own clock."""
    newest = max(_commit_times(store, name)[-1][1] for name in tables)
    return dt.datetime.fromtimestamp(newest, dt.timezone.utc) + dt.timedelta(milliseconds=1)


def restore(store: ReplicaStore, tables: list[str], moment: dt.datetime) -> dict[str, int]:
    """Give every table back what it held at ``moment``, as a new current version.

    Returns the number of the version taken back per table. Fails before any change if a table has no
    version that old; a table whose version then is still the current one is left alone. No version is
    deleted, and readers see the present one until the restored one is complete.
    """
    chosen = {}
    for name in tables:
        commits = _commit_times(store, name)
        old = [i for i, (_, seconds) in enumerate(commits) if seconds <= moment.timestamp()]
        if not old:
            raise LookupError(f"{name} has no version from {moment} or before")
        chosen[name] = (old[-1], commits)
    for name, (i, commits) in chosen.items():
        if i + 1 < len(commits):
            store.replace(store.read(name, commits[i][0]), name)
    return {name: i + 1 for name, (i, _) in chosen.items()}


def roll_back(store: ReplicaStore, tables: list[str], moment: dt.datetime) -> DataFrame:
    """:func:`restore`, reported from the replicas as readers now get them: table_name, restored_version,
    current_version, row_count, column_count."""
    restored = restore(store, tables, moment)
    parts = []
    for name, number in restored.items():
        df = store.read(name)
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(number).alias("restored_version"), F.lit(len(store.versions(name))).alias("current_version"),
            "row_count", F.lit(len(df.columns)).alias("column_count"),
        ))
    return reduce(DataFrame.unionByName, parts)
