"""Replication runs: copy source tables into the replica store, conformed by the dictionary.

A run resolves its table names first (failing on an unknown name before anything is
written), plans every table's projection from the dictionary (failing on a field with two
labels or a name collision, again before any write), then replaces each replica whole. Each
table is one Spark job: read, one ``select``, write. A run with a ``run_id`` records every
table it completes, so a restarted run loads only what is missing and a finished run is not
repeated. The result is a manifest read back from the written replicas.

Run kinds: an explicit list of tables, every table (full), empty tables with the conformed
schema (schema only), the first rows of every table (top N), a caller-defined group, and
the tables a cadence flags in the control table.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemirror.operators.conform import apply_rules
from tablemirror.operators.control import flagged_table_names
from tablemirror.operators.frames import small_frame
from tablemirror.operators.dictionary import (
    ColumnRule,
    collect_fields,
    plan_columns,
    resolve_dictionary,
    source_names_frame,
)
from tablemirror.operators.lists import first_rows
from tablemirror.sources.catalog import SourceCatalog, read_steering, source_key
from tablemirror.sources.store import ReplicaStore

SCHEMA_CHANGES_SCHEMA = "table_name string, source_column string, change string, old_name string, new_name string"
GUARDED_SCHEMA = "table_name string, rows_before bigint, rows_extracted bigint, outcome string, rows_after bigint"
MANIFEST_SCHEMA = "table_name string, row_count bigint, column_count int"


@dataclass
class Dictionary:
    """The three dictionary tables."""

    tables: DataFrame
    fields: DataFrame
    configs: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> Dictionary:
        return cls(
            read_steering(spark, root, "data_table"),
            read_steering(spark, root, "data_field"),
            read_steering(spark, root, "data_field_config"),
        )

    def resolve(self, source_names: DataFrame) -> DataFrame:
        return resolve_dictionary(self.tables, self.fields, self.configs, source_names)


class Replicator:
    """Loads source tables into a replica store under the dictionary's control.

    ``parallel_tables`` tables are written at the same time (each write is its own Spark
    job, submitted from its own thread), so small tables do not queue behind big ones and a
    large cluster stays busy during a run of many tables.
    """

    def __init__(self, catalog: SourceCatalog, dictionary: Dictionary, store: ReplicaStore, parallel_tables: int = 4):
        self.catalog = catalog
        self.dictionary = dictionary
        self.store = store
        self.spark = catalog.spark
        self.parallel_tables = max(1, parallel_tables)
        self._fields = None

    # -- planning (driver side, metadata only) ---------------------------------------------
    def fields(self):
        """The resolved dictionary of all source tables, collected once per run."""
        if self._fields is None:
            names = source_names_frame(self.spark, self.catalog.names)
            self._fields = collect_fields(self.dictionary.resolve(names))
        return self._fields

    def schema_of(self, name: str):
        return self.catalog.read(name).schema

    def plan(self, name: str) -> list[ColumnRule]:
        return plan_columns(name, self.schema_of(name), self.fields().get(name, []))

    def _map(self, fn, items: list):
        """``fn`` over ``items`` from a few threads (driver-side metadata work such as footer
        reads and listings, which would otherwise add up table by table)."""
        if self.parallel_tables == 1 or len(items) <= 1:
            return [fn(i) for i in items]
        with ThreadPoolExecutor(max_workers=min(self.parallel_tables, len(items))) as pool:
            return list(pool.map(fn, items))

    def plans(self, names: Iterable[str]) -> dict[str, list[ColumnRule]]:
        names = list(names)
        self.fields()
        return dict(zip(names, self._map(self.plan, names)))

    def name_map(self) -> dict[str, dict[str, str]]:
        """Per table, source column -> replica column, for kept columns."""
        return {
            t: {r.source: r.output for r in rules if r.kept}
            for t, rules in self.plans(self.catalog.names).items()
        }

    def schema_changes(self, edited: Dictionary) -> DataFrame:
        """What loads under an ``edited`` dictionary would change in the replicas' columns.

        One row per source column that is ``added``, ``removed`` or ``renamed``, with its name in the replica before
        and after. Only the two plans are compared: no replica is read. A dictionary that a load
        would reject raises its :class:`~tablemirror.operators.dictionary.DictionaryError`.
        """
        after = Replicator(self.catalog, edited, self.store, self.parallel_tables).plans(self.catalog.names)
        rows = []
        for table, rules in self.plans(self.catalog.names).items():
            for old, new in zip(rules, after[table]):
                if old.output != new.output:
                    change = "added" if not old.kept else "removed" if not new.kept else "renamed"
                    rows.append((table, old.source, change, old.output, new.output))
        return small_frame(self.spark, rows, SCHEMA_CHANGES_SCHEMA)

    # -- data --------------------------------------------------------------------------
    def conformed(self, name: str, rules: list[ColumnRule] | None = None, limit: int | None = None) -> DataFrame:
        """The conformed copy of a source table (optionally its first ``limit`` rows in
        code-point order of the first column, then each further column, NULLs first)."""
        df = self.catalog.read(name)
        if limit is not None:
            df = df.limit(0) if limit == 0 else first_rows(df, limit)
        return apply_rules(df, rules if rules is not None else self.plan(name))

    def load(self, names: Iterable[str], limit: int | None = None, run_id: str | None = None) -> DataFrame:
        """Replace the replicas of ``names`` and return the manifest read back from them."""
        tables = self.catalog.require(names)
        plans = self.plans(tables)
        done = self.store.done_tables(run_id) if run_id else set()
        todo = [t for t in tables if t not in done]
        frames = {t: self.conformed(t, plans[t], limit) for t in todo}

        def load_one(t: str) -> None:
            self.store.replace(frames[t], t)
            if run_id:
                self.store.mark_done(run_id, t)

        if self.parallel_tables == 1 or len(todo) <= 1:
            for t in todo:
                load_one(t)
        else:
            with ThreadPoolExecutor(max_workers=min(self.parallel_tables, len(todo))) as pool:
                for future in [pool.submit(load_one, t) for t in todo]:
                    future.result()
        return self.manifest(tables)

    def manifest(self, tables: list[str]) -> DataFrame:
        """(table_name, row_count, column_count) read back from the replicas."""
        parts = []
        for t, replica in zip(tables, self._map(self.store.read, list(tables))):
            parts.append(
                replica.agg(F.count(F.lit(1)).alias("row_count")).select(
                    F.lit(t).alias("table_name"), "row_count", F.lit(len(replica.columns)).alias("column_count")
                )
            )
        if not parts:
            return small_frame(self.spark, [], MANIFEST_SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def _row_counts(self, frames: dict[str, DataFrame]) -> dict[str, int]:
        """Rows per table, from Parquet footers where the frame is a plain scan; one Spark job."""
        counts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(t).alias("t"), "n") for t, df in frames.items()]
        return {r.t: r.n for r in reduce(DataFrame.unionByName, counts).collect()} if counts else {}

    def load_guarded(self, names: Iterable[str], max_loss: float = 20) -> DataFrame:
        """Load ``names``, but hold back each table whose extract lost more than ``max_loss`` percent of its replica's rows.

        A held table keeps its replica as it is; the others load. A missing or empty replica always loads. Returns per
        table: rows_before, rows_extracted, outcome ('loaded' or 'held') and rows_after, read back from the replica.
        """
        tables = self.catalog.require(names)
        self.plans(tables)      # a faulty dictionary fails here, before anything is counted or written
        before = self._row_counts({t: self.store.read(t) for t in tables if self.store.exists(t)})
        extracted = self._row_counts({t: self.catalog.read(t) for t in tables})
        held = {t for t, rows in before.items() if 100 * (rows - extracted[t]) > max_loss * rows}
        self.load([t for t in tables if t not in held])
        after = self._row_counts({t: self.store.read(t) for t in tables})
        rows = [(t, before.get(t, 0), extracted[t], "held" if t in held else "loaded", after[t]) for t in tables]
        return small_frame(self.spark, rows, GUARDED_SCHEMA)

    # -- run kinds ---------------------------------------------------------------------
    def load_all(self, limit: int | None = None, run_id: str | None = None) -> DataFrame:
        return self.load(self.catalog.names, limit=limit, run_id=run_id)

    def load_list(self, table_list: str, run_id: str | None = None) -> DataFrame:
        """Tables named in a comma-separated string; empty items are ignored, items are
        not trimmed (so a leading space makes a name unknown)."""
        return self.load([i for i in table_list.split(",") if i != ""], run_id=run_id)

    def load_group(self, groups: Iterable[tuple[str, str]], group: str, run_id: str | None = None) -> DataFrame:
        """Tables of one caller-defined group; groups and names compare ignoring case and
        trailing spaces. An unknown group fails."""
        members = [t for g, t in groups if source_key(g) == source_key(group)]
        if not members:
            raise KeyError(f"unknown group {group!r}")
        return self.load(members, run_id=run_id)

    def load_cadence(self, control: DataFrame, cadence: str, run_id: str | None = None) -> DataFrame:
        """Tables the control table flags for ``cadence`` (e.g. 'hourly', 'Daily')."""
        return self.load(flagged_table_names(control, cadence), run_id=run_id)
