"""A table with one row per key, of which a merge rewrites only the parts that it touches.

Rows are dealt over a fixed number of buckets by a hash of their key. A merge reads the buckets of the
keys in its batch, writes them anew beside the old ones, and then publishes a small file that says
where each bucket is now::

    merges/<name>-<id>/_bucket=<n>/part-*.parquet
    states/<number>-<name>

The newest state file is the table. A stopped merge leaves no state, so readers never see its files,
and a merge whose name has a state is not repeated (a stream replays its last batch after a restart).
Earlier states stay readable.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablemirror.functions.text import quoted
from tablemirror.sources import fs


class KeyedTable:
    """``buckets`` counts for a new table only; an existing one keeps its own number.

    A bucket is merged by one task, so it should hold up to a few hundred MB; batches of far fewer keys
    than buckets then touch a small share of the table.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, buckets: int = 64):
        self.spark, self.root, self.key, self.buckets = spark, root.rstrip("/"), key, buckets

    def states(self) -> list[str]:
        """Names of the published states, oldest first."""
        return [n for n in fs.list_files(self.spark, f"{self.root}/states") if not n.startswith(".")]

    def _state(self) -> dict:
        states = self.states()
        if not states:
            return {"buckets": self.buckets, "parts": {}, "schema": None}
        return json.loads(fs.read_text(self.spark, f"{self.root}/states/{states[-1]}"))

    def _read(self, state: dict, buckets: list[str]) -> DataFrame | None:
        paths = [fs.glob_escape(f"{self.root}/merges/{state['parts'][b]}") for b in buckets if b in state["parts"]]
        if not paths:
            return None
        return self.spark.read.schema(T.StructType.fromJson(state["schema"])).parquet(*paths)

    def exists(self) -> bool:
        return bool(self.states())

    def read(self) -> DataFrame:
        state = self._state()
        found = self._read(state, list(state["parts"]))
        if found is None:
            raise FileNotFoundError(f"nothing was merged into {self.root} yet")
        return found

    def merge(self, batch: DataFrame, name: str, combine: Callable[[DataFrame], DataFrame]) -> int:
        """Merge ``batch`` into the table and return the number of buckets rewritten.

        ``combine`` reduces old and new rows to one per key; rows without a key are left out. A batch without
        rows, or one whose ``name`` was merged before, writes nothing.
        """
        states = self.states()
        if any(s.split("-", 1)[1] == name for s in states):
            return 0
        state = self._state()
        bucket: Column = F.pmod(F.xxhash64(F.col(quoted(self.key))), F.lit(state["buckets"])).cast("int")
        rows = batch.where(F.col(quoted(self.key)).isNotNull())
        touched = [str(r[0]) for r in rows.select(bucket).distinct().collect()]  # at most one per bucket
        if not touched:
            return 0
        old = self._read(state, touched)
        merged = combine(rows if old is None else old.unionByName(rows))
        folder = f"{name}-{uuid.uuid4().hex[:8]}"
        merged.withColumn("_bucket", bucket).repartition("_bucket").write.partitionBy("_bucket").parquet(f"{self.root}/merges/{folder}")
        state["parts"] |= {b: f"{folder}/_bucket={b}" for b in touched}
        state["schema"] = merged.schema.jsonValue()
        fs.write_text(self.spark, f"{self.root}/states/{len(states):012d}-{name}", json.dumps(state))
        return len(touched)
