"""A folder of replicas that are replaced atomically and never seen half written.

Layout under the store root, for a table ``t``::

    t/v<stamp>-<id>/s<stamp>-<id>/part-*.parquet, _SUCCESS

A *version* is one content of the table; a *segment* is one Spark write into it. Replacing a
table writes a new version; appending writes a new segment into the current version. A segment
counts only once Spark's output committer has written its ``_SUCCESS`` marker, and a reader
takes the newest version that holds at least one committed segment. So a reader sees the old
content until the new one is complete, a failed or stopped write is invisible, and nothing is
ever overwritten in place (which matters when a query replaces the table it reads).

Run records (``_runs/<run id>/<table>``) mark the tables a restartable run has finished.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemirror.sources import fs

_SUCCESS = "_SUCCESS"


def _stamp() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class ReplicaStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- layout -------------------------------------------------------------------------
    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _committed_segments(self, version_path: str) -> list[str]:
        """Segments of a version whose write has committed (one glob over their markers)."""
        pattern = f"{fs.glob_escape(version_path)}/s*/{_SUCCESS}"
        return [f"{version_path}/{seg}" for seg in fs.glob_parents(self.spark, pattern)]

    def versions(self, name: str) -> list[str]:
        """Names of the table's committed versions, oldest first (earlier contents are kept,
        so a replica can be read as it was after any earlier run)."""
        pattern = f"{fs.glob_escape(self.table_path(name))}/v*/s*/{_SUCCESS}"
        return fs.glob_parents(self.spark, pattern, levels=2)

    def committed_at(self, name: str, version: str) -> float:
        """Seconds since 1970 at which the version became visible: when its first segment committed."""
        pattern = f"{fs.glob_escape(f'{self.table_path(name)}/{version}')}/s*/{_SUCCESS}"
        return min(fs.glob_times(self.spark, pattern))

    def current_version(self, name: str) -> str | None:
        """Path of the newest version with a committed segment, or None."""
        versions = self.versions(name)
        return f"{self.table_path(name)}/{versions[-1]}" if versions else None

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    # -- writes -------------------------------------------------------------------------
    def _write_segment(self, df: DataFrame, path: str) -> None:
        df.write.mode("errorifexists").parquet(path)
        if not fs.exists(self.spark, f"{path}/{_SUCCESS}"):
            raise OSError(f"{path} has no {_SUCCESS} marker, so readers would not see it; enable mapreduce.fileoutputcommitter.marksuccessfuljobs")

    def replace(self, df: DataFrame, name: str) -> str:
        """Replace the table's content with ``df``; returns the new version's path.

        The new version becomes visible only when its write has committed, so readers keep
        the previous content until then, and a failed write leaves it in place.
        """
        version = f"{self.table_path(name)}/v{_stamp()}"
        self._write_segment(df, f"{version}/s{_stamp()}")
        return version

    def append(self, df: DataFrame, name: str, segment: str | None = None) -> bool:
        """Append ``df`` to the table as one new segment, keeping every duplicate row.

        With a ``segment`` name the append is idempotent: a segment of that name that has
        already committed is not written again (used by streaming micro-batches, which may
        be replayed after a restart). Returns True when rows were written.
        """
        version = self.current_version(name) or f"{self.table_path(name)}/v{_stamp()}"
        if segment is not None:
            done = [p.rsplit("/", 1)[1] for p in self._committed_segments(version)]
            if any(d == f"s{segment}" or d.startswith(f"s{segment}-") for d in done):
                return False
            # a folder left by an earlier, stopped attempt of this segment stays uncommitted
            # and invisible; the new attempt writes beside it
            target = f"{version}/s{segment}-{uuid.uuid4().hex[:8]}"
        else:
            target = f"{version}/s{_stamp()}"
        self._write_segment(df, target)
        return True

    # -- reads --------------------------------------------------------------------------
    def read(self, name: str, version: str | None = None) -> DataFrame:
        """The table's current content, or that of an earlier committed ``version``."""
        if version is not None:
            if version not in self.versions(name):
                raise FileNotFoundError(f"no committed version {version!r} of {name!r} under {self.root}")
            version = f"{self.table_path(name)}/{version}"
        else:
            version = self.current_version(name)
        if version is None:
            raise FileNotFoundError(f"no committed replica of {name!r} under {self.root}")
        # Spark treats read paths as glob patterns, so the literal folder names are escaped
        return self.spark.read.parquet(*[fs.glob_escape(p) for p in self._committed_segments(version)])

    def history(self, name: str) -> DataFrame:
        """One row per committed version, oldest first: version, written_at (from the
        version's stamp, UTC), row_count, column_count. Counting reads only Parquet footers'
        row-group metadata; all versions are counted in one Spark job."""
        parts = []
        for v in self.versions(name):
            df = self.read(name, v)
            stamp_ns = int(v[1:].split("-", 1)[0])
            parts.append(
                df.agg(F.count(F.lit(1)).alias("row_count")).select(
                    F.lit(v).alias("version"),
                    F.timestamp_seconds(F.lit(stamp_ns / 1e9)).cast("timestamp_ntz").alias("written_at"),
                    "row_count",
                    F.lit(len(df.columns)).alias("column_count"),
                )
            )
        if not parts:
            raise FileNotFoundError(f"no committed replica of {name!r} under {self.root}")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.orderBy("version")

    # -- restartable runs ---------------------------------------------------------------
    def _run_path(self, run_id: str) -> str:
        return f"{self.root}/_runs/{run_id}"

    def mark_done(self, run_id: str, name: str) -> None:
        fs.write_text(self.spark, f"{self._run_path(run_id)}/{name}", name)

    def done_tables(self, run_id: str) -> set[str]:
        return {n for n in fs.list_files(self.spark, self._run_path(run_id)) if not n.startswith(".")}
