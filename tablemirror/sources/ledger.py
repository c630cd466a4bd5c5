"""Remembers which part files have been checked against their declared schema.

A table of hundreds of thousands of part files gets a few new ones a day; only those need their footers
read. The ledger is a folder of small text files, one for each check that found new files.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from tablemirror.sources import fs


class CheckedFiles:
    """Part files known to match, under one folder (on shared storage, so that later runs see it).

    A file counts as known with the size and modification time it was checked with, and for the
    schema it was checked against.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _folder(self, table_path: str, declared: T.StructType) -> str:
        """Each table and declaration has its own records."""
        return f"{self.root}/{hashlib.sha256(f'{table_path}|{declared.json()}'.encode()).hexdigest()}"

    def unchecked(self, table_path: str, declared: T.StructType) -> dict[str, str]:
        """The data files in a table's folder that are new or changed: name -> size and time."""
        folder, known = self._folder(table_path, declared), {}
        for record in fs.list_files(self.spark, folder):
            if not record.startswith("."):
                known |= json.loads(fs.read_text(self.spark, f"{folder}/{record}"))
        found = fs.file_stamps(self.spark, table_path)
        return {f: stamp for f, stamp in found.items() if not f.startswith(("_", ".")) and known.get(f) != stamp}

    def add(self, table_path: str, declared: T.StructType, files: dict[str, str]) -> None:
        if files:
            name = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
            fs.write_text(self.spark, f"{self._folder(table_path, declared)}/{name}", json.dumps(files))
