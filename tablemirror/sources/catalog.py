"""Declared schemas of the source extract, and reads that enforce them.

The extract delivers one Parquet table per source table (a single file ``<name>.parquet`` or a
folder ``<name>/`` of part files). A read checks the schema of every file against the declaration
and fails, naming table and column, on a missing, extra or mistyped column; values are never
altered.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablemirror.sources import fs
from tablemirror.sources.ledger import CheckedFiles

_S, _D, _I, _B, _L, _TS = T.StringType(), T.DateType(), T.IntegerType(), T.BooleanType(), T.LongType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


STUDENT = _schema(
    ("STD_OID", _S), ("STD_ORG_OID_1", _S), ("STD_PSN_OID", _S), ("STD_SKL_OID", _S),
    ("STD_SKL_OID_NEXT", _S), ("STD_GUID", _S), ("STD_NAME_VIEW", _S), ("STD_ID_LOCAL", _S),
    ("STD_ID_STATE", _S), ("STD_YOG", _I), ("STD_GRADE_LEVEL", _S), ("STD_HOMEROOM", _S),
    ("STD_ENROLLMENT_STATUS", _S), ("STD_ENROLLMENT_TYPE_CODE", _S), ("STD_HOME_LANGUAGE_CODE", _S),
    ("STD_CALENDAR_CODE", _S), ("STD_ALERT_VIEW", _S), ("STD_SPED_STATUS", _S),
    ("STD_SPED_NEXT_REVIEW", _D), ("STD_MIGRATION_DATE", _D), ("STD_GRADUATION_HISTORY_NOTES", _S),
    ("STD_FIELDA_001", _S), ("STD_FIELDA_002", _S), ("STD_FIELDA_003", _S), ("STD_FIELDA_004", _S),
)
PERSON = _schema(
    ("PSN_OID", _S), ("PSN_NAME_LAST", _S), ("PSN_NAME_FIRST", _S), ("PSN_NAME_MIDDLE", _S),
    ("PSN_FIELDA_001", _S), ("PSN_FIELDA_002", _S), ("PSN_EMAIL_01", _S), ("PSN_GENDER_CODE", _S),
    ("PSN_DOB", _D), ("PSN_FIELDB_001", _B), ("PSN_FIELDA_010", _S), ("PSN_PHONE_01", _S),
    ("PSN_ADRS_VIEW", _S),
)
SCHOOL = _schema(
    ("SKL_OID", _S), ("SKL_ORG_OID_1", _S), ("SKL_SCHOOL_ID", _S), ("SKL_SCHOOL_NAME", _S),
    ("SKL_SCHOOL_LEVEL_CODE", _S), ("SKL_INACTIVE_IND", _B), ("SKL_ADRS_VIEW", _S),
)
STUDENT_SCHOOL = _schema(
    ("SSK_OID", _S), ("SSK_STD_OID", _S), ("SSK_SKL_OID", _S), ("SSK_ASSOCIATION_TYPE", _S),
    ("SSK_START_DATE", _D), ("SSK_END_DATE", _D), ("SSK_FIELDA_001", _S),
)
STUDENT_ENROLLMENT = _schema(
    ("ENR_OID", _S), ("ENR_STD_OID", _S), ("ENR_SKL_OID", _S), ("ENR_ENROLLMENT_DATE", _D),
    ("ENR_ENROLLMENT_TYPE", _S), ("ENR_ENROLLMENT_CODE", _S), ("ENR_REASON_CODE", _S),
    ("ENR_STATUS_CODE", _S), ("ENR_YOG", _I), ("ENR_FIELDA_001", _S),
    ("ENR_USER_DESCRIPTION_TEXT", _S), ("ENR_LAST_MODIFIED", _TS),
)
DATA_TABLE = _schema(("TBL_OID", _S), ("TBL_DATABASE_NAME", _S), ("TBL_OBJECT_PREFIX", _S), ("TBL_USER_NAME", _S))
DATA_FIELD = _schema(("FLD_OID", _S), ("FLD_TBL_OID", _S), ("FLD_DATABASE_NAME", _S), ("FLD_SYSTEM_USE_ONLY_IND", _B))
DATA_FIELD_CONFIG = _schema(("FDD_OID", _S), ("FDD_FLD_OID", _S), ("FDD_USER_NAME_SHORT", _S), ("FDD_ENABLED_IND", _B))
REPLICATION_CONTROL = _schema(("id", _L), ("table_name", _S), ("half", _B), ("hourly", _B), ("daily", _B))

# The operational tables the extract delivers, in load order.
SOURCE_TABLES: dict[str, T.StructType] = {
    "student": STUDENT,
    "person": PERSON,
    "school": SCHOOL,
    "student_school": STUDENT_SCHOOL,
    "student_enrollment": STUDENT_ENROLLMENT,
}
# The tables that steer replication: the data dictionary and the control table.
STEERING_TABLES: dict[str, T.StructType] = {
    "data_table": DATA_TABLE,
    "data_field": DATA_FIELD,
    "data_field_config": DATA_FIELD_CONFIG,
    "replication_control": REPLICATION_CONTROL,
}


#: Part files whose footers are read at the same time, each by a small Spark job.
FOOTER_READS = 16


class SchemaMismatch(ValueError):
    """A source file does not hold the declared columns and types."""


def check_schema(table: str, actual: T.StructType, declared: T.StructType) -> None:
    """Raise :class:`SchemaMismatch` naming the first missing, extra or mistyped column."""
    have = {f.name: f.dataType for f in actual.fields}
    want = {f.name: f.dataType for f in declared.fields}
    for name, dtype in want.items():
        if name not in have:
            raise SchemaMismatch(f"{table}: declared column {name} is missing")
        if have[name] != dtype:
            raise SchemaMismatch(
                f"{table}: column {name} holds {have[name].simpleString()}, declared {dtype.simpleString()}"
            )
    for name in have:
        if name not in want:
            raise SchemaMismatch(f"{table}: column {name} is not declared")


def source_key(name: str | None) -> str | None:
    """How table names compare: ignoring case and trailing spaces (leading spaces count)."""
    return None if name is None else name.rstrip(" ").lower()


class SourceCatalog:
    """The extract's tables under one root folder, each read with its declared schema.

    With ``checked``, part files that an earlier read has checked are not opened again.
    """

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType] | None = None, checked: CheckedFiles | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = dict(SOURCE_TABLES if schemas is None else schemas)
        self.checked = checked
        self._frames: dict[str, DataFrame] = {}

    @property
    def names(self) -> list[str]:
        return list(self.schemas)

    def resolve(self, raw: str | None) -> str | None:
        """The source table a free-written name refers to, or None."""
        key = source_key(raw)
        for name in self.schemas:
            if source_key(name) == key:
                return name
        return None

    def require(self, raws: Iterable[str]) -> list[str]:
        """Resolve names, failing on the first unknown one; repeats collapse, order kept."""
        out: list[str] = []
        for raw in raws:
            name = self.resolve(raw)
            if name is None:
                raise KeyError(f"unknown source table {raw!r}")
            if name not in out:
                out.append(name)
        return out

    def path(self, name: str) -> str:
        single = f"{self.root}/{name}.parquet"
        return single if fs.exists(self.spark, single) else f"{self.root}/{name}"

    def size_bytes(self, name: str) -> int:
        """Bytes the table takes on storage (compressed Parquet)."""
        return fs.size_bytes(self.spark, self.path(name))

    def _check_part_files(self, name: str) -> None:
        """Check each part file by itself: in a merged schema a column that one file lacks would not
        show, and its rows would come back as NULL. Only footers are read."""
        folder = self.path(name)
        if not fs.is_dir(self.spark, folder):
            return
        if self.checked is None:
            files = {f: "" for f in fs.list_files(self.spark, folder) if not f.startswith(("_", "."))}
        else:
            files = self.checked.unchecked(folder, self.schemas[name])

        def check(file: str) -> None:
            check_schema(name, self.spark.read.parquet(fs.glob_escape(f"{folder}/{file}")).schema, self.schemas[name])

        with ThreadPoolExecutor(max_workers=FOOTER_READS) as pool:
            list(pool.map(check, files))
        if self.checked is not None:
            self.checked.add(folder, self.schemas[name], files)

    def read(self, name: str) -> DataFrame:
        """The table with its declared columns, in declared order; the file schema is
        checked once per catalog (DataFrames are immutable, so the frame is reused)."""
        if name not in self._frames:
            declared = self.schemas[name]
            self._check_part_files(name)
            df = self.spark.read.parquet(fs.glob_escape(self.path(name)))
            check_schema(name, df.schema, declared)
            self._frames[name] = df.select(*[df[f"`{f.name}`"] for f in declared.fields])
        return self._frames[name]

    def read_stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """The table as a file stream: every file that lands in its folder is a new batch. Files there
        at the start are checked like those of :meth:`read`; later ones are not."""
        declared = self.schemas[name]
        self._check_part_files(name)
        reader = self.spark.readStream.schema(declared)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        single = f"{self.root}/{name}.parquet"
        if fs.exists(self.spark, single) and not fs.is_dir(self.spark, single):
            return reader.option("pathGlobFilter", f"{name}.parquet").parquet(fs.glob_escape(self.root))
        return reader.parquet(fs.glob_escape(self.path(name)))


def read_steering(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a dictionary or control table with its declared schema."""
    return SourceCatalog(spark, root, STEERING_TABLES).read(name)
