"""Small frames built from driver-side metadata (table names, column lists).

They are rendered as one SQL ``VALUES`` list, so Spark plans them as a local relation in the
JVM: one call from Python, and no Python worker is started to ship rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def sql_literal(value) -> str:
    """A Spark SQL literal for a Python value (strings escaped for the default parser)."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        return repr(value) + "D"
    if isinstance(value, dt.datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, dt.date):
        return f"DATE '{value.isoformat()}'"
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def small_frame(spark: SparkSession, rows: Iterable[Sequence], schema: str | T.StructType) -> DataFrame:
    """A DataFrame of a few metadata rows with the given schema (DDL string or StructType)."""
    st = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    rows = list(rows)
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in st.fields])
    values = ", ".join("(" + ", ".join(sql_literal(v) for v in row) + ")" for row in rows)
    aliases = ", ".join(f"c{i}" for i in range(len(st.fields)))
    casts = ", ".join(
        f"CAST(c{i} AS {f.dataType.simpleString()}) AS `{f.name.replace('`', '``')}`" for i, f in enumerate(st.fields)
    )
    return spark.sql(f"SELECT {casts} FROM VALUES {values} AS t({aliases})")
