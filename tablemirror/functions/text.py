"""Text comparison and naming rules.

The source database compares text without regard to case and ignores trailing spaces, while
leading spaces and accents count. ``ci_key`` turns a value into a plain (binary) string that
compares that way, so grouping and joining on it stay hash-based and codegen-friendly.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Marker that identifies key (object id) columns by name; such columns keep exact comparison.
KEY_MARKER = "OID"


def quoted(name: str) -> str:
    """A column reference that survives spaces, dots and '?' in free-text names."""
    return "`" + name.replace("`", "``") + "`"


def plain(col: Column | str) -> Column:
    """The value as a string with binary comparison (drops any collation)."""
    c = F.col(quoted(col)) if isinstance(col, str) else col
    return c.cast(T.StringType())


def ci_key(col: Column | str) -> Column:
    """Comparison key that ignores case and trailing spaces: ``lower(rtrim(x))`` as binary."""
    return F.lower(F.rtrim(plain(col)))


def ci_equals(col: Column | str, value: str) -> Column:
    """``col = value`` ignoring case and trailing spaces; NULL never matches."""
    return ci_key(col) == F.lit(value.rstrip(" ").lower())


def has_key_marker(name: str, marker: str = KEY_MARKER) -> bool:
    return marker.lower() in name.lower()


def clean_label(label: Column) -> Column:
    """Dictionary label -> column name.

    A label ending in '?' becomes 'IS_' plus the label without it, spaces kept; any other
    label has each space replaced by '_'. Nothing else changes. NULL stays NULL.
    """
    return F.when(
        label.endswith("?"),
        F.concat(F.lit("IS_"), label.substr(F.lit(1), F.length(label) - F.lit(1))),
    ).otherwise(F.replace(label, F.lit(" "), F.lit("_")))


def clean_label_text(label: str | None) -> str | None:
    """The rule of :func:`clean_label` for a label held on the driver."""
    if label is None:
        return None
    if label.endswith("?"):
        return "IS_" + label[:-1]
    return label.replace(" ", "_")


_UNSAFE = re.compile(r"[^A-Za-z0-9_]")


def safe_identifier(name: str) -> str:
    """Replace each character other than an ASCII letter, digit or '_' with '_'."""
    return _UNSAFE.sub("_", name)


def with_safe_names(df: DataFrame) -> DataFrame:
    """Rename every column to :func:`safe_identifier` form, for consumers that need plain names."""
    return df.select(*[F.col(quoted(n)).alias(safe_identifier(n)) for n in df.columns])
