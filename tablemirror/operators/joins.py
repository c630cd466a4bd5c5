"""Join helpers: broadcast only behind a checked size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables at or below this many rows are broadcast to every task.
BROADCAST_ROW_LIMIT = 100_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """Whether ``df`` provably has at most ``max_rows`` rows .

    Counted per task from the files' footers; a limit would send rows through one task."""
    return df.count() <= max_rows


def broadcast_if(df: DataFrame, small: bool) -> DataFrame:
    return F.broadcast(df) if small else df


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when ``df`` provably has at most ``max_rows`` rows, else ``df`` as is.

    The bound is checked by counting the rows. Beyond it the join is left to Catalyst and AQE, which shuffle both sides and
    split skewed partitions.
    """
    return broadcast_if(df, fits_broadcast(df, max_rows))
