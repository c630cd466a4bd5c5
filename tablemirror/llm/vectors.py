"""Helpers for operators that compare vectors block by block."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemirror.llm.scratch import stored

#: Rows of one side in a block, on average; a block's memory is bounded by it.
SLICE_ROWS = 4096


def usable(vector: str) -> Column:
    """True for vectors that are not null or empty and hold finite numbers only."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def matrix(table: pa.Table, column: str) -> np.ndarray:
    """A list column of equally long vectors as a matrix of doubles."""
    lists = table[column].combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def slices(rows: Column) -> Column:
    return F.greatest(F.lit(1), F.ceil(rows / SLICE_ROWS)).cast("int")


def blocks(rows: DataFrame, cell: list[str]) -> DataFrame:
    """``rows``, which have an ``id``, with about ``SLICE_ROWS`` of them in each row: the columns of ``cell``, the
    number of the slice within its cell and the ``rows`` as an Arrow stream. Each cell, however full, is dealt
    out by a hash of the id."""

    def pack(table: pa.Table) -> pa.Table:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as stream:
            stream.write_table(table)
        return table.select([*cell, "slice"]).slice(0, 1).append_column("rows", pa.array([sink.getvalue().to_pybytes()], pa.binary()))

    counts = rows.groupBy(cell).agg(slices(F.count("*")).alias("_slices"))
    dealt = rows.join(counts, cell).withColumn("slice", F.pmod(F.xxhash64("id"), F.col("_slices")).cast("int")).drop("_slices")
    keys = dealt.select(*cell, "slice")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in keys.schema)
    return stored(dealt.groupBy(*cell, "slice").applyInArrow(pack, f"{schema}, rows binary"), "blocks")


def meet(left: DataFrame, right: DataFrame, condition: Column, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``compare`` every block of ``left`` with those of ``right`` (its columns renamed to other_...) that ``condition``
    names. Tasks read the blocks of both sides where they are stored, so no vector is shuffled, however
    many blocks it meets."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sides in zip(batch["rows"], batch["other_rows"], strict=True):
                yield from compare(*(pa.ipc.open_stream(x.as_buffer()).read_all() for x in sides)).to_batches()

    others = right.toDF(*[f"other_{c}" for c in right.columns])
    return left.join(others.hint("shuffle_replicate_nl"), condition).select("rows", "other_rows").mapInArrow(compared, schema)


def same(column: str) -> Column:
    """Equality with the other block's column, as a range: an equality would shuffle the blocks by it."""
    return F.col(column).between(F.col(f"other_{column}"), F.col(f"other_{column}"))


def compare_blocks(left: DataFrame, right: DataFrame, cell: list[str], compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Compare every row of ``left`` with every row of ``right`` in the same cell, in blocks.

    Both sides have an ``id``. ``compare`` gets one slice of each side.
    """
    return meet(blocks(left, cell), blocks(right, cell), reduce(and_, map(same, cell)), compare, schema)
