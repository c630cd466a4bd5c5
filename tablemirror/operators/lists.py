"""Lists and sequences: split a delimited column into rows, concatenate values in order per
group, and number rows per group in a given order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablemirror.functions.lists import split_items
from tablemirror.functions.text import quoted
from tablemirror.operators.joins import BROADCAST_ROW_LIMIT, bounded_broadcast, broadcast_if
from tablemirror.session import ensure_checkpoint_dir


def split_to_rows(df: DataFrame, keep: list[str], column: str, delimiter: str = ",") -> DataFrame:
    """One row per item of a delimited string column: ``keep`` columns, position (1-based), item.

    Items follow :func:`tablemirror.functions.split_items`; a NULL string gives no rows.
    Runs as a generator inside the scan's stage: no shuffle.
    """
    exploded = df.select(
        *[F.col(quoted(k)) for k in keep],
        F.posexplode(split_items(F.col(quoted(column)), delimiter)).alias("_pos", "item"),
    )
    return exploded.select(*[F.col(quoted(k)) for k in keep], (F.col("_pos") + 1).alias("position"), "item")


def ordered_concat(
    df: DataFrame,
    value: Column,
    order: Column,
    by: list[str],
    separator: str = ",",
    name: str = "value_list",
    partitions: int | None = None,
    count_name: str | None = None,
) -> DataFrame:
    """Per group of ``by``, the non-null ``value`` joined with ``separator`` in ``order``.

    No trailing separator; repeats stay; a group with only NULL values gets NULL. ``by``
    groups compare NULL as one group.

    The rows are range partitioned on (by, order), so a big group is cut into ordered
    segments held by different tasks; each segment is sorted and joined in parallel
    (``listagg … WITHIN GROUP``), and per group only the segment strings are joined in
    partition order. No task sorts more than its range, and the last step handles at most
    one string per partition for a group: the group's output itself. With ``count_name``
    the group's row count (NULL values included) comes along in the same pass.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = [F.col(quoted(b)) for b in by]
    rows = df.select(*groups, value.alias("_v"), order.alias("_o"))
    ranged = rows.repartitionByRange(n, *[g.asc_nulls_first() for g in groups], F.col("_o").asc_nulls_first())
    sep = separator.replace("'", "''")
    segments = ranged.select("*", F.spark_partition_id().alias("_p")).groupBy("_p", *[quoted(b) for b in by]).agg(
        F.expr(f"listagg(_v, '{sep}') WITHIN GROUP (ORDER BY _o)").alias("_seg"),
        F.count(F.lit(1)).alias("_rows"),
    )
    out = segments.groupBy(*[quoted(b) for b in by]).agg(
        F.expr(f"listagg(_seg, '{sep}') WITHIN GROUP (ORDER BY _p)").alias(name),
        F.sum("_rows").alias("_rows"),
    )
    if count_name:
        return out.select(*[quoted(b) for b in by], F.col("_rows").alias(count_name), name)
    return out.drop("_rows")


#: Largest group that one task numbers on its own (a sort of that many narrow rows, spilling if need be).
WINDOW_ROWS = 1_000_000


def number_rows(
    df: DataFrame,
    by: list[str],
    order: list[Column],
    row_number: str = "row_number",
    group_rows: str = "group_rows",
    partitions: int | None = None,
    window_rows: int = WINDOW_ROWS,
) -> DataFrame:
    """Number rows 1..n within each group of ``by`` in ``order`` and add each group's size.

    The groups are counted first. Those of up to ``window_rows`` rows take one window: a shuffle, no
    intermediate table. Only larger ones (a third of the table under one key, or the NULL group),
    which would stall a single task, are range partitioned over many tasks; see
    :func:`number_large_groups`. ``by`` groups compare NULL as one group. Rows equal in (by, order)
    get adjacent numbers. ``partitions`` applies to the large groups and defaults to
    ``spark.sql.shuffle.partitions``; size it to the data (see
    :func:`tablemirror.session.partitions_for`), since AQE does not split explicit ranges.
    """
    groups = [quoted(b) for b in by]
    # at most one large group per window_rows rows of the table
    large = df.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > window_rows)
    large = large.select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)], F.lit(True).alias("_large"))
    count = large.count()

    def windowed(rows: DataFrame) -> DataFrame:
        w = Window.partitionBy(*groups)
        return rows.select("*", F.row_number().over(w.orderBy(*order)).cast("long").alias(row_number), F.count(F.lit(1)).over(w).alias(group_rows))

    if count == 0:
        return windowed(df)
    ensure_checkpoint_dir(df.sparkSession)
    large = large.checkpoint(eager=True)
    same = F.lit(True)
    for i, g in enumerate(groups):
        same = same & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    marked = df.join(broadcast_if(large, count <= BROADCAST_ROW_LIMIT), same, "left")
    columns = [F.col(quoted(c)) for c in df.columns]
    split = number_large_groups(marked.where("_large").select(*columns), by, order, row_number, group_rows, partitions)
    return windowed(marked.where("_large IS NULL").select(*columns)).unionByName(split)


def number_large_groups(df: DataFrame, by: list[str], order: list[Column], row_number: str, group_rows: str, partitions: int | None = None) -> DataFrame:
    """:func:`number_rows` for groups that are too large for one task.

    The table is range partitioned on (by, order), which splits big groups across tasks; each
    task numbers its rows locally, and a small table of per-(partition, group) segment counts
    gives every segment its offset within its group. The numbered table is checkpointed once, so
    the range bounds, the local numbers and the offsets all refer to one materialised layout.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(quoted(b)).asc_nulls_first() for b in by] + list(order)
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    pid = F.spark_partition_id()
    # monotonically_increasing_id() is partition index << 33 plus the record's position in
    # its partition; subtracting the partition part gives the position after the sort.
    tagged = ranged.select(
        "*",
        pid.alias("_p"),
        (F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)).alias("_i"),
    ).checkpoint(eager=True)
    seg = tagged.groupBy("_p", *[quoted(b) for b in by]).agg(
        F.min("_i").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    w_by = Window.partitionBy(*[quoted(b) for b in by])
    seg = seg.select(
        "_p",
        *[F.col(quoted(b)).alias(f"_g{i}") for i, b in enumerate(by)],
        "_first",
        F.coalesce(F.sum("_n").over(w_by.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.sum("_n").over(w_by).alias(group_rows),
    )
    cond = tagged["_p"] == seg["_p"]
    for i, b in enumerate(by):
        cond = cond & tagged[quoted(b)].eqNullSafe(seg[f"_g{i}"])
    # one row per partition and group that it touches
    joined = tagged.join(bounded_broadcast(seg), cond, "inner")
    return joined.select(
        *[tagged[quoted(c)] for c in df.columns],
        (F.col("_before") + F.col("_i") - F.col("_first") + 1).alias(row_number),
        F.col(group_rows),
    )


def first_rows(df: DataFrame, count: int) -> DataFrame:
    """The first ``count`` rows by the first column, then each further one, ascending with NULLs first.

    The first column alone decides where the last of these rows can lie: that value is found first, from
    this column only, and becomes a filter that reaches the scan. So the other columns are read and
    compared only for rows up to it, ties included.
    """
    order = [F.col(quoted(c)).asc_nulls_first() for c in df.columns]
    lead = F.col(quoted(df.columns[0]))
    last = df.select(lead.alias("_v")).orderBy(order[0]).limit(count).agg(F.count(F.lit(1)).alias("n"), F.count("_v").alias("filled"), F.max("_v").alias("v")).first()
    if last["n"] == count and count > 0:
        low = lead.isNull()
        df = df.where(low | (lead <= F.lit(last["v"]).cast(df.schema[0].dataType)) if last["filled"] else low)
    return df.orderBy(*order).limit(count)
