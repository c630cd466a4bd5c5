"""Connected components of a large graph by alternating stars.

Each round joins every node to the smallest node it knows of, which halves paths; the result is a
star around each component's smallest node. Smallest neighbours are found by partial aggregation
and joined back, so a node with very many links is never gathered in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemirror.llm.scratch import stored


def _forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each batch of links by a star per component that the batch alone shows."""
    for batch in batches:
        parent: dict[int, int] = {}

        def root(x: int, parent: dict[int, int] = parent) -> int:
            while (up := parent.setdefault(x, x)) != x:
                parent[x] = x = parent[up]
            return x

        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
        links = [(x, r) for x in parent if (r := root(x)) != x]
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Join each node's larger (or smaller) neighbours to the smallest node among them and itself.
    ``links`` go from the larger node ``a`` to the smaller ``b``."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else links
    least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select("node", F.least("least", "node").alias("least"))
    if large:
        # links to larger neighbours of a node move to its least neighbour
        moved = links.select(F.col("b").alias("node"), F.col("a").alias("far")).join(least, "node").select(F.col("far").alias("a"), F.col("least").alias("b"))
    else:
        joined = links.select(F.col("a").alias("node"), F.col("b").alias("near")).join(least, "node")
        moved = joined.select(F.col("near").alias("a"), F.col("least").alias("b")).unionByName(least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """From links (a, b: long) to (node, component), where component is the smallest node reachable.

    Smallest nodes themselves, and nodes without links to others, are left out. Repeated links, links in
    both directions and links of a node to itself do no harm; those with a null are ignored.
    """
    pairs = links.where("a <> b").select(F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b"))
    links, before = stored(pairs.mapInArrow(_forests, "a bigint, b bigint"), "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        links, before = stored(_star(_star(links, large=True), large=False), "links"), state
