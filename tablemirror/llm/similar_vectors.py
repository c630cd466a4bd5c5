"""Exact range join of vectors by cosine: all pairs at or above a threshold.

On unit vectors the cosine is a Euclidean distance, so the triangle inequality holds. Pivots
drawn from the data split the space into cells; of two cells only those vectors are compared that lie
within the range of the border between them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemirror.llm.components import components
from tablemirror.llm.scratch import stored
from tablemirror.llm.vectors import blocks, matrix, meet, same, usable

#: Vectors per cell aimed at, and the most pivots (a bound on what every task holds).
CELL_ROWS = 8192
MOST_PIVOTS = 1024
#: Cosines this close to the threshold in single precision are computed again in double.
MARGIN = 1e-5
LAST = np.iinfo(np.int64).max


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cells_of(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Each vector's cell: its nearest pivot."""
    return (vectors @ pivots.T).argmax(axis=1)


def near_border(vectors: np.ndarray, own: np.ndarray, other: np.ndarray, distance: float) -> np.ndarray:
    """Which vectors of pivot ``own`` may have partners in the cell of pivot ``other``. A vector nearer to pivot p
    than to q is at least (d(x,q)^2 - d(x,p)^2) / (2 d(p,q)) from all vectors nearer to q."""
    between = np.linalg.norm(own - other)
    return vectors @ (own - other) <= between * (distance + 1e-9) + 1e-12


def least(close: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Per row of a table of links the smallest label among its partners."""
    parts = [np.where(close[i : i + 256], labels, LAST).min(axis=1) for i in range(0, len(close), 256)]
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def linked(x: np.ndarray, y: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of x and of y that may have a partner, as positions."""
    x, y = x.astype(np.float32), y.astype(np.float32)
    rows, columns = [np.zeros(0, np.int64)], np.zeros(len(y), bool)
    for start in range(0, len(x) if len(y) else 0, 512):
        cosine = x[start : start + 512] @ y.T
        some = np.flatnonzero(cosine.max(axis=1) >= threshold - MARGIN)
        columns |= (cosine[some] >= threshold - MARGIN).any(axis=0)
        rows.append(start + some)
    return np.concatenate(rows), np.flatnonzero(columns)


def links_of_block(x: np.ndarray, y: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows of x and y have a cosine of at least ``threshold``, in double precision."""
    cosine = x.astype(np.float32) @ y.astype(np.float32).T
    close = cosine >= threshold
    i, j = np.nonzero(np.abs(cosine - np.float32(threshold)) < MARGIN)
    close[i, j] = np.einsum("nd,nd->n", x[i], y[j]) >= threshold
    return close


def similar_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Per vector: vec_id, n_links (others with a cosine of at least ``threshold``), component_id (the
    smallest vec_id that links lead to) and kept (whether that is its own).

    Vectors that are null, zero or hold null or non-finite components have no links; vectors of
    different lengths never link. vec_id must identify rows. Identical vectors are compared once.
    """
    some = F.exists("embedding", lambda x: x != 0)
    kind = "float" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "double"
    good = vectors.where(usable("embedding") & some).select(F.col("vec_id").cast("long").alias("id"), F.transform("embedding", lambda x: (x + F.lit(0).cast(kind)).cast(kind)).alias("embedding"))
    groups = stored(good.groupBy("embedding").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    copies = good.join(groups.select("embedding", F.col("id").alias("first"), "copies"), "embedding").select("id", "first", "copies")
    n = groups.count()
    chosen = groups.orderBy(F.xxhash64("id"), "id").limit(max(1, min(MOST_PIVOTS, n // CELL_ROWS))).collect()
    pivots = {length: unit(np.array([r.embedding for r in chosen if len(r.embedding) == length])) for length in {len(r.embedding) for r in chosen}}
    distance = float(np.sqrt(2 - 2 * threshold))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            lengths = table["length"].to_numpy()
            for length in np.unique(lengths):
                part = table.filter(pa.array(lengths == length))
                home = cells_of(unit(matrix(part, "vector")), pivots[length]) if length in pivots else np.zeros(len(part))
                yield from part.append_column("cell", pa.array(home, pa.int32())).to_batches()

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        length, p, q = left["length"][0].as_py(), left["cell"][0].as_py(), right["cell"][0].as_py()
        a, b = left["id"].to_numpy(), right["id"].to_numpy()
        m, n = left["copies"].to_numpy(), right["copies"].to_numpy()
        x, y = unit(matrix(left, "vector")), unit(matrix(right, "vector"))
        twice = p == q and np.array_equal(a, b)  # a block and itself
        if p != q:
            own, other = pivots[length][p], pivots[length][q]
            i, j = near_border(x, own, other, distance), near_border(y, other, own, distance)
            x, a, m, y, b, n = x[i], a[i], m[i], y[j], b[j], n[j]
        rows, columns = linked(x, y, threshold)
        close, a, b = links_of_block(x[rows], y[columns], threshold), a[rows], b[columns]
        close[a[:, None] == b] = False
        links, back = close @ n[columns].astype(np.float64), m[rows].astype(np.float64) @ close
        labels, others, before = a, b, None
        while before is None or (before != labels).any():
            before = labels
            labels = np.minimum(labels, least(close, others))
            others = np.minimum(others, least(close.T, labels))
        found = pa.table({"id": np.concatenate([a, b]), "links": np.concatenate([links, back * (not twice)]).astype(np.int64), "label": np.concatenate([labels, others])})
        return found.filter(pa.array(np.concatenate([close.any(axis=1), close.any(axis=0)])))

    placed = groups.select("id", "copies", F.size("embedding").alias("length"), F.col("embedding").alias("vector"))
    placed = placed.mapInArrow(place, f"id bigint, copies bigint, length int, vector array<{kind}>, cell int")
    cells = blocks(placed, ["length", "cell"])
    once = F.struct("cell", "slice") <= F.struct("other_cell", "other_slice")
    found = stored(meet(cells, cells, same("length") & once, compare, "id bigint, links bigint, label bigint"), "vector-links")
    joined = components(found.select(F.col("id").alias("a"), F.col("label").alias("b")).unionByName(copies.select(F.col("id").alias("a"), F.col("first").alias("b"))))
    counts = copies.join(found.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links")), "first", "left")
    counts = counts.select("id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    everything = vectors.select(F.col("vec_id").cast("long").alias("vec_id"))
    result = everything.join(counts, everything.vec_id == counts.id, "left").join(joined, everything.vec_id == joined.node, "left")
    component = F.coalesce("component", "vec_id")
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
