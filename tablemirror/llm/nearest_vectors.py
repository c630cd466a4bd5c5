"""Exact top-k search by inner product with a vector-approximation file.

Vectors are rounded down to integers, and these to cells ``CELL`` wide, an eighth of the size of
the numbers themselves. A scan over the cells bounds every score from both sides; exact vectors are then read
from the highest upper bound down, until the kth best score is no lower than any bound left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablemirror.llm.hard_negatives import ResidueProducts
from tablemirror.llm.vectors import compare_blocks, matrix, usable

#: Width of a cell in each dimension.
CELL = 4
#: Doubles hold sums below this exactly; blocks that may exceed it are scored in residues.
EXACT = 1 << 53
#: Queries scored in residues at once.
QUERIES_AT_ONCE = 64
RESULT = "query_id bigint, vec_id bigint, score bigint"


def approximate(vectors: np.ndarray) -> np.ndarray:
    """The cell of every component, in the smallest type that holds them."""
    cells = vectors // CELL
    return cells.astype(np.int8 if len(cells) == 0 or np.abs(cells).max() < 128 else np.int32)


def best_of_block(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per query its k highest scores among ``vectors``, ties to the smaller id, without itself:
    positions of queries and vectors, and scores."""
    cells = approximate(vectors)
    peak = float(np.abs(queries).max(initial=0)) * float(np.abs(cells.astype(np.int64)).max(initial=0)) * queries.shape[1] * CELL
    kind = np.float32 if peak < 1 << 24 else np.float64
    upper = CELL * (queries.astype(kind) @ cells.T.astype(kind)) + ((CELL - 1) * np.maximum(queries, 0).sum(axis=1))[:, None]
    rows, columns, scores = [], [], []
    for i in range(len(queries)):
        bound = upper[i]
        bound[ids == own[i]] = -np.inf
        read, left = 8 * k, len(ids) - int((ids == own[i]).sum())
        while True:
            read = min(read, left)
            if read < len(ids):
                top = np.argpartition(-bound, read)[: read + 1]
                top = top[np.argsort(-bound[top], kind="stable")]
                top, rest = top[:read], bound[top[read]]
            else:
                top, rest = np.arange(len(ids)), -np.inf
            exact = vectors[top] @ queries[i]
            order = np.lexsort((ids[top], -exact))[:k]
            if read == left or (len(order) == k and exact[order[-1]] > rest):
                break
            read *= 4
        rows.append(np.full(len(order), i))
        columns.append(top[order])
        scores.append(exact[order])
    return tuple(np.concatenate(x).astype(np.int64) if x else np.zeros(0, np.int64) for x in (rows, columns, scores))


def best_of_large(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """:func:`best_of_block` for components of any size. A score that needs over 64 bits is an error."""
    products, found = ResidueProducts(queries, vectors), []
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        for i, scores in enumerate(products.scores(queries[start : start + QUERIES_AT_ONCE]), start):
            order = np.lexsort((ids, -scores))
            best = order[ids[order] != own[i]][:k]
            found.append(np.stack([np.full(len(best), i), best, scores[best]]))
    return tuple(np.concatenate(found, axis=1))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """For each query its ``k`` highest integer inner products with other vectors.

    Both frames hold ``vec_id`` and ``embedding``; components count as floor(scale * x). Returns
    query_id, rank from 1, vec_id and score; ties go to the smaller vec_id. Vectors that are null
    or hold null or non-finite components take no part, and vectors are compared with those of their own length only.
    """

    def rounded(df: DataFrame) -> DataFrame:
        scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
        return df.where(usable("embedding")).select(F.col("vec_id").alias("id"), F.size("embedding").alias("length"), scaled.alias("vector"))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        if not (len(left) and len(right)):
            return pa.table({n: pa.array([], pa.int64()) for n in ("query_id", "vec_id", "score")})
        own, ids = left["id"].to_numpy(), right["id"].to_numpy()
        queries, others = np.floor(matrix(left, "vector")), np.floor(matrix(right, "vector"))
        # bounds add up to a cell's width to each component
        peak = (np.abs(queries).max() + CELL) * (np.abs(others).max() + CELL) * queries.shape[1]
        i, j, score = (best_of_block if peak < EXACT else best_of_large)(queries, own, others, ids, k)
        return pa.table({"query_id": own[i], "vec_id": ids[j], "score": score})

    found = compare_blocks(rounded(queries), rounded(vectors), ["length"], compare, RESULT)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
