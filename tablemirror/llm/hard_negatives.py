"""Hard negatives for contrastive training, mined with exact integer scores.

Scores are inner products of vectors rounded to integers. They are computed in a residue number system:
one float32 matrix product per small prime, exact because no sum of products of residues reaches
2^24, from which Chinese remaindering rebuilds the signed score. As many primes are used as the
largest possible score of a block needs, so components may have any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablemirror.llm.scratch import stored
from tablemirror.llm.vectors import compare_blocks, matrix, usable

#: Sums of products below this are exact in float32.
EXACT = 1 << 24
#: Anchors scored at once within a block.
ANCHORS_AT_ONCE = 256


@cache
def primes_below(limit: int, product: int) -> tuple[int, ...]:
    """The largest primes below ``limit`` whose product exceeds ``product``."""
    found, covered = [], 1
    for n in range(limit - 1, 1, -1):
        if all(n % p for p in range(2, int(n**0.5) + 1)):
            found.append(n)
            covered *= n
            if covered > product:
                return tuple(found)
    raise ValueError(f"vectors are too long or too large: primes below {limit} do not cover scores up to {product}")


def residues(vectors: np.ndarray, prime: int) -> np.ndarray:
    """Whole numbers modulo ``prime``, nearest to zero, as float32."""
    rest = np.fmod(vectors, prime)  # exact for doubles of any size
    return (rest - prime * np.rint(rest / prime)).astype(np.float32)


class ResidueProducts:
    """Exact inner products of one matrix of whole numbers (as doubles) with others of its width."""

    #: Columns per float32 product; longer vectors are multiplied piece by piece.
    WIDTH = 1024

    def __init__(self, left: np.ndarray, right: np.ndarray):
        size = left.shape[1]
        largest = [int(np.abs(m).max(initial=0)) for m in (left, right)]
        # residues are at most prime / 2 in size
        limit = int(2 * (EXACT / max(1, min(size, self.WIDTH))) ** 0.5)
        self.bound = size * largest[0] * largest[1]
        self.primes = primes_below(limit, 2 * self.bound)
        self.right = [residues(right, p) for p in self.primes]

    def scores(self, left: np.ndarray) -> np.ndarray:
        """Signed scores as 64-bit integers; an error if one does not fit."""
        wide = self.bound >= 1 << 60
        total = np.zeros((len(left), len(self.right[0])), object if wide else np.int64)
        digits, radix = [], 1
        for k, prime in enumerate(self.primes):
            a, b = residues(left, prime), self.right[k]
            rest = np.zeros(total.shape, np.int64)
            for start in range(0, left.shape[1], self.WIDTH):
                rest += (a[:, start : start + self.WIDTH] @ b[:, start : start + self.WIDTH].T).astype(np.int64)
            # mixed radix digit: what is missing from the digits so far, divided by the product of their primes
            known, step = np.zeros(total.shape, np.int64), 1
            for digit, earlier in zip(digits, self.primes):
                known = (known + digit * step) % prime
                step = step * earlier % prime
            digit = (rest - known) % prime * pow(step, -1, prime) % prime
            # a negative score has the largest digits; taken around zero, the last terms stay within the bound
            digit = np.where(digit > prime // 2, digit - prime, digit)
            digits.append(digit)
            total = total + (digit.astype(object) if wide else digit) * radix
            radix *= prime
        if wide and (np.abs(total) >= 1 << 63).any():
            raise OverflowError("a score does not fit 64 bits")
        return total.astype(np.int64)


def _rows(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Table]:
    """Ids, labels and rounded vectors of a block by ascending id, and the block in that order."""
    table = table.sort_by("id")
    return table["id"].to_numpy(), table["label"].to_numpy(), np.floor(matrix(table, "vector")), table


def _ranked(left: tuple, right: tuple) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per row of the left side: its position, the right side's positions from the highest score
    down (ties by id), and the scores in that order."""
    products = ResidueProducts(left[2], right[2])
    for start in range(0, len(left[0]), ANCHORS_AT_ONCE):
        scores = products.scores(left[2][start : start + ANCHORS_AT_ONCE])
        order = np.argsort(-scores, axis=1, kind="stable")
        for i, (row, ranked) in enumerate(zip(scores, order), start):
            yield i, ranked, row[ranked]


def _positives(k: int):
    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int]] = []
        if len(left) and len(right):
            anchors, others = _rows(left), _rows(right)
            for i, ranked, scores in _ranked(anchors, others):
                kept = np.flatnonzero(others[0][ranked[: k + 1]] != anchors[0][i])[:k]
                found += [(anchors[0][i], others[0][ranked[j]], scores[j]) for j in kept]
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), np.array(found, np.int64).reshape(-1, 3).T)))

    return compare


def _negatives(count: int, low: int, high: int):
    names = ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple[int, ...]] = []
        if len(left) and len(right):
            anchors, others = _rows(left), _rows(right)
            positives = anchors[3]["positives"].to_pylist()
            for i, ranked, scores in _ranked(anchors, others):
                different = others[1][ranked] != anchors[1][i]
                ids, scores = others[0][ranked[different]], scores[different]
                for p in positives[i]:
                    own = p["positive_score"]
                    # 100 * score <= high * own, in whole numbers of any size
                    first = np.searchsorted(-scores, -(high * own // 100))
                    for j in range(first, min(first + count, len(scores))):
                        if 100 * int(scores[j]) < low * own:
                            break
                        found.append((anchors[0][i], p["positive_id"], own, ids[j], scores[j]))
        return pa.table(dict(zip(names, np.array(found, np.int64).reshape(-1, 5).T)))

    return compare


def mine_hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256
) -> DataFrame:
    """For each anchor and each of its best positives, the highest scoring rows of another label
    within ``low`` to ``high`` percent of the positive's score.

    Both frames hold ``vec_id``, ``label`` and ``embedding``; components count as floor(scale * x).
    Positives are the anchor's ``positives`` best other rows of its label. Returns anchor_id, positive_id,
    rank (from 1), negative_id, positive_score and negative_score; ties go to the smaller vec_id, and a
    positive without a row in its window gives none. Rows with a null id, label or vector, an empty vector, or
    null or non-finite components take no part; vectors are compared with those of their own length.
    Of rows with one vec_id, the first by label and vector counts. Other columns are ignored.

    Anchors meet all rows in blocks of both sides: first those of their label, then, with the scores
    of their positives known, all of them.
    """

    def rounded(df: DataFrame) -> DataFrame:
        whole = F.transform("embedding", lambda x: x.cast("double") * scale)
        kept = df.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable("embedding"))
        rows = kept.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.size("embedding").alias("length"), whole.alias("vector"))
        if rows.groupBy("id").count().where("count > 1").isEmpty():
            return rows
        return rows.groupBy("id").agg(F.min(F.struct("label", "vector", "length")).alias("first")).select("id", "first.label", "first.length", "first.vector")

    def best(found: DataFrame, keys: list[str], score: str, tie: str, count: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), tie)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    left, right = rounded(anchors), rounded(vectors)
    near = compare_blocks(left, right, ["length", "label"], _positives(positives), "anchor_id bigint, positive_id bigint, positive_score bigint")
    near = best(near, ["anchor_id"], "positive_score", "positive_id", positives)
    chosen = stored(near.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")), "positives")
    with_positives = left.join(chosen, F.col("id") == F.col("anchor_id")).drop("anchor_id")
    schema = "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint"
    found = compare_blocks(with_positives, right, ["length"], _negatives(negatives, low, high), schema)
    mined = best(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return mined.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
