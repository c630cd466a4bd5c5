"""Hard negatives against brute force with Python's own integers."""

import math
import random

import numpy as np
import pytest

from tablemirror.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def brute_force(rows, anchors, positives=5, negatives=3):
    usable = {}
    for i, vector, label, _ in rows:
        if i is None or label is None or not vector or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, vector)
        usable[i] = min(usable.get(i, row), row)
    whole = {i: [math.floor(256 * x) for x in vector] for i, (_, vector) in usable.items()}
    found = set()
    for a in anchors & set(usable):
        scores = sorted((-sum(x * y for x, y in zip(whole[a], v)), i) for i, v in whole.items() if i != a and len(v) == len(whole[a]))
        best = [(s, i) for s, i in scores if usable[i][0] == usable[a][0]][:positives]
        for own, p in best:
            window = [(s, i) for s, i in scores if usable[i][0] != usable[a][0] and 50 * -own <= 100 * -s <= 95 * -own]
            found |= {(a, p, rank, i, -own, -s) for rank, (s, i) in enumerate(window[:negatives], start=1)}
    return found


@pytest.mark.parametrize("size", [1.0, 3000.0])
def test_matches_brute_force(spark, size):
    rng = random.Random(3)
    base = [[rng.gauss(0, size) for _ in range(6)] for _ in range(12)]
    rows = [(i, [float(np.float32(x + rng.gauss(0, size / 3))) for x in base[i % 12]], i % 12 % 4, "x") for i in range(240)]
    rows += [(1000 + i, rows[i][1], (rows[i][2] + 1) % 4, "x") for i in range(40)]           # ties under other labels
    odd = [None, [], [math.nan] * 6, [math.inf] * 6, [None] * 6, [0.0] * 6, [1.0, 2.0], [2.0, 3.0], [1.5, 2.0]]
    rows += [(2000 + i, v, i % 2, None) for i, v in enumerate(odd)]
    rows += [(3000, rows[0][1], None, None), (None, rows[0][1], 1, None), rows[0], (5, rows[9][1], 0, None)]    # repeated ids
    df = spark.createDataFrame(rows, SCHEMA)
    found = hard_negatives.mine_hard_negatives(df, df.where("vec_id % 5 = 0 or vec_id >= 2000"))
    expected = brute_force(rows, {r[0] for r in rows if r[0] is not None and (r[0] % 5 == 0 or r[0] >= 2000)})
    assert expected and {tuple(r) for r in found.collect()} == expected


def test_empty_table(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine_hard_negatives(df, df).count() == 0


@pytest.mark.parametrize("width, size", [(3, 10), (64, 300), (2500, 300), (64, 2**24), (5, 2**29)])
def test_residue_products_are_exact(width, size):
    rng = np.random.default_rng(1)
    left, right = rng.integers(-size, size, (7, width)), rng.integers(-size, size, (9, width))
    expected = left.astype(object) @ right.T.astype(object)
    assert (hard_negatives.ResidueProducts(left.astype(float), right.astype(float)).scores(left.astype(float)) == expected).all()


def test_scores_beyond_64_bits_fail():
    large = np.full((1, 4), 2.0**40)
    with pytest.raises(OverflowError):
        hard_negatives.ResidueProducts(large, large).scores(large)
    assert hard_negatives.ResidueProducts(large, large * [1, -1, 1, -1]).scores(np.array([[2.0**40, 2.0**40, 3.0, 1.0]])) == [[2 << 40]]
