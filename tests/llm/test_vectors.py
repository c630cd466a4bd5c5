"""Searches and joins of vectors against brute force."""

import math

import numpy as np
import pyarrow as pa

from tablemirror.llm import nearest_vectors, similar_vectors
from tablemirror.llm import vectors as blockwise

SCHEMA = "vec_id long, embedding array<float>, label int"


def vectors():
    rng = np.random.default_rng(0)
    base = rng.normal(size=(40, 8))
    rows = [base[i % 40] + rng.normal(size=8) * (0.1 if i > 60 else 0) for i in range(150)]
    odd = [None, [], [0.0] * 8, [math.nan] + [1.0] * 7, [math.inf] * 8, [None] + [1.0] * 7, [1.0, 2.0], [2.0, 4.0]]
    return [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], 1) for i, v in enumerate([*rows, *odd])]


def test_nearest_vectors(spark):
    rows = vectors()
    df = spark.createDataFrame(rows, SCHEMA)
    whole = {i: np.floor(256 * np.array(v, float)).astype(int) for i, v, _ in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    expected = set()
    for q in [i for i in whole if i % 10 == 0 or i > 150]:
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))[:5]
        expected |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores)}
    found = nearest_vectors.nearest_vectors(df, df.where("vec_id % 10 = 0 or vec_id > 150"))
    assert {tuple(r) for r in found.collect()} == expected


def test_nearest_vectors_with_large_components(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(np.float32(x)) for x in rng.normal(size=6) * (10.0 ** (i % 7))], 1) for i in range(60)] + [(99, [40_000.0] + [0.0] * 5, 1)]
    whole = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows}
    df = spark.createDataFrame(rows, SCHEMA)
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in nearest_vectors.nearest_vectors(df, df).collect()}
    for q in whole:
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        assert [found[q, n] for n in range(1, 6)] == [(i, -s) for s, i in scores]


def test_similar_vectors(spark, monkeypatch):
    monkeypatch.setattr(similar_vectors, "CELL_ROWS", 30)
    rows = vectors()
    unit = {i: np.array(v, float) / np.linalg.norm(v) for i, v, _ in rows if v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    links = {i: {j for j in unit if j != i and len(unit[j]) == len(v) and v @ unit[j] >= 0.95} for i, v in unit.items()}
    component = {i: i for i, *_ in rows}
    for _ in rows:
        for i, others in links.items():
            component[i] = min([component[i], *(component[j] for j in others)])
    expected = {(i, len(links.get(i, ())), component[i], component[i] == i) for i, *_ in rows}
    assert {tuple(r) for r in similar_vectors.similar_vectors(spark.createDataFrame(rows, SCHEMA)).collect()} == expected
    assert similar_vectors.similar_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_blocks_meet_without_a_shuffle(spark, monkeypatch):
    monkeypatch.setattr(blockwise, "SLICE_ROWS", 8)
    df = spark.range(90).selectExpr("id", "if(id < 30, 1, 2) AS cell")

    def pairs(left, right):
        a, b = np.meshgrid(left["id"].to_numpy(), right["id"].to_numpy())
        return pa.table({"a": a.ravel(), "b": b.ravel()})

    met = blockwise.compare_blocks(df.where("id % 3 = 0"), df, ["cell"], pairs, "a long, b long")
    assert "Exchange" not in met._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, met.collect())) == [(a, b) for a in range(0, 90, 3) for b in range(90) if (a < 30) == (b < 30)]
