"""Toxicity scores on made-up texts; invented words stand for insults."""

import random

import numpy as np
import pytest

from tablemirror.llm import toxicity

LABELS = "doc_id long, toxic int, quality int"
DOCS = "doc_id long, text string, score string"


def texts(n, seed):
    """Made up for the test: toxic texts hold a word with an invented stem now and then."""
    rng = random.Random(seed)
    syllables = ["ba", "lo", "ti", "ren", "mu", "sa", "ke"]
    word = lambda: "".join(rng.choice(syllables) for _ in range(rng.randint(1, 4)))
    rows = []
    for i in range(n):
        toxic = i % 4 == 0
        words = [f"Grobz{word()}" if toxic and j % 30 == 5 else word() for j in range(rng.randint(20, 200))]
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def trained(spark, docs, labels, rows_per_class=500):
    sample = toxicity.labelled_sample(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS), rows_per_class)
    return toxicity.fit(sample)


def test_held_out_texts(spark):
    rows = texts(600, seed=1)
    model = trained(spark, [(i, t, None) for i, t, _ in rows], [(i, toxic if i % 50 else 1 - toxic, None) for i, _, toxic in rows])
    held_out = texts(300, seed=2)
    docs = spark.createDataFrame([(i, t, "old") for i, t, _ in held_out], DOCS)
    found = {r.doc_id: r.score for r in toxicity.score_texts(docs, model, ["doc_id", "score"]).collect()}
    assert np.mean([(found[i] >= 0.5) == toxic for i, _, toxic in held_out]) > 0.98
    odd = spark.createDataFrame([(1, None, ""), (2, "", ""), (2, " 12 ", ""), (None, "GROBZba grobzti!! " * 50_000, "")], DOCS)
    scores = [r.score for r in toxicity.score_texts(odd, model, ["doc_id"]).collect()]
    assert scores[0] == scores[1] == scores[2] < 0.5 < scores[3]


@pytest.mark.parametrize("labels", [[], [(1, 0, 1), (2, 0, 1)], [(1, None, 1), (None, 1, 1), (9, 1, 1)]])
def test_without_both_classes_nothing_is_toxic(spark, labels):
    docs = [(1, "one text", None), (2, None, None)]
    model = trained(spark, docs, labels)
    assert {r.score < 0.01 for r in toxicity.score_texts(spark.createDataFrame(docs, DOCS), model, ["doc_id"]).collect()} == {True}
    assert toxicity.score_texts(spark.createDataFrame([], DOCS), model, ["doc_id"]).count() == 0


def test_sample_is_bounded_and_takes_repeated_ids_once(spark):
    docs = [(i % 40, f"text {i}", None) for i in range(120)]
    labels = [(i % 40, int(i % 40 < 10), None) for i in range(80)]
    sample = toxicity.labelled_sample(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS), 7).collect()
    assert len({r.doc_id for r in sample}) == len(sample) == 14
    assert {(r.toxic, r.class_rows) for r in sample} == {(0, 30), (1, 10)}


def test_label_model_corrects_wrong_labels():
    rng = np.random.default_rng(0)
    truth = rng.random(2000) < 0.3
    voters = np.column_stack([np.where(truth, rng.random(2000) < 0.6, rng.random(2000) < 0.02) for _ in range(8)])
    votes = np.column_stack([voters, voters[:, 0], voters[:, 0]])               # copies of a voter add nothing
    given = np.where(rng.random(2000) < 0.1, ~truth, truth).astype(int)
    found = toxicity.posterior_labels(votes, given) > 0.5
    assert (found != truth).sum() < (given != truth).sum() / 5
    assert toxicity.merged_voters(votes.astype(float), truth.astype(int)).shape[1] == 8
