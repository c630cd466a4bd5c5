"""Toxicity scores of texts by weak supervision.

Words and word beginnings that mark toxic texts are collected from labelled ones. Each of them is a
voter, as are some patterns of writing and the given label itself. A generative model estimates how
often each voter fires on toxic and on clean texts, and how much the voters repeat each other. Its
posterior labels train a linear classifier, which scores every text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemirror.functions.text import quoted
from tablemirror.llm.scratch import stored

WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the word beginnings that can be terms; a whole word is a term with a closing '$'.
BEGINNINGS = range(3, 9)
#: Ways of writing that may go with toxic texts: shouting, repeated exclamation marks, masked words.
PATTERNS = [re.compile(p) for p in (r"\b[A-ZÀ-Þ]{4,}\b", r"!!", r"\w[*#@$%]+\w")]
#: Terms in the lexicon at most, labelled toxic texts that must hold each, and how much likelier those are to hold it.
LEXICON_TERMS, LEAST_TEXTS, LEAST_LIFT = 400, 3, 4
#: A term or pattern votes if it makes up one word in this many.
VOTE_WORDS = 250

#: Correlation within a label from which two voters count as one.
CORRELATED = 0.3
#: Share of words in percent beyond which more of a term tells no more.
MOST_PERCENT = 5.0


@lru_cache(maxsize=1 << 16)
def terms(word: str) -> tuple[str, ...]:
    return (*[word[:n] for n in BEGINNINGS if n <= len(word)], word + "$")


def word_counts(text: str | None) -> Counter:
    return Counter(WORD.findall((text or "").lower()))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows_per_class: int) -> DataFrame:
    """At most ``rows_per_class`` texts labelled toxic and as many labelled clean, chosen by a hash of the id.

    ``labels`` holds doc_id and toxic (0 or 1). Returns doc_id, text, toxic and class_rows, the labels of that class.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sizes = known.groupBy("toxic").agg(F.count("*").alias("class_rows"))
    first = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class) for c in (0, 1)]
    chosen = first[0].unionByName(first[1]).join(F.broadcast(sizes), "toxic")
    # two classes of bounded size
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per term, how many of the task's toxic and clean texts hold it."""
    counts = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            counts[toxic].update({t for w in word_counts(text) for t in terms(w)})
    found = list(counts[0] | counts[1])
    clean, toxic = (pa.array([c[t] for t in found], pa.int64()) for c in counts)
    yield pa.record_batch({"term": pa.array(found, pa.string()), "clean": clean, "toxic": toxic})


def toxic_terms(sample: DataFrame) -> list[str]:
    """The lexicon: terms that labelled toxic texts hold far more often than clean ones, the surest first."""
    sizes = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    held = sample.select("text", "toxic").mapInArrow(_count_terms, "term string, clean bigint, toxic bigint")
    held = held.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where(F.col("toxic") >= LEAST_TEXTS)
    lift = (F.col("toxic") / (toxic + 1)) / ((F.col("clean") + 0.5) / (clean + 1))
    best = held.withColumn("lift", lift).where(F.col("lift") >= LEAST_LIFT).orderBy(F.desc(F.col("toxic") * F.log("lift")), "term").limit(LEXICON_TERMS)
    return [r["term"] for r in best.collect()]


@dataclass
class Lexicon:
    """Turns a text into percentages of its words, one per term and pattern."""

    terms: list[str]

    def __post_init__(self):
        self.places = {t: i for i, t in enumerate(self.terms)}
        self.hits = lru_cache(maxsize=1 << 17)(self._hits)

    def __reduce__(self):
        return Lexicon, (self.terms,)

    def _hits(self, word: str) -> tuple[int, ...]:
        return tuple(self.places[t] for t in terms(word) if t in self.places)

    def shares(self, text: str | None) -> dict[int, float]:
        """Per term and pattern that occurs, its share of the words in percent."""
        text, found, words = text or "", Counter(), 0
        for word in WORD.findall(text.lower()):
            words += 1
            for i in self.hits(word):
                found[i] += 1
        for i, pattern in enumerate(PATTERNS, len(self.terms)):
            if count := sum(1 for _ in pattern.finditer(text)):
                found[i] = min(count, words)
        return {i: 100 * n / words for i, n in found.items() if words}


def merged_voters(votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """One voter per group of voters that fire together among texts of one label: any of them firing.

    So the many forms of one word, or a word and its beginnings, count as one piece of evidence.
    """
    rest = votes - np.stack([votes[labels == c].mean(axis=0) if (labels == c).any() else votes[0] for c in (0, 1)])[labels]
    spread = np.sqrt((rest**2).sum(axis=0)) + 1e-9
    together = np.abs(rest.T @ rest / spread[:, None] / spread) >= CORRELATED
    np.fill_diagonal(together, True)
    group = np.arange(len(together))
    while (lower := np.array([group[row].min() for row in together], int)).tolist() != group.tolist():
        group = lower
    return np.column_stack([votes[:, group == g].max(axis=1) for g in np.unique(group)])


def posterior_labels(votes: np.ndarray, given: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Probability of being toxic for every row of ``votes`` (0 or 1, a column per voter), by
    expectation maximisation.

    The ``given`` labels (0 or 1) are one more voter, with errors of its own, and count as half of what
    is known about the classes when the voters' rates are estimated, so that the classes keep their meaning.
    """
    belief = given.astype(float)
    # wrong labels make voters look alike, so these are merged again once the labels are corrected
    for labels in (lambda: given, lambda: (belief > 0.5).astype(int)):
        voters = np.column_stack([merged_voters(votes.astype(float), labels()), given]).astype(float)
        for _ in range(rounds):
            known = (given + belief) / 2
            toxic = (voters.T @ known + 0.5) / (known.sum() + 1)
            clean = (voters.T @ (1 - known) + 0.5) / ((1 - known).sum() + 1)
            prior = known.mean() / (1 - known.mean())
            evidence = voters @ np.log(toxic / clean) + (1 - voters) @ np.log((1 - toxic) / (1 - clean))
            belief = 1 / (1 + np.exp(-np.clip(np.log(prior) + evidence, -30, 30)))
    return belief


def linear_weights(features: np.ndarray, target: np.ndarray, importance: np.ndarray, ridge: float = 0.005, rounds: int = 25) -> np.ndarray:
    """Logistic regression on probabilities by Newton steps; the last weight is the intercept."""
    x = np.column_stack([features, np.ones(len(features))])
    penalty = np.full(x.shape[1], ridge * importance.sum() / len(x))
    penalty[-1] = 1e-6
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (importance * (guess - target)) + penalty * weights
        curve = (x * (importance * np.maximum(guess * (1 - guess), 1e-6))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        weights -= step * min(1, 5 / (np.abs(step).max() + 1e-12))
    return weights


@dataclass
class Model:
    lexicon: Lexicon
    weights: list[float]

    def score(self, text: str | None) -> float:
        total = self.weights[-1] + sum(self.weights[i] * min(share, MOST_PERCENT) for i, share in self.lexicon.shares(text).items())
        return 1 / (1 + np.exp(-min(max(total, -30), 30)))


def fit(sample: DataFrame) -> Model:
    """Learn from a sample as :func:`labelled_sample` returns it.

    Only shares of words reach the Spark driver, not texts. Without texts of both classes every text scores 0.
    """
    sample = stored(sample, "labelled-texts")
    lexicon = Lexicon(toxic_terms(sample))
    width = len(lexicon.terms) + len(PATTERNS)

    def shares(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [lexicon.shares(t) for t in batch["text"].to_pylist()]
            yield pa.record_batch({
                "places": pa.array([list(f) for f in found], pa.list_(pa.int32())),
                "shares": pa.array([list(f.values()) for f in found], pa.list_(pa.float64())),
                "toxic": batch["toxic"], "class_rows": batch["class_rows"],
            })

    rows = sample.select("text", "toxic", "class_rows").mapInArrow(shares, "places array<int>, shares array<double>, toxic int, class_rows bigint").collect()
    given = np.array([r["toxic"] for r in rows])
    if len(set(given)) < 2:
        return Model(lexicon, [0.0] * width + [-30.0])
    features = np.zeros((len(rows), width))
    for line, r in zip(features, rows):
        line[r["places"]] = np.minimum(r["shares"], MOST_PERCENT)
    labels = posterior_labels(features >= 100 / VOTE_WORDS, given)
    # classes count by their size among all labels, not in the sample
    importance = np.array([r["class_rows"] for r in rows]) / np.bincount(given)[given]
    return Model(lexicon, linear_weights(features, labels, importance / importance.mean()).tolist())


def score_texts(docs: DataFrame, model: Model, columns: list[str], name: str = "score") -> DataFrame:
    """``columns`` of every row with ``name``, the probability of its ``text`` being toxic.

    Null texts and texts without letters score as texts without toxic words do. A column of that name is replaced.
    """
    kept = [c for c in columns if c != name]
    schema = docs.select(*[quoted(c) for c in kept]).schema.add(name, "double")

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([model.score(t) for t in batch.column(batch.num_columns - 1).to_pylist()], pa.float64())
            yield pa.record_batch([*batch.columns[:-1], found], names=[*kept, name])

    return docs.select(*[quoted(c) for c in kept], F.col("text").alias("_text")).mapInArrow(scored, schema)
