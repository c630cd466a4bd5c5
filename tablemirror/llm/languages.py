"""Language identification by a linear-chain conditional random field over words.

Each word gets a score per language from its affixes, its letter trigrams and, if it is frequent,
itself (the lexicon); learned transitions say how readily text switches language. The
forward-backward algorithm turns both into a probability per word and language, so text that
mixes languages is labelled word by word, and a document by the mean over its words.

Long documents are cut into runs of ``RUN`` words whose effect on the chain is a small matrix.
Multiplying these gives the exact messages at the cuts, and all runs of a batch go together.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablemirror.llm.worker_cache import held

UNDETERMINED = "und"
RUN = 64
#: Words kept per worker (about 50 MB); a full cache starts afresh, which costs time only.
CACHED_WORDS = 300_000
#: Documents labelled at once.
SLICE = 250
#: A word speaks at most this strongly (as a log-ratio) against a language.
STRONGEST = 8.0
RESULT = "lang_pred string, score double, spans array<struct<first_word:int,n_words:int,lang:string>>"


def letters(word: str) -> str:
    return (word if word.isalpha() else "".join(filter(str.isalpha, word))).lower()


def word_features(word: str) -> list[str]:
    """Affixes up to three letters, inner trigrams and the word itself; ``word`` is letters only."""
    marked = f"<{word}>"
    return [marked, marked[:2], marked[:3], marked[-2:], marked[-3:], *[marked[i : i + 4] for i in (0, len(marked) - 4) if len(marked) > 5], *[word[i : i + 3] for i in range(len(word) - 2)]]


@dataclass
class Model:
    """Weights of a fitted field: a row per feature, and transitions from row to column."""

    langs: list[str]
    rows: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, words: list[str]) -> np.ndarray:
        """Emission log-scores of words (letters only); unknown features count nothing."""
        flat, begins, get = [], [], self.rows.get
        for word in words:
            begins.append(len(flat))
            flat.append(0)
            flat.extend([r for f in word_features(word) if (r := get(f))])
        return np.add.reduceat(self.weights[flat], begins, axis=0) if words else np.zeros((0, len(self.langs)))


def potentials(scores: np.ndarray) -> np.ndarray:
    return np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -STRONGEST))


def marginals(emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray, forward: np.ndarray | None = None) -> np.ndarray:
    """Forward-backward over many chains laid end to end. ``emissions`` has a row of potentials
    per word, ``lengths`` the words per chain (none empty). Returns probabilities per word;
    ``forward`` takes the forward messages if given."""
    k, chains = emissions.shape[1], len(lengths)
    runs = -(-lengths // RUN)
    first_run = np.cumsum(runs) - runs
    chain = np.repeat(np.arange(chains), runs)
    place = np.arange(len(chain)) - first_run[chain]
    begin = (np.cumsum(lengths) - lengths)[chain] + place * RUN
    size = np.minimum(RUN, lengths[chain] - place * RUN)

    order = np.argsort(-size, kind="stable")
    begin, active = begin[order], np.searchsorted(-size[order], -np.arange(RUN), side="left")
    steps = int(size.max())
    effect = np.broadcast_to(np.eye(k), (len(chain), k, k)).copy()
    if chains < len(chain):
        for t in range(steps):
            n = active[t]
            effect[:n] = (effect[:n].reshape(-1, k) @ transitions).reshape(n, k, k) * emissions[begin[:n] + t][:, None]
    by_run = np.empty_like(effect)
    by_run[order] = effect

    ahead, behind = np.full((len(chain), k), 1 / k), np.full((len(chain), k), 1 / k)
    longest = np.argsort(-runs, kind="stable")
    still = np.searchsorted(-runs[longest], -np.arange(int(runs.max()) + 1), side="left")
    for r in range(1, int(runs.max())):
        at = first_run[longest[: still[r]]] + r
        x = np.einsum("ni,nij->nj", ahead[at - 1], by_run[at - 1])
        ahead[at] = x / x.sum(axis=1, keepdims=True)
    for r in range(int(runs.max()) - 2, -1, -1):
        at = first_run[longest[: still[r + 1]]] + r
        x = np.einsum("nij,nj->ni", by_run[at + 1], behind[at + 1])
        behind[at] = x / x.sum(axis=1, keepdims=True)

    out = np.empty_like(emissions)
    x = ahead[order]
    for t in range(steps):
        n = active[t]
        x[:n] = (x[:n] @ transitions) * emissions[begin[:n] + t]
        out[begin[:n] + t] = x[:n]
    if forward is not None:
        forward[:] = out
    y = behind[order]
    for t in range(steps - 1, -1, -1):
        at = begin[: active[t]] + t
        out[at] *= y[: len(at)]
        y[: len(at)] = (emissions[at] * y[: len(at)]) @ transitions.T
    return out / out.sum(axis=1, keepdims=True)


def fit(samples: list[tuple[str, str]], seed: int = 0, span: int = 24, chain: int = 96, rounds: int = 30) -> Model:
    """Learn from (text, language) pairs by maximum likelihood.

    Documents are labelled as wholes, so switches are taught by chains put together from spans of
    ``span`` words of documents drawn at random. Adaptive gradient steps over all chains at once.
    """
    langs = sorted({lang for _, lang in samples})
    spans = [(words[i : i + span], langs.index(lang)) for text, lang in samples for words in [[w for w in map(letters, text.split()) if w]] for i in range(0, len(words), span)]
    order = np.random.default_rng(seed).permutation(len(spans))
    words = [w for i in order for w in spans[i][0]]
    truth = np.array([spans[i][1] for i in order for _ in spans[i][0]], np.int64)
    distinct = {w: i for i, w in enumerate(dict.fromkeys(words))}
    counts = Counter(f for w in words for f in word_features(w))
    rows = {f: i + 1 for i, f in enumerate(sorted(f for f, c in counts.items() if c >= 3))}
    model = Model(langs, rows, np.zeros((len(rows) + 1, len(langs))), np.full((len(langs),) * 2, 1 / max(1, len(langs))))
    if len(langs) < 2:
        return model
    pairs = [(i, r) for w, i in distinct.items() for f in word_features(w) if (r := rows.get(f))]
    of_word, of_row = (np.array(x, np.int64) for x in zip(*pairs, strict=True))
    at = np.array([distinct[w] for w in words])
    lengths = np.full(-(-len(words) // chain), chain)
    lengths[-1] -= lengths.sum() - len(words)
    observed = np.eye(len(langs))[truth]
    inner = np.ones(len(words) - 1, bool)
    inner[np.cumsum(lengths)[:-1] - 1] = False
    switches = np.zeros_like(model.transitions)
    np.add.at(switches, (truth[:-1][inner], truth[1:][inner]), 1)
    model.transitions = (switches + 1) / (switches + 1).sum(axis=1, keepdims=True)
    squares, log_transitions, transition_squares = np.full_like(model.weights, 1e-6), np.log(model.transitions), np.full_like(switches, 1e-6)
    for _ in range(rounds):
        scores = np.stack([np.bincount(of_word, model.weights[of_row, c], len(distinct)) for c in range(len(langs))], axis=1)
        emissions = potentials(scores)[at]
        forward = np.empty_like(emissions)
        expected = marginals(emissions, model.transitions, lengths, forward)
        error = np.stack([np.bincount(at, (observed - expected)[:, c], len(distinct)) for c in range(len(langs))], axis=1)
        gradient = np.stack([np.bincount(of_row, error[of_word, c], len(rows) + 1) for c in range(len(langs))], axis=1) - 0.05 * model.weights
        squares += gradient**2
        model.weights += 0.2 * gradient / np.sqrt(squares)
        before, after = forward[:-1][inner], expected[1:][inner]
        pair = model.transitions * (before.T @ (after / (before @ model.transitions)))
        gradient = (switches - pair) / len(words)
        transition_squares += gradient**2
        log_transitions += 0.05 * gradient / np.sqrt(transition_squares)
        model.transitions = np.maximum(np.exp(log_transitions), 1e-4)
        model.transitions /= model.transitions.sum(axis=1, keepdims=True)
    return model


def labelled_sample(docs: DataFrame, usable: Column, per_lang: int) -> list[tuple[str, str]]:
    """At most ``per_lang`` whole texts of each language among the ``usable`` rows, chosen by a
    hash of doc_id: the ids are picked first, so only chosen texts are moved."""
    hashed = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    labelled = docs.where(usable & F.col("lang").isNotNull() & F.col("text").isNotNull())
    chosen = labelled.select("doc_id", "lang").withColumn("_place", F.row_number().over(hashed)).where(F.col("_place") <= per_lang)
    ids = [row.doc_id for row in chosen.select("doc_id").distinct().collect()]
    return [(row.text, row.lang) for row in labelled.where(F.col("doc_id").isin(ids)).select("doc_id", "text", "lang").collect()]


class WordRows(dict):
    """Maps a word as it stands in a text to its row of potentials; row 0 has no letters."""

    def __init__(self, model: Model):
        super().__init__()
        self.model = model
        self.reset()

    def reset(self) -> None:
        self.clear()
        self.table = np.ones((1 << 12, len(self.model.langs)))
        self.n, self.new = 1, []

    def __missing__(self, word: str) -> int:
        plain = letters(word)
        if plain == word:
            self.new.append(word)
            row, self.n = self.n, self.n + 1
        else:
            row = self[plain] if plain else 0
        self[word] = row
        return row

    def emissions(self, rows: np.ndarray) -> np.ndarray:
        """Potentials for rows, once those of new words are worked out."""
        if self.n > len(self.table):
            self.table = np.concatenate([self.table, np.ones((self.n, self.table.shape[1]))])
        for i in range(0, len(self.new), 1 << 16):
            begin = self.n - len(self.new) + i
            part = potentials(self.model.scores(self.new[i : i + (1 << 16)]))
            self.table[begin : begin + len(part)] = part
        self.new = []
        return self.table[rows]


def label_texts(words: WordRows, texts: list[str | None]) -> tuple[list[str], np.ndarray, pa.Array]:
    """Language, score and single-language spans of each text."""
    langs = [*words.model.langs, UNDETERMINED]
    if len(words) > CACHED_WORDS:
        words.reset()
    split = [(t or "").split() for t in texts]
    lengths = np.array([len(w) for w in split], np.int64)
    rows = np.fromiter((words[w] for ws in split for w in ws), np.int64, int(lengths.sum()))
    full = np.flatnonzero(lengths)
    share = np.zeros((len(texts), len(langs)))
    owner = np.repeat(np.arange(len(texts)), lengths)
    best = np.zeros(0, np.int64)
    if len(full):
        chance = marginals(words.emissions(rows), words.model.transitions, lengths[full])
        best = chance.argmax(axis=1)
        chance[rows == 0] = 0
        begins = np.cumsum(lengths) - lengths
        share[full, :-1] = np.add.reduceat(chance, begins[full], axis=0)
    counted = share.sum(axis=1)
    share[counted == 0, -1] = 1
    share /= share.sum(axis=1, keepdims=True)
    top = share.argmax(axis=1)
    change = np.flatnonzero(np.diff(best, prepend=-1) | np.diff(owner, prepend=-1)) if len(best) else best
    first = change - (np.cumsum(lengths) - lengths)[owner[change]]
    spans = pa.StructArray.from_arrays(
        [pa.array(first, pa.int32()), pa.array(np.diff(change, append=len(best)), pa.int32()), pa.DictionaryArray.from_arrays(pa.array(best[change], pa.int32()), langs).cast(pa.string())],
        ["first_word", "n_words", "lang"],
    )
    offsets = np.searchsorted(owner[change], np.arange(len(texts) + 1))
    return [langs[i] for i in top], np.where(counted == 0, 0.0, share.max(axis=1)), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)


def identify_languages(docs: DataFrame, model: Model, columns: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Per document: the given ``columns`` as they are, lang_pred, its mean probability over the words that have letters, and
    the spans of words (split at white space) by language.

    A text that is null or has no letters is ``und`` with score 0. Only ``columns`` and ``text``
    are read; repeated rows stay. Runs in the scan's tasks, without a shuffle.
    """
    shared, key = docs.sparkSession.sparkContext.broadcast(model), uuid.uuid4().hex

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = held(("languages", key), lambda: WordRows(shared.value))
        for whole in batches:
            for i in range(0, whole.num_rows, SLICE):
                batch = whole.slice(i, SLICE)
                lang, score, spans = label_texts(words, batch["text"].to_pylist())
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), pa.array(lang, pa.string()), pa.array(score), spans], [*columns, "lang_pred", "score", "spans"])

    schema = StructType([*(docs.schema[c] for c in columns), *StructType.fromDDL(RESULT)])
    return docs.select(*dict.fromkeys([*columns, "text"])).mapInArrow(identify, schema)
