"""SentencePiece ids of whole texts by a streaming Viterbi search, and texts from ids.

The search finds the sequence of vocabulary pieces with the highest total score. It keeps only
the text since the last boundary that every surviving path shares, and commits the ids before
such a boundary at once, so memory follows the longest piece and not the text. A space is always
such a boundary if no piece spans one; words are then encoded once per worker and reused.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tablemirror.llm.worker_cache import held

SPACE = "▁"
#: Words kept per worker (about 80 MB), in halves: when one is full, the words not used since the last time go.
CACHED_WORDS = 400_000
#: Scores are integers, so that sums are exact: natural logarithms times this.
SCORE_UNIT = 64
#: A character that no piece covers scores this much below the worst piece.
UNKNOWN_PENALTY = 10 * SCORE_UNIT


def piece_scores(ranks: int) -> list[int]:
    """Log-probabilities of pieces by frequency rank under Zipf's law. Merge vocabularies order
    their pieces by frequency but carry no probabilities of their own."""
    total = math.log(sum(1 / (r + 1) for r in range(ranks)))
    return [round(-SCORE_UNIT * (math.log(r + 1) + total)) for r in range(ranks)]


class PieceIds(dict):
    """Encoder and decoder for one vocabulary file; maps a word to its ids (16-bit integers)."""

    def __init__(self, model: bytes):
        super().__init__()
        self.older: dict[str, bytes] = {}
        processor = SentencePieceProcessor(model_proto=model)
        if processor.vocab_size() > 1 << 16:
            raise ValueError("the vocabulary must fit 16-bit ids")
        ids = range(processor.vocab_size())
        self.byte_ids = [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        own = [i for i in ids if not (processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i))]
        own.sort(key=lambda i: (-processor.get_score(i), i))
        scores = piece_scores(len(own))
        self.unknown = scores[-1] - UNKNOWN_PENALTY
        #: Every piece with its score and id, and every other beginning of a piece with None.
        self.pieces: dict[str, tuple[int, int] | None] = {}
        self.surface = [b""] * len(ids)
        for score, i in zip(scores, own, strict=True):
            piece = processor.id_to_piece(i)
            for end in range(1, len(piece)):
                self.pieces.setdefault(piece[:end], None)
            self.pieces[piece] = (score, i)
            self.surface[i] = piece.replace(SPACE, " ").encode()
        for b, i in enumerate(self.byte_ids):
            self.surface[i] = bytes([b])
        self.longest = max(map(len, self.pieces))
        #: Neighbouring characters within pieces; every path has a boundary between any others.
        self.pairs = {p[i : i + 2] for p in self.pieces for i in range(len(p) - 1)}
        self.words_apart = not any(SPACE in p.lstrip(SPACE) or ("\n" in p and p != "\n") for p in self.pieces)
        self.run_of_spaces = lru_cache(1 << 14)(self.search)

    def search(self, text: str) -> bytes:
        """Ids of the best path through ``text``, in which spaces are already replaced. Of equal
        paths the one whose last piece starts earlier wins."""
        out, get = array("H"), self.pieces.get
        start, reach, patience = 0, 0, 4 * self.longest
        best, back = {0: 0}, {}
        for i in range(len(text)):
            if i > start and (reach <= i or i - start > patience):
                shared = i if reach <= i else self._shared(back, [e for e in range(i, reach + 1) if e in best])
                if shared > start:
                    self._commit(text, back, start, shared, out)
                    start, patience = shared, 4 * self.longest
                    back = {e: b for e, b in back.items() if e > start}
                else:
                    patience *= 2
            here = best.pop(i)
            for end in range(i + 1, len(text) + 1):
                found = get(text[i:end], 0)
                if found == 0:
                    break
                if found and (end not in best or here + found[0] > best[end]):
                    best[end], back[end] = here + found[0], (i, found[1])
                    reach = max(reach, end)
            if not get(text[i]) and (i + 1 not in best or here + self.unknown > best[i + 1]):
                best[i + 1], back[i + 1] = here + self.unknown, (i, -1)
                reach = max(reach, i + 1)
        self._commit(text, back, start, len(text), out)
        return out.tobytes()

    @staticmethod
    def _shared(back: dict[int, tuple[int, int]], ends: list[int]) -> int:
        """The last boundary on the paths to all of ``ends``."""
        left = set(ends)
        while len(left) > 1:
            last = max(left)
            left.remove(last)
            left.add(back[last][0])
        return left.pop()

    def _commit(self, text: str, back: dict[int, tuple[int, int]], start: int, end: int, out: array) -> None:
        path = []
        while end > start:
            begin, piece = back[end]
            path.append((begin, piece))
            end = begin
        for begin, piece in reversed(path):
            out.extend([piece] if piece >= 0 else [self.byte_ids[b] for b in text[begin].encode()])

    def search_word(self, text: str) -> bytes:
        """What :meth:`search` gives for a text that fits its window, where nothing is committed
        before the end."""
        n, get, unknown = len(text), self.pieces.get, self.unknown
        best, begins, chosen = [-(1 << 60)] * (n + 1), [0] * (n + 1), [-1] * (n + 1)
        best[0] = 0
        for i in range(n):
            here = best[i]
            found = get(text[i], 0)
            if not found:
                if here + unknown > best[i + 1]:
                    best[i + 1], begins[i + 1], chosen[i + 1] = here + unknown, i, -1
                if found == 0:
                    continue
            end = i + 1
            while True:
                if found:
                    score, piece = found
                    if here + score > best[end]:
                        best[end], begins[end], chosen[end] = here + score, i, piece
                if end == n:
                    break
                end += 1
                found = get(text[i:end], 0)
                if found == 0:
                    break
        path = []
        while n:
            path.append(n)
            n = begins[n]
        path.reverse()
        if -1 in chosen:
            return array("H", [x for e in path for x in ([chosen[e]] if chosen[e] >= 0 else [self.byte_ids[b] for b in text[e - 1].encode()])]).tobytes()
        return array("H", [chosen[e] for e in path]).tobytes()

    def __missing__(self, word: str) -> bytes:
        """A key is a word after a space, or a line break and the word right after it."""
        ids = self.older.get(word)
        if ids is None:
            ids = self.search_key(word)
        if len(self) >= CACHED_WORDS // 2:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def search_key(self, word: str) -> bytes:
        text = word if word[:1] == "\n" else SPACE + word
        if len(word) > 1 and text[-2:] not in self.pairs:
            return self[word[:-1]] + self.search_word(word[-1])
        return (self.search_word if len(text) <= 4 * self.longest else self.search)(text)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as 16-bit integers. As usual with such vocabularies, a text is read
        as if a space stood before it; an empty text has no ids."""
        if not text:
            return b""
        if not self.words_apart:
            return self.search(SPACE + text.replace(" ", SPACE))
        if "  " not in text and text[0] != " " and SPACE not in text:
            words = text.replace("\n", " \n").split(" ") if "\n" in text else text.split(" ")
            if "" not in words and text[0] != "\n" and " \n" not in text:
                return b"".join(map(self.__getitem__, words))
        marked = SPACE + text.replace(" ", SPACE)
        return b"".join(map(self.run_of_spaces, re.findall(f"\n[^\n{SPACE}]*|{SPACE}+[^\n{SPACE}]*", marked)))

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; bytes that form no character become replacement characters."""
        return b"".join(map(self.surface.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def piece_ids(model: bytes) -> PieceIds:
    """The worker's encoder for this vocabulary, kept between tasks."""
    return held(("pieces", hash(model)), lambda: PieceIds(model))


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id and piece_ids. A null or empty text gives an empty list;
    other columns are dropped, repeated rows stay. Runs in the scan's tasks, without a shuffle."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_ids(shared.value)
        for batch in batches:
            texts = [encoder.encode(t.as_py() or "") for t in batch["text"]]
            ends = np.cumsum([0, *(len(t) // 2 for t in texts)], dtype=np.int32)
            ids = np.frombuffer(b"".join(texts), np.uint16).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))], ["doc_id", "piece_ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece_ids array<int>")


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """The reverse of :func:`encode_pieces`: adds the text. Null and empty lists give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = piece_ids(shared.value)
        for batch in batches:
            lists = batch["piece_ids"]
            texts = [decoder.decode(x.values.to_numpy()) if x.is_valid else "" for x in lists]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], lists, pa.array(texts, pa.string())], ["doc_id", "piece_ids", "text"])

    return encoded.select("doc_id", "piece_ids").mapInArrow(decode, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, piece_ids array<int>, text string")
