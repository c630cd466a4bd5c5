"""Token ids of whole texts from a byte-pair tokenizer file, with a cache of words.

The tokenizers handled here drop white space and never merge across it, so a text's ids are
its words' ids in a row. A corpus repeats most of its words: each is encoded once per worker.
"""

from __future__ import annotations

import unicodedata
from array import array

from tokenizers import Tokenizer

#: Words kept per worker (about 200 MB); a full cache starts afresh, which costs time only.
CACHED_WORDS = 1_000_000
#: Characters at which Python splits words and the tokenizer does not.
SEPARATORS = "\x1c\x1d\x1e\x1f"


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies: itself if
    printable Latin-1, else the next free one from U+0100."""
    free = iter(range(256, 512))
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return [chr(b) if b in shown else chr(next(free)) for b in range(256)]


class WordIds(dict):
    """Maps a word to its ids as 16-bit integers; encodes new words on demand."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        if self.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("the vocabulary must fit 16-bit ids")
        self.model = self.tokenizer.model
        self.characters = byte_characters()
        # texts that hold one of these are encoded whole; an added token's string becomes its id
        self.whole = [*SEPARATORS, *(token.content for token in self.tokenizer.get_added_tokens_decoder().values())]

    def __missing__(self, word: str) -> bytes:
        lower = word.lower()  # but for a final sigma, which the tokenizer does not know
        if word[-1] in ",." and word[:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1]]
        elif "Σ" in word or not (word.isalpha() and lower.isalpha() and unicodedata.is_normalized("NFC", word)):
            ids = self._ids(word)
        elif lower != word:
            ids = self[lower]
        else:  # lower-case letters are one unit of merging, which the model takes directly
            shown = word if word.isascii() else "".join(map(self.characters.__getitem__, word.encode()))
            ids = array("H", [token.id for token in self.model.tokenize(shown)]).tobytes()
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def _ids(self, text: str) -> bytes:
        return array("H", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a whole text; equal to encoding it in one call."""
        if any(s in text for s in self.whole):
            return self._ids(text)
        return b"".join(map(self.__getitem__, text.split()))


_LOADED: dict[int, WordIds] = {}


def word_ids(tokenizer_json: str) -> WordIds:
    """The worker's encoder for this tokenizer, kept between tasks."""
    key = hash(tokenizer_json)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = WordIds(tokenizer_json)
    return _LOADED[key]
