"""Sets of word shingles as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed in one go; longer single texts are taken whole.
SLICE_BYTES = 1 << 18
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
CODES[65:91] = CODES[97:123]  # A-Z count as a-z
SPACES = np.zeros(256, bool)
SPACES[[32, 9, 10, 11, 12, 13]] = True
_POWERS: list[np.ndarray] = []


def powers(n: int) -> list[np.ndarray]:
    """The first powers of BASE and of its inverse, modulo 2**64."""
    if not _POWERS or len(_POWERS[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        _POWERS[:] = [np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, b, np.uint64)])) for b in (BASE, INVERSE)]
    return _POWERS


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in texts laid end to end, and the number of words up to each end."""
    inside = ~SPACES[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cuts = ends[:-1][ends[:-1] < len(data)]
    first[cuts] = inside[cuts]
    begin = np.flatnonzero(first)
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    end = np.flatnonzero(last) + 1
    up, down = powers(len(data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(CODES[data] * up[: len(data)])])
    return mixed((sums[end] - sums[begin]) * down[begin] + (end - begin).astype(np.uint64)), np.searchsorted(begin, ends)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text its sorted distinct shingles of ``size`` words; a text of fewer words is one
    shingle, one of none or a null gives an empty set. Words are runs of anything but white space."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, side="right")) - 1)
        stop = min(stop, len(texts))
        words, upto = word_hashes(data[offsets[start] : offsets[stop]], offsets[start + 1 : stop + 1] - offsets[start])
        chained = words.copy()
        for k in range(1, size):
            chained[:-k] = chained[:-k] * np.uint64(BASE) + words[k:] if k < len(words) else chained[:-k]
        chained = mixed(chained)
        a = 0
        for b in upto:
            if b - a >= size:
                found = np.sort(chained[a : b - size + 1])
                yield found[np.concatenate([[True], found[1:] != found[:-1]])]
            elif b > a:
                whole = np.full(1, b - a, np.uint64)
                for i in range(a, b):
                    whole = mixed(whole * np.uint64(3) + words[i : i + 1])
                yield whole
            else:
                yield np.zeros(0, np.uint64)
            a = b
        start = stop
