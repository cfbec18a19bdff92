"""Hashes of words and of word shingles, for whole batches of texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2_000_000
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random number for each byte; A-Z have those of a-z.
BYTE_CODES = mix(np.uint64(BASE) * np.array([b + 33 if 65 <= b <= 90 else b + 1 for b in range(256)], np.uint64))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers 0 to ``size`` of the base and of its inverse, modulo 2**64."""
    return tuple(np.cumprod(np.r_[1, np.full(size, b, np.uint64)], dtype=np.uint64) for b in (BASE, BASE_INVERSE))


def _word_hashes(data: np.ndarray, ends: np.ndarray, beginnings: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in the joined bytes of texts that stop at ``ends``, and how many words precede each end.

    With ``beginnings``, a row for each word: its hash, then those of its first so many bytes.
    """
    word = ~SPACE[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    inner = ends[(ends > 0) & (ends < len(data))]
    first[inner] |= word[inner]
    last[inner - 1] |= word[inner - 1]
    first, last = np.flatnonzero(first), np.flatnonzero(last)
    size = CHUNK_BYTES if len(data) <= CHUNK_BYTES else len(data)
    up, down = _powers(size)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * up[: len(data)], out=total[1:])
    hashes = mix((total[last + 1] - total[first]) * down[first])
    if beginnings:
        parts = ((total[np.minimum(last + 1, first + n)] - total[first]) * down[first] + np.uint64(n) for n in beginnings)
        hashes = np.stack([hashes, *map(mix, parts)], axis=1)
    return hashes, np.searchsorted(first, ends)


def words_of_texts(texts: pa.Array, beginnings: tuple[int, ...] = ()) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(number of the first text, word hashes, words before the end of each text) for chunks of a batch.

    ``texts`` are binary; a null has no words. Words are runs without ASCII white space, A-Z lower-cased.
    """
    texts = texts.fill_null(b"").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + CHUNK_BYTES, "right")) - 1)
        yield start, *_word_hashes(data[offsets[start] : offsets[stop]], offsets[start + 1 : stop + 1] - offsets[start], beginnings)
        start = stop


def shingles_of(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of every ``width`` words in a row."""
    shingles = words[: max(0, len(words) - width + 1)]
    for k in range(1, width if len(shingles) else 0):
        shingles = mix(shingles * np.uint64(BASE) + words[k : k + len(shingles)])
    return shingles


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct ``width``-word shingles; fewer words make one shingle."""
    for _, words, ends in words_of_texts(texts):
        shingles = shingles_of(words, width)
        start = 0
        for end in ends.tolist():
            if end - start >= width:
                own = np.sort(shingles[start : end - width + 1])
                yield own[np.r_[True, own[1:] != own[:-1]]]
            else:
                short = np.zeros(min(1, end - start), np.uint64)
                for word in words[start:end]:
                    short = mix(short * np.uint64(BASE) + word + np.uint64(width))
                yield short
            start = end
