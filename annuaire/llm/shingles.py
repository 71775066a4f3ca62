"""Word shingles of whole texts as sorted sets of 64-bit hashes.

Words are runs without ASCII white space, A-Z lower-cased. A text with fewer
words than a shingle has its whole word sequence as its only shingle; a text
without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from .pieces import _SPACE, split_at, text_buffers

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word of all texts, and the offset of each text's first word."""
    data, offsets = text_buffers(texts)
    inside = ~_SPACE[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    begins = offsets[:-1][np.diff(offsets) > 0]
    starts[begins] = inside[begins]
    at = np.flatnonzero(starts)
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    before = np.cumsum(inside)  # place of each byte once white space is gone
    coded = split_at(_LOWER[data[inside]], before[at] - 1).dictionary_encode()
    distinct = np.array([xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.to_pylist()], np.uint64)
    return distinct[coded.indices.to_numpy()], np.searchsorted(at, offsets)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    hashes, offsets = word_hashes(texts)
    rolled = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        rolled = rolled * _MULTIPLIER + hashes[k:k + len(rolled)]
    rolled = _mixed(rolled)
    for a, b in zip(offsets.tolist(), offsets[1:].tolist()):
        if b - a >= words:
            yield np.unique(rolled[a:b - words + 1])
        else:
            short = np.full(1 if b > a else 0, b - a, np.uint64)
            for h in hashes[a:b]:
                short = short * _MULTIPLIER + h
            yield _mixed(short)
