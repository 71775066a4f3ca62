"""Splitting texts into pieces at places where no tokenizer rule looks across.

Natural text repeats its words, so a tokenizer that works on the distinct pieces
of a batch does far less work than one that works on the texts. A piece starts
at an ASCII white-space run, or at one of ``. , ; : ! ?`` after an ASCII letter.
Both tokenizer families used here always end a pre-token there: a letter run
never holds punctuation, and no pre-token has white space after other characters.
"""

from __future__ import annotations

import gc
from array import array
from collections.abc import Callable, Iterator
from functools import cache
from weakref import WeakSet

import numpy as np
import pyarrow as pa

# Texts are handled in slices of about this many bytes, to bound a task's memory.
SLICE_BYTES = 8 << 20
# The same for steps that hold many numbers for each byte or word.
SMALL_SLICE_BYTES = 2 << 20
# Pieces whose ids a Python worker remembers at most; those not met for long are forgotten.
REMEMBERED_PIECES = 400_000
# Pieces given to a tokenizer at a time; what it returns is far larger than their ids.
ENCODED_PIECES = 10_000

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_STOP = np.zeros(256, bool)
_STOP[list(b".,;:!?")] = True
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offset of each; a missing text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if len(texts) == 0 or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``size`` bytes of text; one long text stays whole."""
    _, offsets = text_buffers(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def split_at(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The byte strings between ``starts`` and the end, without copying."""
    ends = np.append(starts, len(data)).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data)])


def _after_wide_space(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which positions follow a white-space character outside ASCII."""
    a, b, c = (data[np.maximum(at - k, 0)] for k in (3, 2, 1))
    two = (b == 0xC2) & ((c == 0x85) | (c == 0xA0))
    dash = (a == 0xE2) & (b == 0x80) & ((c <= 0x8A) | (c == 0xA8) | (c == 0xA9) | (c == 0xAF))
    rare = ((a == 0xE1) & (b == 0x9A) & (c == 0x80)) | ((a == 0xE2) & (b == 0x81) & (c == 0x9F)) \
        | ((a == 0xE3) & (b == 0x80) & (c == 0x80))
    return two | ((c >= 0x80) & dash) | rare


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Start of every piece; each non-empty text starts one."""
    if not len(data):
        return np.zeros(0, np.int64)
    space = _SPACE[data]
    begins = np.zeros(len(data), bool)
    begins[1:] = (space[1:] & ~space[:-1]) | (_STOP[data[1:]] & _LETTER[data[:-1]])
    at = np.flatnonzero(begins)
    wide = at[data[at - 1] >= 0x80]
    begins[wide[_after_wide_space(data, wide)]] = False
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(begins)


def gather(starts: np.ndarray, lengths: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Concatenation of ``source[s:s + n]`` over all pairs (s, n)."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return source[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]


class PieceEncoder:
    """Token ids of whole texts from the ids of their distinct pieces.

    ``encode_new`` turns a list of pieces into one list of ids each. About ``remembered``
    pieces are kept in two halves; when the later one is full, the earlier one goes.
    """

    def __init__(self, encode_new: Callable[[list[str]], list[list[int]]], remembered: int = REMEMBERED_PIECES):
        self._encode_new = encode_new
        self._half = remembered // 2
        self._known: dict[bytes, bytes] = {}
        self._earlier: dict[bytes, bytes] = {}
        _ENCODERS.add(self)

    def forget(self) -> None:
        """Free the pieces; they are encoded anew when they are met again."""
        self._known, self._earlier = {}, {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order (unsigned 32-bit), and the offset of each text's first id."""
        data, offsets = text_buffers(texts)
        starts = piece_starts(data, offsets)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        coded = split_at(data, starts).dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self._known) > self._half:
            self._earlier, self._known = self._known, {}
        known, earlier = self._known, self._earlier
        known.update((p, earlier[p]) for p in distinct if p in earlier and p not in known)
        new = [p for p in distinct if p not in known]
        for i in range(0, len(new), ENCODED_PIECES):
            part = new[i:i + ENCODED_PIECES]
            found = self._encode_new([p.decode("utf-8") for p in part])
            known.update(zip(part, (array("I", ids).tobytes() for ids in found)))
        per_piece = [known[p] for p in distinct]
        sizes = np.fromiter(map(len, per_piece), np.int64, len(per_piece)) // 4
        table = np.frombuffer(b"".join(per_piece), np.uint32)
        codes = coded.indices.to_numpy()
        counts = sizes[codes]
        ids = gather((np.cumsum(sizes) - sizes)[codes], counts, table)
        before = np.append(0, np.cumsum(counts))
        return ids, before[np.searchsorted(starts, offsets)]


_ENCODERS: WeakSet[PieceEncoder] = WeakSet()
_TOKENIZERS = []


def one_per_worker(make: Callable) -> Callable:
    """``make``, whose tokenizers each Python worker keeps until :func:`forget_pieces`."""
    _TOKENIZERS.append(cache(make))
    return _TOKENIZERS[-1]


def forget_pieces() -> None:
    """Free the tokenizers of this Python worker and the pieces that it remembers, some hundred megabytes.

    Spark gives a worker tasks of one step after another. Those of steps that need
    much memory themselves call this first.
    """
    for encoder in _ENCODERS:
        encoder.forget()
    if any(made.cache_info().currsize for made in _TOKENIZERS):
        for made in _TOKENIZERS:
            made.cache_clear()
        gc.collect()  # tokenizers and their encoders refer to each other
    pa.default_memory_pool().release_unused()
