"""Simple-8b: many small integers in each 64-bit word, coded and decoded with arrays.

The top 4 bits of a word select how many values share its other 60 bits. Values
of more than 60 bits are escapes: their word names a place in a side list. Every
sequence begins a new word, and its last word may be filled up with zeros, so
sequences can be decoded alone. Each block of ``BLOCK_WORDS`` words has an offset,
the number of values before it, so a reader can start at any block.
"""

from __future__ import annotations

import numpy as np

# Values per word for selectors 0 to 13; each value gets an equal share of 60 bits.
PER_WORD = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = 60 // PER_WORD
ESCAPE = 15
BLOCK_WORDS = 128


def pack(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of all sequences, the offset of each sequence's first word, and the escaped values.

    ``values`` holds unsigned 64-bit integers; sequence i is ``values[offsets[i]:offsets[i + 1]]``.
    """
    values = np.asarray(values, np.uint64)
    if len(values) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), np.zeros(0, np.uint64)
    # Zeros after each sequence fill up its last word.
    sizes, room = np.diff(offsets), int(PER_WORD[0])
    begins = offsets[:-1] + room * np.arange(len(sizes))
    spread = np.zeros(len(values) + room * len(sizes), np.uint64)
    spread[np.arange(len(values)) + np.repeat(begins - offsets[:-1], sizes)] = values
    # Bits of each value; rounding may count one too many beyond 53 bits, which costs space only.
    widths = np.frexp(spread.astype(np.float64))[1].astype(np.uint8)
    selector = np.full(len(spread), ESCAPE, np.uint8)
    widest, span = widths, 1  # the widest of the next ``span`` values
    for s in range(len(PER_WORD) - 1, -1, -1):
        per = int(PER_WORD[s])
        while 2 * span <= per:
            widest, span = np.maximum(widest[:-span], widest[span:]), 2 * span
        reach = np.maximum(widest[:len(widest) - per + span], widest[per - span:]) if per > span else widest
        selector[:len(reach)][reach <= BITS[s]] = s
    # Words begin where the word before ends: one step per word, for all sequences at once.
    step, ends = np.append(PER_WORD, [0, 1])[selector], begins + sizes
    starts, open_ends, found = begins[sizes > 0], ends[sizes > 0], []
    while len(starts):
        found.append(starts)
        starts = starts + step[starts]
        more = starts < open_ends
        if not more.all():
            starts, open_ends = starts[more], open_ends[more]
    first = np.sort(np.concatenate(found))
    chosen = selector[first]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s in np.unique(chosen).tolist():
        here = np.flatnonzero(chosen == s)
        if s == ESCAPE:
            words[here] |= np.arange(len(here), dtype=np.uint64)
            continue
        k = np.arange(PER_WORD[s])
        words[here] |= np.bitwise_or.reduce(spread[first[here][:, None] + k] << (k * BITS[s]).astype(np.uint64), axis=1)
    return words, np.searchsorted(first, np.append(begins, len(spread))), spread[first[chosen == ESCAPE]]


def counts(words: np.ndarray) -> np.ndarray:
    """Values that each word has room for."""
    return np.append(PER_WORD, [0, 1])[(words >> np.uint64(60)).astype(np.int64)]


def unpack(words: np.ndarray, escapes: np.ndarray, length: int) -> np.ndarray:
    """The first ``length`` values of one sequence."""
    per = counts(words)
    out = np.zeros(int(per.sum()), np.uint64)
    start = np.cumsum(per) - per
    chosen = words >> np.uint64(60)
    for s in np.unique(chosen).astype(int):
        here = chosen == s
        body = words[here] & np.uint64((1 << 60) - 1)
        if s == ESCAPE:
            out[start[here]] = escapes[body.astype(np.int64)]
            continue
        k = np.arange(PER_WORD[s])
        out[start[here][:, None] + k] = (body[:, None] >> (k * BITS[s]).astype(np.uint64)) \
            & np.uint64((1 << int(BITS[s])) - 1)
    return out[:length]


def unpack_all(words: list[bytes], escapes: bytes, lengths: list[int]) -> list[np.ndarray]:
    """The values of several sequences that share one list of escaped values."""
    joined = np.frombuffer(b"".join(words), "<u8")
    ends = np.cumsum([len(w) // 8 for w in words])
    rooms = np.append(0, np.cumsum(counts(joined)))[np.append(0, ends)]
    values = unpack(joined, np.frombuffer(escapes, "<u8"), int(rooms[-1]))
    return [values[start:start + n] for start, n in zip(rooms.tolist(), lengths)]


def block_offsets(words: np.ndarray) -> np.ndarray:
    """Values before each block of ``BLOCK_WORDS`` words."""
    per = counts(words)
    return (np.cumsum(per) - per)[::BLOCK_WORDS]


def unpack_from(words: np.ndarray, escapes: np.ndarray, offsets: np.ndarray, start: int, end: int) -> np.ndarray:
    """Values ``start`` to ``end`` of a sequence, decoding only the blocks that hold them."""
    first = int(np.searchsorted(offsets, start, "right")) - 1
    last = int(np.searchsorted(offsets, end, "left"))
    part = words[first * BLOCK_WORDS:last * BLOCK_WORDS]
    return unpack(part, escapes, end - int(offsets[first]))[start - int(offsets[first]):]
