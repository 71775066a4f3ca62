"""Deep-shallow sorting of suffixes: equal beginnings end up in one group.

Suffixes are first sorted by 8-byte characters, group by group, down to a shallow
depth (a multikey quicksort, done on whole arrays). Few groups are left then;
their suffixes share a long prefix, so each group is ordered by a blind trie,
which compares a new suffix with one other suffix only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SHALLOW_WORDS = 3


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The big-endian integer of the 8 bytes from each position on, zeros after the end."""
    x = np.append(data, np.zeros(8, np.uint8)).astype(np.uint64)
    for step in (1, 2, 4):
        x = (x[:-step] << np.uint64(8 * step)) | x[step:]
    return x[:len(data)]


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix of two different strings of one length."""
    low, high = 0, len(a)
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


class BlindTrie:
    """A trie whose inner nodes know only their depth and the bytes that tell their children apart."""

    def __init__(self, text: bytes, item: int):
        self._root = (text, [item])

    def add(self, text: bytes, item: int) -> None:
        node = self._root
        while isinstance(node[1], dict):  # descend without comparing what lies between branches
            node = node[1].get(text[node[0]]) or next(iter(node[1].values()))
        if node[0] == text:
            node[1].append(item)
            return
        depth, branch = _common(node[0], text), node[0]
        parent, here = None, self._root
        while isinstance(here[1], dict) and here[0] < depth:
            parent, here = here, here[1][text[here[0]]]
        if isinstance(here[1], dict) and here[0] == depth:
            here[1][text[depth]] = (text, [item])
            return
        split = (depth, {branch[depth]: here, text[depth]: (text, [item])})
        if parent is None:
            self._root = split
        else:
            parent[1][text[parent[0]]] = split

    def groups(self) -> Iterator[list[int]]:
        """Items of equal strings, in the order of the strings."""
        stack = [self._root]
        while stack:
            _, below = stack.pop()
            if isinstance(below, dict):
                stack += [below[b] for b in sorted(below, reverse=True)]
            else:
                yield below


def sorted_groups(data: np.ndarray, positions: np.ndarray, depth: int) -> Iterator[np.ndarray]:
    """``positions`` in the order of their suffixes' first ``depth`` bytes, equal ones in one array.

    Each position has at least ``depth`` bytes, and ``depth`` is at least 8 * SHALLOW_WORDS.
    """
    if not len(positions):
        return
    words = eight_bytes(data)
    order, group = np.asarray(positions), np.zeros(len(positions), np.int64)
    for k in range(SHALLOW_WORDS):
        word = words[order + 8 * k]
        by = np.lexsort((word, group))
        order, group, word = order[by], group[by], word[by]
        group = np.cumsum(np.append(0, (group[1:] != group[:-1]) | (word[1:] != word[:-1])))
    starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    text = memoryview(data)
    for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(order)]):
        if b - a == 1:
            yield order[a:b]
            continue
        members = order[a:b].tolist()
        trie = BlindTrie(bytes(text[members[0]:members[0] + depth]), members[0])
        for p in members[1:]:
            trie.add(bytes(text[p:p + depth]), p)
        yield from map(np.array, trie.groups())
