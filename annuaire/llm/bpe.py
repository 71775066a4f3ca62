"""Byte-pair encoding without a merge queue, and decoding from an offset table.

**Encoding.** An Aho-Corasick automaton over the vocabulary gives the longest
token that starts at each byte. Tokens are taken greedily from left to right and
checked against a table of compatible pairs: two neighbours are compatible when
the merge rules, applied to their joined bytes, would leave exactly these two.
A sequence of compatible neighbours is the one that the merges produce. On a
conflict the last choice falls back to its next shorter prefix token; positions
that turned out to be dead ends are remembered, so the time stays linear.

**Decoding.** All token bytes lie in one buffer; an offset table says where each
id starts, so whole batches are decoded by array look-ups.

The vocabulary is a ``tokenizers`` JSON file of the byte-level BPE kind. Texts
that hold the string of a special token get that token's id, as the library does.

Edge cases: a missing text counts as empty and has no ids; repeated rows are
encoded each; other columns are ignored.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .pieces import PieceEncoder, gather, one_per_worker, slices
from .tables import limit_batches

# White space as Unicode defines it, and the byte-level pre-token pattern built on it.
_WS = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PRE_TOKEN = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_WS}\p{{L}}\p{{N}}]+|[{_WS}]+(?![^{_WS}])|[{_WS}]+")

_NEVER = 1 << 60


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairTokenizer:
    """Encoder and decoder for one vocabulary, given as the file's JSON text."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        letters = _byte_letters()
        to_bytes = lambda token: bytes(letters[c] for c in token)
        ids = {to_bytes(t): i for t, i in spec["model"]["vocab"].items()}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = special
        self._special_split = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        size = max([*ids.values(), *special.values()]) + 1
        self.token_bytes = [b""] * size
        for token, i in ids.items():
            self.token_bytes[i] = token
        for token, i in special.items():
            self.token_bytes[i] = token.encode()
        self._size = [len(t) for t in self.token_bytes]
        self.blob = np.frombuffer(b"".join(self.token_bytes), np.uint8)
        self.offsets = np.append(0, np.cumsum(self._size))

        # Merge rules: rank of a pair, and for each merged token its two halves and rank.
        self._pair_rank: dict[tuple[int, int], int] = {}
        self._halves: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = (to_bytes(x) for x in (pair.split(" ") if isinstance(pair, str) else pair))
            self._pair_rank[ids[left], ids[right]] = rank
            self._halves.setdefault(ids[left + right], (ids[left], ids[right], rank))
        self._compatible: dict[tuple[int, int], bool] = {}
        self._whole = {}
        for token, i in sorted(ids.items(), key=lambda x: len(x[0])):
            if len(token) == 1 or (i in self._halves and self._merges_to_itself(i)):
                self._whole[token] = i
        self._matches = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, i in self._whole.items():
            self._matches.add_word(token.decode("latin-1"), i)
        self._matches.make_automaton()
        self._shorter = {i: next((self._whole[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in self._whole), -1)
                         for t, i in self._whole.items()}
        self._pieces = PieceEncoder(lambda pieces: [self._encode_text(p) for p in pieces])

    def _edge(self, token: int, side: int) -> Iterator[tuple[int, int]]:
        """Tokens that stand at one edge of ``token`` while it grows, each with the rank that absorbs it."""
        until = _NEVER
        while True:
            yield token, until
            if token not in self._halves:
                return
            left, right, until = self._halves[token]
            token = right if side else left

    def _joined_before(self, left: int, right: int, limit: int) -> bool:
        """Whether a merge of rank under ``limit`` would join the two tokens across their border.

        Of equal ranks the leftmost pair merges first: inside ``left`` before the
        border, and at the border before the inside of ``right``.
        """
        rights = list(self._edge(right, 0))
        for a, a_until in self._edge(left, 1):
            for b, b_until in rights:
                rank = self._pair_rank.get((a, b), _NEVER)
                if rank < a_until and rank <= b_until and rank < limit:
                    return True
        return False

    def _merges_to_itself(self, token: int) -> bool:
        left, right, rank = self._halves[token]
        halves_reachable = self.token_bytes[left] in self._whole and self.token_bytes[right] in self._whole
        return halves_reachable and not self._joined_before(left, right, rank)

    def _pair_fits(self, left: int, right: int) -> bool:
        """Work out one entry of the table of compatible pairs."""
        if len(self._compatible) > 1_000_000:
            self._compatible.clear()
        fits = self._compatible[left, right] = not self._joined_before(left, right, _NEVER)
        return fits

    def _encode_word(self, word: bytes) -> list[int]:
        """Ids of one pre-token."""
        whole = self._whole.get(word)
        if whole is not None:
            return [whole]
        n, size, fits = len(word), self._size, self._compatible
        longest = [0] * (n + 1)
        for end, token in self._matches.iter(word.decode("latin-1")):
            longest[end + 1 - size[token]] = token  # longer matches end later
        taken: list[int] = []
        dead = bytearray(n + 1)
        at, last, token = 0, -1, longest[0]
        while at < n:
            while token >= 0:
                end = at + size[token]
                if not dead[end]:
                    fit = last < 0 or fits.get((last, token))
                    if fit or fit is None and self._pair_fits(last, token):
                        break
                token = self._shorter[token]
            if token >= 0:
                taken.append(token)
                at, last, token = end, token, longest[end]
            else:
                dead[at] = 1
                token = self._shorter[taken.pop()]
                at -= size[last]
                last = taken[-1] if taken else -1
        return taken

    def _encode_text(self, text: str) -> list[int]:
        ids: list[int] = []
        for part in self._special_split.split(text) if self._special_split else (text,):
            if part in self._special:
                ids.append(self._special[part])
            else:
                for word in PRE_TOKEN.findall(part):
                    ids += self._encode_word(word.encode("utf-8"))
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order, and the offset of each text's first id."""
        return self._pieces.encode(texts)

    def decode_bytes(self, ids: np.ndarray) -> np.ndarray:
        """Concatenated bytes of the tokens."""
        return gather(self.offsets[ids], (self.offsets[1:] - self.offsets[:-1])[ids], self.blob)


@one_per_worker
def _tokenizer(vocabulary: str) -> BytePairTokenizer:
    """One tokenizer per Python worker."""
    return BytePairTokenizer(vocabulary)


def read_vocabulary(path: str) -> str:
    """The JSON text of a vocabulary file, read where the job starts and sent with its tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_documents(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every text."""
    spark = docs.sparkSession
    limit_batches(spark)
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def encode(batches):
        tokenizer = _tokenizer(vocabulary.value)
        for batch in batches:
            for part in slices(batch):
                ids, offsets = tokenizer.encode(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))],
                    ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, _doc_id_schema(docs, "ids array<int>"))


def decode_documents(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id`` and ``text`` of rows with ``ids``; bytes that are no UTF-8 become U+FFFD."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def decode(batches):
        tokenizer = _tokenizer(vocabulary.value)
        for batch in batches:
            texts = [tokenizer.decode_bytes(np.array(ids or [], np.int64)).tobytes().decode("utf-8", "replace")
                     for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, _doc_id_schema(encoded, "text string"))


def round_trip_digests(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Encode and decode every text; SHA-256 of its ids in decimal and of the decoded text.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256``. Doing both in one
    pass keeps the ids, which are larger than the texts, inside the task.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def digests(batches):
        tokenizer = _tokenizer(vocabulary.value)
        decimal = [b"%d," % i for i in range(len(tokenizer.token_bytes))]
        decimal_blob = np.frombuffer(b"".join(decimal), np.uint8)
        decimal_size = np.array([len(d) for d in decimal])
        decimal_start = np.cumsum(decimal_size) - decimal_size
        token_size = np.diff(tokenizer.offsets)
        for batch in batches:
            for part in slices(batch):
                ids, offsets = tokenizer.encode(part.column("text"))
                numbers = _parts(gather(decimal_start[ids], decimal_size[ids], decimal_blob), decimal_size[ids], offsets)
                texts = _parts(tokenizer.decode_bytes(ids), token_size[ids], offsets)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(offsets)),
                     pa.array([hashlib.sha256(n[:-1]).hexdigest() for n in numbers]),
                     pa.array([hashlib.sha256(bytes(t).decode("utf-8", "replace").encode()).hexdigest() for t in texts])],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        digests, _doc_id_schema(docs, "n_tokens long, ids_sha256 string, decoded_sha256 string"))


def _parts(data: np.ndarray, sizes: np.ndarray, offsets: np.ndarray) -> Iterator[memoryview]:
    """The bytes of each text, from all bytes and the size of each token's share."""
    ends = np.append(0, np.cumsum(sizes))[offsets].tolist()
    view = memoryview(data)
    return (view[a:b] for a, b in zip(ends, ends[1:]))


def _doc_id_schema(docs: DataFrame, rest: str) -> str:
    return f"doc_id {docs.select(F.col('doc_id')).dtypes[0][1]}, {rest}"
