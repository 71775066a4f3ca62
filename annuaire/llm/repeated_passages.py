"""Removal of every long byte string that occurs more than once in the collection.

A suffix array over all bytes would be many times larger than the texts, so only
some suffixes are sorted. Each string of ``length`` bytes (a *window*) has an
anchor: the place of its smallest 16-byte hash among its first 256 places. Equal
windows have equal anchors, and neighbouring windows mostly share theirs, so there
is one anchor for about 128 bytes.

1. Each task sorts the suffixes at its anchors (see :mod:`.suffix_sort`). Anchors
   whose suffixes begin alike form a class; windows can only be equal within one.
2. Classes meet across tasks by digest. An anchor's windows that occur as a whole
   elsewhere are settled by a count. Where a class holds different surroundings,
   blocks of windows are settled the same way, and only at the borders of repeated
   passages single windows are counted.
3. The bytes that repeated windows cover are cut out of each text.

Counts are summed in each task before they are shuffled, and nothing is gathered
by class, so a passage may be in any share of the texts. Texts are known by a
64-bit hash, windows by 128 bits.

Edge cases: a missing text counts as empty; shorter texts than ``length`` bytes
lose nothing; of identical longer rows nothing is left, as each repeats the other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .pieces import SMALL_SLICE_BYTES, slices, text_buffers
from .suffix_sort import eight_bytes, sorted_groups
from .tables import match_rows, saved, whole_text, written

LENGTH = 400
# Places among which a window's anchor is chosen: 2 ** ANCHOR_STEPS.
ANCHOR_STEPS = 8
PLACES = 1 << ANCHOR_STEPS
# Windows that are first judged together, by the bytes that they all hold.
BLOCK = 16


def _anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last window start, and the anchor, of each run of windows that share one."""
    n = len(data)
    if n < length:
        return (np.zeros(0, np.int64),) * 3
    word = eight_bytes(data)
    rank = word * np.uint64(0x9E3779B97F4A7C15)
    rank[:-8] ^= word[8:] * np.uint64(0xC2B2AE3D27D4EB4F)
    rank = (rank ^ (rank >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    # The hash above, the place below: the smallest is the leftmost of equal hashes.
    rank = (rank >> np.uint64(32) << np.uint64(32)) | np.arange(n, dtype=np.uint64)
    for k in range(ANCHOR_STEPS):
        rank = np.minimum(rank[:-(1 << k)], rank[1 << k:])
    anchor = (rank & np.uint64(0xFFFFFFFF)).astype(np.int64)[:n - length + 1]
    room = np.zeros(n + 1, np.int64)
    long = np.diff(offsets) >= length
    np.add.at(room, offsets[:-1][long], 1)
    np.add.at(room, offsets[1:][long] - length + 1, -1)
    start = np.flatnonzero(np.cumsum(room)[:len(anchor)] > 0)
    anchor = anchor[start]
    first = np.append(True, (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1)) if len(start) else np.zeros(0, bool)
    begin = np.flatnonzero(first)
    return start[begin], start[np.append(begin[1:], len(start)) - 1] if len(begin) else begin, anchor[begin]


def _find_anchors(length: int):
    """Rows for each run of windows with one anchor: its text, place, class and whole content."""
    shared = length - PLACES + 1  # bytes after an anchor that all its windows hold

    def find(batches):
        for batch in batches:
            for part in slices(batch, size=SMALL_SLICE_BYTES):
                data, offsets = text_buffers(part.column("text"))
                data = np.ascontiguousarray(data)
                first, last, anchor = _anchors(data, offsets, length)
                if not len(first):
                    continue
                text, classes = memoryview(data), {}
                for group in sorted_groups(data, np.unique(anchor), shared):
                    name = np.uint64(xxhash.xxh3_64_intdigest(text[group[0]:group[0] + shared])).astype(np.int64)
                    classes.update(dict.fromkeys(group.tolist(), name))
                whole = [xxhash.xxh3_128_digest(text[a:b + length]) for a, b in zip(first.tolist(), last.tolist())]
                doc = np.searchsorted(offsets, first, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part.column("key").to_numpy()[doc]), pa.array((first - offsets[doc]).astype(np.int32)),
                     pa.array((last - first + 1).astype(np.int32)), pa.array((anchor - offsets[doc]).astype(np.int32)),
                     pa.array(np.array([classes[a] for a in anchor.tolist()], np.int64)), pa.array(whole, pa.binary())],
                    ["key", "first", "windows", "anchor", "class", "whole"])

    return find


def _listed_runs(batches):
    """Each text with each run of windows listed beside it; copies that one task meets count once."""
    seen: set[int] = set()
    for batch in batches:
        for row, key in enumerate(batch.column("key").to_pylist()):
            if key in seen:
                continue
            seen.add(key)
            text = memoryview(np.ascontiguousarray(text_buffers(batch.column("text").slice(row, 1))[0]))
            for run in batch.column("runs")[row].as_py():
                yield text, run


def _block_cores(length: int):
    """A row for each block of a run's windows: digests of what all its windows hold and of all that they cover.

    Blocks are counted back from the anchor, so equal windows are in equal blocks.
    """
    def cores(batches):
        for text, run in _listed_runs(batches):
            first, last = run["first"], run["first"] + run["windows"] - 1
            low, high = run["anchor"] - run["first"] - run["windows"] + 1, run["anchor"] - run["first"]
            blocks = range(low // BLOCK, high // BLOCK + 1)
            begin = [run["anchor"] - BLOCK * b for b in blocks]
            yield pa.RecordBatch.from_arrays(
                [pa.array([run["id"]] * len(begin), pa.int64()), pa.array(blocks, pa.int32()),
                 pa.array([xxhash.xxh3_128_digest(text[i:i + length - BLOCK + 1]) for i in begin], pa.binary()),
                 pa.array([xxhash.xxh3_128_digest(text[max(first, i - BLOCK + 1):min(last, i) + length]) for i in begin], pa.binary())],
                ["id", "block", "core", "cover"])

    return cores


def _single_windows(length: int):
    """A row for each window in the blocks named beside a text's runs."""
    def expand(batches):
        for text, run in _listed_runs(batches):
            first, last = run["first"], run["first"] + run["windows"] - 1
            at = [i for b in run["blocks"] for i in range(max(first, run["anchor"] - BLOCK * b - BLOCK + 1),
                                                          min(last, run["anchor"] - BLOCK * b) + 1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([run["id"]] * len(at), pa.int64()), pa.array([i - first for i in at], pa.int32()),
                 pa.array([xxhash.xxh3_128_digest(text[i:i + length]) for i in at], pa.binary())],
                ["id", "at", "window"])

    return expand


def _in_several(rows: DataFrame, column: str) -> DataFrame:
    """The rows whose value in ``column`` several surroundings have; copies of a text list the same ones."""
    shared = rows.groupBy(column).agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a != b")
    return rows.join(shared.select(column), column)


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``key`` (the text's xxhash64) and ``spans``, the byte ranges to remove, for texts that have any."""
    keyed = docs.select(F.xxhash64(whole_text()).alias("key"), whole_text().alias("text"))
    found = keyed.where(F.octet_length("text") >= length).mapInArrow(
        _find_anchors(length), "key long, first int, windows int, anchor int, class long, whole binary")
    with written(found, "anchors") as runs:
        return _repeated(runs, keyed, length)


def _beside_texts(keyed: DataFrame, runs: DataFrame) -> DataFrame:
    """Texts with the runs that lie in them."""
    listed = saved(runs.groupBy("key").agg(F.collect_list(F.struct(*[c for c in runs.columns if c != "key"])).alias("runs")))
    return match_rows(keyed, listed, "key", "inner").select("key", "text", "runs")


def _repeated(runs: DataFrame, keyed: DataFrame, length: int) -> DataFrame:
    """The spans of repeated windows, from all runs of windows."""
    variants = runs.groupBy("class", "whole").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "first", "windows", "anchor")).alias("one"))
    sizes = runs.groupBy("class").agg(F.count(F.lit(1)).alias("all")).where("all > 1")
    variants = saved(variants.join(sizes, "class"))

    # Classes with several surroundings: each surrounding once, first in blocks, then by single windows.
    open_runs = saved(variants.where("all > n").select("one.*", "whole", F.monotonically_increasing_id().alias("id")))
    places = open_runs.drop("whole")
    cores = _beside_texts(keyed, places).mapInArrow(_block_cores(length), "id long, block int, core binary, cover binary")
    with written(cores, "cores") as blocks:
        likely = saved(_in_several(blocks, "core"))
    # A block that occurs as a whole elsewhere is settled. Where blocks differ in part, one of each kind is taken apart.
    kinds = saved(likely.groupBy("core", "cover").agg(F.min(F.struct("id", "block")).alias("one"), F.max("id").alias("last")))
    settled = saved(likely.join(kinds.where("one.id != last").select("cover"), "cover").select("id", "block").distinct())
    differing = kinds.groupBy("core").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("core")
    borders = kinds.join(differing, "core").select("one.*").groupBy("id").agg(F.collect_set("block").alias("blocks"))
    each = _beside_texts(keyed, saved(places.join(borders, "id"))).mapInArrow(_single_windows(length), "id long, at int, window binary")
    with written(each, "windows") as windows:
        single = saved(_in_several(windows, "window").select("id", F.col("at").alias("low"), F.col("at").alias("high")))
    # Repeated windows as ranges of starts, counted from the first window of their run.
    top = F.col("anchor") - F.col("first") - BLOCK * F.col("block")
    whole_blocks = settled.join(places, "id").select("id", F.greatest(top - BLOCK + 1, F.lit(0)).alias("low"),
                                                     F.least(top, F.col("windows") - 1).alias("high"))
    parts = whole_blocks.unionByName(single).groupBy("id").agg(F.sort_array(F.collect_set(F.struct("low", "high"))).alias("starts"))
    parts = saved(parts.join(open_runs.select("id", "whole"), "id").select("whole", "starts"))

    alike = variants.where("n > 1").select("whole", F.lit(None).cast(parts.schema["starts"].dataType).alias("starts"))
    found = alike.unionByName(parts.join(variants.where("n > 1").select("whole"), "whole", "left_anti"))
    all_starts = F.array(F.struct(F.lit(0).alias("low"), (F.col("windows") - 1).alias("high")))
    ranges = F.transform(F.coalesce("starts", all_starts), lambda s: F.struct(
        (F.col("first") + s["low"]).alias("from"), (F.col("first") + s["high"] + length).alias("to")))
    covered = runs.join(found, "whole").select("key", F.explode(ranges).alias("span")).distinct()
    return saved(covered.groupBy("key").agg(F.sort_array(F.collect_list("span")).alias("spans")))


def _cut(text: memoryview, spans: list[dict]) -> tuple[bytes, int]:
    """The text without the spans (sorted, perhaps overlapping), and how many runs were cut."""
    kept, end, cuts = [], 0, 0
    for span in spans:
        if span["from"] > end or not cuts:
            kept.append(text[end:span["from"]])
            cuts += 1
        end = max(end, span["to"])
    return b"".join([*kept, text[end:]]), cuts


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` of every document; ``kept`` is binary.

    A cut may fall inside a character, so what is left need not be valid UTF-8.
    """
    kind = docs.select("doc_id").dtypes[0][1]
    keyed = docs.select("doc_id", F.xxhash64(whole_text()).alias("key"), whole_text().alias("text"))

    def cut(batches):
        for batch in batches:
            for part in slices(batch):
                data, offsets = text_buffers(part.column("text"))
                text = memoryview(np.ascontiguousarray(data))
                done = [_cut(text[a:b], spans or []) for a, b, spans in
                        zip(offsets.tolist(), offsets[1:].tolist(), part.column("spans").to_pylist())]
                sizes = np.diff(offsets)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes), pa.array(sizes - np.array([len(k) for k, _ in done], np.int64)),
                     pa.array([n for _, n in done], pa.int64()), pa.array([k for k, _ in done], pa.binary())],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    spans = repeated_spans(docs, length)
    return match_rows(keyed, spans, "key", "left").select("doc_id", "text", "spans").mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
