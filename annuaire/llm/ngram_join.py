"""Near-duplicate groups: an exact Jaccard join on word shingles, rare shingles first.

Two texts that share enough shingles must share one among their rarest few, so
only these prefixes are joined:

1. Shingles that a noticeable share of the texts has are counted. All texts order
   their shingles alike: uncommon ones first, then by rising count.
2. Texts with equal shingle sets count as one from here on.
3. Each prefix shingle first links its texts to one of them only: the text in
   which it comes earliest, which has the fewest shingles of its own and so sits
   in the middle of a group of copies. A group of n copies costs n pairs, not n².
4. Pairs that share a shingle but are not yet in one group are joined in full.
   Every pair passes the length and position filters, is made distinct, and is
   verified once.

The suffix filter works on what a posting cannot tell, the rest of both sets: each
set has 1024 bits, one flipped per shingle, so bits in which two sets differ bound
the number of shingles that only one of them has.

The groups are the connected components of the verified links. Shingles and sets
are known by 64-bit hashes.

Edge cases: a missing text counts as empty; texts without words are linked with
nothing; repeated rows are copies of each other; a row without a ``doc_id`` takes
part, and its group is named by the smallest ``doc_id`` that is there.
"""

from __future__ import annotations

import math
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.clusters import component_roots
from .pieces import SMALL_SLICE_BYTES, forget_pieces, slices
from .shingles import shingle_sets
from .tables import limit_batches, match_rows, saved, whole_text, written

WORDS, PERCENT = 5, 80
# A shingle is common when it is in at least this share of the texts; at most
# (mean shingles per text) / COMMON_SHARE shingles can be.
COMMON_SHARE = 0.001
# Shingles counted together before a task passes on the common ones among them.
COUNTED_SHINGLES = 4_000_000
# Sets that a task remembers, so as to pass on copies once.
REMEMBERED_SETS = 500_000

_SETS = "doc_id {}, unnamed long, n_shingles long, node long, bits array<long>, shingle long, texts long"
_BIT_WORDS = 16


def _node(shingles: np.ndarray) -> int:
    return np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).astype(np.int64).item()


def _signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def _bits(shingles: np.ndarray) -> np.ndarray:
    """1024 parities: bit i tells whether the set has an odd number of shingles that hash to i."""
    odd = np.bincount((shingles >> np.uint64(54)).astype(np.int64), minlength=64 * _BIT_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _unnamed() -> Column:
    """What a row without ``doc_id`` is known by: a hash of its text. Null for all others."""
    return F.when(F.col("doc_id").isNull(), F.xxhash64(whole_text()))


def _describe(docs: DataFrame, words: int) -> DataFrame:
    """A row per text with its set's size and hash; further rows count common shingles."""
    kind = docs.select("doc_id").dtypes[0][1]

    def describe(batches):
        forget_pieces()
        gathered, size, texts = np.empty(COUNTED_SHINGLES, np.uint64), 0, 0

        def common():
            values = gathered[:size]
            values.sort()
            # In sorted order, a value that comes ``least`` times equals the one so many places on.
            least = max(3, math.ceil(texts * COMMON_SHARE))
            early = values[:max(len(values) - least + 1, 0)]
            often = np.unique(early[values[least - 1:] == early])
            counts = np.searchsorted(values, often, "right") - np.searchsorted(values, often)
            n = len(often)
            return pa.RecordBatch.from_arrays(
                [pa.nulls(n, doc_type), *[pa.nulls(n, pa.int64())] * 3, pa.nulls(n, pa.list_(pa.int64())),
                 _signed(often), pa.array(counts)], names)

        names, doc_type = ["doc_id", "unnamed", "n_shingles", "node", "bits", "shingle", "texts"], None
        for batch in batches:
            doc_type = batch.column("doc_id").type
            for part in slices(batch, size=SMALL_SLICE_BYTES):
                sets = list(shingle_sets(part.column("text"), words))
                n = len(sets)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("unnamed"), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([_node(s) for s in sets], pa.int64()),
                     pa.array([_bits(s) for s in sets], pa.list_(pa.int64())),
                     pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64())], names)
                for shingles in sets:
                    end = size + len(shingles)
                    if end > len(gathered):
                        if size:
                            yield common()
                        size, texts, end = 0, 0, len(shingles)
                        if end > len(gathered):
                            gathered = np.empty(end, np.uint64)
                    gathered[size:end] = shingles
                    size, texts = end, texts + 1
        if size:
            yield common()

    return docs.select("doc_id", "text", _unnamed().alias("unnamed")).mapInArrow(describe, _SETS.format(kind))


def _postings(docs: DataFrame, words: int, percent: int, common: np.ndarray, counts: np.ndarray) -> DataFrame:
    """``shingle, node, n, at, common`` for the prefix of every set, rare shingles first."""
    ranking = docs.sparkSession.sparkContext.broadcast((common, counts))

    def prefixes(batches):
        forget_pieces()
        known, frequency = ranking.value
        seen: set[int] = set()
        for batch in batches:
            for part in slices(batch, size=SMALL_SLICE_BYTES):
                nodes, sizes, prefix, frequent = [], [], [], []
                for shingles in shingle_sets(part.column("text"), words):
                    n, node = len(shingles), _node(shingles)
                    if n == 0 or node in seen:
                        continue
                    if len(seen) < REMEMBERED_SETS:
                        seen.add(node)
                    often = np.zeros(n, np.int64)
                    if len(known):
                        place = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
                        often = np.where(known[place] == shingles, frequency[place], 0)
                        if often.any():
                            order = np.argsort(often, kind="stable")
                            shingles, often = shingles[order], often[order]
                    prefix.append(shingles[:n - (percent * n + 99) // 100 + 1])
                    frequent.append(often[:len(prefix[-1])] > 0)
                    nodes.append(node)
                    sizes.append(n)
                lengths = np.array([len(p) for p in prefix], np.int64)
                ends = np.cumsum(lengths)
                if len(ends):
                    yield pa.RecordBatch.from_arrays(
                        [_signed(np.concatenate(prefix)), pa.array(np.repeat(np.array(nodes, np.int64), lengths)),
                         pa.array(np.repeat(np.array(sizes, np.int32), lengths)),
                         pa.array((np.arange(ends[-1]) - np.repeat(ends - lengths, lengths)).astype(np.int32)),
                         pa.array(np.concatenate(frequent))],
                        ["shingle", "node", "n", "at", "common"])

    return docs.select("text").mapInArrow(prefixes, "shingle long, node long, n int, at int, common boolean")


def _shared(postings: DataFrame) -> DataFrame:
    """The distinct postings of shingles that may be in several texts.

    Most shingles are in one text only. Common ones are known to be in many and pass
    uncounted, so every group counted here is a small share of the texts.
    """
    counted = postings.where("NOT common").withColumn("texts", F.count(F.lit(1)).over(Window.partitionBy("shingle")))
    columns = ["shingle", "node", "n", "at"]
    return counted.where("texts > 1").select(columns).distinct().unionByName(
        postings.where("common").select(columns).distinct())


def _may_link(a: str, b: str, percent: int):
    """Length and position filters for two postings of one shingle."""
    overlap = f"least({a}at, {b}at) + least({a}n - {a}at, {b}n - {b}at)"
    return F.expr(f"100L * least({a}n, {b}n) >= {percent} * greatest({a}n, {b}n)"
                  f" AND {100 + percent}L * ({overlap}) >= {percent} * ({a}n + {b}n)")


def _may_agree(a: str, b: str, percent: int):
    """Suffix filter for two sets with their sizes and bits."""
    apart = " + ".join(f"bit_count({a}bits[{i}] ^ {b}bits[{i}])" for i in range(_BIT_WORDS))
    return F.expr(f"{100 + percent}L * ({a}n + {b}n - ({apart})) >= {2 * percent} * ({a}n + {b}n)")


def _pair(a: str, b: str):
    return F.least(a, b).alias("a"), F.greatest(a, b).alias("b")


def _counts(shingles: np.ndarray) -> bytes:
    """How many shingles fall into each of 1024 ranges of hashes, 255 standing for more too."""
    return np.minimum(np.bincount((shingles >> np.uint64(54)).astype(np.int64), minlength=1024), 255).astype(np.uint8).tobytes()


def _apart_by_counts(x: bytes, y: bytes) -> int:
    """At least so many shingles are in one of the sets only."""
    return int(np.abs(np.frombuffer(x, np.uint8).astype(np.int16) - np.frombuffer(y, np.uint8)).sum())


def _apart(x: bytes, y: bytes) -> int:
    """The number of shingles that are in one of the sets only."""
    x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
    return len(x) + len(y) - 2 * len(np.intersect1d(x, y, assume_unique=True))


def _linked(percent: int, apart):
    """Filter function for pairs with their sizes and what ``apart`` compares of both sets."""
    def check(batches):
        for batch in batches:
            sizes = [batch.column(c).to_pylist() for c in ("n_a", "n_b", "of_a", "of_b")]
            keep = [(100 + percent) * (n + m - apart(x, y)) >= 2 * percent * (n + m) for n, m, x, y in zip(*sizes)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return check


def _verify(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs of nodes whose shingle sets are similar enough."""
    named = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = saved(nodes.join(named, "node").select("doc_id").distinct())

    def shingles(batches):
        forget_pieces()
        for batch in batches:
            for part in slices(batch, size=SMALL_SLICE_BYTES):
                found = list(shingle_sets(part.column("text"), words))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_node(s) for s in found], pa.int64()), pa.array([len(s) for s in found], pa.int32()),
                     pa.array([s.tobytes() for s in found], pa.binary()), pa.array([_counts(s) for s in found], pa.binary())],
                    ["node", "n", "set", "counts"])

    texts = match_rows(docs.select("doc_id", "text"), wanted, docs["doc_id"].eqNullSafe(wanted["doc_id"]), "left_semi")
    if not wanted.where("doc_id IS NULL").isEmpty():
        # All rows without ``doc_id`` come along. Copies among them would multiply the pairs below.
        texts = texts.distinct()
    with written(texts.select("text").mapInArrow(shingles, "node long, n int, set binary, counts binary"), "sets") as found:
        # Counts settle most pairs, at a fixed size however long the texts are.
        for column, apart in (("counts", _apart_by_counts), ("set", _apart)):
            ends = [found.select(F.col("node").alias(e), F.col("n").alias(f"n_{e}"), F.col(column).alias(f"of_{e}")) for e in "ab"]
            both = pairs.join(ends[0], "a").join(ends[1], "b").select("a", "b", "n_a", "n_b", "of_a", "of_b")
            pairs = saved(both.mapInArrow(_linked(percent, apart), "a long, b long").distinct())
    return pairs


def _groups(links: DataFrame) -> DataFrame:
    return component_roots(links.select(F.col("a").alias("src"), F.col("b").alias("dst")))


def _links(postings: DataFrame, nodes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Verified pairs ``a, b`` that connect every group of similar sets."""
    with ExitStack() as tables:
        def kept(df: DataFrame, name: str) -> DataFrame:
            return tables.enter_context(written(df, name))

        lists = kept(_shared(postings), "lists")
        # Copies share dozens of shingles. Of all shingles with the same texts, one is enough.
        hubs = lists.groupBy("shingle").agg(
            F.min(F.struct("at", "node", "n")).alias("hub"), F.count(F.lit(1)).alias("texts"), F.min("node").alias("first"),
            F.max("node").alias("last"), F.bit_xor(F.xxhash64("node")).alias("mark")).where("first != last")
        hubs = hubs.groupBy("texts", "first", "last", "mark").agg(F.min(F.struct("shingle", "hub")).alias("one")).select("one.*")
        met = kept(lists.join(hubs, "shingle").select(
            "shingle", "node", "n", "at", F.col("hub.node").alias("hub_node"), F.col("hub.n").alias("hub_n"),
            F.col("hub.at").alias("hub_at")), "met")
        to_hubs = saved(met.where("node != hub_node").where(_may_link("", "hub_", percent))
                        .select(*_pair("node", "hub_node")).distinct())
        ends = [nodes.select(F.col("node").alias(e), F.col("n").alias(f"{e}_n"), F.col("bits").alias(f"{e}_bits")) for e in "ab"]
        likely = to_hubs.join(ends[0], "a").join(ends[1], "b").where(_may_agree("a_", "b_", percent)).select("a", "b")
        links = _verify(saved(likely), nodes, docs, words, percent)

        # What the hubs have not brought together yet.
        grouped = kept(met.select("shingle", "node", "n", "at")
                       .join(_groups(links).withColumnRenamed("id", "node"), "node", "left")
                       .withColumn("root", F.coalesce("root", "node")), "grouped")
        apart = grouped.groupBy("shingle").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x != y").select("shingle")
        open_lists = kept(grouped.join(apart, "shingle", "left_semi").join(nodes.select("node", "bits"), "node"), "open")
        other = open_lists.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("node", "n", "at", "root", "bits")])
        remaining = open_lists.join(other, "shingle").where("root < other_root").where(_may_link("", "other_", percent)) \
            .where(_may_agree("", "other_", percent)) \
            .select(*_pair("node", "other_node")).distinct().join(to_hubs, ["a", "b"], "left_anti")
        return links.unionByName(_verify(saved(remaining), nodes, docs, words, percent))


def near_duplicate_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    Two documents are linked when ``100 * shared >= percent * united`` shingles;
    ``component_id`` is the smallest ``doc_id`` reachable by links.
    """
    return _members(docs, words, percent).select("doc_id", "n_shingles", "component_id")


def _members(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """:func:`near_duplicate_groups` with ``unnamed`` of each row and the smallest one of its group (``first``)."""
    limit_batches(docs.sparkSession)
    described = saved(_describe(docs, words))
    sets = described.where("node IS NOT NULL").select("doc_id", "unnamed", "n_shingles", "node", "bits")
    least = sets.count() * COMMON_SHARE
    common = described.where("shingle IS NOT NULL").groupBy("shingle").agg(F.sum("texts").alias("texts")) \
        .where(F.col("texts") >= least).toPandas()
    order = np.argsort(common["shingle"].to_numpy(np.int64).view(np.uint64))
    nodes = saved(sets.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("bits").alias("bits")))
    prefixes = _postings(docs, words, percent, common["shingle"].to_numpy(np.int64).view(np.uint64)[order],
                         common["texts"].to_numpy(np.int64)[order])
    with written(prefixes, "prefixes") as postings:
        links = _links(postings, nodes, docs, words, percent)

    member = sets.where("n_shingles > 0").join(_groups(links).withColumnRenamed("id", "node"), "node", "left") \
        .withColumn("root", F.coalesce("root", "node"))
    names = member.groupBy("root").agg(F.min("doc_id").alias("component_id"), F.min("unnamed").alias("first"))
    columns = ("doc_id", "n_shingles", "component_id", "unnamed", "first")
    return member.join(names, "root").select(*columns).unionByName(sets.where("n_shingles = 0").select(
        "*", F.col("doc_id").alias("component_id"), F.col("unnamed").alias("first")).select(*columns))


def drop_near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest ``doc_id``.

    A group without any ``doc_id`` keeps one text. Rows that repeat the kept
    ``doc_id``, or the kept text where there is none, stay with it.
    """
    lost = saved(_members(docs, words, percent).where(
        "doc_id != component_id OR doc_id IS NULL AND (component_id IS NOT NULL OR unnamed != first)")
        .select("doc_id", F.col("unnamed").alias("__unnamed")).distinct())
    named = match_rows(docs, saved(lost.where("doc_id IS NOT NULL").select("doc_id")), "doc_id", "left_anti")
    texts = saved(lost.where("doc_id IS NULL").select("__unnamed"))
    return match_rows(named.withColumn("__unnamed", _unnamed()), texts, "__unnamed", "left_anti").select(
        *[F.col(f"`{c}`") for c in docs.columns])
