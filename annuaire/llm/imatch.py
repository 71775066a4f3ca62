"""I-Match fingerprints that survive edits, from randomised parts of a lexicon.

1. The lexicon holds the terms whose inverse document frequency lies in a band:
   neither everyday words nor rare ones. The band's upper end bounds its size: at
   most (mean distinct terms per text) / ``RAREST`` terms.
2. The leading bits of their hashes deal the lexicon into small random subsets. In
   each subset, all terms that the text has there are sorted and hashed together.
3. Two texts are as alike as their non-empty subset hashes agree. An edit changes the
   subsets of the touched terms only.

Subsets shrink as texts grow, so that each holds about one term of a text: their
number is a power of two at or above the text's number of lexicon terms. A fingerprint
has the hashes for that number and for its double, so that texts of somewhat different
length can be compared. It thus grows with the text, and no lexicon term is left out.
Everything is a DataFrame expression.

Edge cases: a missing text counts as empty. A text without lexicon terms is known by
the hash of its terms as they are, and is alike (1.0) only to equal ones. Equal texts have
equal fingerprints; repeated rows and rows without ``doc_id`` each get one.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import saved, whole_text

# Shares of texts that a lexicon term is in: inverse document frequencies from ln 4 to ln 1000.
COMMONEST, RAREST = 0.25, 0.001
# The lexicon has 2 ** FEWEST_BITS subsets at least.
FEWEST_BITS = 6
# About so many bytes of text are in a range of documents at most. Its task holds every lexicon
# term of every text as a row for a while, which takes over ten times as much.
RANGE_BYTES = 8 << 20


def terms(text: Column) -> Column:
    """Hashes of the distinct words of a text, in lower case."""
    return F.array_distinct(F.transform(F.split(F.lower(text), r"[\s\p{Punct}]+"), lambda w: F.xxhash64(w)))


def lexicon(docs: DataFrame) -> DataFrame:
    """The terms (``term``) inside the frequency band."""
    texts = docs.count()
    # Every text has a term. An outer explode adds no filter that would compute the terms once more.
    counts = docs.select(F.explode_outer(terms(whole_text())).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    return counts.where((F.col("n") >= max(2, texts * RAREST)) & (F.col("n") <= max(2, texts * COMMONEST))).select("term")


def lexicon_terms(rows: DataFrame, keys: list[str], texts: list[str], chosen: DataFrame) -> DataFrame:
    """Each of the columns ``texts`` as its sorted lexicon terms (``kept``) and a hash of all its terms (``all``).

    ``keys`` tell rows apart; ``chosen`` is a saved lexicon, small enough for every executor.
    """
    others = [c for c in rows.columns if c not in keys and c not in texts]
    found = rows.select(*keys, *others, F.array(*[terms(F.col(c)) for c in texts]).alias("found"))
    # Other columns go with one term only; every text has a term, if only the empty one.
    whole = F.struct(*others, F.transform("found", lambda t: F.xxhash64(F.array_sort(t))).alias("all"))
    sides = F.flatten(F.transform("found", lambda t, i: F.transform(t, lambda u: F.struct(i.alias("side"), u.alias("term")))))
    dealt = found.select(*keys, whole.alias("whole"), sides.alias("sides")) \
        .select(*keys, "whole", F.posexplode_outer("sides").alias("pos", "each")) \
        .select(*keys, F.when(F.col("pos") == 0, F.col("whole")).alias("whole"), "each.side", "each.term")
    known = dealt.join(F.broadcast(chosen.withColumn("known", F.lit(True))), "term", "left").where("known OR whole IS NOT NULL")
    kept = known.groupBy(*keys).agg(F.first("whole", ignorenulls=True).alias("whole"), *[
        F.sort_array(F.collect_list(F.when(F.col("known") & (F.col("side") == i), F.col("term")))).alias(c)
        for i, c in enumerate(texts)])
    return kept.select(*keys, *[F.col("whole")[c].alias(c) for c in others], *[
        F.struct(F.col(c).alias("kept"), F.col("whole")["all"][i].alias("all")).alias(c) for i, c in enumerate(texts)])


def subset_hashes(kept: Column, bits: Column) -> Column:
    """An entry per subset with terms: its number above 32 bits of the hash of its terms.

    ``kept`` is sorted, so that the terms of a subset, equal in their first ``bits``, stand together.
    """
    def subset(term: Column) -> Column:
        return F.call_function("shiftrightunsigned", term, F.lit(64) - bits)

    first = F.filter(F.sequence(F.lit(1), F.size(kept)), lambda i: (i == 1) | (
        subset(F.get(kept, i - 1)) != subset(F.get(kept, i - 2))))
    after = F.concat(F.slice(first, 2, F.size(first)), F.array(F.size(kept) + 1))
    return F.zip_with(first, after, lambda i, j: F.shiftleft(subset(F.get(kept, i - 1)), 32) + _positive(
        F.hash(F.slice(kept, i, j - i))))


def fingerprint(text: Column) -> Column:
    """Subset count -> entries of the subsets with terms, of a text from :func:`lexicon_terms`."""
    kept = text["kept"]
    bits = F.greatest(F.lit(FEWEST_BITS), F.ceil(F.log2(F.size(kept).cast("double"))).cast("int"))
    alone = F.create_map(F.lit(0).cast("long"), F.array(_positive(F.hash(text["all"]))))
    levels = F.transform(F.array(bits, bits + 1), lambda b: F.struct(
        F.pow(F.lit(2.0), b).cast("long").alias("parts"), subset_hashes(kept, b).alias("entries")))
    return F.when(F.size(kept) == 0, alone).otherwise(F.map_from_entries(levels))


def _positive(value: Column) -> Column:
    """A 32-bit hash as a non-negative number."""
    return value.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))


def fingerprint_text(prints: Column) -> Column:
    """A fingerprint as text: each subset count with its entries in hexadecimal."""
    entries = F.transform(F.array_sort(F.map_entries(prints)), lambda e: F.concat(
        e["key"].cast("string"), F.lit(":"), F.array_join(F.transform(F.array_sort(e["value"]), F.hex), ".")))
    return F.array_join(entries, " ")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among the subsets that either text has terms in, 0 to 1."""
    shared = F.array_max(F.array_intersect(F.map_keys(a), F.map_keys(b)))  # the finest common division
    ours, theirs = F.element_at(a, shared), F.element_at(b, shared)
    subsets = F.transform(F.concat(ours, theirs), lambda e: F.shiftright(e, 32))
    used = F.size(F.array_distinct(subsets))
    return F.when(shared.isNull() | (used == 0), F.lit(0.0)).otherwise(F.size(F.array_intersect(ours, theirs)) / used)


def in_ranges(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` in ranges (``part``) of ``doc_id`` that hold about as many documents each, a task for each range.

    The first document of a range also comes as a ``guest`` at the end of the range
    before it, and the very first one at the end of the last range. Each document
    thus finds its successor in its own range.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(2, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(size / RANGE_BYTES))
    bounds = docs.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)], 10 * parts)).first()[0]
    splits = [-math.inf, *sorted({0.0, *map(float, bounds or [])}), math.inf]
    ranges = Bucketizer(splits=splits, inputCol="doc_id", outputCol="range", handleInvalid="keep")

    def ranged(rows: DataFrame) -> DataFrame:
        return ranges.transform(rows).withColumn("part", F.col("range").cast("int")).drop("range")

    ids = ranged(docs.select("doc_id").where("doc_id IS NOT NULL"))
    every = Window.partitionBy(F.lit(0))  # one row per range
    before = F.coalesce(F.lag("part").over(every.orderBy("part")), F.max("part").over(every))
    firsts = ids.groupBy("part").agg(F.min("doc_id").alias("doc_id")).select("doc_id", before.alias("before"))
    places = F.array(F.struct("part", F.lit(False).alias("guest")),
                     F.struct(F.col("before").alias("part"), F.lit(True).alias("guest")))
    return ranged(docs.select("doc_id", whole_text().alias("text"))).join(F.broadcast(firsts), "doc_id", "left") \
        .select("doc_id", "text", F.explode(F.when(F.col("before").isNull(), F.slice(places, 1, 1)).otherwise(places)).alias("at")) \
        .select("doc_id", "text", "at.part", "at.guest").repartitionById(len(splits), "part")


def edited_likeness(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited one, and how alike they are.

    The edit replaces the last quarter of a text by the beginning of the next
    document's. Returns ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next``. Rows that repeat a ``doc_id``
    follow each other by their texts. Rows without one form a range of their own,
    whose last row has an empty text after it.

    Texts are shuffled once, by range; all later steps stay inside the ranges.
    """
    chosen = saved(lexicon(docs))
    ordered = Window.partitionBy("part").orderBy("guest", "doc_id", "text")
    rows = in_ranges(docs).select("*", F.row_number().over(ordered).alias("place"),
                                  F.lead("text", 1, "").over(ordered).alias("following"))
    n_chars = F.length("text")
    quarter = F.floor(n_chars / 4).cast("int")
    edited = F.concat(F.left("text", n_chars - quarter), F.left("following", quarter))
    rows = rows.select("part", "place", "doc_id", "guest", "text", n_chars.cast("long").alias("n_chars"), edited.alias("edited")) \
        .withColumn("edited_sha256", F.sha2("edited", 256))
    found = lexicon_terms(rows, ["part", "place"], ["text", "edited"], chosen)
    prints = found.select("part", "place", "doc_id", "guest", "n_chars", "edited_sha256",
                          *[fingerprint(F.col(c)).alias(c) for c in ("text", "edited")])
    # Nothing follows the last row without a ``doc_id``; it's alike to nothing.
    following = F.lead("text").over(Window.partitionBy("part").orderBy("place"))
    return prints.withColumn("following", following).where("NOT guest").select(
        "doc_id", "n_chars", "edited_sha256", fingerprint_text(F.col("text")).alias("fingerprint"),
        fingerprint_text(F.col("edited")).alias("edited_fingerprint"), likeness(F.col("text"), F.col("edited")).alias("near_edited"),
        F.coalesce(likeness(F.col("text"), F.col("following")), F.lit(0.0)).alias("near_next"))
