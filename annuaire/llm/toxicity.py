"""Toxicity scores: boosted trees over a few dense features of a text, calibrated.

The lexicon holds some common insults and what labelled texts teach: beginnings of words (4 to 6 letters)
and whole words that toxic texts use and others do not. Features of a text are
the share of such words, their nearness to a word of second person, capitals,
punctuation, and words that only read as lexicon words once digits and signs in
them are read as letters. Boosted trees turn these into a raw score, which an
isotonic regression, fitted on labelled texts that the trees did not see, turns
into a probability.

Edge cases: a missing or empty text has features of zero and gets a score; without
labels of both kinds every text gets the share of toxic labels, or 0 without any;
repeated rows get equal scores; other columns pass through unchanged.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .pieces import _SPACE, SMALL_SLICE_BYTES, forget_pieces, slices, split_at, text_buffers
from .tables import limit_batches, match_rows, saved

# Labelled texts to learn from, at most; more are thinned out evenly by a hash of doc_id.
LABELLED_TEXTS = 20_000
LEXICON_SIZE = 1_000
# A lexicon entry is in at least this many toxic texts and e³ times as frequent there as elsewhere.
LEAST_TOXIC_TEXTS, LEAST_LOG_RATIO = 3, 3.0
NEAR_WORDS = 5

# Words of second person in the languages of the texts.
SECOND_PERSON = frozenset("you your yours yourself u ur tu te toi ton ta tes vous votre vos ti tus tuyo usted ustedes "
                          "vosotros du dich dir dein deine deiner deinen ihr euch euer sie ihnen".split())
# Common insults, known before any label is seen.
INSULTS = ("asshole bastard bitch clown coward crap cretin disgusting dumbass filth freak fool garbage idiot imbecile jerk "
           "loser lunatic moron pathetic pig retard scum scumbag stupid trash ugly vermin worthless "
           "idiota imbécil estúpido basura abruti connard crétin imbécile stupide arschloch blödmann dumm idiotisch").split()
# Digits and signs written in place of letters.
DISGUISE = str.maketrans("013457@$!|", "oieastasil")
_NO_LETTERS = re.compile(r"[\W\d_]+")
FEATURES = ("hits_per_word", "hits", "hits_near_you", "disguised_per_word", "capitals", "capital_words", "marks",
            "exclamations", "words")


def word_keys(word: str) -> set[str]:
    """The lexicon keys of a word: the whole word and its beginnings."""
    return {word + "$"} | {word[:k] for k in (4, 5, 6) if len(word) >= k}


def _flags(word: str, lexicon: frozenset) -> int:
    """Bit 0: a lexicon word; bit 1: one in disguise; bit 2: second person; bit 3: all capitals."""
    low = word.lower()
    plain = _NO_LETTERS.sub("", low)
    hit = not lexicon.isdisjoint(word_keys(plain)) if plain else False
    hidden = False
    if not hit and len(plain) < len(low.strip(".,;:!?\"'()")):
        hidden = not lexicon.isdisjoint(word_keys(_NO_LETTERS.sub("", low.translate(DISGUISE))))
    return hit | hidden << 1 | (plain in SECOND_PERSON) << 2 | (len(plain) > 1 and word.isupper()) << 3


def text_features(texts: pa.Array, lexicon: frozenset) -> np.ndarray:
    """One row of ``FEATURES`` per text."""
    data, offsets = text_buffers(texts)
    inside = ~_SPACE[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    begins = offsets[:-1][np.diff(offsets) > 0]
    starts[begins] = inside[begins]
    at = np.flatnonzero(starts)
    first = np.searchsorted(at, offsets)
    coded = split_at(data[inside], (np.cumsum(inside)[at] - 1) if len(at) else at).dictionary_encode()
    known = np.array([_flags(w.decode("utf-8"), lexicon) for w in coded.dictionary.to_pylist()], np.int64)
    flags = known[coded.indices.to_numpy()] if len(at) else np.zeros(0, np.int64)

    def per_text(marked: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(marked))[ends]).astype(float)

    hit = (flags & 3) > 0
    you = np.append(0, np.cumsum((flags & 4) > 0))
    place = np.arange(len(flags))
    low = np.maximum(place - NEAR_WORDS, np.repeat(first[:-1], np.diff(first)))
    high = np.minimum(place + NEAR_WORDS + 1, np.repeat(first[1:], np.diff(first)))
    words, size = np.maximum(np.diff(first), 1), np.maximum(np.diff(offsets), 1)
    hits = per_text(hit, first)
    return np.column_stack([
        hits / words, hits, per_text(hit & (you[high] > you[low]), first), per_text((flags & 2) > 0, first) / words,
        per_text((data >= 65) & (data <= 90), offsets) / size, per_text((flags & 8) > 0, first) / words,
        per_text((data > 32) & (data < 48) | (data > 57) & (data < 65), offsets) / size,
        per_text(data == 33, offsets) / size, np.log1p(np.diff(first))])


def count_keys(texts: DataFrame, wanted: frozenset | None = None) -> DataFrame:
    """In how many texts (``n``) each lexicon key (``key``) is; of ``wanted`` keys only, if given."""
    def count(batches):
        forget_pieces()
        counts = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                keys = set().union(*map(word_keys, {_NO_LETTERS.sub("", w) for w in (text or "").lower().split()}))
                counts.update(keys if wanted is None else keys & wanted)
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["key", "n"])

    return texts.select("text").mapInArrow(count, "key string, n long").groupBy("key").agg(F.sum("n").alias("n"))


def learn_lexicon(labelled: DataFrame) -> frozenset:
    """Lexicon keys: the common insults, and up to ``LEXICON_SIZE`` from rows with ``text`` and ``toxic``.

    Only keys of enough toxic texts can enter, so that just these are counted in the other texts.
    """
    texts = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    rate = math.exp(LEAST_LOG_RATIO) * (texts.get(1, 0) + 1) / (texts.get(0, 0) + 1)
    often = count_keys(labelled.where("toxic = 1")).where((F.length("key") > 2) & (F.col("n") >= LEAST_TOXIC_TEXTS))
    toxic = {r["key"]: r["n"] for r in often.collect()}
    other = {r["key"]: r["n"] for r in count_keys(labelled.where("toxic = 0"), frozenset(toxic)).collect()}
    chosen = [key for key, n in toxic.items() if n + 0.5 > rate * (other.get(key, 0) + 0.5)]
    learned = sorted(chosen, key=lambda key: (-toxic[key], key))[:LEXICON_SIZE]
    return frozenset(word + "$" for word in INSULTS) | frozenset(learned)


class ToxicityModel:
    """Scores texts once fitted by :func:`fit`; without trees it gives every text ``rate``."""

    def __init__(self, lexicon: frozenset = frozenset(), trees=None, calibration=None, rate: float = 0.0):
        self.lexicon, self.trees, self.calibration, self.rate = lexicon, trees, calibration, rate

    def features(self):
        """A column of the text's features."""
        lexicon = self.lexicon

        @F.arrow_udf("array<double>")
        def features(texts: pa.Array) -> pa.Array:
            forget_pieces()
            rows = [text_features(part.column(0), lexicon)
                    for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), size=SMALL_SLICE_BYTES)]
            table = np.concatenate(rows) if rows else np.zeros((0, len(FEATURES)))
            return pa.ListArray.from_arrays(np.arange(len(table) + 1, dtype=np.int32) * len(FEATURES), table.ravel())

        return array_to_vector(features("text"))

    def raw(self, docs: DataFrame) -> DataFrame:
        """``docs`` with the trees' margin as ``__margin``."""
        kept = [F.col(f"`{c}`") for c in docs.columns]
        scored = self.trees.transform(docs.withColumn("__features", self.features()))
        return scored.select(*kept, vector_to_array("__raw")[1].alias("__margin"))

    def score(self, docs: DataFrame, column: str = "score") -> DataFrame:
        """``docs`` with the probability that a text is toxic."""
        if self.trees is None:
            return docs.withColumn(column, F.lit(float(self.rate)))
        scored = self.calibration.transform(self.raw(docs))
        return scored.select(*[F.col(f"`{c}`") for c in docs.columns if c != column],
                             F.least(F.greatest("__score", F.lit(0.0)), F.lit(1.0)).alias(column))


def fit(docs: DataFrame, labels: DataFrame, max_texts: int = LABELLED_TEXTS) -> ToxicityModel:
    """A model from ``labels`` (``doc_id``, ``toxic`` 0 or 1) of some of the documents."""
    limit_batches(docs.sparkSession)
    usable = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, max_texts / max(1, usable.count()))
    chosen = saved(usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)))
    texts = saved(match_rows(docs.select("doc_id", "text"), chosen, "doc_id", "inner"))
    seen = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if min(seen.get(0, 0), seen.get(1, 0)) < 2:
        return ToxicityModel(rate=seen.get(1, 0) / max(1, sum(seen.values())))
    # A quarter of the texts is kept from lexicon and trees, for an honest calibration.
    apart = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(4)) == 0
    model = ToxicityModel(learn_lexicon(texts.where(~apart)))
    rows = saved(texts.select("doc_id", F.col("toxic").cast("double").alias("toxic"), model.features().alias("__features"))
                 .repartition(2, "doc_id"))
    trees = GBTClassifier(featuresCol="__features", labelCol="toxic", predictionCol="__predicted", maxIter=12,
                          maxDepth=3, seed=7).setRawPredictionCol("__raw").setProbabilityCol("__probability")
    held = rows.where(apart)
    both = held.select("toxic").distinct().count() == 2
    model.trees = trees.fit(rows.where(~apart) if both else rows)
    margins = model.trees.transform(held if both else rows).select("toxic", vector_to_array("__raw")[1].alias("__margin"))
    model.calibration = IsotonicRegression(featuresCol="__margin", labelCol="toxic", predictionCol="__score").fit(margins)
    return model
