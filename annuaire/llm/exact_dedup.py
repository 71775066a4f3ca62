"""Exact duplicates, with frequent texts taken out of the shuffle.

1. Each text becomes a SHA-256 digest (A-Z lower-cased first).
2. Misra-Gries counters, kept per task and added up, name every digest that a
   large share of the rows has, and at most ``counters + 1`` digests in all.
3. For those the winning row is worked out exactly and broadcast; their copies
   are settled where they are read. All other digests are shuffled as usual;
   none of them is frequent enough to fill a task.

Of equal texts the row with the largest ``doc_id`` stays; among rows that repeat
that ``doc_id``, one. A missing text counts as empty, and empty texts equal each
other. Rows without a ``doc_id`` stay only where no copy has one.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import ascii_lower, match_rows, saved, whole_text

COUNTERS = 2000
# Working column beside the columns of the documents.
DIGEST = "__text_digest"


def _frequent(digests: DataFrame, counters: int) -> DataFrame:
    """Digests whose summed Misra-Gries counts reach ``rows / (counters + 1)``.

    Counts fall short by at most that much, so no digest with twice that many
    rows is missed; and as counts never exceed the rows, few digests reach it.
    """
    def count(batches):
        kept: Counter = Counter()
        for batch in batches:
            kept.update(batch.column(0).to_pylist())
            if len(kept) > counters:
                cut = kept.most_common(counters + 1)[-1][1]
                kept = Counter({k: n - cut for k, n in kept.items() if n > cut})
        yield pa.RecordBatch.from_arrays([pa.array(list(kept), pa.string()), pa.array(list(kept.values()), pa.int64())],
                                         ["digest", "n"])

    least = digests.count() / (counters + 1)
    found = digests.select("digest").mapInArrow(count, "digest string, n long")
    return found.groupBy("digest").agg(F.sum("n").alias("n")).where((F.col("n") >= least) & (F.col("n") > 1)) \
        .select("digest")


def _winners(rows: DataFrame) -> DataFrame:
    best = F.max(F.struct("doc_id", "row"))
    return rows.groupBy("digest").agg(best.alias("best"), F.count(F.lit(1)).alias("group_size"))


def text_copies(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    digest = F.sha2(ascii_lower(whole_text()), 256)
    rows = saved(docs.select("doc_id", digest.alias("digest")).withColumn("row", F.monotonically_increasing_id()))
    frequent = saved(_frequent(rows, counters))
    winners = saved(_winners(rows.join(F.broadcast(frequent), "digest")))
    rest = rows.join(F.broadcast(frequent), "digest", "left_anti")
    settled = rows.join(F.broadcast(winners), "digest").unionByName(rest.join(_winners(rest), "digest"))
    return settled.select("doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
                          (F.col("row") == F.col("best.row")).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_copies(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """``docs`` without the rows that :func:`text_copies` does not keep."""
    copies = saved(text_copies(docs, counters).where("group_size > 1").select(
        F.col("doc_id").alias("__id"), F.col("text_sha256").alias("__digest"), "kept"))
    lost = saved(copies.where(~F.col("kept")).select("__id", "__digest").distinct())
    # Rows that repeat both the kept doc_id and its text cannot be told apart by that key.
    kept = copies.where("kept").select(F.col("__id").alias("doc_id"), F.col("__digest").alias(DIGEST))
    same = F.expr(f"doc_id <=> __id AND {DIGEST} = __digest")
    twins = saved(kept.join(lost, same, "left_semi").toDF("__id", "__digest"))
    keyed = docs.withColumn(DIGEST, F.sha2(ascii_lower(whole_text()), 256))
    once = match_rows(keyed, lost, same, "left_anti")
    if not twins.isEmpty():
        once = once.unionByName(match_rows(keyed, twins, same, "left_semi").dropDuplicates(["doc_id", DIGEST]))
    return once.select(*docs.columns)
