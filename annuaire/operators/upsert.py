"""Keeping one cleaned row per delivery key, later deliveries replacing earlier ones.

The key is (source_path, page_no, row_no), a NULL page equal to a NULL page.
Among the deliveries of a key the winner has the latest ``received_at``; ties
go to the smallest remaining raw columns in schema order, NULLs last. That is a
total order, so the result is the same in whatever order, grouping or batches
rows arrive. ``deliveries`` counts the rows seen per key.

Winners are chosen among raw rows by one aggregate, which begins before the
shuffle, and only winners are cleaned. The same aggregate runs over a stream,
where Spark keeps the winners as its state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import ACTOR_COLUMNS
from .cleaning import clean_summary

KEY = ("source_path", "page_no", "row_no")
OTHERS = tuple(c for c in ACTOR_COLUMNS if c not in KEY and c != "received_at")
OUTPUT_COLUMNS = (*KEY, "received_at", "Code", "Code_present", "Code_final", "CP", "Ville", "deliveries")


def winners(raw: DataFrame) -> DataFrame:
    """The winning raw row of each key and the number of its ``deliveries``."""
    # The smallest value of this struct is the latest row; missing values come last.
    order = [(-F.unix_micros("received_at")).alias("age")]
    order += [x for c in OTHERS for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c).alias(c))]
    best = raw.groupBy(*KEY).agg(F.min(F.struct(*order)).alias("best"), F.count("*").alias("deliveries"))
    return best.select(*KEY, F.timestamp_micros(-F.col("best.age")).alias("received_at"), *[F.col(f"best.{c}") for c in OTHERS], "deliveries")


def upsert_table(raw: DataFrame) -> DataFrame:
    """One cleaned row per key of ``raw``, a table or a stream."""
    return clean_summary(winners(raw)).select(*OUTPUT_COLUMNS)
