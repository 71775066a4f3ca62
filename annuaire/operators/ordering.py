"""Repeatable choices: one survivor per key, top-k and fixed-order previews.

Survivors are chosen with ``min`` over a struct that encodes the sort order, not
with a window: the aggregate is computed partially on each map task before the
shuffle, so a key holding a third of all rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None,
                  descending: Sequence[str] = ()) -> DataFrame:
    """One row per distinct ``keys``: the row with the smallest ``order`` columns.

    ``order`` defaults to every other column in schema order; comparisons are
    ascending with NULLs last, except columns named in ``descending``. Keys are
    grouped with NULL equal to NULL. Exact copies collapse. The output keeps the
    input's column order.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order = list(order) if order is not None else rest
    types = dict(df.dtypes)
    fields: list[Column] = []
    for i, c in enumerate(order):
        col = F.col(c)
        fields.append(col.isNull().alias(f"__n{i}"))
        if c in descending:
            col = -F.unix_micros(col) if types[c] in ("timestamp", "timestamp_ntz") else -col
        fields.append(col.alias(f"__v{i}"))
    payload = [F.col(c).alias(c) for c in rest]
    best = F.min(F.struct(*fields, *payload)).alias("__best")
    agg = df.groupBy(*keys).agg(best)
    return agg.select(*keys, *[F.col("__best")[c].alias(c) for c in rest]).select(*df.columns)


def order_columns(columns: Sequence[str], descending: Sequence[str] = ()) -> list[Column]:
    """Sort expressions: ascending with NULLs last, or descending with NULLs last."""
    return [F.col(c).desc_nulls_last() if c in descending else F.col(c).asc_nulls_last() for c in columns]


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows under ``order``; Spark plans a bounded per-task top-k."""
    return df.orderBy(*order).limit(k)
