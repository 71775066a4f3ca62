"""Mixing sources to target weights by budgets that flow down a tree.

The tree's levels are columns, such as domain, language and source. The token budget
starts at the root. At each node it is divided among the children by their weights;
a child that cannot use its share takes what it has, and its siblings get the rest
by their weights. Only what a whole subtree cannot use goes to the subtree's siblings.

A leaf may be used for several epochs, each in its own seeded order: whole epochs
first, then the beginning of one more, up to the document that comes nearest to the budget.
That beginning is stored as the largest order number taken, found from sums over
ranges of the order, so no source is sorted as a whole, and texts are not shuffled.

Everything is a DataFrame expression. The token count of a text is estimated as a
quarter of its bytes unless a column is given.

Edge cases: missing level values form a node of their own; a missing or empty text
has no tokens and comes with each epoch that reaches its place; equal rows are taken
together; children without positive weight get nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import match_rows, saved, whole_text

# Added columns: the epoch of a row and the tokens of its text.
EPOCH, TOKENS = "mix_epoch", "mix_tokens"
# Ranges of each epoch's order whose tokens are summed.
RANGE_BITS = 14


def estimated_tokens() -> Column:
    return F.ceil(F.octet_length(whole_text()) / 4).cast("long")


def _path(levels: Sequence[str]) -> Column:
    """The node of a row; missing values stay apart from every text."""
    return F.to_json(F.struct(*[F.col(c) for c in levels])) if levels else F.lit("{}")


def _weight(level: str, weights: Mapping[str, Mapping[str, float]]) -> Column:
    """The weight of a level's value; 1 where none is given."""
    given = [F.lit(x) for value, w in weights.get(level, {}).items() for x in (value, float(w))]
    return F.coalesce(F.element_at(F.create_map(*given), F.col(level)), F.lit(1.0)) if given else F.lit(1.0)


def leaf_budgets(supply: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]],
                 total: float, max_epochs: int) -> DataFrame:
    """``supply`` (a row per leaf: the levels and ``tokens``) with the ``budget`` of each leaf."""
    # What lies below a node without weight can't be used, at whatever depth that node is.
    usable = reduce(Column.__and__, [_weight(level, weights) > 0 for level in levels], F.lit(True))
    budgets = supply.withColumn("budget", F.lit(float(total))).withColumn("usable", F.when(usable, F.col("tokens")).otherwise(0))
    for depth, level in enumerate(levels):
        parent, node = Window.partitionBy(_path(levels[:depth])), _path(levels[:depth + 1])
        children = budgets.groupBy(node.alias("node"), *levels[:depth + 1]).agg(
            F.sum("usable").alias("room"), F.first("budget").alias("whole"))
        weight = F.greatest(_weight(level, weights), F.lit(0.0))
        children = children.withColumn("weight", weight).withColumn(
            "room", F.when(F.col("weight") > 0, F.col("room") * float(max_epochs)).otherwise(0.0))
        # Children fill up in the order of room per weight. The fill level that the
        # budget reaches is the highest one found with some of them already full.
        order = parent.orderBy(F.try_divide("room", "weight"), "node")
        full = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        children = children.withColumn("level", F.try_divide(F.col("whole") - full, rest))
        share = F.least("room", F.coalesce(F.col("weight") * F.max("level").over(parent), F.lit(0.0)))
        shares = children.withColumn("share", F.greatest(share, F.lit(0.0))).select("node", "share")
        budgets = budgets.withColumn("node", node).join(shares, "node").withColumn("budget", F.col("share")).drop("node", "share")
    return budgets.drop("usable")


def _order(seed: int, epoch: Column) -> Column:
    """Place of a row in the seeded order of an epoch, from 0 to 2^62."""
    return F.shiftrightunsigned(F.xxhash64("row", F.lit(seed), epoch), 2)


def mixing_plan(docs: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]],
                total: float | None = None, max_epochs: int = 4, seed: int = 0, tokens: Column | None = None) -> DataFrame:
    """``leaf``, whole ``epochs``, and ``last``: the largest order number taken from one more epoch."""
    tokens = estimated_tokens() if tokens is None else tokens
    rows = saved(docs.select(_path(levels).alias("leaf"), *levels, tokens.alias("tokens"), _row_hash().alias("row")))
    supply = saved(rows.groupBy("leaf", *levels).agg(F.sum("tokens").alias("tokens")))
    if total is None:
        total = supply.agg(F.sum("tokens")).first()[0] or 0
    plan = leaf_budgets(supply, levels, weights, total, max_epochs)
    epochs = F.coalesce(F.floor(F.try_divide("budget", "tokens") + 1e-9), F.lit(0)).cast("int")
    plan = saved(plan.select("leaf", epochs.alias("epochs"), F.greatest(F.col("budget") - epochs * F.col("tokens"), F.lit(0.0)).alias("rest")))

    placed = match_rows(rows.select("leaf", "tokens", "row"), plan.where("rest >= 1"), "leaf", "inner")
    placed = placed.withColumn("place", _order(seed, F.col("epochs"))).withColumn("range", F.shiftright("place", 62 - RANGE_BITS))
    ranges = placed.groupBy("leaf", "range").agg(F.sum("tokens").alias("tokens"), F.first("rest").alias("rest"))
    before = F.sum("tokens").over(Window.partitionBy("leaf").orderBy("range")) - F.col("tokens")
    # Only the range in which the budget ends is ordered row by row.
    ends = saved(ranges.withColumn("before", before).where("before < rest AND before + tokens >= rest").select("leaf", "range", "before"))
    inside = match_rows(placed, ends, ["leaf", "range"], "inner")
    earlier = F.sum("tokens").over(Window.partitionBy("leaf").orderBy("place")) - F.col("tokens") + F.col("before")
    taken = F.when(F.col("earlier") + F.col("tokens") / 2 < F.col("rest"), F.col("place"))
    begin = F.shiftleft("range", 62 - RANGE_BITS) - 1  # the order number before the range
    last = inside.withColumn("earlier", earlier).groupBy("leaf").agg(F.greatest(F.max(taken), F.max(begin)).alias("last"))
    return plan.select("leaf", "epochs").join(last, "leaf", "left")


def _row_hash() -> Column:
    return F.xxhash64("doc_id", whole_text())


def mix_sources(docs: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]],
                total: float | None = None, max_epochs: int = 4, seed: int = 0, tokens: Column | None = None) -> DataFrame:
    """``docs`` once for each epoch that takes them, with the epoch and the tokens of the text.

    ``weights`` gives each level's values their weights among siblings. ``total``
    is the token budget; by default as much as there is.
    """
    tokens = estimated_tokens() if tokens is None else tokens
    plan = saved(mixing_plan(docs, levels, weights, total, max_epochs, seed, tokens))
    names = {"leaf": "__leaf", "epochs": "__epochs", "last": "__last"}
    marked = docs.withColumn(TOKENS, tokens).withColumn("__leaf", _path(levels))
    taken = match_rows(marked, plan.withColumnsRenamed(names), "__leaf", "inner")
    place = F.shiftrightunsigned(F.xxhash64(_row_hash(), F.lit(seed), "__epochs"), 2)
    copies = F.col("__epochs") + F.coalesce((place <= F.col("__last")).cast("int"), F.lit(0))
    return taken.withColumn("__copies", copies).where("__copies > 0") \
        .withColumn(EPOCH, F.explode(F.sequence(F.lit(0), F.col("__copies") - 1))).drop(*names.values(), "__copies")
