"""Text quality by a sparse ensemble of rules, scored as plain Spark columns.

A forest of shallow trees is fitted to simple statistics of labelled texts. Every path from
a root to a node is a rule: a conjunction of bounds on statistics. Logistic regression with
a lasso penalty keeps the few rules that matter and weighs them. The rules, their weights
and the statistics are ordinary column expressions, so that scoring runs no Python and the
model can be read: :meth:`RuleModel.describe` lists it.

Edge cases: a missing or empty text has statistics of zero and gets a score; without labels
of both kinds every text gets the share of good labels, or 0 without any; repeated rows get
equal scores; other columns pass through, save one named like the score.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import match_rows, saved, whole_text

# Labelled texts to learn from, at most; more are thinned out evenly by a hash of doc_id.
LABELLED_TEXTS = 20_000
TREES, DEPTH, LEAST_TEXTS = 12, 3, 5
# Weight of the lasso penalty: the larger, the fewer rules stay.
PENALTY = 5e-4

Bounds = tuple[tuple[str, float, float], ...]


def statistics() -> dict[str, Column]:
    """Statistics of a text by name, from the columns of :func:`with_parts`."""
    text, words, lines = F.col("__text"), F.col("__words"), F.col("__lines")
    chars = F.greatest(F.length(text), F.lit(1))
    n_words, n_lines = F.greatest(F.size(words), F.lit(1)), F.greatest(F.size(lines), F.lit(1))

    def share(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(text, pattern, "")) / chars

    return {
        "characters": F.log1p(F.length(text)), "words": F.log1p(F.size(words)), "word_length": F.length(text) / n_words,
        "distinct_words": F.size(F.array_distinct(words)) / n_words, "distinct_lines": F.size(F.array_distinct(lines)) / n_lines,
        "words_per_line": F.size(words) / n_lines, "letters": share(r"\p{L}+"), "capitals": share(r"\p{Lu}+"),
        "digits": share("[0-9]+"), "marks": share(r"[^\p{L}\p{N}\s]+"), "signs": share(r"[^\p{L}\p{N}\s.,;:!?'\"()-]+"),
        "finished_lines": F.size(F.filter(lines, lambda line: F.right(line, F.lit(1)).isin(".", "!", "?"))) / n_lines,
    }


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with one column ``__stat_<name>`` for each statistic of ``text``."""
    kept = [F.col(f"`{c}`") for c in docs.columns]
    parts = docs.select(*kept, whole_text().alias("__text")).select(
        *kept, "__text", F.filter(F.split("__text", r"\s+"), lambda w: w != "").alias("__words"),
        F.filter(F.split("__text", r"\s*\n\s*"), lambda line: line != "").alias("__lines"))
    return parts.select(*kept, *[c.cast("double").alias(f"__stat_{name}") for name, c in statistics().items()])


def holds(rule: Bounds) -> Column:
    """Whether a text's statistics lie above each lower bound and not above each upper one."""
    tests = [F.col(f"__stat_{name}") > low for name, low, _ in rule if low > -math.inf]
    tests += [F.col(f"__stat_{name}") <= high for name, _, high in rule if high < math.inf]
    return reduce(Column.__and__, tests)


def tree_rules(root, names: list[str]) -> set[Bounds]:
    """The rule of every node under the root of a fitted tree."""
    rules, open_nodes = set(), [(root, {})]
    while open_nodes:
        node, bounds = open_nodes.pop()
        if bounds:
            rules.add(tuple((name, *bounds[name]) for name in sorted(bounds)))
        if node.subtreeDepth() > 0:
            name, at = names[node.split().featureIndex()], node.split().threshold()
            low, high = bounds.get(name, (-math.inf, math.inf))
            open_nodes += [(node.leftChild(), bounds | {name: (low, min(high, at))}),
                           (node.rightChild(), bounds | {name: (max(low, at), high)})]
    return rules


@dataclass
class RuleModel:
    """Weighted rules; without any, every text gets the same score."""

    intercept: float
    weights: dict[Bounds, float] = field(default_factory=dict)

    def describe(self) -> list[tuple[float, str]]:
        """Weight and wording of each rule, the strongest first."""
        def words(rule: Bounds) -> str:
            return " and ".join(" < ".join([f"{low:.4g}"] * (low > -math.inf) + [name]) + f" <= {high:.4g}" * (high < math.inf)
                                for name, low, high in rule)

        return sorted(((weight, words(rule)) for rule, weight in self.weights.items()), key=lambda r: -abs(r[0]))

    def score(self, docs: DataFrame, column: str = "score") -> DataFrame:
        """``docs`` with the probability that a text is of good quality."""
        kept = [F.col(f"`{c}`") for c in docs.columns if c != column]
        if not self.weights:
            return docs.select(*kept, F.lit(1 / (1 + math.exp(-self.intercept))).alias(column))
        terms = [F.when(holds(rule), weight).otherwise(0.0) for rule, weight in self.weights.items()]
        return with_statistics(docs).select(*kept, (1 / (1 + F.exp(-reduce(Column.__add__, terms, F.lit(self.intercept))))).alias(column))


def fit(docs: DataFrame, labels: DataFrame, max_texts: int = LABELLED_TEXTS) -> RuleModel:
    """A model from ``labels`` (``doc_id``, ``quality`` 0 or 1) of some of the documents."""
    usable = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("quality").cast("double").alias("quality"))
    share = min(1.0, max_texts / max(1, usable.count()))
    chosen = saved(usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)))
    texts = with_statistics(match_rows(docs.select("doc_id", "text"), chosen, "doc_id", "inner"))
    names = list(statistics())
    # A few thousand short rows: two tasks read them faster than many would.
    rows = saved(texts.select("quality", *[f"__stat_{n}" for n in names])).coalesce(2)
    seen = {r["quality"]: r["count"] for r in rows.groupBy("quality").count().collect()}
    if len(seen) < 2:
        # The ends of the logistic scale stand for a share of 0 or 1.
        return RuleModel(700.0 if 1.0 in seen else -700.0)
    forest = RandomForestClassifier(labelCol="quality", featuresCol="features", numTrees=TREES, maxDepth=DEPTH,
                                    minInstancesPerNode=LEAST_TEXTS, seed=7)
    trees = forest.fit(rows.select("quality", array_to_vector(F.array(*[f"__stat_{n}" for n in names])).alias("features"))).trees
    rules = sorted(set().union(*(tree_rules(tree._call_java("rootNode"), names) for tree in trees)))
    if not rules:
        return RuleModel(math.log(seen[1.0] / seen[0.0]))
    judged = rows.select("quality", array_to_vector(F.array(*[holds(r).cast("double") for r in rules])).alias("rules"))
    lasso = LogisticRegression(labelCol="quality", featuresCol="rules", elasticNetParam=1.0, regParam=PENALTY, standardization=False,
                               maxIter=50, tol=1e-4)
    fitted = lasso.fit(saved(judged))
    return RuleModel(fitted.intercept, {r: float(w) for r, w in zip(rules, fitted.coefficients) if w})
