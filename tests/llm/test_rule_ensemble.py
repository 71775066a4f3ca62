"""The rule ensemble for text quality: held-out labels, rules against plain Python, and odd rows."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from annuaire.llm import queries, rule_ensemble
from tests.conftest import tables_dir

WORDS = "river stone harbour lantern meadow copper winter garden window letter market silver morning thunder velvet".split()
SCHEMA = "doc_id long, text string, score string, words int"


def made_up_text(i: int) -> tuple[str, int]:
    """Sentences (1), or shouting, tables and repetition (0), made up for the test."""
    words = np.random.default_rng(i).choice(WORDS, 40 + i % 30).tolist()
    kind = i % 6
    if kind > 2:
        return ". ".join(" ".join(w + str(i)[-1] * (k % 2) for k, w in enumerate(words[j:j + 8])).capitalize() for j in range(0, len(words), 8)) + ".", 1
    return (" ".join(words).upper() + "!!!", " | ".join(words), " ".join(words[:2] * 30))[kind], 0


def test_unseen_texts_are_told_apart_and_other_columns_stay(spark):
    texts = {i: made_up_text(i) for i in range(600)}
    odd = {600: None, 601: "", 602: "  \n ", 603: "word " * 200_000}
    docs = spark.createDataFrame([(i, t, "own", 3) for i, (t, _) in texts.items()] + [(i, t, "own", 3) for i, t in odd.items()], SCHEMA)
    labels = spark.createDataFrame([(i, q) for i, (_, q) in texts.items() if i % 4] + [(601, None), (None, 1)], "doc_id long, quality int")
    model = rule_ensemble.fit(docs, labels)
    scored = model.score(docs)
    assert set(scored.columns) == {"doc_id", "text", "words", "score"}
    rows = {r.doc_id: r.score for r in scored.collect()}
    assert len(rows) == 604 and all(0 <= s <= 1 for s in rows.values())
    assert all((rows[i] >= 0.5) == (texts[i][1] == 1) for i in range(0, 600, 4))


def test_score_is_the_weighted_sum_of_the_rules_that_hold(spark):
    rules = {(("marks", 0.1, math.inf),): -2.0, (("capitals", -math.inf, 0.4), ("word_length", 2.0, 9.0)): 1.5}
    docs = spark.createDataFrame([(1, "ab cd."), (2, "AB!!"), (3, "a b c d")], "doc_id int, text string")
    found = {r.doc_id: r.score for r in rule_ensemble.RuleModel(0.25, rules).score(docs).collect()}
    expected = {1: 0.25 - 2.0 + 1.5, 2: 0.25 - 2.0, 3: 0.25}  # 7 characters to 4 words
    assert all(math.isclose(found[i], 1 / (1 + math.exp(-m))) for i, m in expected.items())


def test_labels_of_one_kind_or_none_give_their_share(spark):
    docs = spark.createDataFrame([(1, "one"), (2, None)], "doc_id long, text string")
    for given, share in (([], 0.0), ([(1, 1)], 1.0), ([(1, 0), (2, 0)], 0.0)):
        model = rule_ensemble.fit(docs, spark.createDataFrame(given, "doc_id long, quality int"))
        assert all(math.isclose(r.score, share, abs_tol=1e-9) for r in model.score(docs).collect())


def test_registered_scores_agree_with_held_out_labels(spark):
    folder = tables_dir("sf0.1")
    found = queries.quality_scores(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out")
    total, right, good = found.agg(F.count("*"), F.count_if(F.col("predicted") == F.col("quality")), F.sum("quality")).first()
    assert total > 900 and right / total > 0.97 > good / total
