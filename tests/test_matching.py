"""Misspelt names against comparing all pairs; names and addresses are made up for the tests."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from annuaire.functions.names import plain
from annuaire.operators.spelling import similar_names


def changes(a: str, b: str) -> int:
    """Edit distance, character by character."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("k", [0, 1, 2])
def test_similar_names_equal_comparing_all_pairs(spark, k):
    r = np.random.default_rng(k)
    words = {"".join(r.choice(list("ABC É"), r.integers(1, 9))) for _ in range(150)} | {"", "A", "X" * 3000}
    known = {"".join(r.choice(list("ABC É"), r.integers(1, 9))) for _ in range(60)}
    found = similar_names(spark.createDataFrame([(w,) for w in words], "name string"), spark.createDataFrame([(w,) for w in known], "known string"), k)
    expected = {(a, b): changes(a, b) for a, b in itertools.product(words, known) if abs(len(a) - len(b)) <= k and changes(a, b) <= k}
    rows = found.collect()
    assert len(rows) == len(expected) and {(x.name, x.known): x.distance for x in rows} == expected


def test_plain_names():
    assert plain("  Saint-Éloi/d'Œuf (2ème)  ") == "SAINT ELOI D ŒUF 2EME" and plain(None) == plain("-.") == ""


def test_no_known_names_give_no_pairs(spark):
    names = spark.createDataFrame([("A",), ("",)], "name string")
    assert similar_names(names, names.where(F.lit(False)).withColumnRenamed("name", "known")).count() == 0
