"""The key-first lookup gives the rows of a plain left join, whichever way it attaches them."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from annuaire.operators.joins import attach_per_key, left_lookup

from .compare import diff


def _actors(spark):
    # One hot key holding most rows, a NULL key, repeated rows and misses.
    rows = [(i, "HOT") for i in range(40)] + [(100, "a"), (101, "a"), (102, "b"), (103, None), (104, "zz"),
                                             (105, "b"), (105, "b")]
    return spark.createDataFrame(rows, "row int, k string")


def _registry(spark):
    rows = [("HOT", "h1"), ("HOT", "h2"), ("a", "a1"), ("b", "b1"), ("b", "b2"), ("b", "b3"), (None, "n1")]
    return spark.createDataFrame(rows, "key string, payload string")


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("broadcast_rows,hot_rows", [(1000, 10), (3, 10), (3, 1000), (1, 10)])
def test_attach_matches_plain_join(spark, how, broadcast_rows, hot_rows):
    actors, registry = _actors(spark), _registry(spark)
    expected = actors.join(registry, actors["k"] == registry["key"], how).select("row", "k", "payload")

    def per_key(keys):
        return left_lookup(keys, {"k": F.col("key")}, registry, {"payload": "payload"}, how=how)

    got = attach_per_key(actors, "k", per_key, how=how, max_broadcast_rows=broadcast_rows,
                         hot_key_rows=hot_rows).select("row", "k", "payload")
    problem = diff([tuple(r) for r in expected.collect()], [tuple(r) for r in got.collect()])
    assert not problem, problem


keys_st = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "HOT"]))


@settings(max_examples=8, deadline=None)
@given(st.lists(keys_st, min_size=1, max_size=60), st.lists(st.tuples(keys_st, st.integers(0, 3)), max_size=20),
       st.integers(0, 6), st.integers(0, 10), st.sampled_from(["left", "inner"]))
def test_attach_matches_plain_join_on_random_input(spark, actor_keys, registry_rows, broadcast_rows, hot_rows, how):
    actors = spark.createDataFrame(list(enumerate(actor_keys)), "row int, k string")
    registry = spark.createDataFrame([(k, f"p{v}") for k, v in registry_rows], "key string, payload string")
    expected = actors.join(registry, actors["k"] == registry["key"], how).select("row", "k", "payload")

    def per_key(keys):
        return left_lookup(keys, {"k": F.col("key")}, registry, {"payload": "payload"}, how=how)

    got = attach_per_key(actors, "k", per_key, how=how, max_broadcast_rows=broadcast_rows,
                         hot_key_rows=hot_rows).select("row", "k", "payload")
    problem = diff([tuple(r) for r in expected.collect()], [tuple(r) for r in got.collect()])
    assert not problem, problem
