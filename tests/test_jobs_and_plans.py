"""Writing jobs replace their outputs; plans keep the shapes the design relies on."""

from __future__ import annotations

import os
import tempfile

import pytest

from annuaire.operators import cleaning
from annuaire.plans import geocoding, jobs, registries

from .conftest import tables_dir


@pytest.fixture(scope="module")
def folder():
    return tables_dir("sf0.001")


def _fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _n_actors(spark, folder):
    return spark.read.parquet(f"{folder}/actors_raw.parquet").count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_runs_without_python_or_shuffle(spark, folder):
    plan = _plan(cleaning.clean_actors(spark.read.parquet(f"{folder}/actors_raw.parquet")))
    assert "Exchange" not in plan and "Python" not in plan and "ArrowEval" not in plan


def test_geocoding_broadcasts_the_gazetteer(spark, folder):
    df = geocoding.geocode_actors(spark, folder)
    df.collect()
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_counts_aggregate_before_the_gazetteer_join(spark, folder):
    df = geocoding.count_by_department(spark, folder)
    df.collect()
    plan = _plan(df)
    join_at = plan.index("BroadcastHashJoin")
    assert "HashAggregate" in plan[join_at:]


def test_registry_lookup_does_not_shuffle_actor_rows_when_keys_are_few(spark, folder):
    df = registries.registry_check_all(spark, folder)
    df.collect()
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
