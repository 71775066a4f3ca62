"""Results do not depend on how the input is partitioned."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from annuaire.operators import cleaning, upsert
from annuaire.operators.ordering import first_per_key

from .compare import diff
from .conftest import tables_dir


@pytest.fixture(scope="module")
def raw(spark):
    return spark.read.parquet(f"{tables_dir('odd')}/actors_raw.parquet")


def rows_of(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("parts", [1, 7])
def test_cleaning_and_counts_ignore_partitioning(spark, raw, parts):
    base = cleaning.clean_actors(raw)
    split = cleaning.clean_actors(raw.repartition(parts))
    assert not diff(rows_of(base), rows_of(split))
    counts = lambda df: df.groupBy("Code_present", "CP").agg(F.count(F.lit(1)))
    assert not diff(rows_of(counts(base)), rows_of(counts(split)))


@pytest.mark.parametrize("parts", [1, 5])
def test_survivors_ignore_partitioning(spark, raw, parts):
    base = first_per_key(raw, ["source_path", "page_no"])
    split = first_per_key(raw.repartition(parts), ["source_path", "page_no"])
    assert not diff(rows_of(base), rows_of(split))
    assert not diff(rows_of(upsert.upsert_table(raw)), rows_of(upsert.upsert_table(raw.repartition(parts))))


def test_row_wise_cleaning_does_not_shuffle(spark):
    from annuaire.plans import cleaning

    plan = cleaning.clean_actor_list(spark, tables_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_scratch_paths_live_under_the_checkpoint_folder(spark):
    from annuaire.session import checkpoint_root, work_path

    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    first, second = work_path(spark, "x"), work_path(spark, "x")
    assert first.startswith(root.rstrip("/") + "/annuaire-work/x-") and first != second
