"""Every job with reference SQL returns the same rows in Spark and DuckDB."""

from __future__ import annotations

import pytest

from annuaire.plans import cleaning, extraction, geocoding, matching, organisations, registries, streams
from annuaire.plans.reference_sql import REFERENCE_SQL

from .compare import diff, duckdb_rows, spark_rows
from .conftest import tables_dir

MODULES = (cleaning, geocoding, registries, organisations, matching, extraction, streams)
# Jobs whose row order is part of the result.
ORDERED = {"count_by_code_kind", "count_by_code_prefix", "count_by_department", "top_departments"}


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference(spark, name, scale):
    folder = tables_dir(scale)
    cols_e, expected = duckdb_rows(folder, REFERENCE_SQL[name])
    cols_a, actual = spark_rows(job(name)(spark, folder))
    assert cols_a == cols_e
    problem = diff(expected, actual, ordered=name in ORDERED)
    assert not problem, problem
