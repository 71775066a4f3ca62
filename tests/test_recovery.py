"""Jobs after a crash, on odd cells, and on lists that no lookup applies to. All rows are made up for the tests."""

from __future__ import annotations

import tempfile

from annuaire.operators.clusters import component_roots
from annuaire.plans import cleaning, jobs, registries
from annuaire.streaming.jobs import attempt_path, epoch_writer, read_epochs

from .conftest import tables_dir


def _folder_with(spark, name, rows, like):
    """A folder that holds ``rows`` as table ``name`` and copies of the other tables."""
    folder = tempfile.mkdtemp(prefix="annuaire-test-")
    for table in ("associations", "legal_units", "establishments", "registry_history", "communes"):
        spark.read.parquet(f"{like}/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")
    rows.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_half_written_epoch_is_not_read(spark):
    path = tempfile.mkdtemp(prefix="annuaire-test-")
    batch = spark.range(100)
    batch.limit(25).write.parquet(attempt_path(path, 0))  # ended before its mark
    epoch_writer(path, lambda b, _: b)(batch, 0)
    epoch_writer(path, lambda b, _: b)(batch, 0)  # replayed
    assert sorted(r.id for r in read_epochs(spark, path).collect()) == list(range(100))


def test_exported_town_with_line_break_stays_one_row(spark):
    like = tables_dir("sf0.001")
    rows = cleaning.actors(spark, like).limit(2).withColumns({"Ville_1": _text('ST "X"\nLE HAUT'), "Code_postal": _text("38000")})
    folder = _folder_with(spark, "actors_raw", rows, like)
    back = jobs.export_geo_extract(spark, folder, tempfile.mkdtemp(prefix="annuaire-test-"))
    assert back.count() == 2


def test_audit_counts_zero_when_no_row_enters_a_lookup(spark):
    like = tables_dir("sf0.001")
    folder = _folder_with(spark, "actors_raw", cleaning.actors(spark, like).limit(5).withColumn("Code", _text("?")), like)
    audit = {r["lookup"]: r for r in registries.join_row_audit(spark, folder).collect()}
    assert (audit["establishment_address"].rows_in, audit["registry_history"].rows_out) == (0, 0)


def test_sample_is_the_same_for_every_partitioning(spark):
    like = tables_dir("sf0.001")
    raw = cleaning.actors(spark, like)
    samples = []
    for parts in (1, 7):
        folder = _folder_with(spark, "actors_raw", raw.repartition(parts), like)
        samples.append(sorted(map(str, cleaning.sample_rows_per_kind(spark, folder, fraction=0.2).collect())))
    assert samples[0] == samples[1] and samples[0]


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 400).selectExpr("id AS src", "id - 1 AS dst")
    assert {r.root for r in component_roots(edges).collect()} == {0}


def _text(value):
    from pyspark.sql import functions as F
    return F.lit(value)
