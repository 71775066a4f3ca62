"""CSV round trips, snapshot checks and whole-file PDF reading."""

from __future__ import annotations

import glob
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from annuaire.operators import extraction
from annuaire.plans import jobs
from annuaire.sources import pdf
from annuaire.sources.csv import read_csv, write_outputs
from annuaire.sources.registries import MissingColumnsError, load_snapshot

from .conftest import tables_dir


def _fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_folder_with_differing_headers_fails(spark):
    folder = _fresh()
    with open(f"{folder}/a.csv", "w") as f:
        f.write("siren,siret\n123456789,12345678900012\n")
    with open(f"{folder}/b.csv", "w") as f:
        f.write("siret,siren\n12345678900012,123456789\n")
    with pytest.raises(Exception):
        read_csv(spark, folder).collect()


def test_snapshot_keeps_text_and_fails_on_missing_column(spark):
    folder = _fresh()
    with open(f"{folder}/part1.csv", "w") as f:
        f.write("id;date_disso;adrs_codepostal;adrs_libcommune;adrg_complemid;adrg_complemgeo;adrg_libvoie;"
                "adrg_distrib;extra\nW000000001;;01000;BOURG;;;RUE;;x\n")
    rows = load_snapshot(spark, folder, "associations").collect()
    assert rows[0]["adrs_codepostal"] == "01000" and rows[0]["id"] == "W000000001"
    with pytest.raises(MissingColumnsError):
        load_snapshot(spark, folder, "establishments", sep=";")


def test_write_outputs_writes_each_projection(spark):
    base = _fresh()
    df = spark.createDataFrame([(1, "a"), (2, "b")], "n int, s string")
    write_outputs(df, {f"{base}/all": (None, "parquet"), f"{base}/s": (["s"], "csv")})
    assert spark.read.parquet(f"{base}/all").count() == 2
    assert read_csv(spark, f"{base}/s").columns == ["s"]


# A made-up document format for the test: JSON with a list of pages, each a list of rows of cells.
def _page_count(content: bytes) -> int:
    return len(json.loads(content)["pages"])


def _extract(content: bytes, first: int, last: int):
    pages = json.loads(content)["pages"]
    for page_no in range(first, last + 1):
        for row_no, cells in enumerate(pages[page_no - 1]):
            yield page_no, row_no, cells


def test_pdf_job_reads_whole_files_in_page_ranges(spark):
    folder = _fresh()
    header = [c.upper() for c in ("Code", "Type_acces", "Type_acteur", "Ville_1", "Rien3", "Code_postal", "BP",
                                  "Adresse", "Num_voie", "Rien2", "Immeuble")]
    docs = {"one.pdf": 7, "two.pdf": 1, "three.pdf": 3}
    for name, n_pages in docs.items():
        pages = [[header, [f"{name}-{p}"] + [""] * 10, [""] * 11, ["short", "row"]] for p in range(1, n_pages + 1)]
        with open(os.path.join(folder, name), "w") as f:
            json.dump({"pages": pages}, f)
    documents = pdf.read_documents(spark, folder)
    ranges = pdf.page_ranges(documents, _page_count, pages_per_task=3)
    assert ranges.count() == 3 + 1 + 1
    cells = pdf.extract_cells(documents, _extract, _page_count, pages_per_task=3)
    assert cells.count() == 4 * sum(docs.values())
    accepted = extraction.accepted_rows(cells)
    expected = [f"{n}-{p}" for n, k in docs.items() for p in range(1, k + 1)] + ["short"] * sum(docs.values())
    assert sorted(r.Code for r in accepted.collect()) == sorted(expected)
    reasons = extraction.quarantined_rows(cells).groupBy("reason").count().collect()
    assert {r.reason: r["count"] for r in reasons} == {"blank": 11, "short": 11}
    paths = {r.source_path.rsplit("/", 1)[-1] for r in cells.select("source_path").distinct().collect()}
    assert paths == set(docs)
    assert cells.where(F.col("page_no") < 1).count() == 0


def test_store_snapshot_versions_and_writes_nothing_on_missing_column(spark):
    from annuaire.sources.registries import read_snapshot, store_snapshot

    folder, table = _fresh(), f"{_fresh()}/establishments"
    header = ("siren,siret,numeroVoieEtablissement,typeVoieEtablissement,libelleVoieEtablissement,"
              "codePostalEtablissement,libelleCommuneEtablissement\n")
    with open(f"{folder}/a.csv", "w") as f:
        f.write(header + "012345678,01234567800012, 12,RUE,DES LILAS,01000,BOURG\n")
    first = store_snapshot(spark, folder, "establishments", table)
    with open(f"{folder}/b.csv", "w") as f:
        f.write(header + "987654321,98765432100019,,AV,FOCH,75001,PARIS\n")
    second = store_snapshot(spark, folder, "establishments", table)
    rows = sorted(tuple(r) for r in read_snapshot(spark, table).collect())
    assert rows[0][:3] == ("012345678", "01234567800012", " 12") and len(rows) == 2
    assert os.path.isdir(first) and first != second
    bad = _fresh()
    with open(f"{bad}/c.csv", "w") as f:
        f.write("siren,siret\n1,2\n")
    with pytest.raises(MissingColumnsError):
        store_snapshot(spark, bad, "establishments", table)
    assert sorted(tuple(r) for r in read_snapshot(spark, table).collect()) == rows


def test_ingest_extracted_tables_writes_both_sides(spark):
    from annuaire.plans.extraction import extracted_cells

    cells = extracted_cells(spark, tables_dir("sf0.001"))
    run = jobs.ingest_extracted_tables(cells, f"{_fresh()}/ingest")
    accepted = spark.read.parquet(f"{run}/accepted")
    quarantined = spark.read.parquet(f"{run}/quarantine")
    assert "cells" in quarantined.columns and "reason" in quarantined.columns
    assert accepted.count() == extraction.accepted_rows(cells).count()
    assert quarantined.count() == extraction.quarantined_rows(cells).count()
