"""Lookups, counts and geocoding on a few rows made up for the tests, with expected rows written by hand."""

from __future__ import annotations

import datetime as dt
import math
import re
import uuid

import numpy as np
import pytest

from annuaire.operators import nearest
from annuaire.plans import cleaning, geocoding, registries, streams
from annuaire.sources.tables import ACTOR_COLUMNS, ACTOR_SCHEMA, ACTOR_TEXT_COLUMNS, EXTRACTED_SCHEMA

SITE, SITE2, SITE3, UNIT, CLUB = "12345678900011", "12345678900022", "12345678900033", "123456789", "W123456789"
DAY = dt.date(2024, 6, 1)


def actor(row_no: int, code: str | None, postcode: str | None = None, **more) -> dict:
    return {"source_path": "a.csv", "row_no": row_no, "list_date": DAY, "received_at": dt.datetime(2024, 6, 2), "Code": code,
            "Code_postal": postcode} | more


ACTORS = [
    actor(0, SITE, "01450", Type_acteur="REFUGE"), actor(1, f"SIRET : {SITE2}", "29200", Type_acteur=" fourriere "),
    actor(2, UNIT, "29200", Type_acteur="PENSION"), actor(3, UNIT, "29200", Type_acteur="ELEVEUR"), actor(4, CLUB.lower(), "1"),
    actor(5, "mairie?", "75001"), actor(6, None), actor(7, "W12345678"), actor(8, "99999999999999", "00000"),
]
SITES = [
    # The second site has no street number, the third shares the postcode of the second.
    {"siren": UNIT, "siret": SITE, "numeroVoieEtablissement": "3B", "typeVoieEtablissement": "RUE", "libelleVoieEtablissement": "DU PORT",
     "codePostalEtablissement": "29200", "libelleCommuneEtablissement": "BREST", "etablissementSiege": "true", "dateCreationEtablissement": "2020-01-01",
     "etatAdministratifEtablissement": "F", "dateDernierTraitementEtablissement": "2024-06-01T10:00:00"},
    {"siren": UNIT, "siret": SITE2, "typeVoieEtablissement": "RUE", "libelleVoieEtablissement": "DU BAC", "codePostalEtablissement": "75001",
     "libelleCommuneEtablissement": "PARIS", "dateCreationEtablissement": "2024-06-02"},
    {"siren": UNIT, "siret": SITE3, "numeroVoieEtablissement": "1", "typeVoieEtablissement": "AV", "libelleVoieEtablissement": "FOCH",
     "codePostalEtablissement": "75001", "libelleCommuneEtablissement": "PARIS"},
]
# One association is held twice, once dissolved at a placeholder date.
CLUBS = [{"id": CLUB, "titre": "SPA", "date_disso": "0001-01-01", "date_creat": "2024-01-01"}, {"id": CLUB.lower(), "titre": "AMIS", "adrs_codepostal": "1"}]
UNITS = [{"siren": UNIT, "denominationUniteLegale": "LE CHENIL", "etatAdministratifUniteLegale": "A"}]
COMMUNES = ["code_commune_INSEE", "nom_commune_postal", "code_postal", "libelle_acheminement", "ligne_5", "latitude", "longitude",
            "code_departement", "nom_departement", "code_region", "nom_region"]
PLACES = [
    ("01450", "B", "01000", None, None, "46,0", "5.0", "01", "Ain", "84", "ARA"), ("1450", "A", "01000", None, None, "45.0", "5.0", "01", "Ain", "84", "ARA"),
    ("1450", "A", "01001", None, None, "44.0", "4.0", "01", "Zed", "84", "ARA"), ("29200", "C", "29000", None, None, "48.0", "-4.0", "29", None, "53", "BRE"),
    ("2A004", "D", "20000", None, None, "", "8.0", "2A", "Corse", "94", "COR"),
]


def found(df, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def expect(*rows: tuple) -> list[tuple]:
    return sorted(rows, key=repr)


def test_ties_at_the_last_rank_go_by_name(spark, tmp_path):
    names = [f"D{i:02d}" for i in range(40)]
    places = [(str(10_000 + i), "X", *[None] * 6, n, None, None) for i, n in enumerate(names)]
    spark.createDataFrame(places[::-1], ", ".join(f"{c} string" for c in COMMUNES)).write.parquet(f"{tmp_path}/communes.parquet")
    rows = [actor(i, None, str(10_000 + i)) for i in range(40)] + [actor(99, None, "10035")]
    spark.createDataFrame([tuple(a.get(c) for c in ACTOR_COLUMNS) for a in rows], ACTOR_SCHEMA).write.parquet(f"{tmp_path}/actors_raw.parquet")
    top = [tuple(r) for r in geocoding.top_departments(spark, str(tmp_path)).collect()]
    assert top == [("D35", 2), *[(n, 1) for n in names[:29]]]


def test_nearest_place_equals_comparing_all_pairs(spark):
    r = np.random.default_rng(9)
    points = [(f"p{i}", math.degrees(math.asin(z)), float(lon)) for i, (z, lon) in enumerate(zip(r.uniform(-1, 1, 300), r.uniform(-180, 180, 300)))]
    points += [("pole", 90.0, 10.0), ("east", 0.0, 179.99), ("west", 0.0, -179.99), ("near1", 48.0, 2.0), ("near2", 48.001, 2.0)]
    targets = points[:12] + [("west", 0.0, -179.99), ("b", 89.9, -170.0), ("a", 89.9, -170.0), ("near2", 48.001, 2.0)]

    def km(a, b):
        (p, x), (q, y) = [(math.radians(v[1]), math.radians(v[2])) for v in (a, b)]
        half = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((y - x) / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(half))

    schema = "id string, latitude double, longitude double"
    rows = nearest.nearest(spark.createDataFrame(points, schema), spark.createDataFrame(targets, schema)).collect()
    best = {p[0]: min((km(p, t), t[0]) for t in targets) for p in points}
    assert len(rows) == len(points) and all(r.nearest_id == best[r.id][1] and math.isclose(r.distance_km, best[r.id][0], abs_tol=1e-6) for r in rows)
    assert nearest.nearest(spark.createDataFrame(points, schema), spark.createDataFrame([], schema)).count() == 0


def test_extraction_stream_reads_a_table_of_part_files(spark, tmp_path):
    cells = [[f"{row}-{column}" for column in range(11)] for row in range(3)]
    rows = [("a.pdf", 1, i, dt.datetime(2024, 6, 2), c) for i, c in enumerate(cells)]
    spark.createDataFrame(rows, EXTRACTED_SCHEMA).repartition(2).write.parquet(f"{tmp_path}/extracted_cells.parquet")
    assert found(streams.stream_pdf_ingest(spark, str(tmp_path)), "row_no", *ACTOR_TEXT_COLUMNS) == [(i, *c) for i, c in enumerate(cells)]


@pytest.fixture
def sorted_joins(spark):
    """Joins shuffle and sort both sides, as they do for registries too large to broadcast."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "annuaire.lookup.broadcastRows": "1"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v) if v is not None else spark.conf.unset(k)


def test_exported_towns_keep_their_line_breaks(spark, tmp_path):
    rows = [actor(0, SITE, "01450", Ville_1="BOURG\nEN BRESSE"), actor(1, UNIT, "29200", Ville_1="BREST")]
    spark.createDataFrame([tuple(a.get(c) for c in ACTOR_COLUMNS) for a in rows], ACTOR_SCHEMA).write.parquet(f"{tmp_path}/actors_raw.parquet")
    towns = found(cleaning.cleaned_actors(spark, str(tmp_path)), "Ville")
    assert ("BOURG\nEN BRESSE",) in towns
    assert found(cleaning.export_single_csv(spark, str(tmp_path)), "Ville") == towns
