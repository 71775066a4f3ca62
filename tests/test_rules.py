"""Identifier and address rules on hand-derived cases, plus properties."""

from __future__ import annotations

import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from annuaire.functions.identifiers import CANDIDATE_COLUMNS
from annuaire.operators.cleaning import clean_actors
from annuaire.sources.tables import ACTOR_TEXT_COLUMNS

SCHEMA = ", ".join(f"{c} string" for c in ACTOR_TEXT_COLUMNS)
NUMBER_COLUMNS = CANDIDATE_COLUMNS[:17]

# (Code, Type_acces) -> (non-empty candidates, AUTRE_CODE, Code_present, Code_final)
IDENTIFIER_CASES = [
    ("01234567800012", None, {"SIRET_tmp": "01234567800012"}, None, "SIRET", "01234567800012"),
    ("No 123 456 789 00012", None, {"SIRET_tmp": "12345678900012"}, None, "SIRET", "12345678900012"),
    ("W751234567 75001", None, {"SIRET_tmp": "75123456775001", "RNA": "W751234567"}, None, "SIRET",
     "75123456775001"),
    ("123456789 00012", None, {"SIRET_tmp": "12345678900012"}, None, "SIRET", "12345678900012"),
    ("123456789000123", None, {"SIRET13": "1234567890001"}, None, "SIRET13", "1234567890001"),
    ("12345678900012 B2", None, {"SIRET13": "1234567890001"}, None, "SIRET13", "1234567890001"),
    ("1234567890", None, {"SIRET10": "1234567890"}, None, "SIRET10", "1234567890"),
    ("123456789", None, {"SIREN_tmp": "123456789"}, None, "SIREN", "123456789"),
    ("12345-X", None, {"SIREN5": "12345"}, None, "SIREN5", "12345"),
    ("1234", None, {}, None, "N/A", "N/A"),
    ("123 456 789", None, {}, None, "N/A", "N/A"),
    (" 123456789", None, {}, None, "N/A", "N/A"),
    ("w7512345678", None, {"RNA": "w751234567"}, None, "RNA", "w751234567"),
    ("W75123", None, {"RNA5": "W75123"}, None, "RNA5", "W75123"),
    ("W7512", None, {}, None, "N/A", "N/A"),
    ("a12345678901", None, {"NUMAGRIT": "a12345678901"}, None, "NUMAGRIT", "a12345678901"),
    ("A1234567890", None, {"NUMAGRIN": "A123456789"}, None, "N/A", "N/A"),
    ("MAIRIE42-B7", None, {}, "MAIRIE42", "MAI", "MAIRIE42"),
    ("DDCSPP 12", None, {}, "DDCSPP", "DDCSPP", "DDCSPP"),
    ("mairie42", None, {}, None, "N/A", "N/A"),
    ("XY99", "POLICE", {}, "XY99", "N/A", "N/A"),
    ("-99", "ELV", {}, "", "N/A", "N/A"),
    ("", None, {}, None, "N/A", "N/A"),
    (None, "PRO", {"SIRET13": None, "RNA": None, "NUMAGRIT": None}, None, "N/A", "N/A"),
]

# address columns -> (CP, Ville)
ADDRESS_CASES = [
    ({"Ville_1": "75001 PARIS"}, "75001", "PARIS"),
    ({"Ville_1": "69003 LYON CEDEX 03"}, "69003", "LYON CEDEX"),
    ({"Rien3": "SAINT-ÉLOI", "Code_postal": "01800"}, "01800", "SAINT-ÉLOI"),
    ({"Ville_1": "59000", "Code_postal": "75001 PARIS"}, "59000", "PARIS"),
    ({"Ville_1": "00001 75001", "Rien3": "00002"}, "00002", "N/A"),
    ({"Ville_1": "0612345678"}, "06123", "N/A"),
    ({"BP": "BP 40012", "Adresse": "33000 BORDEAUX"}, "40012", "BORDEAUX"),
    ({"Ville_1": "76260 EU"}, "76260", "N/A"),
    ({"Adresse": "76260 EU"}, "76260", "EU"),
    ({"Num_voie": "12, RUE HAUTE 59000 LILLE"}, "59000", "RUE HAUTE  LILLE"),
    ({"Rien2": "1 59000 LILLE"}, "59000", "N/A"),
    ({"Adresse": ",,,"}, "N/A", ""),
    ({"Immeuble": "44000 NANTES"}, "44000", "N/A"),
    ({}, "N/A", "N/A"),
]


def _frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _row(code=None, access=None, **address):
    values = {"Code": code, "Type_acces": access, **address}
    return tuple(values.get(c) for c in ACTOR_TEXT_COLUMNS)


def test_identifier_cases(spark):
    df = clean_actors(_frame(spark, [_row(c, a) for c, a, *_ in IDENTIFIER_CASES]))
    got = {r["Code"]: r.asDict() for r in df.collect()}
    for code, _, candidates, autre, present, final in IDENTIFIER_CASES:
        row = got[code]
        non_empty = {c: row[c] for c in NUMBER_COLUMNS if row[c] != ""}
        assert non_empty == candidates, code
        assert row["AUTRE_CODE"] == autre, code
        assert (row["Code_present"], row["Code_final"]) == (present, final), code


def test_address_cases(spark):
    df = clean_actors(_frame(spark, [_row(**a) for a, _, _ in ADDRESS_CASES]))
    got = [(r.CP, r.Ville) for r in df.collect()]
    assert sorted(got) == sorted((cp, town) for _, cp, town in ADDRESS_CASES)


codes = st.one_of(st.none(), st.text(alphabet=string.digits + " WwAaMIRELVPODS-:", max_size=20))
fields = st.one_of(st.none(), st.text(alphabet=string.digits + " ,ABCÉ-", max_size=25))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(codes, fields, fields, fields), min_size=1, max_size=60))
def test_cleaning_laws(spark, rows):
    df = _frame(spark, [_row(c, None, Ville_1=v, Adresse=a, BP=b) for c, v, a, b in rows])
    out = clean_actors(df)
    assert out.count() == len(rows)
    bad = out.where(
        (F.col("Code_present") == "N/A") != (F.col("Code_final") == "N/A")
        | ~(F.col("CP").rlike("^[0-9]{5}$") | (F.col("CP") == "N/A"))
        | (sum(F.when(F.coalesce(F.col(c), F.lit("")) != "", 1).otherwise(0) for c in NUMBER_COLUMNS[:10]) > 1))
    assert bad.count() == 0


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_results_do_not_depend_on_ansi_mode(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = clean_actors(_frame(spark, [_row("N/A", None, Ville_1="N/A 2A004"), _row("123456789", None)]))
        assert sorted(r.CP for r in df.collect()) == ["N/A", "N/A"]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
