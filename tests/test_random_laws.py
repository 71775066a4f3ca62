"""Randomised checks against plain-Python versions of the rules."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from annuaire.operators.cleaning import identify_codes
from annuaire.operators.ordering import first_per_key

FAMILIES = ("MAI", "ELV", "AYD", "TATOU", "POL", "PRO", "DDPP", "DDCSPP", "HOTEL", "DDSV")


def kind_and_value(code):
    """The identifier rules read literally, one after the other."""
    if code is None:
        return "N/A", "N/A"
    digits = "".join(ch for ch in code if "0" <= ch <= "9")
    if len(digits) == 14:
        return "SIRET", digits
    lead = len(re.match(r"[0-9]*", code).group(0))
    if lead >= 10:
        n = min(lead, 13)
        return f"SIRET{n}", code[:n]
    if lead == 9:
        return "SIREN", code[:9]
    if lead >= 5:
        return f"SIREN{lead}", code[:lead]
    if code[:1] in ("W", "w"):
        m = min(len(re.match(r"[0-9]*", code[1:]).group(0)), 9)
        if m == 9:
            return "RNA", code[:10]
        if m >= 5:
            return f"RNA{m}", code[:m + 1]
    if code[:1] in ("A", "a") and len(re.match(r"[0-9]*", code[1:]).group(0)) >= 11:
        return "NUMAGRIT", code[:12]
    for family in FAMILIES:
        if code.startswith(family):
            return family, re.match(r"[A-Za-z]*[0-9]*", code).group(0)
    return "N/A", "N/A"


pieces = st.sampled_from(["0", "1", "5", "9", "12345", "123456789", "W", "w", "A", "a", " ", "-", "MAI", "DD",
                          "CSPP", "PP", "ELV", "é", "x", "RIE"])
codes = st.one_of(st.none(), st.lists(pieces, max_size=8).map("".join))


@settings(max_examples=10, deadline=None)
@given(st.lists(codes, min_size=1, max_size=80))
def test_identify_codes_matches_plain_rules(spark, values):
    df = spark.createDataFrame([(i, v, None) for i, v in enumerate(values)], "i int, Code string, Type_acces string")
    got = {r.i: (r.Code_present, r.Code_final) for r in identify_codes(df).collect()}
    assert got == {i: kind_and_value(v) for i, v in enumerate(values)}


cells = st.one_of(st.none(), st.sampled_from(["", "a", "b", "B", " a", "é"]))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["k1", "k2", None]), cells, cells), min_size=1, max_size=40))
def test_first_per_key_matches_sorting(spark, rows):
    df = spark.createDataFrame(rows, "k string, a string, b string")
    def order(row):
        return tuple((v is None, v or "") for v in row[1:])

    def by_key(row):
        return (row[0] is None, row[0] or "")

    got = sorted((tuple(r) for r in first_per_key(df, ["k"]).collect()), key=by_key)

    best = {}
    for row in rows:
        if row[0] not in best or order(row) < order(best[row[0]]):
            best[row[0]] = row
    assert got == sorted(best.values(), key=by_key)
