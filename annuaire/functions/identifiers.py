"""Column expressions that recognise identifiers in a free-text ``Code``.

Recognised kinds:

* SIRET -- an establishment number, 14 digits;
* SIREN -- a legal-unit number, 9 digits;
* RNA -- an association number, ``W`` and 9 digits;
* NUMAGRIT / NUMAGRIN -- agricultural numbers, ``A`` and 11 or 9 digits;
* letter-prefixed administrative codes (town halls, breeders, police...).

``Code`` is never trimmed and digits are ASCII ``0-9``. Truncated or over-long
numbers still get a kind of their own (``SIRET13`` ... ``SIREN5``, ``RNA8`` ...
``RNA5``) so that the caller can see how far a value is from a valid one.

Everything here is a built-in Spark expression: no Python runs per row.
"""

from __future__ import annotations

from collections import OrderedDict

from pyspark.sql import Column
from pyspark.sql import functions as F

# Administrative code families recognised at the start of a Code, case-sensitive,
# in the order the classification rules try them.
CODE_FAMILIES = ("MAI", "ELV", "AYD", "TATOU", "POL", "PRO", "DDPP", "DDCSPP", "HOTEL", "DDSV")

FAMILY_PATTERN = "^(" + "|".join(CODE_FAMILIES) + ")"

# Marker for "no identifier recognised" in Code_present and Code_final.
NOT_FOUND = "N/A"

# The candidate columns of the cleaned table, in table order.
SIRET_COLUMNS = ("SIRET_tmp", "SIRET13", "SIRET12", "SIRET11", "SIRET10")
SIREN_COLUMNS = ("SIREN_tmp", "SIREN8", "SIREN7", "SIREN6", "SIREN5")
RNA_COLUMNS = ("RNA", "RNA8", "RNA7", "RNA6", "RNA5")
NUMAGRI_COLUMNS = ("NUMAGRIT", "NUMAGRIN")
CANDIDATE_COLUMNS = SIRET_COLUMNS + SIREN_COLUMNS + RNA_COLUMNS + NUMAGRI_COLUMNS + ("AUTRE_CODE",)

# Every Code_present label, in rule priority order.
CODE_KINDS = (
    ("SIRET", "SIRET13", "SIRET12", "SIRET11", "SIRET10")
    + ("SIREN", "SIREN8", "SIREN7", "SIREN6", "SIREN5")
    + ("RNA", "RNA8", "RNA7", "RNA6", "RNA5")
    + ("NUMAGRIT",)
    + CODE_FAMILIES
    + (NOT_FOUND,)
)

# Helper columns holding the shared sub-expressions; projected once, then dropped.
H_DIGITS = "__id_digits"
H_LEAD = "__id_lead"
H_WLEAD = "__id_wlead"
H_ALEAD = "__id_alead"
H_TOKEN = "__id_token"
H_FAMILY = "__id_family"
H_ACCESS_FAMILY = "__id_access_family"
HELPER_COLUMNS = (H_DIGITS, H_LEAD, H_WLEAD, H_ALEAD, H_TOKEN, H_FAMILY, H_ACCESS_FAMILY)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def letters(c: str | Column) -> Column:
    """The run of ASCII letters at the very start of ``c`` ('' if none, NULL if NULL)."""
    return F.regexp_extract(_col(c), "^[A-Za-z]*", 0)


def code_token(c: str | Column) -> Column:
    """Leading ASCII letters of ``c`` followed by the digits right after them."""
    return F.regexp_extract(_col(c), "^[A-Za-z]*[0-9]*", 0)


def helper_columns(code: str | Column = "Code", access: str | Column = "Type_acces") -> "OrderedDict[str, Column]":
    """Shared sub-expressions of every identifier rule.

    * digits: all ASCII digits of Code joined;
    * lead: length of the leading digit run;
    * wlead / alead: digits right after a leading W/w or A/a;
    * token: leading letters plus following digits;
    * family / access family: the code family named by the leading letters of
      Code or of the access type ('' when none).
    """
    code_c = _col(code)
    access_c = _col(access)
    return OrderedDict(
        [
            (H_DIGITS, F.regexp_replace(code_c, "[^0-9]", "")),
            (H_LEAD, F.length(F.regexp_extract(code_c, "^[0-9]*", 0))),
            (H_WLEAD, F.length(F.regexp_extract(code_c, "^[Ww]([0-9]*)", 1))),
            (H_ALEAD, F.length(F.regexp_extract(code_c, "^[Aa]([0-9]*)", 1))),
            (H_TOKEN, code_token(code_c)),
            (H_FAMILY, F.regexp_extract(letters(code_c), FAMILY_PATTERN, 1)),
            (H_ACCESS_FAMILY, F.regexp_extract(letters(access_c), FAMILY_PATTERN, 1)),
        ]
    )


def _prefix(code: Column, n: int) -> Column:
    return F.substring(code, 1, n)


def candidate_columns(code: str | Column = "Code") -> "OrderedDict[str, Column]":
    """The 17 number candidates and AUTRE_CODE, given the helper columns.

    Missing markers follow the cleaned-table convention: '' when a rule did not
    match, NULL for SIRET13, RNA, NUMAGRIT and AUTRE_CODE when Code is NULL.
    At most one SIRET or SIREN column is non-empty for any row.
    """
    code_c = _col(code)
    digits = F.col(H_DIGITS)
    lead = F.col(H_LEAD)
    wlead = F.col(H_WLEAD)
    alead = F.col(H_ALEAD)
    no_siret14 = F.length(digits) != 14
    out: "OrderedDict[str, Column]" = OrderedDict()

    out["SIRET_tmp"] = F.when(F.length(digits) == 14, digits).otherwise("")
    out["SIRET13"] = (
        F.when(code_c.isNull(), F.lit(None).cast("string"))
        .when(no_siret14 & (lead >= 13), _prefix(code_c, 13))
        .otherwise("")
    )
    for n in (12, 11, 10):
        out[f"SIRET{n}"] = F.when(no_siret14 & (lead == n), _prefix(code_c, n)).otherwise("")
    out["SIREN_tmp"] = F.when(no_siret14 & (lead == 9), _prefix(code_c, 9)).otherwise("")
    for n in (8, 7, 6, 5):
        out[f"SIREN{n}"] = F.when(no_siret14 & (lead == n), _prefix(code_c, n)).otherwise("")

    out["RNA"] = (
        F.when(code_c.isNull(), F.lit(None).cast("string"))
        .when(wlead >= 9, _prefix(code_c, 10))
        .otherwise("")
    )
    for n in (8, 7, 6, 5):
        out[f"RNA{n}"] = F.when(wlead == n, _prefix(code_c, n + 1)).otherwise("")

    out["NUMAGRIT"] = (
        F.when(code_c.isNull(), F.lit(None).cast("string"))
        .when(alead >= 11, _prefix(code_c, 12))
        .otherwise("")
    )
    out["NUMAGRIN"] = F.when((alead >= 9) & (alead < 11), _prefix(code_c, 10)).otherwise("")

    out["AUTRE_CODE"] = F.when(
        code_c.isNotNull() & ((F.col(H_FAMILY) != "") | (F.col(H_ACCESS_FAMILY) != "")),
        F.col(H_TOKEN),
    )
    return out


def _kind_rules(code: Column, include_numagrin: bool) -> list[tuple[Column, Column, Column]]:
    """Ordered (condition, label, value) rules; the first that holds wins."""
    digits = F.col(H_DIGITS)
    lead = F.col(H_LEAD)
    wlead = F.col(H_WLEAD)
    alead = F.col(H_ALEAD)
    rules: list[tuple[Column, Column, Column]] = [(F.length(digits) == 14, F.lit("SIRET"), digits)]
    rules.append((lead >= 13, F.lit("SIRET13"), _prefix(code, 13)))
    for n in (12, 11, 10):
        rules.append((lead == n, F.lit(f"SIRET{n}"), _prefix(code, n)))
    rules.append((lead == 9, F.lit("SIREN"), _prefix(code, 9)))
    for n in (8, 7, 6, 5):
        rules.append((lead == n, F.lit(f"SIREN{n}"), _prefix(code, n)))
    rules.append((wlead >= 9, F.lit("RNA"), _prefix(code, 10)))
    for n in (8, 7, 6, 5):
        rules.append((wlead == n, F.lit(f"RNA{n}"), _prefix(code, n + 1)))
    rules.append((alead >= 11, F.lit("NUMAGRIT"), _prefix(code, 12)))
    if include_numagrin:
        rules.append((alead >= 9, F.lit("NUMAGRIN"), _prefix(code, 10)))
    rules.append((F.col(H_FAMILY) != "", F.col(H_FAMILY), F.col(H_TOKEN)))
    return rules


def _first_rule(rules: list[tuple[Column, Column, Column]], pick: int) -> Column:
    expr = None
    for rule in rules:
        cond, value = rule[0], rule[pick]
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(NOT_FOUND)


def kind_columns(code: str | Column = "Code", include_numagrin: bool = False) -> "OrderedDict[str, Column]":
    """``Code_present`` (the identifier kind) and ``Code_final`` (its value).

    Rules, first match wins: exactly 14 digits anywhere (SIRET, digits joined);
    a leading digit run of 10-13+ (SIRET13..SIRET10), 9 (SIREN) or 5-8
    (SIREN8..SIREN5); W/w and 9+ or 5-8 digits (RNA, RNA8..RNA5); A/a and 11+
    digits (NUMAGRIT); a known family prefix (the family, value = token).
    Otherwise, and for a NULL Code, both are 'N/A'. ``include_numagrin`` adds a
    NUMAGRIN kind after NUMAGRIT; by default such codes stay 'N/A'.
    """
    rules = _kind_rules(_col(code), include_numagrin)
    return OrderedDict([("Code_present", _first_rule(rules, 1)), ("Code_final", _first_rule(rules, 2))])
