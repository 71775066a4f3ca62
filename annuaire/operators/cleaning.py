"""Cleaning transforms over raw actor rows.

All transforms are narrow (no shuffle): they add columns to each row and keep
every row and input column. Shared regex results are projected once into helper
columns, which keeps each regex evaluated once per row inside whole-stage
codegen, and the helpers are dropped at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..functions import addresses as addr
from ..functions import identifiers as ids

CLEAN_COLUMNS = ids.CANDIDATE_COLUMNS + ("Code_present", "Code_final", "CP", "Ville")


def _drop_helpers(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("__id_") or c.startswith("__addr_")])


def identify_codes(df: DataFrame, code: str = "Code", access: str = "Type_acces",
                   include_numagrin: bool = False) -> DataFrame:
    """Add ``Code_present`` (one of 27 kinds or 'N/A') and ``Code_final``."""
    out = df.withColumns(ids.helper_columns(code, access))
    out = out.withColumns(ids.kind_columns(code, include_numagrin))
    return _drop_helpers(out)


def recover_postcode_town(df: DataFrame) -> DataFrame:
    """Add ``CP`` (five digits or 'N/A') and ``Ville`` from the address columns."""
    out = df.withColumns(addr.address_helpers())
    out = out.withColumns({"CP": addr.postcode(), "Ville": addr.town()})
    return _drop_helpers(out)


def clean_summary(df: DataFrame, code: str = "Code", access: str = "Type_acces") -> DataFrame:
    """Add the four columns most jobs need: Code_present, Code_final, CP, Ville."""
    out = df.withColumns({**ids.helper_columns(code, access), **addr.address_helpers()})
    out = out.withColumns({**ids.kind_columns(code), "CP": addr.postcode(), "Ville": addr.town()})
    return _drop_helpers(out)


def clean_actors(df: DataFrame, code: str = "Code", access: str = "Type_acces",
                 include_numagrin: bool = False) -> DataFrame:
    """The full cleaned table: every input column, then 22 text columns.

    The 22 columns are the five SIRET candidates, the five SIREN candidates,
    the five RNA candidates, NUMAGRIT, NUMAGRIN, AUTRE_CODE, Code_present,
    Code_final, CP and Ville, in that order.
    """
    out = df.withColumns({**ids.helper_columns(code, access), **addr.address_helpers()})
    added = {**ids.candidate_columns(code), **ids.kind_columns(code, include_numagrin),
             "CP": addr.postcode(), "Ville": addr.town()}
    out = out.withColumns(added)
    return _drop_helpers(out).select(*df.columns, *CLEAN_COLUMNS)


def identifier_candidates(df: DataFrame, columns: tuple[str, ...], code: str = "Code",
                          access: str = "Type_acces") -> DataFrame:
    """Add only the named candidate columns (a subset of the cleaned table's)."""
    out = df.withColumns(ids.helper_columns(code, access))
    cands = ids.candidate_columns(code)
    out = out.withColumns({c: cands[c] for c in columns})
    return _drop_helpers(out)
