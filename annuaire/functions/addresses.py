"""Column expressions that recover a postcode and a town from address columns.

Delivered lists do not respect their own headers: a postcode may sit in the town
column, in the PO-box column or inside the street line. The rules below try the
columns in a fixed order and keep the first usable value.

Trimming removes only the space character U+0020, and digits are ASCII ``0-9``.
"""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Columns searched for a five-digit postcode, in order.
POSTCODE_COLUMNS = ("Ville_1", "Rien3", "Code_postal", "BP", "Adresse", "Num_voie", "Rien2", "Immeuble")
# Columns whose first digit-free run may be the town, in order.
TOWN_COLUMNS = ("Ville_1", "Rien3", "Code_postal", "BP")
# Street-like columns used for the town when the town columns give nothing.
STREET_TOWN_COLUMNS = ("Adresse", "Num_voie", "Rien2")

NOT_FOUND = "N/A"


def _helper(kind: str, column: str) -> str:
    return f"__addr_{kind}_{column}"


def address_helpers(
    postcode_columns: Sequence[str] = POSTCODE_COLUMNS,
    town_columns: Sequence[str] = TOWN_COLUMNS,
    street_columns: Sequence[str] = STREET_TOWN_COLUMNS,
) -> "OrderedDict[str, Column]":
    """Per-column regex results, projected once before the choice is made."""
    out: "OrderedDict[str, Column]" = OrderedDict()
    for c in postcode_columns:
        out[_helper("cp", c)] = F.regexp_extract(F.col(c), "[0-9]{5}", 0)
    for c in town_columns:
        out[_helper("town", c)] = F.trim(F.regexp_extract(F.col(c), "[^0-9]+", 0))
    for c in street_columns:
        out[_helper("run", c)] = F.length(F.regexp_extract(F.col(c), "[^0-9]+", 0))
    return out


def postcode(postcode_columns: Sequence[str] = POSTCODE_COLUMNS) -> Column:
    """``CP``: the leftmost five digits of the first column where they exceed 1.

    Only the first five-digit match of each column is tried, so a phone number
    gives its first five digits and '00000' or '00001' never count.
    Needs :func:`address_helpers` projected first.
    """
    options = []
    for c in postcode_columns:
        m = F.col(_helper("cp", c))
        options.append(F.when(m.try_cast("int") > 1, m))
    return F.coalesce(*options, F.lit(NOT_FOUND))


def town(
    town_columns: Sequence[str] = TOWN_COLUMNS,
    street_columns: Sequence[str] = STREET_TOWN_COLUMNS,
) -> Column:
    """``Ville``: the first usable town text.

    Town columns: the first digit-free run, trimmed, when it keeps 3+ characters.
    Street columns, only if no town column qualified: the first whose first
    digit-free run has 3+ characters before trimming gives the whole value
    without digits and commas, trimmed (possibly ''). Else 'N/A'.
    Needs :func:`address_helpers` projected first.
    """
    options = []
    for c in town_columns:
        t = F.col(_helper("town", c))
        options.append(F.when(F.length(t) >= 3, t))
    for c in street_columns:
        options.append(
            F.when(F.col(_helper("run", c)) >= 3, F.trim(F.regexp_replace(F.col(c), "[0-9,]", "")))
        )
    return F.coalesce(*options, F.lit(NOT_FOUND))


def compose_address(number: str | Column, street_type: str | Column, street_name: str | Column) -> Column:
    """Street number, type and name joined by single spaces; NULL if any is NULL."""
    parts = [F.col(p) if isinstance(p, str) else p for p in (number, street_type, street_name)]
    return F.concat(parts[0], F.lit(" "), parts[1], F.lit(" "), parts[2])


def address_present(address: str | Column) -> Column:
    """'OUI' when the composed address is non-empty, else NULL."""
    a = F.col(address) if isinstance(address, str) else address
    return F.when(a != "", F.lit("OUI"))
