"""Turning rows of cells extracted from PDF tables into named actor rows.

A table extractor returns, per page, rows of cell texts without column names.
Each page repeats the header row; some rows are blank; merged or split cells
make rows too short or too long. These transforms use Spark's array functions
only, so they stay in whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import ACTOR_TEXT_COLUMNS

# Header cells of a delivered actor list, as printed (compared trimmed and upper-cased).
HEADER_NAMES = tuple(c.upper() for c in ACTOR_TEXT_COLUMNS)


def is_header(cells: str | Column = "cells", names: Sequence[str] = HEADER_NAMES) -> Column:
    """True when the cells, trimmed and upper-cased, are exactly the header names."""
    c = F.col(cells) if isinstance(cells, str) else cells
    normalised = F.transform(c, lambda x: F.upper(F.trim(x)))
    return F.coalesce(normalised == F.array(*[F.lit(n) for n in names]), F.lit(False))


def is_blank(cells: str | Column = "cells") -> Column:
    """True when every cell is NULL or '' after trimming (an empty list included)."""
    c = F.col(cells) if isinstance(cells, str) else cells
    return F.forall(c, lambda x: x.isNull() | (F.trim(x) == ""))


def quarantine_reason(cells: str | Column = "cells", width: int = len(ACTOR_TEXT_COLUMNS)) -> Column:
    """'blank', 'short' or 'long' for rows that cannot be read as actor rows, else NULL."""
    c = F.col(cells) if isinstance(cells, str) else cells
    n = F.size(c)
    return (F.when(is_blank(c), F.lit("blank"))
            .when(n < width, F.lit("short"))
            .when(n > width, F.lit("long")))


def name_cells(df: DataFrame, cells: str = "cells",
               columns: Sequence[str] = ACTOR_TEXT_COLUMNS) -> DataFrame:
    """Name cells 1..n as ``columns``; missing cells give NULL, extra cells are dropped."""
    named = {name: F.get(F.col(cells), i) for i, name in enumerate(columns)}
    return df.withColumn("n_cells", F.size(cells)).withColumns(named)


def accepted_rows(df: DataFrame, cells: str = "cells") -> DataFrame:
    """Extracted rows minus header and blank rows, with named columns."""
    kept = df.where(~is_header(cells) & ~is_blank(cells))
    return name_cells(kept, cells).drop(cells)


def quarantined_rows(df: DataFrame, cells: str = "cells") -> DataFrame:
    """Non-header rows that are blank, short or long, with their reason and cells."""
    marked = df.where(~is_header(cells)).withColumn("reason", quarantine_reason(cells))
    return marked.where(F.col("reason").isNotNull()).withColumn("n_cells", F.size(cells))
