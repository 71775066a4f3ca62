"""Registry snapshots: checked loading and storage.

A snapshot is delivered as a folder of delimited files with a header row
(semicolons for the association registry and the history file, commas for the
others). Loading checks that every column the jobs use is present and keeps
only those columns, as text; a missing column fails the load before anything
is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .csv import read_csv
from .outputs import mark_done, new_run, read_latest

# Columns each registry snapshot must provide, in stored order.
SNAPSHOT_COLUMNS = {
    "establishments": ("siren", "siret", "numeroVoieEtablissement", "typeVoieEtablissement",
                       "libelleVoieEtablissement", "codePostalEtablissement", "libelleCommuneEtablissement"),
    "legal_units": ("siren",),
    "associations": ("id", "date_disso", "adrs_codepostal", "adrs_libcommune", "adrg_complemid",
                     "adrg_complemgeo", "adrg_libvoie", "adrg_distrib"),
    "registry_history": ("id", "date_disso", "adrs_codepostal", "adrs_libcommune", "adrg_complemid",
                         "adrg_complemgeo", "adrg_libvoie", "adrg_distrib"),
}

# Field separator of each registry's delivered files.
SNAPSHOT_SEPARATORS = {"establishments": ",", "legal_units": ",", "associations": ";", "registry_history": ";"}


class MissingColumnsError(ValueError):
    """A registry snapshot lacks columns the jobs need."""


def check_snapshot(df: DataFrame, registry: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """The required columns of ``df`` as text, or :class:`MissingColumnsError`."""
    required = columns or SNAPSHOT_COLUMNS[registry]
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{registry} snapshot lacks required columns: {', '.join(missing)}")
    return df.select(*[F.col(c).cast("string").alias(c) for c in required])


def load_snapshot(spark: SparkSession, folder: str, registry: str, sep: str | None = None) -> DataFrame:
    """Read a delivered snapshot folder and keep its required columns."""
    df = read_csv(spark, folder, sep or SNAPSHOT_SEPARATORS[registry])
    return check_snapshot(df, registry)


def store_snapshot(spark: SparkSession, folder: str, registry: str, table_path: str, sep: str | None = None) -> str:
    """Load, check and store a snapshot as a new Parquet run under ``table_path``.

    The new run becomes the current snapshot (see :func:`read_snapshot`); a
    missing column fails before anything is written. Returns the run folder.
    """
    checked = load_snapshot(spark, folder, registry, sep)
    run = new_run(table_path)
    checked.write.parquet(run)
    mark_done(spark, run)
    return run


def read_snapshot(spark: SparkSession, table_path: str) -> DataFrame:
    """The current stored snapshot under ``table_path``."""
    return read_latest(spark, table_path)
