"""Batch jobs that write their results, with input and output locations as parameters.

Every job writes a new run folder under its output location and marks it done
last (see :mod:`annuaire.sources.outputs`): a rerun replaces what readers of
:func:`~annuaire.sources.outputs.read_latest` see, leaves no duplicates, and
deletes nothing. Counts a job reports are gathered with ``DataFrame.observe``
during the write itself, so reporting costs no extra pass over the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning, extraction
from ..operators.ordering import first_per_key
from ..sources.csv import read_csv, write_outputs, write_single_csv
from ..sources.outputs import mark_done, new_run
from . import cleaning as cleaning_jobs
from . import geocoding, registries

GEO_EXTRACT_COLUMNS = ["Code_final", "Code_present", "CP", "Ville"]


def clean_list_files(spark: SparkSession, lists_path: str, out_dir: str, sep: str = ",",
                     options: dict[str, str] | None = None, include_numagrin: bool = False) -> str:
    """Read delivered list files (header, all text), clean them, and write the full
    cleaned table (``cleaned``) and the four-column geo extract (``geo_extract``)
    as CSV in a new run under ``out_dir``; returns the run folder. ``options`` go to
    the CSV reader, such as ``multiLine`` for cells with line breaks.
    ``include_numagrin`` recognises NUMAGRIN numbers as a kind of their own."""
    cleaned = cleaning.clean_actors(read_csv(spark, lists_path, sep, options), include_numagrin=include_numagrin)
    run = new_run(out_dir)
    write_outputs(cleaned, {f"{run}/cleaned": (None, "csv"), f"{run}/geo_extract": (GEO_EXTRACT_COLUMNS, "csv")})
    mark_done(spark, run)
    return run


def export_geo_extract(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the geo extract of cleaned actors as exactly one headed CSV file in a
    new run under ``out_dir`` (replacing earlier output for readers), and return
    the rows read back from it."""
    rows = cleaning_jobs.cleaned_actors(spark, tables_dir).select(*GEO_EXTRACT_COLUMNS)
    run, seen = new_run(out_dir), Observation()
    write_single_csv(rows.observe(seen, F.bool_or(F.concat_ws("", *GEO_EXTRACT_COLUMNS).rlike("[\\r\\n]")).alias("line_breaks")), run)
    mark_done(spark, run)
    # Towns may hold line breaks. Only then has one task to read the whole file.
    return read_csv(spark, run, options={"multiLine": str(bool(seen.get["line_breaks"])).lower()})


@dataclass
class WriteReport:
    """Where a job wrote its result, and the counts observed while writing."""

    path: str
    counts: dict


def _observed_write(df: DataFrame, out_dir: str, name: str, **metrics) -> WriteReport:
    obs = Observation(name)
    run = new_run(out_dir)
    df.observe(obs, *[m.alias(k) for k, m in metrics.items()]).write.parquet(run)
    mark_done(df.sparkSession, run)
    return WriteReport(run, dict(obs.get))


def _kind_rows(spark: SparkSession, tables_dir: str, kind) -> int:
    return registries.identified_rows(spark, tables_dir).where(kind).count()


def write_registry_check(spark: SparkSession, tables_dir: str, out_dir: str) -> WriteReport:
    """Write the full cleaned table with the seven registry columns."""
    df = registries.cleaned_registry_check(spark, tables_dir)
    return _observed_write(df, out_dir, "registry_check", rows=F.count(F.lit(1)))


def write_actor_type_predictions(spark: SparkSession, tables_dir: str, model_dir: str, out_dir: str) -> str:
    """Train the actor-type model, store it in a new run under ``model_dir``, and
    write a prediction for every actor row in a new run under ``out_dir``."""
    from . import analysis

    model_run = new_run(model_dir)
    predictions = analysis.actor_type_classifier(spark, tables_dir, model_run)
    mark_done(spark, model_run)
    run = new_run(out_dir)
    predictions.write.parquet(run)
    mark_done(spark, run)
    return run


def write_siret_addresses(spark: SparkSession, tables_dir: str, out_dir: str) -> WriteReport:
    """Write SIRET actors with their establishment address; report rows before and after."""
    before = _kind_rows(spark, tables_dir, F.col("Code_present") == "SIRET")
    report = _observed_write(registries.siret_address_lookup(spark, tables_dir), out_dir, "siret_address",
                             rows_after=F.count(F.lit(1)))
    report.counts["rows_before"] = before
    return report


def write_siren_check(spark: SparkSession, tables_dir: str, out_dir: str) -> WriteReport:
    """Write the SIREN check; report the number of SIREN rows and of written rows."""
    report = _observed_write(registries.siren_check(spark, tables_dir), out_dir, "siren_check",
                             rows=F.count(F.lit(1)))
    report.counts["siren_rows"] = _kind_rows(spark, tables_dir, F.col("Code_present") == "SIREN")
    return report


def write_siren_sites(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Write SIREN actors joined to all their sites (``joined``), then one site per
    postcode (``deduplicated``), in a new run under ``out_dir``."""
    run = new_run(out_dir)
    registries.siren_site_rows(spark, tables_dir).write.parquet(f"{run}/joined")
    stored = spark.read.parquet(f"{run}/joined").select(*registries.SIREN_SITE_COLUMNS)
    first_per_key(stored, ["Code_final", "CP"]).write.parquet(f"{run}/deduplicated")
    mark_done(spark, run)
    return run


def write_dissolution_lookup(spark: SparkSession, tables_dir: str, out_dir: str,
                             associations: bool = False) -> WriteReport:
    """Write the dissolution lookup; report filtered, joined and dated rows."""
    job = registries.association_dissolution_lookup if associations else registries.dissolution_lookup
    report = _observed_write(job(spark, tables_dir), out_dir, "dissolution",
                             joined_rows=F.count(F.lit(1)), dated_rows=F.count("date_disso"))
    prefix = "RNA" if associations else "SIR"
    report.counts["filtered_rows"] = _kind_rows(spark, tables_dir, F.col("Code_present").startswith(prefix))
    return report


def write_geocoded(spark: SparkSession, tables_dir: str, out_dir: str) -> dict:
    """Write geocoded rows and the department report (counts, top 30, number)
    in a new run under ``out_dir``."""
    run = new_run(out_dir)
    geocoding.geocode_actors(spark, tables_dir).write.parquet(f"{run}/geocoded")
    geocoding.count_by_department(spark, tables_dir).write.parquet(f"{run}/department_counts")
    stored = spark.read.parquet(f"{run}/department_counts")
    top = stored.orderBy(F.col("count_code").desc(), F.col("nom_departement").asc_nulls_last()).limit(30)
    top.write.parquet(f"{run}/top_departments")
    mark_done(spark, run)
    return {"run": run, "n_departments": stored.count()}


def run_enrichment(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """The whole chain: write the cleaned table, the enriched rows and the
    department counts in a new run under ``out_dir``; returns the run folder."""
    run = new_run(out_dir)
    cleaning_jobs.clean_actor_list(spark, tables_dir).write.parquet(f"{run}/cleaned")
    registries.end_to_end_enrichment(spark, tables_dir).write.parquet(f"{run}/enriched")
    enriched = spark.read.parquet(f"{run}/enriched")
    counts = enriched.groupBy("nom_departement").agg(F.count("Code_final").alias("count_code"))
    counts.write.parquet(f"{run}/department_counts")
    mark_done(spark, run)
    return run


def ingest_extracted_tables(cells: DataFrame, out_dir: str) -> str:
    """Write accepted extracted rows as an actor list (``accepted``) and the
    quarantined rows with their cells (``quarantine``) in a new run."""
    run = new_run(out_dir)
    extraction.accepted_rows(cells).write.parquet(f"{run}/accepted")
    extraction.quarantined_rows(cells).write.parquet(f"{run}/quarantine")
    mark_done(cells.sparkSession, run)
    return run
