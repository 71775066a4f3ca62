"""Stream jobs run to completion over a folder of input tables.

Each function streams the named table file of ``tables_dir`` through the
streaming job with an ``availableNow`` trigger, into a fresh folder under the
shared working folder, and returns the sink's final state as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.upsert import upsert_table
from ..session import work_path
from ..sources.tables import ACTOR_COLUMNS, ACTOR_TEXT_COLUMNS, read_table, table_files
from ..streaming import jobs


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    base = work_path(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def stream_clean_actors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actor rows cleaned as they arrive, appended exactly once."""
    sink, ck = _paths(spark, "stream-clean")
    jobs.run(jobs.clean_stream(spark, table_files(tables_dir, "actors_raw"), sink, ck, glob="*"))
    return spark.read.parquet(sink).select(*jobs.CLEAN_COLUMNS)


def stream_registry_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arriving actor rows checked against the three registry snapshots."""
    sink, ck = _paths(spark, "stream-registry")
    jobs.run(jobs.registry_check_stream(spark, table_files(tables_dir, "actors_raw"), tables_dir, sink, ck, glob="*"))
    return jobs.read_epochs(spark, sink).drop(jobs.EPOCH)


def stream_department_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running geocoded actor counts per department after all arrivals."""
    sink, ck = _paths(spark, "stream-departments")
    communes = read_table(spark, tables_dir, "communes")
    jobs.run(jobs.department_count_stream(spark, table_files(tables_dir, "actors_raw"), communes, sink, ck, glob="*"))
    return jobs.latest_epoch(jobs.read_epochs(spark, sink)).select("nom_departement", "count_code")


def stream_list_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-time actor rows per list date; late rows and released days go to side tables."""
    base = work_path(spark, "stream-days")
    counts_q, late_q = jobs.list_day_count_streams(spark, table_files(tables_dir, "actors_raw"), f"{base}/days", f"{base}/late", f"{base}/released",
                                                   f"{base}/checkpoint", glob="*")
    jobs.run(counts_q)
    jobs.run(late_q)
    return jobs.latest_epoch(jobs.read_epochs(spark, f"{base}/days")).select(*jobs.DAY_COLUMNS)


def stream_dedupe_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct complete actor row passed through once."""
    sink, ck = _paths(spark, "stream-dedupe")
    jobs.run(jobs.dedupe_stream(spark, table_files(tables_dir, "actors_raw"), sink, ck, glob="*"))
    return spark.read.parquet(sink).select(*ACTOR_COLUMNS)


def stream_upsert_clean_actors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arriving actor rows merged into a keyed cleaned table."""
    sink, ck = _paths(spark, "stream-upsert")
    jobs.run(jobs.upsert_stream(spark, table_files(tables_dir, "actors_raw"), sink, ck, glob="*"))
    return jobs.upserted_rows(spark, sink)


def stream_pdf_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named actor rows from extracted-table rows as documents arrive."""
    base = work_path(spark, "stream-pdf")
    jobs.run(jobs.pdf_ingest_stream(spark, table_files(tables_dir, "extracted_cells"), f"{base}/accepted", f"{base}/quarantine",
                                    f"{base}/checkpoint", glob="*"))
    out = jobs.read_epochs(spark, f"{base}/accepted").drop(jobs.EPOCH)
    return out.select("source_path", "page_no", "row_no", "extracted_at", F.col("n_cells").cast("int"),
                      *ACTOR_TEXT_COLUMNS)


def incremental_clean_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One cleaned row per file, page and row, the latest delivery replacing earlier ones.

    The result doesn't depend on batches; :func:`stream_upsert_clean_actors` reaches it delivery by delivery.
    """
    return upsert_table(read_table(spark, tables_dir, "actors_raw"))
