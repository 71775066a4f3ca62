"""Jobs over table rows extracted from PDF lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning, extraction
from ..sources.tables import ACTOR_TEXT_COLUMNS, read_table
from .cleaning import actors

CELL_ROW_ID = ("source_path", "page_no", "row_no")


def extracted_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "extracted_cells")


def pdf_table_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extracted rows as named actor-list rows, headers and blank rows dropped."""
    out = extraction.accepted_rows(extracted_cells(spark, tables_dir))
    return out.select(*CELL_ROW_ID, "extracted_at", "n_cells", *ACTOR_TEXT_COLUMNS)


def quarantine_extraction_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extracted rows that cannot be read as eleven-column actor rows, with the reason."""
    out = extraction.quarantined_rows(extracted_cells(spark, tables_dir))
    return out.select(*CELL_ROW_ID, "n_cells", "reason")


def merge_actor_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actor rows from CSV lists and from PDF tables, cleaned into one table."""
    csv_rows = actors(spark, tables_dir).select(
        F.lit("csv").alias("origin"), *CELL_ROW_ID, F.col("received_at").alias("arrived_at"),
        *ACTOR_TEXT_COLUMNS)
    pdf_rows = pdf_table_ingest(spark, tables_dir).select(
        F.lit("pdf").alias("origin"), *CELL_ROW_ID, F.col("extracted_at").alias("arrived_at"),
        *ACTOR_TEXT_COLUMNS)
    merged = cleaning.clean_summary(csv_rows.unionByName(pdf_rows))
    return merged.select("origin", *CELL_ROW_ID, "arrived_at", "Code_present", "Code_final", "CP", "Ville")
