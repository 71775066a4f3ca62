"""Reading the input tables of the jobs from a folder of Parquet tables.

A folder holds one table per name (``<folder>/<name>.parquet``): the actor
lists (``actors_raw``), PDF table extractions (``extracted_cells``), the three
registry snapshots (``associations``, ``legal_units``, ``establishments``), the
registry history (``registry_history``) and the gazetteer (``communes``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Text columns of a delivered actor list, in file order.
ACTOR_TEXT_COLUMNS = ("Code", "Type_acces", "Type_acteur", "Ville_1", "Rien3", "Code_postal", "BP",
                      "Adresse", "Num_voie", "Rien2", "Immeuble")
# Row provenance columns of actors_raw.
ACTOR_ROW_COLUMNS = ("source_path", "page_no", "row_no", "list_date", "received_at")
ACTOR_COLUMNS = ACTOR_ROW_COLUMNS + ACTOR_TEXT_COLUMNS

# Declared schema of arriving actor rows.
ACTOR_SCHEMA = T.StructType(
    [T.StructField("source_path", T.StringType()), T.StructField("page_no", T.IntegerType()),
     T.StructField("row_no", T.IntegerType()), T.StructField("list_date", T.DateType()),
     T.StructField("received_at", T.TimestampType())]
    + [T.StructField(c, T.StringType()) for c in ACTOR_TEXT_COLUMNS])

# Declared schema of rows extracted from PDF tables.
EXTRACTED_SCHEMA = T.StructType(
    [T.StructField("source_path", T.StringType()), T.StructField("page_no", T.IntegerType()),
     T.StructField("row_no", T.IntegerType()), T.StructField("extracted_at", T.TimestampType()),
     T.StructField("cells", T.ArrayType(T.StringType()))])

def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named Parquet table from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def table_files(tables_dir: str, name: str) -> str:
    """A path pattern of one named table for :func:`stream_table`, be the table one file or a folder of part files.

    A stream takes folders or patterns, and no plain path of a single file.
    """
    return table_path(tables_dir, f"[{name[0]}]{name[1:]}")


def stream_table(spark: SparkSession, folder: str, schema, glob: str = "*.parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder`` matching ``glob`` as they arrive.

    The schema is declared, never inferred, so a new file cannot change it.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
