"""Delimited text in and out.

Lists and registry dumps are read with a header row and no type inference, so
every column is text and identifiers and postcodes keep their leading zeros.
When a folder holds several files, their headers must agree with each other
(``enforceSchema=false`` makes Spark check every file's header against the
first), otherwise the read fails.

Writes are parallel by default; :func:`write_single_csv` produces exactly one
data file for consumers that need it, shuffling only the final rows, compressed,
into one task (:func:`in_one_partition`), never the computation that produced them. Writes go
to new folders and never replace existing ones; jobs version their outputs with
:mod:`annuaire.sources.outputs`.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession


def read_csv(spark: SparkSession, path: str, sep: str = ",", options: Mapping[str, str] | None = None) -> DataFrame:
    """Read a CSV file or folder with a header; all columns are strings.

    Extra reader ``options`` pass through (for instance ``multiLine`` and
    ``escape`` for quoted cells holding line breaks, which stops Spark from
    splitting a file across tasks).
    """
    reader = (spark.read.option("header", "true").option("sep", sep)
              .option("inferSchema", "false").option("enforceSchema", "false"))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write ``df`` as headed CSV part files in parallel into the new folder ``path``."""
    df.write.option("header", "true").option("sep", sep).csv(path)


def in_one_partition(df: DataFrame) -> DataFrame:
    """``df`` in one partition, its rows compressed column by column on their way there."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = pa.BufferOutputStream()
            pq.write_table(pa.Table.from_batches([batch]), packed, compression="zstd")
            yield pa.record_batch({"packed": pa.array([packed.getvalue().to_pybytes()], pa.binary())})

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch["packed"]:
                yield from pq.read_table(pa.BufferReader(packed.as_buffer())).to_batches()

    return df.mapInArrow(pack, "packed binary").repartition(1).mapInArrow(unpack, df.schema)


def write_single_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write ``df`` as exactly one headed CSV data file into the new folder ``path``."""
    write_csv(in_one_partition(df), path, sep)


def write_outputs(df: DataFrame, outputs: Mapping[str, tuple[list[str] | None, str]], single_file: bool = False) -> None:
    """Write several projections of one table, computing the table once.

    ``outputs`` maps a path to ``(columns or None for all, format)`` with
    format 'csv' or 'parquet'. The table is persisted for the duration of the
    writes (recomputed from lineage if an executor is lost) and released after.
    """
    cached = df.persist()
    try:
        for path, (columns, fmt) in outputs.items():
            part = cached.select(*columns) if columns else cached
            if fmt == "csv":
                (write_single_csv if single_file else write_csv)(part, path)
            else:
                part.write.parquet(path)
    finally:
        cached.unpersist()
