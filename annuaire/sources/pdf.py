"""Reading PDF documents as whole files and extracting their table rows.

No PDF parser is bundled: the caller supplies an *extractor*, a function
``(content: bytes, first_page: int, last_page: int) -> iterable of (page_no,
row_no, cells)`` (pages numbered from 1, ``last_page`` inclusive), and a
*page counter* ``(content: bytes) -> int``. The job around them is Spark's:

1. ``binaryFile`` lists and reads the documents, one row per file;
2. each document is split into page ranges of ``pages_per_task`` pages, so a
   single large PDF is spread over many tasks instead of one;
3. the ranges are repartitioned and ``mapInPandas`` runs the extractor on each,
   emitting ``(source_path, page_no, row_no, extracted_at, cells)`` rows.

The document bytes travel with each page range; ranges of one document are
scheduled on different tasks, which bounds the work per task by
``pages_per_task`` pages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

Extractor = Callable[[bytes, int, int], Iterable[tuple[int, int, list]]]
PageCounter = Callable[[bytes], int]

CELLS_SCHEMA = T.StructType([
    T.StructField("source_path", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("extracted_at", T.TimestampType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

_RANGES_SCHEMA = "path string, content binary, n_pages int"


def read_documents(spark: SparkSession, folder: str, glob: str = "*.pdf", recursive: bool = True) -> DataFrame:
    """One row per document file: ``path``, ``modificationTime``, ``length``, ``content``."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob)
            .option("recursiveFileLookup", str(recursive).lower()).load(folder))


def page_ranges(documents: DataFrame, page_counter: PageCounter, pages_per_task: int = 20) -> DataFrame:
    """One row per (document, page range) of at most ``pages_per_task`` pages."""
    def count_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"path": b["path"], "content": b["content"],
                                "n_pages": [int(page_counter(bytes(c))) for c in b["content"]]})

    counted = documents.select("path", "content").mapInPandas(count_pages, _RANGES_SCHEMA)
    starts = F.sequence(F.lit(1), F.greatest(F.col("n_pages"), F.lit(1)), F.lit(pages_per_task))
    ranged = counted.withColumn("first_page", F.explode(starts))
    return ranged.withColumn("last_page", F.least(F.col("first_page") + pages_per_task - 1, F.col("n_pages")))


def extract_cells(documents: DataFrame, extractor: Extractor, page_counter: PageCounter,
                  pages_per_task: int = 20, partitions: int | None = None) -> DataFrame:
    """Run ``extractor`` over every page range of every document, in parallel."""
    ranges = page_ranges(documents, page_counter, pages_per_task)
    ranges = ranges.repartition(partitions) if partitions else ranges.repartition("path", "first_page")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = {"source_path": [], "page_no": [], "row_no": [], "extracted_at": [], "cells": []}
            for path, content, first, last in zip(b["path"], b["content"], b["first_page"], b["last_page"]):
                now = datetime.now(timezone.utc)
                for page_no, row_no, cells in extractor(bytes(content), int(first), int(last)):
                    out["source_path"].append(path)
                    out["page_no"].append(int(page_no))
                    out["row_no"].append(int(row_no))
                    out["extracted_at"].append(now)
                    out["cells"].append(list(cells))
            yield pd.DataFrame(out)

    return ranges.select("path", "content", "first_page", "last_page").mapInPandas(run, CELLS_SCHEMA)
