"""Shared steps of the document operators: reading, saving and size-checked joins."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root, work_path

# A table is copied to every executor only when it measures at most this many bytes.
BROADCAST_BYTES = 32 << 20
# About so many bytes of rows pass to a Python worker at a time.
BATCH_BYTES = 8 << 20

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def limit_batches(spark: SparkSession) -> None:
    """Let rows pass to Python in small batches, in a session that has no limit of its own.

    Spark's default is 64 MB, which each task holds several times, in the JVM and in
    Python. The setting stays, as steps may run long after they are described.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, BATCH_BYTES)


@contextmanager
def written(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """A large intermediate table as Parquet in the shared folder, removed at the end of the block.

    Columns are compressed there, which checkpoints are not. Whatever is made from
    the table has to be saved inside the block.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    try:
        yield spark.read.parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def whole_text(column: str = "text") -> Column:
    """The text, a missing one counting as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays as it is."""
    return F.translate(text, UPPER, LOWER)


def fits_in_memory(df: DataFrame, limit: int = BROADCAST_BYTES) -> bool:
    """Whether the rows of a saved table measure at most ``limit`` bytes.

    Texts and binaries count by their length, all else by 16 bytes a value, in
    arrays and their structs too.
    """
    size = F.lit(16)
    for name, kind in df.dtypes:
        c = F.col(f"`{name}`")
        if kind in ("string", "binary"):
            size = size + F.coalesce(F.octet_length(c), F.lit(0)) + 16
        elif kind.startswith("array"):
            size = size + F.coalesce(F.size(c), F.lit(0)) * 16 * (1 + kind.count(":"))
        else:
            size = size + 16
    total = df.agg(F.sum(size.cast("long"))).first()[0]
    return (total or 0) <= limit


def match_rows(big: DataFrame, small: DataFrame, on, how: str, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Join ``big`` with a saved table, which is broadcast only after its size was measured.

    Beyond ``limit`` bytes both sides are shuffled, and adaptive execution
    splits partitions that a frequent key makes large.
    """
    return big.join(F.broadcast(small) if fits_in_memory(small, limit) else small, on, how)
