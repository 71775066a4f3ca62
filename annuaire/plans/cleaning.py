"""Jobs over the delivered actor lists alone: cleaning, profiling, deduplication.

Each job is a function ``(spark, tables_dir, ...) -> DataFrame`` reading the
``actors_raw`` table of ``tables_dir``. Jobs that count aggregate with Spark's
partial (map-side) aggregation, so hot identifiers never gather in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.identifiers import NOT_FOUND, NUMAGRI_COLUMNS, RNA_COLUMNS, SIREN_COLUMNS, SIRET_COLUMNS
from ..functions.numbers import MICROS_PER_DAY, micros_after_midnight_utc, utc_date
from ..operators import cleaning, ordering
from ..sources.tables import ACTOR_COLUMNS, ACTOR_TEXT_COLUMNS, read_table

ROW_ID = ("source_path", "page_no", "row_no", "received_at")
# Derived seeds that a sample looks at in one pass.
SEEDS_TRIED = 8
DELIVERY_KEY = ("source_path", "page_no", "row_no")


def actors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered actor rows."""
    return read_table(spark, tables_dir, "actors_raw")


def cleaned_actors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actor rows with Code_present, Code_final, CP and Ville added."""
    return cleaning.clean_summary(actors(spark, tables_dir))


def clean_actor_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full cleaned table: every actor column plus the 22 cleaned columns."""
    return cleaning.clean_actors(actors(spark, tables_dir))


def identify_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifier kind and canonical value of every actor row."""
    df = cleaning.identify_codes(actors(spark, tables_dir))
    return df.select(*ROW_ID, "Code", "Code_present", "Code_final")


def recover_postcode_town(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postcode and town recovered from the eight address columns."""
    df = cleaning.recover_postcode_town(actors(spark, tables_dir))
    return df.select(*ROW_ID, "CP", "Ville")


def _candidates(spark: SparkSession, tables_dir: str, columns: tuple[str, ...],
                extra: tuple[str, ...] = ()) -> DataFrame:
    df = cleaning.identifier_candidates(actors(spark, tables_dir), columns)
    return df.select(*ROW_ID, "Code", *extra, *columns)


def siret_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five SIRET candidate columns."""
    return _candidates(spark, tables_dir, SIRET_COLUMNS)


def siren_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five SIREN candidate columns (set only when no SIRET candidate is)."""
    return _candidates(spark, tables_dir, SIREN_COLUMNS)


def rna_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five association-number candidate columns."""
    return _candidates(spark, tables_dir, RNA_COLUMNS)


def numagri_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The NUMAGRIT and NUMAGRIN candidate columns."""
    return _candidates(spark, tables_dir, NUMAGRI_COLUMNS)


def other_code_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The letter-prefixed administrative code (AUTRE_CODE)."""
    return _candidates(spark, tables_dir, ("AUTRE_CODE",), extra=("Type_acces",))


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` cleaned rows in a fixed order, as a table."""
    order = ordering.order_columns(("source_path", "page_no", "row_no", "received_at", "Code"))
    out = cleaning.clean_summary(ordering.top_k(actors(spark, tables_dir), n, order))
    return out.select(*ROW_ID, "Code", "Code_present", "Code_final", "CP", "Ville")


def _chosen_copies(fraction: float, *seeds: int):
    """How many of the copies ``block * 1000 + 1`` to ``least(n, block * 1000 + 1000)`` of a row are chosen."""
    copies = F.sequence(F.col("block") * 1000 + 1, F.least("n", F.col("block") * 1000 + 1000))
    return F.size(F.filter(copies, lambda i: F.pmod(F.xxhash64("__row", i, *map(F.lit, seeds)), F.lit(1_000_000)) < round(fraction * 1_000_000)))


def sample_rows_per_kind(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                         seed: int = 17) -> DataFrame:
    """A repeatable sample with about the same share of each identifier kind, cleaned.

    A hash of the row, the number of its copy and the seed decides, so that equal rows
    are chosen apart and the sample doesn't depend on how the table is stored. Seeds
    derived from ``seed`` are tried until the sample of every kind is within three
    standard deviations of its share. Only chosen rows are cleaned.
    """
    rows = actors(spark, tables_dir).withColumn("__row", F.xxhash64(*ACTOR_COLUMNS))
    blocks = F.explode(F.sequence(F.lit(0), F.expr("(n - 1) div 1000"))).alias("block")

    def copies(df: DataFrame, *by: str) -> DataFrame:
        """Distinct rows by hash, with their copies in blocks of a thousand."""
        return df.groupBy("__row", *by).agg(F.count("*").alias("n")).select("__row", *by, "n", blocks)

    tries, fitting = range(SEEDS_TRIED), []
    while not fitting:
        size = F.least("n", F.lit(1000), F.col("n") - F.col("block") * 1000)
        kinds = copies(cleaning.identify_codes(rows), "Code_present").groupBy("Code_present") \
            .agg(F.sum(size).alias("n"), *[F.sum(_chosen_copies(fraction, seed, i)).alias(f"n{i}") for i in tries]).collect()
        fitting = [i for i in tries if all(abs(r[f"n{i}"] - fraction * r["n"]) <= 3 * math.sqrt(fraction * r["n"]) + 1 for r in kinds)]
        tries = range(tries.stop, tries.stop + SEEDS_TRIED)
    taken = copies(rows).select("__row", _chosen_copies(fraction, seed, fitting[0]).alias("times")).where("times > 0") \
        .groupBy("__row").agg(F.sum("times").cast("int").alias("times"))
    sample = rows.join(taken, "__row").dropDuplicates(["__row"]).withColumn("times", F.explode(F.array_repeat(F.lit(1), F.col("times"))))
    return cleaning.clean_summary(sample).select(*ROW_ID, "Code_present", "Code_final", "CP", "Ville")


def column_fill_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL, blank and filled counts for each raw text column, in one pass."""
    df = actors(spark, tables_dir)
    aggs = []
    for c in ACTOR_TEXT_COLUMNS:
        col = F.col(c)
        blank = col.isNotNull() & (F.trim(col) == "")
        aggs += [
            F.count_if(col.isNull()).alias(f"{c}__null"),
            F.count_if(blank).alias(f"{c}__blank"),
            F.count_if(col.isNotNull() & ~blank).alias(f"{c}__filled"),
        ]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__null`, `{c}__blank`, `{c}__filled`" for c in ACTOR_TEXT_COLUMNS)
    return wide.selectExpr(
        f"stack({len(ACTOR_TEXT_COLUMNS)}, {stack}) as (column_name, null_rows, blank_rows, filled_rows)"
    )


def count_by_code_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actor rows per identifier kind, largest first."""
    df = cleaning.identify_codes(actors(spark, tables_dir))
    out = df.groupBy("Code_present").agg(F.count("Code_final").alias("count_code"))
    return out.orderBy(F.col("count_code").desc(), F.col("Code_present").asc_nulls_last())


def count_by_code_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actor rows per leading ASCII letters of the raw Code, largest first."""
    df = actors(spark, tables_dir).select(F.regexp_extract("Code", "^[A-Za-z]*", 0).alias("Type_code"))
    out = df.groupBy("Type_code").agg(F.count(F.lit(1)).alias("count_code"))
    return out.orderBy(F.col("count_code").desc(), F.col("Type_code").asc_nulls_last())


def actor_type_by_code_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actor rows per declared actor type (trimmed, upper-cased) and identifier kind."""
    df = cleaning.identify_codes(actors(spark, tables_dir))
    df = df.withColumn("actor_type", F.upper(F.trim("Type_acteur")))
    return df.groupBy("actor_type", "Code_present").agg(F.count(F.lit(1)).alias("n_rows"))


def daily_intake_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arriving actor rows per UTC arrival day and identifier kind."""
    df = cleaning.identify_codes(actors(spark, tables_dir)).withColumn("day", utc_date("received_at"))
    return df.groupBy("day", "Code_present").agg(F.count(F.lit(1)).alias("n_rows"))


def list_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, pages, identified rows, rows with a postcode and arrival span per list file."""
    df = cleaned_actors(spark, tables_dir)
    return df.groupBy("source_path").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("page_no").alias("n_pages"),
        F.count_if(F.col("Code_present") != NOT_FOUND).alias("identified_rows"),
        F.count_if(F.col("CP") != NOT_FOUND).alias("postcode_rows"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def late_list_rows(spark: SparkSession, tables_dir: str, late_days: int = 30) -> DataFrame:
    """Per list file with late rows: late rows, all rows and the largest delay in days."""
    delay = micros_after_midnight_utc("received_at", "list_date")
    df = actors(spark, tables_dir).select("source_path", delay.alias("delay"))
    out = df.groupBy("source_path").agg(
        F.count_if(F.col("delay") > late_days * MICROS_PER_DAY).alias("late_rows"),
        F.count(F.lit(1)).alias("n_rows"),
        F.max(F.floor(F.col("delay") / F.lit(MICROS_PER_DAY))).cast("bigint").alias("max_delay_days"),
    )
    return out.where(F.col("late_rows") > 0)


def repeated_actor_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifiers carried by at least two actor rows, with row and file counts."""
    df = cleaning.identify_codes(actors(spark, tables_dir)).where(F.col("Code_final") != NOT_FOUND)
    out = df.groupBy("Code_final", "Code_present").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("source_path").alias("n_files"))
    return out.where(F.col("n_rows") >= 2)


def dedupe_actor_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct complete actor row, with its number of copies."""
    df = actors(spark, tables_dir)
    return df.groupBy(*ACTOR_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def actor_list_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows delivered more than once whose Code changed between deliveries."""
    df = actors(spark, tables_dir)
    code_nulls_last = [F.col("Code").isNull().alias("code_null"), F.col("Code").alias("code")]
    first = F.min(F.struct(F.unix_micros("received_at").alias("t"), *code_nulls_last))
    last = F.min(F.struct((-F.unix_micros("received_at")).alias("t"), *code_nulls_last))
    out = df.groupBy(*DELIVERY_KEY).agg(
        first.alias("__first"), last.alias("__last"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"),
        F.count_distinct("Code").alias("__codes"),
        F.max(F.col("Code").isNull().cast("int")).alias("__has_null"),
    )
    out = out.where(F.col("__codes") + F.col("__has_null") >= 2)
    return out.select(
        *DELIVERY_KEY,
        F.col("__first").getField("code").alias("first_code"),
        F.col("__last").getField("code").alias("last_code"),
        "deliveries", "first_received", "last_received",
    )


def export_single_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the four-column geo extract as one headed CSV file under the shared
    working folder, replacing earlier output, and return the rows read back."""
    from ..session import work_path
    from .jobs import export_geo_extract

    return export_geo_extract(spark, tables_dir, work_path(spark, "geo-extract"))
