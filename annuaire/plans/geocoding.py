"""Jobs that place actor rows on the map: geocoding and per-area counts.

Row-level geocoding broadcasts the (bounded, deduplicated) gazetteer so that
actor rows are never shuffled. Counting jobs aggregate the actor rows by
postcode and the reported dimensions *before* the gazetteer join: the join then
touches one row per (postcode, dimensions) instead of one per actor row, and
the fan-out of a postcode matching two gazetteer codes multiplies the count
exactly as it would multiply the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.identifiers import NOT_FOUND
from ..functions.numbers import as_number
from ..operators import cleaning, gazetteer, nearest
from ..session import checkpoint_root
from ..sources.tables import read_table
from .cleaning import ROW_ID, actors, cleaned_actors

GEOCODED_COLUMNS = (*ROW_ID, "Code_final", "Code_present", "CP", "Ville",
                    "latitude", "longitude", "nom_departement", "nom_region")

N = "__rows"



def coded_rows():
    """Rows with a Code_final: all rows, as Code_final is never NULL (unrecognised
    codes are 'N/A'); counting rows lets Spark skip the identifier rules
    altogether in jobs that only need the postcode."""
    return F.count(F.lit(1))


def communes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "communes")


def dedupe_communes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gazetteer reduced to one row per commune code text, survivor chosen repeatably."""
    return gazetteer.dedupe_communes(communes(spark, tables_dir))


def geocode_actors(spark: SparkSession, tables_dir: str, key: str = gazetteer.INSEE_KEY) -> DataFrame:
    """Cleaned actor rows with coordinates, department and region from the gazetteer."""
    rows = cleaned_actors(spark, tables_dir)
    out = gazetteer.geocode(rows, communes(spark, tables_dir), key=key)
    return out.select(*GEOCODED_COLUMNS)


def geocode_by_postal_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`geocode_actors`, matching the gazetteer's postal-code column."""
    return geocode_actors(spark, tables_dir, key="code_postal")


def geocoded_counts(spark: SparkSession, tables_dir: str, dims: Sequence[str] = (),
                    key: str = gazetteer.INSEE_KEY) -> DataFrame:
    """Actor row counts per (postcode, ``dims``), geocoded; column ``__rows``."""
    rows = cleaned_actors(spark, tables_dir)
    counts = rows.groupBy("CP", *dims).agg(coded_rows().alias(N))
    return gazetteer.geocode_counts(counts, communes(spark, tables_dir), key=key)


def count_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geocoded actor rows per department, largest first; unmatched rows form NULL."""
    g = geocoded_counts(spark, tables_dir)
    out = g.groupBy("nom_departement").agg(F.sum(N).cast("bigint").alias("count_code"))
    return out.orderBy(F.col("count_code").desc(), F.col("nom_departement").asc_nulls_last())


def top_departments(spark: SparkSession, tables_dir: str, k: int = 30) -> DataFrame:
    """The ``k`` departments with the most geocoded actor rows."""
    return count_by_department(spark, tables_dir).limit(k)


def count_departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of department groups, the unmatched NULL group included."""
    g = geocoded_counts(spark, tables_dir).select("nom_departement").distinct()
    return g.agg(F.count(F.lit(1)).alias("n_departments"))


def region_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geocoded actor rows per region; unmatched rows form NULL."""
    g = geocoded_counts(spark, tables_dir)
    return g.groupBy("nom_region").agg(F.sum(N).cast("bigint").alias("count_code"))


def department_kind_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geocoded actor rows per department and identifier kind."""
    g = geocoded_counts(spark, tables_dir, dims=("Code_present",))
    return g.groupBy("nom_departement", "Code_present").agg(F.sum(N).cast("bigint").alias("n_rows"))


def department_counts_by_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geocoded actor rows per list file and department."""
    g = geocoded_counts(spark, tables_dir, dims=("source_path",))
    return g.groupBy("source_path", "nom_departement").agg(F.sum(N).cast("bigint").alias("n_rows"))


def commune_actor_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched actor rows per gazetteer commune."""
    rows = cleaned_actors(spark, tables_dir)
    counts = rows.groupBy("CP").agg(F.count(F.lit(1)).alias(N))
    m = gazetteer.matched_communes(counts, communes(spark, tables_dir))
    keys = (gazetteer.INSEE_KEY, "nom_commune_postal", "nom_departement")
    return m.groupBy(*keys).agg(F.sum(N).cast("bigint").alias("n_rows"))


def distinct_actors_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct identified actors (Code_final other than 'N/A') per department."""
    rows = cleaned_actors(spark, tables_dir)
    pairs = rows.select("CP", "Code_final").distinct()
    g = gazetteer.geocode(pairs, communes(spark, tables_dir))
    code = F.when(F.col("Code_final") != NOT_FOUND, F.col("Code_final"))
    return g.groupBy("nom_departement").agg(F.count_distinct(code).alias("n_codes"))


def approx_distinct_codes_by_department(spark: SparkSession, tables_dir: str,
                                        lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct identified actors per department.

    One HyperLogLog sketch per postcode is built with partial aggregation, the
    sketches are geocoded (few rows) and unioned per department. Sketches are
    deterministic, so the same input gives the same estimates.
    """
    rows = cleaned_actors(spark, tables_dir)
    code = F.when(F.col("Code_final") != NOT_FOUND, F.col("Code_final"))
    sketches = rows.groupBy("CP").agg(F.hll_sketch_agg(code, lg_config_k).alias("__sketch"))
    g = gazetteer.geocode(sketches, communes(spark, tables_dir))
    merged = g.groupBy("nom_departement").agg(F.hll_union_agg("__sketch", True).alias("__sketch"))
    return merged.select("nom_departement",
                         F.hll_sketch_estimate("__sketch").cast("double").alias("approx_codes"))


def approx_department_share(spark: SparkSession, tables_dir: str, sample_rows: int = 50_000,
                            seed: int = 7) -> DataFrame:
    """Each department's share of geocoded actor rows, estimated from a sample.

    The sample fraction is ``sample_rows / (rows + sample_rows)`` at every size: nearly
    all of a small table, and about ``sample_rows`` rows of a large one, enough for an absolute error below 0.01 with 99%
    confidence. Only the sample is cleaned and geocoded.
    """
    raw = actors(spark, tables_dir)
    sample = raw.sample(fraction=sample_rows / (raw.count() + sample_rows), seed=seed)
    from ..operators.cleaning import clean_summary

    rows = clean_summary(sample)
    counts = rows.groupBy("CP").agg(coded_rows().alias(N))
    g = gazetteer.geocode_counts(counts, communes(spark, tables_dir))
    per_dept = g.groupBy("nom_departement").agg(F.sum(N).alias(N))
    everything = Window.partitionBy()
    return per_dept.select("nom_departement",
                           (F.col(N) / F.sum(N).over(everything)).cast("double").alias("share"))


def unmatched_postcodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recovered postcodes matching no gazetteer commune code numerically, with row counts."""
    rows = cleaned_actors(spark, tables_dir).where(F.col("CP") != NOT_FOUND)
    counts = rows.groupBy("CP").agg(F.count(F.lit(1)).alias("n_rows"))
    keys = communes(spark, tables_dir).select(as_number(gazetteer.INSEE_KEY).alias("__k")).distinct()
    keyed = counts.withColumn("__k", as_number("CP"))
    return keyed.join(keys, "__k", "left_anti").select("CP", "n_rows")


def filter_numeric_code(spark: SparkSession, tables_dir: str, n: int = 62302) -> DataFrame:
    """Actor postcodes and gazetteer commune codes whose numeric value equals ``n``."""
    actor_side = cleaned_actors(spark, tables_dir).where(as_number("CP") == float(n))
    commune_side = communes(spark, tables_dir).where(as_number(gazetteer.INSEE_KEY) == float(n))
    return actor_side.select(F.lit("actor").alias("side"), F.col("CP").alias("code")).unionByName(
        commune_side.select(F.lit("commune").alias("side"), F.col(gazetteer.INSEE_KEY).alias("code")))


def commune_code_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gazetteer codes whose rows disagree on coordinates."""
    c = communes(spark, tables_dir)
    out = c.groupBy(gazetteer.INSEE_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct("latitude", "longitude")).alias("n_coordinates"))
    return out.where(F.col("n_coordinates") >= 2)


def geocode_department_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per department, matched actor rows whose postcode does not start with the
    matched commune's department code.

    Postcodes and INSEE commune codes look alike but are different code
    systems; this measures how often the numeric match lands in a department
    the postcode itself disagrees with. Counts are aggregated by postcode first.
    """
    rows = cleaned_actors(spark, tables_dir)
    counts = rows.groupBy("CP").agg(F.count(F.lit(1)).alias(N))
    m = gazetteer.matched_communes(counts, communes(spark, tables_dir),
                                   columns=("code_departement", "nom_departement"))
    differs = ~F.coalesce(F.col("CP").startswith(F.col("code_departement")), F.lit(False))
    return m.groupBy("nom_departement").agg(
        F.sum(N).cast("bigint").alias("matched_rows"),
        F.sum(F.when(differs, F.col(N)).otherwise(0)).cast("bigint").alias("mismatched_rows"))


def nearest_pound_by_commune(spark: SparkSession, tables_dir: str, actor_type: str = "FOURRIERE") -> DataFrame:
    """For every commune, the nearest one with a listed animal pound (or other ``actor_type``) and its distance.

    Communes without readable coordinates get NULL, as do all if none has such an actor.
    """
    def degrees(column: str):
        text = F.replace(F.col(column), F.lit(","), F.lit("."))
        return F.when(text.rlike(r"^\s*[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)\s*$"), text.try_cast("double")).alias(column)

    checkpoint_root(spark)
    gaz = gazetteer.dedupe_communes(communes(spark, tables_dir)).select(
        F.col(gazetteer.INSEE_KEY).alias("id"), "nom_commune_postal", degrees("latitude"), degrees("longitude")).checkpoint(eager=True)
    listed = actors(spark, tables_dir).where(F.upper(F.trim("Type_acteur")) == actor_type)
    codes = cleaning.recover_postcode_town(listed).select(as_number("CP").alias("number")).distinct()
    located = gaz.where("latitude IS NOT NULL AND longitude IS NOT NULL").withColumn("number", as_number("id"))
    served = located.join(codes, "number", "left_semi").drop("number").checkpoint(eager=True)
    own = served.select("id", F.col("id").alias("nearest_id"), F.lit(0.0).alias("distance_km"))
    others = nearest.nearest(located.join(served, "id", "left_anti"), served)
    return gaz.join(own.unionByName(others), "id", "left").select(
        F.col("id").alias(gazetteer.INSEE_KEY), "nom_commune_postal", F.col("nearest_id").alias("nearest_code"), "distance_km")
