"""Jobs about the organisations that the lists name: who they are, and whether they existed when listed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning
from ..operators.joins import KEY_ROWS, attach_per_key
from ..operators.refresh import ascending
from ..session import work_path
from ..sources.outputs import mark_done, new_run
from ..sources.tables import read_table
from .cleaning import ROW_ID, actors

FULL_KINDS = ("SIRET", "SIREN", "RNA")


def _named_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actor rows with a whole SIRET, SIREN or association number."""
    return cleaning.identify_codes(actors(spark, tables_dir)).where(F.col("Code_present").isin(*FULL_KINDS))


def actor_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listed organisation: registered name, seat, whether active, and when and how often listed.

    Actors and registries are stacked under one key and meet in a single aggregate, so that each
    table is read once and no organisation's rows gather in one task. The directory is also stored.
    """
    association = F.col("Code_present") == "RNA"
    organisation = F.when(association, F.upper("Code_final")).otherwise(F.left("Code_final", F.lit(9)))
    lists = _named_rows(spark, tables_dir).groupBy(association.alias("association"), organisation.alias("organisation"), "source_path") \
        .agg(F.count("*").alias("n_rows"), F.min("list_date").alias("first_listed"), F.max("list_date").alias("last_listed"))

    def registry(name: str, association: bool, key: Column, row: Column, part: str, where: str = "true") -> DataFrame:
        table = read_table(spark, tables_dir, name).where(where)
        return table.select(F.lit(association).alias("association"), key.alias("organisation"), row.alias(part)).where("organisation IS NOT NULL")

    names = read_table(spark, tables_dir, "associations").columns
    parts = [
        lists.drop("source_path"),
        registry("associations", True, F.upper("id"), ascending(names), "club"),
        registry("legal_units", False, F.col("siren"), F.struct("denominationUniteLegale", "etatAdministratifUniteLegale"), "unit"),
        registry("establishments", False, F.col("siren"), F.struct("siret", "codePostalEtablissement", "libelleCommuneEtablissement"), "seat",
                 "etablissementSiege = 'true'"),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    each = stacked.groupBy("association", "organisation").agg(
        F.sum("n_rows").alias("n_rows"), F.count("n_rows").alias("n_lists"), F.min("first_listed").alias("first_listed"),
        F.max("last_listed").alias("last_listed"), *[F.min(c).alias(c) for c in ("club", "unit", "seat")]).where("n_lists > 0")
    active = F.when(F.col("club").isNotNull(), F.col("club.date_disso").isNull()) \
        .when(F.col("unit").isNotNull(), F.coalesce(F.col("unit.etatAdministratifUniteLegale") == "A", F.lit(False)))
    out = new_run(work_path(spark, "directory"))
    each.select("organisation", F.coalesce("club.titre", "unit.denominationUniteLegale").alias("registered_name"), active.alias("active"),
                F.coalesce("club.adrs_codepostal", "seat.codePostalEtablissement").alias("postcode"),
                F.coalesce("club.adrs_libcommune", "seat.libelleCommuneEtablissement").alias("town"),
                "n_rows", "n_lists", "first_listed", "last_listed").write.parquet(out)
    mark_done(spark, out)
    return spark.read.parquet(out)


def _day(column: str) -> Column:
    """The calendar day that a text begins with; NULL for none and for the placeholder 0001-01-01."""
    text = F.substring(column, 1, 10)
    return F.when(text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & (text != "0001-01-01"), text.try_cast("date"))


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which an organisation opened (``closing`` 0) or closed (1), by upper-case identifier."""
    def of(name: str, key: str, opened: str | None, closed: Column) -> DataFrame:
        days = F.array(F.struct((_day(opened) if opened else F.lit(None).cast("date")).alias("day"), F.lit(0).alias("closing")),
                       F.struct(closed.alias("day"), F.lit(1).alias("closing")))
        return read_table(spark, tables_dir, name).select(F.upper(key).alias("key"), F.inline(days)).where("key IS NOT NULL AND day IS NOT NULL")

    return reduce(DataFrame.unionByName, [
        of("establishments", "siret", "dateCreationEtablissement",
           F.when(F.col("etatAdministratifEtablissement") == "F", _day("dateDernierTraitementEtablissement"))),
        of("legal_units", "siren", "dateCreationUniteLegale",
           F.when(F.col("etatAdministratifUniteLegale") == "C", _day("dateDernierTraitementUniteLegale"))),
        of("associations", "id", "date_creat", _day("date_disso")),
        of("registry_history", "id", None, _day("date_disso")),
    ]).distinct()


def status_when_listed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every identified actor row, whether the organisation was active on the day of its list.

    The latest opening or closing up to that day decides; before the first one, an organisation that
    is yet to open wasn't created and one that is yet to close was active. Each pair of identifier and
    day is looked up once, among the distinct days of its events.
    """
    events = _events(spark, tables_dir)

    def per_day(keys: DataFrame) -> DataFrame:
        event = F.struct("day", "closing")
        wanted = keys.select("key", F.col("list_date").alias("day"), KEY_ROWS, F.lit(None).cast(events.select(event.alias("e")).schema["e"].dataType).alias("event"))
        listed = events.join(keys.select("key").distinct(), "key", "left_semi")
        stacked = wanted.unionByName(listed.select("key", "day", F.lit(None).cast("long").alias(KEY_ROWS), event.alias("event")))
        # Events of the same day count as before the list.
        last = F.expr("max(event) OVER (PARTITION BY key ORDER BY day RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")
        first = F.expr("min(event) OVER (PARTITION BY key)")
        status = F.when(F.col("last").isNotNull(), F.when(F.col("last.closing") == 1, "closed").otherwise("active")) \
            .when(F.col("first").isNotNull(), F.when(F.col("first.closing") == 1, "active").otherwise("not created"))
        return stacked.select("key", "day", KEY_ROWS, last.alias("last"), first.alias("first")).where(f"{KEY_ROWS} IS NOT NULL") \
            .select("key", F.col("day").alias("list_date"), KEY_ROWS, F.col("last.day").alias("event_date"), status.alias("status"))

    rows = _named_rows(spark, tables_dir).withColumn("key", F.upper("Code_final"))
    return attach_per_key(rows, ["key", "list_date"], per_day).select(*ROW_ID, "list_date", "Code_present", "Code_final", "event_date", "status")
