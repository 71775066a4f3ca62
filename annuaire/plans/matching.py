"""Jobs that place actor rows by their texts, where codes and postcodes don't lead anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.identifiers import NOT_FOUND
from ..functions.names import plain_name
from ..operators import cleaning
from ..operators.joins import KEY_ROWS, attach_per_key
from ..operators.spelling import similar_names
from ..sources.tables import read_table
from .cleaning import ROW_ID, actors
from .geocoding import communes
from .registries import K, identified_rows, registry_flags


def locate_by_town(spark: SparkSession, tables_dir: str, changes: int = 2) -> DataFrame:
    """The commune of every actor row by its town name, with up to ``changes`` misspelt characters.

    Communes that the row's postcode names, as commune code or postcode, go before others; of
    those left the best spelt count. ``code_commune_INSEE`` is set if just one remains.
    """
    def town(column):
        return F.regexp_replace(plain_name(column), "(^| )CEDEX$", "")

    gaz = communes(spark, tables_dir)
    code = F.when(F.length("code_commune_INSEE") < 5, F.lpad("code_commune_INSEE", 5, "0")).otherwise(F.col("code_commune_INSEE"))

    def per_town(keys: DataFrame) -> DataFrame:
        named = gaz.select(code.alias("code"), F.explode(F.array("nom_commune_postal", "libelle_acheminement")).alias("text")).distinct() \
            .select("code", town("text").alias("known")).where("known != ''").distinct().checkpoint(eager=True)
        postcodes = gaz.groupBy(code.alias("code")).agg(F.collect_set("code_postal").alias("postcodes"))
        towns = keys.where(F.col("Ville") != NOT_FOUND).select("Ville").distinct().select("Ville", town("Ville").alias("name")) \
            .where("name != ''").checkpoint(eager=True)
        spelt = similar_names(towns.select("name").distinct(), named.select("known").distinct(), changes)
        near = spelt.join(named, "known").groupBy("name", "code").agg(F.min("distance").alias("distance"))
        near = towns.join(near, "name").join(postcodes, "code").select("Ville", "code", "distance", "postcodes")
        other = ~((F.col("CP") == F.col("code")) | F.array_contains("postcodes", F.col("CP")))
        # Candidates are counted per rank, and the best rank is kept.
        ranks = keys.drop(KEY_ROWS).join(near, "Ville").groupBy("CP", "Ville", F.coalesce(other, F.lit(True)).alias("other"), "distance") \
            .agg(F.count("*").alias("n"), F.min("code").alias("code"))
        best = ranks.groupBy("CP", "Ville").agg(F.min(F.struct("other", "distance", "n", "code")).alias("best"))
        return keys.join(best, ["CP", "Ville"], "left").select(
            "CP", "Ville", KEY_ROWS, F.coalesce("best.n", F.lit(0).cast("long")).alias("n_communes"), "best.distance",
            F.when(F.col("best.n") == 1, F.col("best.code")).alias("code_commune_INSEE"))

    rows = cleaning.recover_postcode_town(actors(spark, tables_dir))
    return attach_per_key(rows, ["CP", "Ville"], per_town).select(*ROW_ID, "CP", "Ville", "n_communes", "distance", "code_commune_INSEE")


def identify_by_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An establishment for each actor row whose code is in no registry, by postcode, number and street.

    Streets are looked up under postcode and street number, and the address has to hold their
    names. So each address is shuffled once and compared with the streets of one postcode at most.
    """
    def streets() -> DataFrame:
        sites = read_table(spark, tables_dir, "establishments").select(
            "siret", F.col("codePostalEtablissement").alias("CP"), plain_name("numeroVoieEtablissement").alias("number"),
            plain_name("libelleVoieEtablissement").alias("street"))
        return sites.where("number != '' AND street != '' AND NOT contains(number, ' ')") \
            .groupBy("CP", "number", "street").agg(F.count("*").alias("n"), F.min("siret").alias("siret"))

    def per_address(keys: DataFrame) -> DataFrame:
        flags = registry_flags(spark, tables_dir, keys.select(K).distinct())
        unknown = flags.where("NOT (rna_found OR siren_found OR siret_found)").select(K)
        # Every key is in the flags; a missing one can't be, as Code_final is never missing.
        wanted = keys.join(unknown, K).checkpoint(eager=True)
        address = wanted.where("Adresse IS NOT NULL").select("CP", "Adresse").distinct().select("CP", "Adresse", plain_name("Adresse").alias("text")) \
            .withColumn("number", F.regexp_extract("text", "(?:^| )([0-9][^ ]*)", 1)).where("number != ''")
        space = F.lit(" ")
        same = address.join(streets(), ["CP", "number"]).where(F.contains(F.concat(space, "text", space), F.concat(space, "street", space)))
        found = same.groupBy("CP", "Adresse").agg(F.sum("n").alias("n_sites"), F.min("siret").alias("siret"))
        return wanted.join(found, ["CP", "Adresse"], "left").select(
            K, "CP", "Adresse", KEY_ROWS, F.coalesce("n_sites", F.lit(0).cast("long")).alias("n_sites"), F.when(F.col("n_sites") == 1, F.col("siret")).alias("siret"))

    # A missing address is looked up as an empty one, since missing keys never match.
    rows = identified_rows(spark, tables_dir, with_address=True).withColumn("__given", F.col("Adresse")).withColumn("Adresse", F.coalesce("Adresse", F.lit("")))
    return attach_per_key(rows, [K, "CP", "Adresse"], per_address, how="inner") \
        .select(*ROW_ID, "Code_present", "Code_final", "CP", F.col("__given").alias("Adresse"), "n_sites", "siret")
