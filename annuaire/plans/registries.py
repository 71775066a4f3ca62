"""Jobs that check actor identifiers against the public registries.

Registries: associations (key ``id``, case-insensitive), legal units (``siren``),
establishments (``siret``; each belongs to a ``siren``) and a history file of
dissolutions and addresses keyed by SIREN or SIRET. Every lookup is resolved on
the distinct actor keys and attached back to the rows (see
:mod:`annuaire.operators.joins`); count-only jobs never fan rows out at all, they
multiply per-key counts instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.addresses import address_present, compose_address
from ..functions.identifiers import NOT_FOUND
from ..operators import cleaning, gazetteer
from ..operators.joins import KEY_ROWS, attach_per_key, key_flags, left_lookup
from ..operators.ordering import first_per_key
from ..session import checkpoint_root, int_setting
from ..sources.tables import read_table
from .cleaning import ROW_ID, actors
from .geocoding import communes

K = "__k"
HISTORY_COLUMNS = ("date_disso", "adrs_codepostal", "adrs_libcommune", "adrg_complemid",
                   "adrg_complemgeo", "adrg_libvoie", "adrg_distrib")
# Rows that share a key, such as all that name no organisation, don't meet in one task beyond this number;
# session setting annuaire.lookup.hotKeyRows.
NAME_HOT_KEY_ROWS = 100_000
SITE_ADDRESS_COLUMNS = ("siret", "numeroVoieEtablissement", "typeVoieEtablissement",
                        "libelleVoieEtablissement", "CP", "Ville", "Adresse_complete", "Adresse_presente")


def _registry(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def identified_rows(spark: SparkSession, tables_dir: str, with_address: bool = False,
                    raw: DataFrame | None = None) -> DataFrame:
    """Actor rows with Code_present and Code_final (and CP, Ville with
    ``with_address``), plus the upper-cased lookup key ``__k``."""
    raw = actors(spark, tables_dir) if raw is None else raw
    df = cleaning.clean_summary(raw) if with_address else cleaning.identify_codes(raw)
    return df.withColumn(K, F.upper("Code_final"))


def _upper(c: str):
    return F.upper(F.col(c))


# -- the three-registry check ------------------------------------------------

# Key and further columns that the three-registry check takes from each registry.
CHECKED = {"associations": ("id", "id", "date_disso"), "legal_units": ("siren", "siren"), "establishments": ("siret", "siret")}


def _entries(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    key, *columns = CHECKED[name]
    return _registry(spark, tables_dir, name).select(_upper(key).alias(K), *columns)


def store_lookup_tables(spark: SparkSession, tables_dir: str, prefix: str, buckets: int = 256) -> None:
    """Store the three registries as tables ``<prefix>_<registry>``, bucketed and sorted by lookup key.

    A check against them shuffles and sorts the identifiers asked for and never a registry, which
    pays off when snapshots are checked often, as streams do. ``buckets`` should leave each
    registry's buckets at some hundred megabytes. The tables belong to the caller.
    """
    for name in CHECKED:
        entries = _entries(spark, tables_dir, name).repartition(buckets, K)
        entries.write.bucketBy(buckets, K).sortBy(K).saveAsTable(f"{prefix}_{name}")


def registry_hits(spark: SparkSession, tables_dir: str, keys: DataFrame, lookup: str | None = None) -> DataFrame:
    """Entries of the three registries for ``keys``, each registry being read once; ``lookup`` names stored lookup tables."""
    wanted, parts = keys.select(K), None
    for name in CHECKED:
        entries = spark.table(f"{lookup}_{name}") if lookup else _entries(spark, tables_dir, name)
        part = entries.join(wanted, K, "left_semi").withColumn("registry", F.lit(name))
        parts = part if parts is None else parts.unionByName(part, allowMissingColumns=True)
    return parts


def _three_registry_matches(spark: SparkSession, tables_dir: str, lookup: str | None = None):
    """Lookup of distinct keys in all three registries."""
    def per_key(keys: DataFrame) -> DataFrame:
        hits = registry_hits(spark, tables_dir, keys, lookup).checkpoint(eager=True)
        # A key that some registries hold gets an empty entry for each of the others. So all joins
        # are inner ones, and keys in no registry are added once at the end: Spark can't be relied
        # on to join further what such an addition returns, as its parts may be dealt differently.
        others = F.array_except(F.array(*map(F.lit, CHECKED)), F.collect_set("registry"))
        missing = hits.groupBy(K).agg(others.alias("others")).select(K, F.explode("others").alias("registry"))
        entries = hits.unionByName(missing, allowMissingColumns=True).checkpoint(eager=True)
        matched = keys
        for name, flag in (("associations", "rna_bdd"), ("legal_units", "siren_bdd"), ("establishments", "siret_bdd")):
            key, *columns = CHECKED[name]
            found = F.when(F.col(key).isNotNull(), "OUI").alias(flag)
            matched = matched.join(entries.where(F.col("registry") == name).select(K, *columns, found), K)
        return matched.unionByName(keys.join(hits.select(K), K, "left_anti"), allowMissingColumns=True)

    return per_key


REGISTRY_CHECK_COLUMNS = (*ROW_ID, "Code_present", "Code_final", "id", "date_disso", "rna_bdd",
                          "siren", "siren_bdd", "siret", "siret_bdd")


def registry_check_all(spark: SparkSession, tables_dir: str, raw: DataFrame | None = None,
                       lookup: str | None = None) -> DataFrame:
    """Every actor row checked against associations, legal units and establishments.

    Each registry row matching the upper-cased Code_final yields its own row, so
    a row appears (association matches) x (unit matches) x (site matches) times,
    each counted at least once; misses leave NULLs, never 'NON'. ``raw`` replaces
    the stored actor rows (for instance with one micro-batch of a stream), and
    ``lookup`` names tables of :func:`store_lookup_tables` to check against.
    """
    rows = identified_rows(spark, tables_dir, raw=raw)
    out = attach_per_key(rows, K, _three_registry_matches(spark, tables_dir, lookup))
    return out.select(*REGISTRY_CHECK_COLUMNS)


def cleaned_registry_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full cleaned table followed by the seven registry columns of :func:`registry_check_all`."""
    rows = cleaning.clean_actors(actors(spark, tables_dir)).withColumn(K, F.upper("Code_final"))
    out = attach_per_key(rows, K, _three_registry_matches(spark, tables_dir)).drop(K)
    return out.select(*[c for c in out.columns if c != K])


ENRICHED_COLUMNS = (*ROW_ID, "Code_present", "Code_final", "CP", "Ville", "id", "date_disso", "rna_bdd",
                    "siren_bdd", "siret_bdd", "latitude", "longitude", "nom_departement", "nom_region")


def end_to_end_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, check against the three registries, then geocode every actor row."""
    rows = identified_rows(spark, tables_dir, with_address=True)
    checked = attach_per_key(rows, K, _three_registry_matches(spark, tables_dir))
    geo = gazetteer.geocode(checked, communes(spark, tables_dir))
    return geo.select(*ENRICHED_COLUMNS)


# -- single-registry lookups for one identifier kind --------------------------

# Establishment columns fetched for an address: output name -> registry column.
SITE_ADDRESS_PAYLOAD = {
    "siret": "siret",
    "numeroVoieEtablissement": "numeroVoieEtablissement",
    "typeVoieEtablissement": "typeVoieEtablissement",
    "libelleVoieEtablissement": "libelleVoieEtablissement",
    "CP": "codePostalEtablissement",
    "Ville": "libelleCommuneEtablissement",
}


def _with_address(df: DataFrame) -> DataFrame:
    composed = compose_address("numeroVoieEtablissement", "typeVoieEtablissement", "libelleVoieEtablissement")
    return df.withColumn("Adresse_complete", composed).withColumn(
        "Adresse_presente", address_present("Adresse_complete"))


def siret_address_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Street address, postcode and town of the establishment of each full-SIRET actor."""
    sites = _registry(spark, tables_dir, "establishments")
    rows = identified_rows(spark, tables_dir).where(F.col("Code_present") == "SIRET")

    def per_key(keys: DataFrame) -> DataFrame:
        return _with_address(left_lookup(keys, {K: _upper("siret")}, sites, SITE_ADDRESS_PAYLOAD))

    out = attach_per_key(rows, K, per_key)
    return out.select(*ROW_ID, "Code_final", "Type_acteur", *SITE_ADDRESS_COLUMNS)


def siren_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each full-SIREN actor's legal unit exists."""
    units = _registry(spark, tables_dir, "legal_units")
    rows = identified_rows(spark, tables_dir, with_address=True).where(F.col("Code_present") == "SIREN")
    rows = rows.withColumnRenamed("CP", "CP_actor")

    def per_key(keys: DataFrame) -> DataFrame:
        return left_lookup(keys, {K: _upper("siren")}, units, {"siren": "siren"}, "siren_bdd")

    out = attach_per_key(rows, K, per_key)
    return out.select(*ROW_ID, "Code_final", "Type_acteur", "CP_actor", "siren", "siren_bdd")


SIREN_SITE_COLUMNS = ("Code_final", "CP", "Type_acteur", "CP_actor", "siren", "siret",
                      "numeroVoieEtablissement", "typeVoieEtablissement", "libelleVoieEtablissement",
                      "Ville", "Adresse_complete", "Adresse_presente")


def siren_site_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each full-SIREN actor row with every establishment of its unit (exact text)."""
    sites = _registry(spark, tables_dir, "establishments")
    rows = identified_rows(spark, tables_dir, with_address=True).where(F.col("Code_present") == "SIREN")
    rows = rows.withColumnRenamed("CP", "CP_actor").drop("Ville").withColumn(K, F.col("Code_final"))

    def per_key(keys: DataFrame) -> DataFrame:
        payload = {"siren": "siren", **SITE_ADDRESS_PAYLOAD}
        return _with_address(left_lookup(keys, {K: F.col("siren")}, sites, payload))

    return attach_per_key(rows, K, per_key).select(*ROW_ID, *SIREN_SITE_COLUMNS)


def siren_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One establishment per (actor SIREN, establishment postcode), chosen repeatably."""
    rows = identified_rows(spark, tables_dir, with_address=True).where(F.col("Code_present") == "SIREN")
    # The choice compares actor columns first, and all sites of a SIREN meet the same
    # actor rows: the smallest actor row is chosen before the sites are joined.
    actor = first_per_key(rows.select("Code_final", "Type_acteur", F.col("CP").alias("CP_actor")), ["Code_final"])
    sites = _registry(spark, tables_dir, "establishments")
    joined = left_lookup(actor.withColumn(K, F.col("Code_final")), {K: F.col("siren")}, sites,
                         {"siren": "siren", **SITE_ADDRESS_PAYLOAD})
    return first_per_key(_with_address(joined).select(*SIREN_SITE_COLUMNS), ["Code_final", "CP"])


def join_siren_postcode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full-SIREN actors matched only to their unit's establishments in their own postcode."""
    sites = _registry(spark, tables_dir, "establishments")
    rows = identified_rows(spark, tables_dir, with_address=True).where(F.col("Code_present") == "SIREN")
    rows = rows.select(*ROW_ID, "Code_final", F.col("CP").alias("CP_actor"))

    def per_key(keys: DataFrame) -> DataFrame:
        return left_lookup(keys, {"Code_final": F.col("siren"), "CP_actor": F.col("codePostalEtablissement")},
                           sites, {"siret": "siret", "codePostalEtablissement": "codePostalEtablissement"})

    out = attach_per_key(rows, ["Code_final", "CP_actor"], per_key)
    return out.select(*ROW_ID, "Code_final", "CP_actor", "siret", "codePostalEtablissement")


def _history_lookup(spark: SparkSession, tables_dir: str, registry: str, kind_prefix: str) -> DataFrame:
    reg = _registry(spark, tables_dir, registry)
    rows = identified_rows(spark, tables_dir, with_address=True).where(
        F.col("Code_present").startswith(kind_prefix))

    def per_key(keys: DataFrame) -> DataFrame:
        return left_lookup(keys, {K: _upper("id")}, reg, {c: c for c in HISTORY_COLUMNS})

    out = attach_per_key(rows, K, per_key)
    return out.select(*ROW_ID, "Code_final", "Code_present", "CP", "Ville", *HISTORY_COLUMNS)


def dissolution_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SIRET- and SIREN-kind actors with dissolution date and addresses from the history file."""
    return _history_lookup(spark, tables_dir, "registry_history", "SIR")


def association_dissolution_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Association-kind actors with dissolution date and addresses from the association registry."""
    return _history_lookup(spark, tables_dir, "associations", "RNA")


def filter_no_dissolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actor rows not marked dissolved by the association lookup (unmatched rows kept)."""
    assoc = _registry(spark, tables_dir, "associations")
    rows = identified_rows(spark, tables_dir)

    def per_key(keys: DataFrame) -> DataFrame:
        m = left_lookup(keys, {K: _upper("id")}, assoc, {"id": "id", "date_disso": "date_disso"}, "rna_bdd")
        return m.where(F.col("date_disso").isNull())

    out = attach_per_key(rows, K, per_key, how="inner")
    return out.select(*ROW_ID, "Code_final", "id", "rna_bdd")


def actor_registry_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered name of associations and legal units named by actor rows.

    Association-kind rows look up ``upper(id)``; SIREN rows the unit itself and
    SIRET rows the unit named by their first nine characters. Both registries
    are folded into one keyed name table, so one lookup serves all kinds.
    """
    assoc = _registry(spark, tables_dir, "associations")
    units = _registry(spark, tables_dir, "legal_units")
    kind = F.col("Code_present")
    key = (F.when(kind.startswith("RNA"), F.concat(F.lit("A|"), F.upper("Code_final")))
           .when(kind == "SIREN", F.concat(F.lit("L|"), F.col("Code_final")))
           .when(kind == "SIRET", F.concat(F.lit("L|"), F.substring("Code_final", 1, 9))))
    # Rows of other kinds share an empty key, which names nothing. Missing keys would have to be told
    # apart and attached on their own, with the codes of all rows identified once more for that.
    rows = cleaning.identify_codes(actors(spark, tables_dir)).withColumn(K, F.coalesce(key, F.lit("")))
    names = assoc.select(F.concat(F.lit("A|"), F.upper("id")).alias("__nk"), F.lit("associations").alias("registry"),
                         F.col("titre").alias("registry_name")).unionByName(
        units.select(F.concat(F.lit("L|"), F.col("siren")).alias("__nk"), F.lit("legal_units").alias("registry"),
                     F.col("denominationUniteLegale").alias("registry_name")))

    def per_key(keys: DataFrame) -> DataFrame:
        return left_lookup(keys, {K: F.col("__nk")}, names, {"registry": "registry", "registry_name": "registry_name"})

    out = attach_per_key(rows, K, per_key, hot_key_rows=int_setting(spark, "annuaire.lookup.hotKeyRows", NAME_HOT_KEY_ROWS))
    return out.select(*ROW_ID, "Code_present", "Code_final", "registry", "registry_name")


def actor_vs_registry_postcode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SIRET actors whose listed postcode differs from their establishment's."""
    sites = _registry(spark, tables_dir, "establishments")
    rows = identified_rows(spark, tables_dir, with_address=True).where(
        (F.col("Code_present") == "SIRET") & (F.col("CP") != NOT_FOUND))

    def per_key(keys: DataFrame) -> DataFrame:
        return left_lookup(keys, {K: _upper("siret")}, sites,
                           {"codePostalEtablissement": "codePostalEtablissement"}, how="inner")

    out = attach_per_key(rows, K, per_key, how="inner")
    differs = F.col("codePostalEtablissement").isNull() | (F.col("codePostalEtablissement") != F.col("CP"))
    return out.where(differs).select(*ROW_ID, "Code_final", "CP", "codePostalEtablissement")


def closed_site_actors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SIRET actors whose establishment is recorded as closed."""
    sites = _registry(spark, tables_dir, "establishments").where(F.col("etatAdministratifEtablissement") == "F")
    rows = identified_rows(spark, tables_dir).where(F.col("Code_present") == "SIRET")

    def per_key(keys: DataFrame) -> DataFrame:
        return left_lookup(keys, {K: _upper("siret")}, sites,
                           {"dateDernierTraitementEtablissement": "dateDernierTraitementEtablissement"},
                           how="inner")

    out = attach_per_key(rows, K, per_key, how="inner")
    return out.select(*ROW_ID, "Code_final", "dateDernierTraitementEtablissement")


def ceased_unit_actors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SIREN or SIRET actors whose legal unit is recorded as ceased."""
    units = _registry(spark, tables_dir, "legal_units").where(F.col("etatAdministratifUniteLegale") == "C")
    rows = cleaning.identify_codes(actors(spark, tables_dir)).where(F.col("Code_present").isin("SIREN", "SIRET"))
    rows = rows.withColumn("unit", F.when(F.col("Code_present") == "SIREN", F.col("Code_final"))
                           .otherwise(F.substring("Code_final", 1, 9)))

    def per_key(keys: DataFrame) -> DataFrame:
        return left_lookup(keys, {"unit": F.col("siren")}, units,
                           {"denominationUniteLegale": "denominationUniteLegale"}, how="inner")

    out = attach_per_key(rows, "unit", per_key, how="inner")
    return out.select(*ROW_ID, "Code_present", "Code_final", "unit", "denominationUniteLegale")


def siret_unit_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For SIRET actors: is the site known, and is the unit of its first nine digits known."""
    units = _registry(spark, tables_dir, "legal_units")
    sites = _registry(spark, tables_dir, "establishments")
    rows = cleaning.identify_codes(actors(spark, tables_dir)).where(F.col("Code_present") == "SIRET")

    def per_key(keys: DataFrame) -> DataFrame:
        m = key_flags(keys, "Code_final", sites, "siret", "site_found")
        m = m.withColumn("unit", F.substring("Code_final", 1, 9))
        return key_flags(m, "unit", units, "siren", "unit_found")

    out = attach_per_key(rows, "Code_final", per_key)
    return out.select(*ROW_ID, "Code_final", "unit", "site_found", "unit_found")


def sites_per_actor_siren(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry establishments, open ones and distinct postcodes of each actor SIREN."""
    sites = _registry(spark, tables_dir, "establishments")
    rows = cleaning.identify_codes(actors(spark, tables_dir)).where(F.col("Code_present") == "SIREN")
    sirens = rows.select("Code_final").distinct()
    site_cols = sites.select(F.col("siren").alias("Code_final"), F.lit(1).alias("__site"),
                             "etatAdministratifEtablissement", "codePostalEtablissement")
    joined = sirens.join(site_cols, "Code_final", "left")
    return joined.groupBy("Code_final").agg(
        F.count("__site").alias("n_sites"),
        F.count_if(F.col("etatAdministratifEtablissement") == "A").alias("n_open"),
        F.count_distinct("codePostalEtablissement").alias("n_postcodes"))


# -- counts without fan-out joins ---------------------------------------------

def registry_flags(spark: SparkSession, tables_dir: str, keys: DataFrame) -> DataFrame:
    assoc = _registry(spark, tables_dir, "associations")
    units = _registry(spark, tables_dir, "legal_units")
    sites = _registry(spark, tables_dir, "establishments")
    m = key_flags(keys, K, assoc, _upper("id"), "rna_found")
    m = key_flags(m, K, units, _upper("siren"), "siren_found")
    return key_flags(m, K, sites, _upper("siret"), "siret_found")


def registry_match_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per identifier kind: actor rows, and rows found in each registry and in any."""
    rows = identified_rows(spark, tables_dir)
    counts = rows.groupBy("Code_present", K).agg(F.count(F.lit(1)).alias("n"))
    joined = registry_flags(spark, tables_dir, counts)
    any_found = F.col("rna_found") | F.col("siren_found") | F.col("siret_found")

    def rows_where(cond):
        return F.sum(F.when(cond, F.col("n")).otherwise(0)).cast("bigint")

    return joined.groupBy("Code_present").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        rows_where(F.col("rna_found")).alias("rna_rows"),
        rows_where(F.col("siren_found")).alias("siren_rows"),
        rows_where(F.col("siret_found")).alias("siret_rows"),
        rows_where(any_found).alias("any_rows"))


def registry_hit_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per department: actor rows, and those found in at least one registry."""
    rows = identified_rows(spark, tables_dir, with_address=True)
    counts = rows.groupBy("CP", K).agg(F.count(F.lit(1)).alias("n"))
    found = F.col("rna_found") | F.col("siren_found") | F.col("siret_found")
    per_cp = registry_flags(spark, tables_dir, counts).groupBy("CP").agg(
        F.sum("n").alias("n"), F.sum(F.when(found, F.col("n")).otherwise(0)).alias("found"))
    g = gazetteer.geocode_counts(per_cp, communes(spark, tables_dir))
    return g.groupBy("nom_departement").agg(F.sum("n").cast("bigint").alias("n_rows"),
                                           F.sum("found").cast("bigint").alias("found_rows"))


def dissolved_actors_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per department: association-kind actor rows, and those whose association is dissolved."""
    assoc = _registry(spark, tables_dir, "associations").where(F.col("date_disso").isNotNull())
    rows = identified_rows(spark, tables_dir, with_address=True).where(F.col("Code_present").startswith("RNA"))
    counts = rows.groupBy("CP", K).agg(F.count(F.lit(1)).alias("n"))
    per_cp = key_flags(counts, K, assoc, _upper("id"), "dissolved").groupBy("CP").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("dissolved"), F.col("n")).otherwise(0)).alias("d"))
    g = gazetteer.geocode_counts(per_cp, communes(spark, tables_dir))
    return g.groupBy("nom_departement").agg(F.sum("d").cast("bigint").alias("n_rows"),
                                           F.sum("n").cast("bigint").alias("n_actor_rows"))


def registry_key_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry and gazetteer keys held by two rows or more."""
    specs = [("associations", _upper("id")), ("legal_units", F.col("siren")),
             ("establishments", F.col("siret")), ("registry_history", _upper("id")),
             ("communes", F.col(gazetteer.INSEE_KEY))]
    parts = []
    for name, key in specs:
        t = _registry(spark, tables_dir, name).select(key.alias("key")).where(F.col("key").isNotNull())
        counts = t.groupBy("key").agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") >= 2)
        parts.append(counts.select(F.lit(name).alias("registry"), "key", "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _lookup_audit(name: str, counts: DataFrame, key: str, registry_keys: DataFrame,
                  dated: bool) -> DataFrame:
    """Audit row of one lookup from per-key actor counts and per-key registry counts.

    rows_out = sum n * max(1, matches); matched = sum n * matches;
    dated = sum n * dated matches. No actor row is fanned out to compute it.
    """
    stats = registry_keys.groupBy(key).agg(F.count(F.lit(1)).alias("m"),
                                            F.count("__dated").alias("d"))
    j = counts.join(stats, key, "left").fillna(0, subset=["m", "d"])

    def total(rows):
        """A sum that is 0 when no row enters the lookup."""
        return F.coalesce(F.sum(rows), F.lit(0)).cast("bigint")

    return j.agg(
        F.lit(name).alias("lookup"),
        total(F.col(KEY_ROWS)).alias("rows_in"),
        total(F.col(KEY_ROWS) * F.greatest(F.col("m"), F.lit(1))).alias("rows_out"),
        total(F.col(KEY_ROWS) * F.col("m")).alias("matched_rows"),
        (total(F.col(KEY_ROWS) * F.col("d")) if dated
         else F.lit(None).cast("bigint")).alias("dated_rows"),
    )


def join_row_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in, rows out, matched rows and dated rows for each registry and gazetteer lookup."""
    rows = identified_rows(spark, tables_dir, with_address=True)
    # One pass over the actor rows: a small per-(key, kind, postcode) aggregate,
    # checkpointed so that all six audit lines read it instead of the actor rows.
    checkpoint_root(spark)
    base = rows.groupBy(K, "Code_present", "CP").agg(F.count(F.lit(1)).alias(KEY_ROWS)).checkpoint()
    per_key = base.groupBy(K, "Code_present").agg(F.sum(KEY_ROWS).alias(KEY_ROWS))
    all_keys = per_key.groupBy(K).agg(F.sum(KEY_ROWS).alias(KEY_ROWS))
    siret_keys = per_key.where(F.col("Code_present") == "SIRET").groupBy(K).agg(F.sum(KEY_ROWS).alias(KEY_ROWS))
    sir_keys = per_key.where(F.col("Code_present").startswith("SIR")).groupBy(K).agg(
        F.sum(KEY_ROWS).alias(KEY_ROWS))

    def reg(name, key_col, dated_col=None):
        t = _registry(spark, tables_dir, name)
        dated = F.col(dated_col) if dated_col else F.lit(None).cast("string")
        return t.select(key_col.alias(K), dated.alias("__dated")).where(F.col(K).isNotNull())

    assoc = reg("associations", _upper("id"), "date_disso")
    units = reg("legal_units", _upper("siren"))
    sites = reg("establishments", _upper("siret"))
    history = reg("registry_history", _upper("id"), "date_disso")

    cp_counts = base.groupBy(F.col("CP").try_cast("double").alias("__g")).agg(
        F.sum(KEY_ROWS).alias(KEY_ROWS))
    g = gazetteer.dedupe_communes(communes(spark, tables_dir))
    g = g.select(F.col(gazetteer.INSEE_KEY).try_cast("double").alias("__g"),
                 F.lit(None).cast("string").alias("__dated")).where(F.col("__g").isNotNull())

    parts = [
        _lookup_audit("association", all_keys, K, assoc, True),
        _lookup_audit("legal_unit", all_keys, K, units, False),
        _lookup_audit("establishment", all_keys, K, sites, False),
        _lookup_audit("establishment_address", siret_keys, K, sites, False),
        _lookup_audit("commune", cp_counts, "__g", g, False),
        _lookup_audit("registry_history", sir_keys, K, history, True),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_registry_snapshot(spark: SparkSession, tables_dir: str, registry: str = "establishments") -> DataFrame:
    """The snapshot as delivered, checked for and reduced to the columns the jobs use."""
    from ..sources.registries import check_snapshot

    return check_snapshot(_registry(spark, tables_dir, registry), registry)


def registry_coverage_by_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per list file: rows, identified rows, and rows found in at least one registry.

    A quick measure of how trustworthy a delivered list is. Rows are counted per
    (file, key) first, so a repeated identifier is looked up once.
    """
    rows = identified_rows(spark, tables_dir)
    counts = rows.groupBy("source_path", K, "Code_present").agg(F.count(F.lit(1)).alias("n"))
    found = F.col("rna_found") | F.col("siren_found") | F.col("siret_found")
    joined = registry_flags(spark, tables_dir, counts)
    return joined.groupBy("source_path").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.sum(F.when(F.col("Code_present") != NOT_FOUND, F.col("n")).otherwise(0)).cast("bigint")
        .alias("identified_rows"),
        F.sum(F.when(found, F.col("n")).otherwise(0)).cast("bigint").alias("found_rows"))


def truncated_code_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry identifiers that a truncated actor code could be the start of.

    For each distinct truncated Code_final (kinds SIRET13..SIRET10 against
    establishment SIRETs, SIREN8..SIREN5 against legal-unit SIRENs), every
    registry identifier starting with it, exact text, with the number of actor
    rows carrying the code and of candidates found. Registry identifiers are
    listed under all their beginnings of these lengths, so that each table is
    read once and one join finds the codes of every length.
    """
    ids = cleaning.identify_codes(actors(spark, tables_dir))
    truncated = ids.where(F.col("Code_present").rlike("^(SIRET1[0-3]|SIREN[5-8])$"))
    codes = truncated.groupBy("Code_final", "Code_present").agg(F.count(F.lit(1)).alias("n_rows"))

    def beginnings(name: str, key: str, kind: str, lengths: range) -> DataFrame:
        starts = F.array(*[F.struct(F.lit(f"{kind}{n}").alias("Code_present"), F.when(F.length(key) > n, F.left(key, F.lit(n))).alias("Code_final"))
                           for n in lengths])
        return _registry(spark, tables_dir, name).select(F.col(key).alias("candidate"), F.inline(starts)).where("Code_final IS NOT NULL")

    index = beginnings("establishments", "siret", "SIRET", range(10, 14)).unionByName(beginnings("legal_units", "siren", "SIREN", range(5, 9)))
    found = codes.join(index, ["Code_final", "Code_present"]).distinct()
    # At most ten thousand identifiers have the same beginning.
    return found.select("Code_final", "Code_present", "candidate", "n_rows",
                        F.expr("count(*) OVER (PARTITION BY Code_final, Code_present)").alias("n_candidates"))
