"""Analytical jobs: identity clusters, heavy-hitter codes, the actor-type model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.identifiers import NOT_FOUND
from ..operators import classifier, cleaning
from ..operators.clusters import connected_components
from ..session import work_path
from ..sources.tables import read_table
from .cleaning import ROW_ID, actors


def actor_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifiers grouped by the organisation they designate.

    Nodes are the distinct identified Code_final values. SIRET-kind nodes and
    the SIREN node sharing their first nine characters designate one legal
    unit: rather than emitting every pair, each such node joins a unit group
    keyed by those nine characters (a star, not a clique). Association numbers
    link to the SIRET-kind nodes the association registry gives them. Groups
    and links then form a small graph whose connected components are the
    clusters; a cluster is named by its smallest node text.
    """
    ids = cleaning.identify_codes(actors(spark, tables_dir)).where(F.col("Code_final") != NOT_FOUND)
    nodes = ids.groupBy("Code_final").agg(
        F.max(F.col("Code_present").startswith("SIRET")).alias("is_siret"),
        F.max(F.col("Code_present") == "SIREN").alias("is_siren"),
        F.max(F.col("Code_present").startswith("RNA")).alias("is_rna"))
    group = (F.when(F.col("is_siret"), F.concat(F.lit("u:"), F.substring("Code_final", 1, 9)))
             .when(F.col("is_siren"), F.concat(F.lit("u:"), F.col("Code_final")))
             .otherwise(F.concat(F.lit("n:"), F.col("Code_final"))))
    nodes = nodes.withColumn("group", group).checkpoint()
    groups = nodes.groupBy(F.col("group").alias("id")).agg(F.min("Code_final").alias("label"))

    assoc = read_table(spark, tables_dir, "associations").where(F.col("siret").isNotNull()) \
        .select(F.upper("id").alias("__rna"), F.col("siret"))
    rna = nodes.where("is_rna").select(F.upper("Code_final").alias("__rna"), F.col("group").alias("src"))
    sirets = nodes.where("is_siret").select(F.col("Code_final").alias("siret"), F.col("group").alias("dst"))
    edges = rna.join(assoc, "__rna").join(sirets, "siret").select("src", "dst").distinct()

    components = connected_components(groups, edges)
    out = nodes.join(components.withColumnRenamed("id", "group"), "group") \
        .select("Code_final", F.col("component").alias("cluster"))
    sizes = out.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return out.join(sizes, "cluster").select("Code_final", "cluster", "cluster_size")


def approx_top_codes(spark: SparkSession, tables_dir: str, min_share: float = 0.01,
                     capacity: int = 10_000) -> DataFrame:
    """Identifiers holding at least ``min_share`` of actor rows, in one bounded-memory pass."""
    ids = cleaning.identify_codes(actors(spark, tables_dir))
    code = F.when(F.col("Code_final") != NOT_FOUND, F.col("Code_final"))
    # All rows without an identifier form one more entry.
    top = F.call_function("approx_top_k", code, F.lit(int(1 / min_share) + 1), F.lit(capacity))
    found = ids.agg(top.alias("top"), F.count(F.lit(1)).alias("rows")).select(F.explode("top").alias("top"), "rows")
    share = F.col("top.count") / F.col("rows")
    return found.where(F.col("top.item").isNotNull() & (share >= min_share - 1 / capacity)).select(
        F.col("top.item").alias("Code_final"), F.col("top.count").cast("double").alias("approx_rows"), share.alias("share"))


def actor_type_classifier(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Train the actor-type model, store it, and predict a type for every actor row."""
    rows = classifier.with_features_input(cleaning.clean_summary(actors(spark, tables_dir)))
    labelled = rows.where(F.col("label_text").isNotNull() & (F.col("label_text") != "")).checkpoint()
    model = classifier.train(labelled)
    path = model_path or work_path(spark, "actor-type-model")
    model.write().save(path)
    from pyspark.ml import PipelineModel

    stored = PipelineModel.load(path)
    top_label, top_share = classifier.majority(labelled)
    constant = top_label if classifier.training_accuracy(stored, labelled) < top_share else None
    scored = classifier.predict(stored, rows, constant)
    label = F.when(F.col("label_text") != "", F.col("label_text"))
    return scored.select(*ROW_ID, label.alias("label"), "predicted_type")
