"""From raw documents to token ids: the corpus pipeline, stage by stage.

Toxic documents go, then exact copies, then all but one of each group of near
duplicates. What is left is mixed to the target weights of its sources and
encoded. Each stage is written as Parquet and read again by the next.

Edge cases: a missing text counts as empty. Empty texts are copies of each other, so
one of them stays, and without tokens it is in the mix only if an epoch reaches it.
An empty table gives no rows. Further columns pass through all stages but the last,
also where they are called ``domain`` or ``toxicity``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from annuaire.llm import bpe, exact_dedup, mixing, ngram_join, queries, toxicity
from annuaire.session import work_path


def columns_of(docs: DataFrame) -> list[Column]:
    """The columns of ``docs``, whatever characters their names hold."""
    return [F.col(f"`{c}`") for c in docs.columns]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic, by a model of the labelled ones."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    scored = toxicity.fit(docs, labels).score(docs, "__toxicity")
    return scored.where("__toxicity < 0.5").select(*columns_of(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles agree to 80 per cent or more."""
    return ngram_join.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the proportions of the target weights; one taken for several epochs comes as often."""
    mixed = mixing.mix_sources(queries.with_domain(docs), queries.MIX_LEVELS, queries.MIX_WEIGHTS)
    return mixed.select(*columns_of(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
