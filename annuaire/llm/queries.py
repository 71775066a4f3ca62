"""The document operators applied to whole tables of a folder; each function takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (bpe, chat, exact_dedup, imatch, mixing, ngram_join, repeated_passages, rule_ensemble, secrets, token_files, toxicity,
               whitening)
from ..session import work_path
from .tables import read_documents


def _vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text encoded by byte-pair merges and decoded again, as digests."""
    return bpe.round_trip_digests(read_documents(spark, tables_dir), _vocabulary("byte_bpe_50k.json"))


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every text without the 400-byte strings that occur elsewhere."""
    left = repeated_passages.remove_repeats(read_documents(spark, tables_dir))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose 4-word shingles agree to 85 per cent or more."""
    return ngram_join.near_duplicate_groups(read_documents(spark, tables_dir), words=4, percent=85)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.text_copies(read_documents(spark, tables_dir))


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all token ids to files in document order, and read back each document's place and checksum."""
    path = work_path(spark, "token-files")
    token_files.write_token_files(read_documents(spark, tables_dir), path, _vocabulary("word_bpe_49k.json"), end_id=2)
    return token_files.document_checksums(token_files.read_token_files(spark, path))


def _training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels of the documents that are not held out."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet").where(~_held_out())


def _held_out():
    """A fifth of the documents, by a checksum of ``doc_id``, whose labels no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each text is toxic."""
    docs = read_documents(spark, tables_dir)
    scored = toxicity.fit(docs, _training_labels(spark, tables_dir)).score(docs)
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passwords, access keys and long hexadecimal strings in every text, and where they are."""
    rules = secrets.BASE_RULES + secrets.MORE_RULES
    found = secrets.find_secrets(read_documents(spark, tables_dir), rules)
    base = F.filter("spans", lambda s: s["rule"] < len(secrets.BASE_RULES))
    of_rule = F.transform("spans", lambda s: s["rule"])
    counts = [(F.size("spans") - F.size(F.array_remove(of_rule, i))).cast("long").alias(f"n_{r.kind}")
              for i, r in enumerate(secrets.BASE_RULES)]
    return found.select("doc_id", *counts, F.sha2(secrets.span_text(base, rules), 256).alias("base_sha256"),
                        secrets.span_text(F.col("spans"), rules).alias("spans"))


def text_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How alike the fingerprints of each text, of an edited version and of the next text are."""
    return imatch.edited_likeness(read_documents(spark, tables_dir))


# Weights among siblings of the tree that documents are mixed by; all others weigh 1.
MIX_LEVELS = ("mix_domain", "lang", "source")
MIX_WEIGHTS = {"mix_domain": {"crawl": 1.0, "curated": 2.0}, "lang": {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0}}
# Sources that collect the web at large; the others are edited collections.
CRAWL_SOURCES = ("src0",)


def with_domain(docs: DataFrame) -> DataFrame:
    """``docs`` with the domain that each source belongs to (``mix_domain``)."""
    return docs.withColumn("mix_domain", F.when(F.col("source").isin(*CRAWL_SOURCES), "crawl").otherwise("curated"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents a training mix takes, in which epochs, for as many tokens as there are."""
    mixed = mixing.mix_sources(with_domain(read_documents(spark, tables_dir)), MIX_LEVELS, MIX_WEIGHTS)
    return mixed.select("doc_id", F.col("mix_domain").alias("domain"), "lang", "source", mixing.EPOCH, mixing.TOKENS)


def chat_transcripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every turn of every conversation, repaired and rendered for chat training."""
    return chat.repair_conversations(spark.read.parquet(f"{tables_dir.rstrip('/')}/conversations.parquet"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first sixteen whitened components of every embedding."""
    found = whitening.whiten(spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet"))
    # The exact deviation outgrows 64 bits beyond some ten million vectors; it's missing from there on.
    return found.withColumn("deviation", F.expr("try_cast(deviation AS long)"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each text is of good quality; a quarter of the labels, by a checksum of ``doc_id``, is held out."""
    docs, labels = read_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    scored = rule_ensemble.fit(docs, labels.where(~held_out)).score(docs)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
