"""Learning the actor type from identifier kind, access type and address text.

A multinomial Naive Bayes model (Spark MLlib) over one-hot identifier kind and
access type plus hashed tokens of the address columns, the canonical identifier
and the recovered postcode and town (rows naming the same organisation tend to
share its type). Training is a single counting pass over
the labelled rows, with exact integer counts, so the model does not depend on
row order or partitioning, and rows equal in every feature get the same
prediction. A model whose training accuracy falls below always predicting the
most frequent label is replaced by that constant prediction.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ADDRESS_COLUMNS = ("Ville_1", "Rien3", "Code_postal", "BP", "Adresse", "Num_voie", "Rien2", "Immeuble")


def with_features_input(df: DataFrame) -> DataFrame:
    """Add the label and the raw feature columns the pipeline reads."""
    extra = [F.col(c) for c in ("Code_final", "CP", "Ville") if c in df.columns]
    if "Code_final" in df.columns:
        # The unit part of an identifier, shared by all sites of one legal unit.
        extra.append(F.concat(F.lit("unit"), F.substring("Code_final", 1, 9)))
    extra.append(F.concat(F.lit("head"), F.substring("Code", 1, 3)))
    parts = [F.col(c) for c in ADDRESS_COLUMNS] + extra
    text = F.lower(F.concat_ws(" ", *[F.coalesce(p, F.lit("")) for p in parts]))
    return df.withColumns({
        "label_text": F.upper(F.trim("Type_acteur")),
        "__kind": F.coalesce(F.col("Code_present"), F.lit("N/A")),
        "__access": F.coalesce(F.nullif(F.upper(F.trim("Type_acces")), F.lit("")), F.lit("(none)")),
        "__text": text,
    })


def train(labelled: DataFrame, num_features: int = 1 << 14, smoothing: float = 1.0) -> PipelineModel:
    """Fit the pipeline on rows with a non-empty ``label_text``."""
    stages = [
        StringIndexer(inputCols=["label_text", "__kind", "__access"], outputCols=["label", "__kind_i", "__access_i"],
                      stringOrderType="frequencyDesc", handleInvalid="keep"),
        OneHotEncoder(inputCols=["__kind_i", "__access_i"], outputCols=["__kind_v", "__access_v"],
                      handleInvalid="keep"),
        RegexTokenizer(inputCol="__text", outputCol="__tokens", pattern="[^\\p{L}\\p{N}]+", minTokenLength=2),
        HashingTF(inputCol="__tokens", outputCol="__tf", numFeatures=num_features),
        VectorAssembler(inputCols=["__kind_v", "__access_v", "__tf"], outputCol="features"),
        NaiveBayes(modelType="multinomial", smoothing=smoothing),
    ]
    return Pipeline(stages=stages).fit(labelled)


def labels_of(model: PipelineModel) -> list[str]:
    """Labels in index order (the first column of the shared indexer)."""
    return list(model.stages[0].labelsArray[0])


def predict(model: PipelineModel, df: DataFrame, constant: str | None = None) -> DataFrame:
    """Add ``predicted_type``; ``constant`` (the majority label) overrides the model."""
    if constant is not None:
        return df.withColumn("predicted_type", F.lit(constant))
    scored = model.transform(df)
    decode = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=labels_of(model))
    return decode.transform(scored)


def training_accuracy(model: PipelineModel, labelled: DataFrame) -> float:
    scored = predict(model, labelled)
    row = scored.agg(F.avg((F.col("predicted_type") == F.col("label_text")).cast("double"))).first()
    return float(row[0] or 0.0)


def majority(labelled: DataFrame) -> tuple[str, float]:
    """The most frequent label (ties: smallest text) and its share."""
    counts = labelled.groupBy("label_text").count()
    total = labelled.count()
    top = counts.orderBy(F.col("count").desc(), F.col("label_text")).first()
    return top["label_text"], (top["count"] / total if total else 0.0)
