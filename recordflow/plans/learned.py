"""A learned suggestion of the primary aid type, for award labels the keyword
rules leave unclassified.

Features are the words of the cleaned label and category plus character
2- to 6-grams of the joined text (so misspellings and run-together words such
as ``workstudy`` still share features with their correct forms), hashed into a
fixed-width vector. A multinomial logistic regression is trained with Spark ML
on the distinct labelled (label, category) pairs; training and scoring run
distributed, and the model size is set by the hash width, not by the data.

Rows are split for holdout by a deterministic rule on the label text (even
length trains, odd length is held out), so a re-run learns the same model and
the holdout never leaks into training.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.plans import aid
from recordflow.plans.common import run_store

# The labels the model may suggest: the primary aid types of the keyword rules.
TYPE_LABELS = ["Scholarship", "Grant", "Loan", "Work Study", "EFC"]
NGRAM_SIZES = (2, 3, 4, 5, 6)
# Tasks of each optimizer pass.
TASKS = 8


def _text() -> Column:
    joined = F.concat_ws(" ", F.col("award_name"), F.coalesce(F.col("categories"), F.lit("")))
    return F.lower(F.trim(joined))


def _char_grams(text: Column, n: int) -> Column:
    """All character n-grams of ``text`` (the whole text when shorter than n)."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1)))
    return F.transform(starts, lambda i: F.concat(F.lit(f"{n}:"), F.substring(text, i, n)))


def label_features(pairs: DataFrame) -> DataFrame:
    """Add ``tokens``: words of the text plus its character n-grams (word edges marked by spaces)."""
    text = _text()
    words = F.filter(F.split(text, r"[^\p{L}\p{N}]+"), lambda w: F.length(w) > 0)
    padded = F.concat(F.lit(" "), text, F.lit(" "))
    grams = [_char_grams(padded, n) for n in NGRAM_SIZES]
    tokens = F.concat(F.transform(words, lambda w: F.concat(F.lit("w:"), w)), *grams)
    return pairs.withColumn("tokens", tokens)


def type_pipeline(num_features: int = 1 << 14, reg: float = 0.01, max_iter: int = 30) -> Pipeline:
    indexer = StringIndexer(inputCol="primary_aid_type", outputCol="label", handleInvalid="error")
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features)
    idf = IDF(inputCol="tf", outputCol="features")
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", family="multinomial",
        regParam=reg, elasticNetParam=0.0, maxIter=max_iter,
    )
    return Pipeline(stages=[indexer, tf, idf, lr])


def fit_type_model(labelled: DataFrame, tasks: int = TASKS, **kw) -> PipelineModel:
    """Train on distinct (award_name, categories, primary_aid_type) rows with one of the type labels.

    Each optimizer pass sums a dense gradient (features x labels) per task, so there are few tasks; distinct
    award names are few beside the awards.
    """
    feats = label_features(labelled).repartition(tasks).persist()
    try:
        return type_pipeline(**kw).fit(feats)
    finally:
        feats.unpersist()


def suggest_types(model: PipelineModel, pairs: DataFrame) -> DataFrame:
    """Predicted type label for every (award_name, categories) pair."""
    indexer = model.stages[0]
    back = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    scored = back.transform(model.transform(label_features(pairs)))
    return scored.select("award_name", "categories", "predicted")


def labelled_pairs(staged: DataFrame) -> DataFrame:
    """Distinct (award_name, categories, primary_aid_type) of staged aid rows with a label."""
    return staged.filter(F.col("award_name").isNotNull()).select("award_name", "categories", "primary_aid_type").distinct()


def is_training_row() -> Column:
    return F.length("award_name") % 2 == 0


def award_type_learned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on labelled staged rows whose label has even length; suggest a type for every pair."""
    # Stored, because both the training and the suggestions read them.
    store = run_store(spark, "award_type_learned")
    store.write_and_publish("pairs", labelled_pairs(aid.staging(spark, tables_dir)))
    rows = store.read("pairs")
    training = rows.filter(F.col("primary_aid_type").isin(TYPE_LABELS) & is_training_row())
    model = fit_type_model(training)
    pairs = rows.select("award_name", "categories").distinct()
    return suggest_types(model, pairs)
