"""Query jobs that fit a learner, save it and return what it says about the rows."""

from __future__ import annotations

import dataclasses

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.functions.text import word_tokens
from textlens.operators.evaluation import classification_report, confusion_matrix, valid_double
from textlens.operators.features import split_part
from textlens.operators.learners import ColumnEncoder, LeastSquares, fit_rising_curve, fit_text_classifier, value_counts
from textlens.plans.common import scored_submissions, stop_words, table
from textlens.session import materialize, work_dir

REVIEW_CATEGORIES = ["product_category", "store_region", "device", "verified"]
REVIEW_NUMBERS = ["stars", "price_eur", "helpful_votes", "review_chars"]


def train_text_classifier(
    spark: SparkSession, data_dir: str, output_path: str | None = None, *, vocabulary: int = 500, min_df: int = 5, ratio: float = 0.8, seed: int = 40
) -> DataFrame:
    """Train a classifier on the weighted terms of labelled texts; return its predictions on the held-out part.

    Writes `classifier` (vocabulary, weights and learner, ready for new texts),
    `confusion_matrix` and `report` under `output_path`.
    """
    root = output_path or work_dir(spark, "text-classifier")
    texts = table(spark, data_dir, "training_texts").where("text is not null and label in ('POS', 'NEG')").dropDuplicates(["text_id"])
    texts = texts.select(
        "text_id", (F.col("label") == "POS").cast("int").alias("label"), word_tokens(F.col("text")).alias("tokens"),
        split_part(F.col("text_id"), ratio, seed).alias("part"),
    )
    texts = materialize(stop_words(spark, data_dir).remove(texts, "tokens", "terms", ["text_id"]).drop("tokens"))
    train, test = (texts.where(F.col("part") == part) for part in ("train", "test"))
    fit_text_classifier(train, "terms", "label", vocabulary=vocabulary, min_df=min_df).write().overwrite().save(f"{root}/classifier")
    judged = PipelineModel.load(f"{root}/classifier").transform(test)
    # Sums of the fit may differ in their last digits from run to run.
    probability = F.round(F.get(vector_to_array("probability"), F.lit(1)), 9)
    judged = materialize(judged.select("text_id", "label", (probability > 0.5).cast("int").alias("prediction"), probability.alias("probability")))
    confusion_matrix(judged, "label", "prediction", [0, 1]).write.mode("overwrite").parquet(f"{root}/confusion_matrix")
    classification_report(judged, "label", "prediction", [0, 1]).write.mode("overwrite").parquet(f"{root}/report")
    return judged


def prepare_training_set(
    spark: SparkSession, data_dir: str, output_path: str | None = None, *, ratio: float = 0.8, seed: int = 40
) -> DataFrame:
    """Review facts as features, a label (whether the reviewer recommends the product) and a train or test part.

    Writes under `output_path`: `encoder` (the values behind the features, for new
    reviews), `category_counts`, `feature_names`, and the tables `train` and `test`,
    whose features are vectors for a learner. Reviews without a label or with a missing number are left out.
    """
    root = output_path or work_dir(spark, "training-set")
    reviews = table(spark, data_dir, "review_facts")
    ColumnEncoder.fit(reviews, REVIEW_CATEGORIES, REVIEW_NUMBERS, "recommend").save(spark, f"{root}/encoder")
    encoder = ColumnEncoder.load(spark, f"{root}/encoder")
    value_counts(reviews, REVIEW_CATEGORIES).write.mode("overwrite").parquet(f"{root}/category_counts")
    names = spark.createDataFrame(list(enumerate(encoder.names)), "place int, name string")
    names.coalesce(1).write.mode("overwrite").parquet(f"{root}/feature_names")
    whole = F.col("recommend").isNotNull()
    for column in REVIEW_NUMBERS:
        whole = whole & valid_double(F.col(column).cast("double"))
    rows = reviews.where(whole).select(
        "record_id", encoder.features().alias("features"), encoder.label_index().alias("label"),
        split_part(F.col("record_id"), ratio, seed).alias("part"),
    )
    for part in ("train", "test"):
        vectors = rows.where(F.col("part") == part).select("record_id", array_to_vector("features").alias("features"), "label")
        vectors.write.mode("overwrite").parquet(f"{root}/{part}")
    return rows


def fit_review_regression(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Star ratings explained by the other review facts: rating, fitted value and residual of each complete review.

    Missing categories count as a value of their own. Writes `encoder` and `model`
    under `output_path`, which together predict new reviews.
    """
    root = output_path or work_dir(spark, "review-regression")
    price = F.col("price_eur")
    reviews = table(spark, data_dir, "review_facts").where("stars is not null and helpful_votes is not null and review_chars is not null")
    reviews = reviews.where(valid_double(price) & (F.abs(price) < float("inf")))
    ColumnEncoder.fit(reviews, REVIEW_CATEGORIES, REVIEW_NUMBERS[1:], null_values=True).save(spark, f"{root}/encoder")
    encoder = ColumnEncoder.load(spark, f"{root}/encoder")
    rows = reviews.select("record_id", encoder.features().alias("features"), F.col("stars").cast("double").alias("label"))
    LeastSquares.fit(rows).save(spark, f"{root}/model")
    rows = rows.withColumn("value", LeastSquares.load(spark, f"{root}/model").fitted(F.col("features")))
    return rows.select(
        "record_id", "label", F.round("value", 5).alias("fitted"), F.round(F.col("label") - F.col("value"), 5).alias("residual")
    )


def calibrate_scores(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """The chance that a reader would call each submission positive, from its score and the readers' labels.

    Writes the fitted curve under `output_path`, for new scores; without any labels there is none.
    """
    path = output_path or work_dir(spark, "score-curve")
    scored = scored_submissions(spark, data_dir).select("submission_id", F.round("score", 9).alias("score"))
    labels = table(spark, data_dir, "submission_labels").where("label in ('POS', 'NEG')").dropDuplicates(["submission_id"])
    points = labels.select("submission_id", (F.col("label") == "POS").cast("double").alias("outcome")).join(scored, "submission_id")
    curve = fit_rising_curve(points.where("score is not null"), "score", "outcome")
    if curve is None:
        return scored.withColumn("probability", F.lit(None).cast("double"))
    curve.write().overwrite().save(path)
    known = IsotonicRegressionModel.load(path).transform(scored.where("score is not null"))
    unknown = scored.where("score is null").withColumn("probability", F.lit(None).cast("double"))
    return known.select("submission_id", "score", "probability").unionByName(unknown)


def predict_recommendation(
    spark: SparkSession, data_dir: str, output_path: str | None = None, *, ratio: float = 0.8, seed: int = 40
) -> DataFrame:
    """Whether reviewers recommend the product: predictions for held-out reviews and for those that don't say.

    Writes under `output_path`: `encoder` and `classifier`, which together judge new
    reviews, `importance` (what a usual change of each feature does to the log odds) and
    `report` (precision, recall and F1 on the held-out reviews). Reviews with a missing
    number are left out; without any review to learn from, predictions are null.
    """
    root = output_path or work_dir(spark, "recommendation")
    reviews = table(spark, data_dir, "review_facts")
    encoder = ColumnEncoder.fit(reviews, REVIEW_CATEGORIES, REVIEW_NUMBERS)
    part = F.when(F.col("recommend").isNull(), "new").otherwise(split_part(F.col("record_id"), ratio, seed))
    reviews = reviews.withColumn("part", part)
    for column in REVIEW_NUMBERS:
        reviews = reviews.where(valid_double(F.col(column).cast("double")))
    train, test = (reviews.where(F.col("part") == name) for name in ("train", "test"))
    values, tested = (ColumnEncoder.fit(rows, [], [], "recommend").label_values for rows in (train, test))
    asked = reviews.where("part <> 'train'")
    if not values:
        return asked.select("record_id", "part", "recommend", F.lit(None).cast("string").alias("prediction"), F.lit(None).cast("double").alias("probability"))
    dataclasses.replace(encoder, label="recommend", label_values=values).save(spark, f"{root}/encoder")
    encoder = ColumnEncoder.load(spark, f"{root}/encoder")
    features = array_to_vector(encoder.features()).alias("features")

    vectors = materialize(train.select(features, encoder.label_index().alias("label")))
    LogisticRegression(family="multinomial", regParam=0.01).fit(vectors).write().overwrite().save(f"{root}/classifier")
    model = LogisticRegressionModel.load(f"{root}/classifier")
    spread = vectors.select(Summarizer.std(F.col("features"))).first()[0].toArray()
    effects = np.ptp(model.coefficientMatrix.toArray(), axis=0) * spread
    importance = [(name, float(effect)) for name, effect in zip(encoder.names, effects)]
    spark.createDataFrame(importance, "feature string, importance double").coalesce(1).write.mode("overwrite").parquet(f"{root}/importance")

    judged = model.transform(asked.select("record_id", "part", "recommend", features))
    # Sums of the fit may differ in their last digits from run to run.
    chances = F.transform(vector_to_array("probability"), lambda p: F.round(p, 6))
    judged = judged.select("record_id", "part", "recommend", chances.alias("chances")).withColumn("probability", F.array_max("chances"))
    likeliest = F.get(F.array(*map(F.lit, values)), (F.array_position("chances", F.col("probability")) - 1).cast("int"))
    judged = materialize(judged.select("record_id", "part", "recommend", likeliest.alias("prediction"), "probability"))
    if tested:
        report = classification_report(judged.where("part = 'test'"), "recommend", "prediction", tested)
        report.write.mode("overwrite").parquet(f"{root}/report")
    return judged
