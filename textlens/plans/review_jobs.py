"""Query jobs over review facts, classifier logs and regression fits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.operators import evaluation as E
from textlens.operators.features import (
    LabelIndexer,
    assemble,
    bounded_broadcast,
    decode_with_list,
    sanitize_columns as sanitize,
)
from textlens.plans.common import table
from textlens.session import materialize, work_dir

NUMERIC_REVIEW_FEATURES = ["stars", "price_eur", "helpful_votes", "review_chars"]
CATEGORICAL_REVIEW_COLUMNS = ["product_category", "store_region", "device", "recommend"]
QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled true-by-predicted counts for every logged classifier run."""
    log = table(spark, data_dir, "prediction_log").where(
        F.col("label").isNotNull() & F.col("prediction").isNotNull()
    )
    return E.confusion_matrix(log, "label", "prediction", [0, 1], ["run_name"])


def evaluate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-run accuracy and per-class precision, recall, F1 and support."""
    log = table(spark, data_dir, "prediction_log").where(
        F.col("label").isNotNull() & F.col("prediction").isNotNull()
    )
    return E.classification_report(log, "label", "prediction", [0, 1], group_cols=["run_name"])


def accuracy_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per logged run and training-text source: coverage and accuracy of the predictions.

    Log rows with a true label count in ``n``; ``coverage`` is the share that
    got a prediction and ``accuracy`` the share of those that are right (null
    when none got one). A text id missing from the training texts has source
    ``unknown``. It shows which kinds of text a run leaves unlabelled or gets
    wrong.
    """
    log = table(spark, data_dir, "prediction_log").where(F.col("label").isNotNull())
    sources = table(spark, data_dir, "training_texts").select("text_id", "source").dropDuplicates(["text_id"])
    joined = log.join(sources, "text_id", "left").withColumn(
        "source", F.coalesce(F.col("source"), F.lit("unknown"))
    )
    predicted = F.col("prediction").isNotNull()
    per_group = joined.groupBy("run_name", "source").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(predicted).alias("n_predicted"),
        F.count_if(predicted & (F.col("prediction") == F.col("label"))).alias("n_correct"),
    )
    return per_group.select(
        "run_name", "source", "n", "n_predicted",
        (F.col("n_predicted") / F.col("n")).alias("coverage"),
        F.when(F.col("n_predicted") > 0, F.col("n_correct") / F.col("n_predicted")).alias("accuracy"),
    )


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged 0/1 predictions and labels decoded with the list [negative, positive]."""
    labels = ["negative", "positive"]
    log = table(spark, data_dir, "prediction_log")
    return log.select(
        "eval_id",
        decode_with_list(F.col("prediction"), labels).alias("predicted_label"),
        decode_with_list(F.col("label"), labels).alias("true_label"),
    )


def _fits(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "regression_fits")


def residuals_vs_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fit's fitted value and residual; null and NaN inputs propagate."""
    return _fits(spark, data_dir).select(
        "fit_id", "model_name", "fitted", E.residuals().alias("residual")
    )


def scale_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled residuals and their square roots; a zero label gives null."""
    fits = _fits(spark, data_dir)
    scaled = E.scaled_residual(E.residuals(), F.col("label"))
    return fits.select("fit_id", "fitted", scaled.alias("scaled")).withColumn(
        "root_scaled", F.sqrt(F.abs(F.col("scaled")))
    )


def _valid_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    fits = _fits(spark, data_dir).withColumn("residual", E.residuals())
    return fits.where(E.valid_double(F.col("residual")))


def normal_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal quantiles against sorted standardized residuals, per regression run."""
    res = _valid_residuals(spark, data_dir).select("fit_id", "model_name", "residual")
    qq = E.normal_qq(res, "residual", "fit_id", ["model_name"])
    return qq.select("model_name", "rank", "theoretical", "observed")


def regression_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual, scale-location and Q-Q data for every valid fit of every run."""
    fits = _fits(spark, data_dir).where(
        E.valid_double(F.col("label")) & E.valid_double(F.col("fitted"))
    ).withColumn("residual", E.residuals())
    fits = fits.withColumn("scaled", E.scaled_residual(F.col("residual"), F.col("label")))
    fits = fits.withColumn("root_scaled", F.sqrt(F.abs(F.col("scaled"))))
    from textlens.operators.ordinals import with_ordinal
    from textlens.functions.stats import normal_quantile

    moments = fits.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg("residual").alias("_mean"),
        F.stddev_samp("residual").alias("_sd"),
    )
    ranked = with_ordinal(fits, ["residual", "fit_id"], partition_by=["model_name"], name="qq_rank")
    joined = ranked.join(bounded_broadcast(materialize(moments)), "model_name")
    ok = (F.col("_n") >= 2) & (F.col("_sd") > 0)
    i = F.col("qq_rank").cast("double")
    theo = F.round(normal_quantile((i - F.lit(0.5)) / F.col("_n")), 5)
    z = F.when(ok, F.round((F.col("residual") - F.col("_mean")) / F.col("_sd"), 5))
    return joined.select(
        "fit_id", "model_name", "fitted", "residual", "scaled", "root_scaled",
        "qq_rank", theo.alias("theoretical"), z.alias("observed"),
    )


def approx_residual_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate residual quantiles per run (rank error about 1/accuracy)."""
    res = _valid_residuals(spark, data_dir)
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    agg = res.groupBy("model_name").agg(
        F.percentile_approx("residual", qs, accuracy).alias("_v"),
        F.count(F.lit(1)).alias("n"),
    )
    return agg.select(
        "model_name",
        F.posexplode(F.arrays_zip(qs.alias("q"), F.col("_v").alias("value"))).alias("_i", "_p"),
        "n",
    ).select("model_name", F.col("_p.q").alias("q"), F.col("_p.value").alias("value"), "n")


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "review_facts")


def feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded count, mean, stddev, min and max of each numeric review feature."""
    return E.feature_stats(_reviews(spark, data_dir), NUMERIC_REVIEW_FEATURES)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review prices as z-scores against the whole table."""
    return E.standardize(_reviews(spark, data_dir), "price_eur").select("record_id", "z")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric review columns as one vector; rows with a missing value are skipped."""
    reviews = _reviews(spark, data_dir)
    vec, valid = assemble(
        [F.col(c) for c in NUMERIC_REVIEW_FEATURES]
        + [F.when(F.col("verified"), 1.0).when(~F.col("verified"), 0.0)]
    )
    return reviews.where(valid).select("record_id", vec.alias("features"))


def index_labels(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Index product categories by falling frequency and save the fitted labels."""
    reviews = _reviews(spark, data_dir)
    indexer = LabelIndexer.fit(reviews, "product_category")
    indexer.save(model_path or work_dir(spark, "category-indexer"))
    return indexer.transform(reviews, "category_idx").select(
        "record_id", "product_category", "category_idx"
    )


def index_to_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode category indices with the reloaded indexer."""
    path = work_dir(spark, "category-indexer")
    indexed = index_labels(spark, data_dir, path)
    reloaded = LabelIndexer.load(spark, path)
    return reloaded.decode(indexed, "category_idx", "decoded").select(
        "record_id", "category_idx", "decoded"
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot arrays for category, region and device after indexing each."""
    reviews = _reviews(spark, data_dir)
    out = reviews
    specs = [("product_category", "category"), ("store_region", "region"), ("device", "device")]
    for column, short in specs:
        indexer = LabelIndexer.fit(reviews, column)
        out = indexer.transform(out, f"_{short}_idx", column)
        out = out.withColumn(f"{short}_onehot", indexer.one_hot(F.col(f"_{short}_idx")))
    return out.select("record_id", "category_onehot", "region_onehot", "device_onehot")


def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts and shares per value of every categorical review column."""
    reviews = _reviews(spark, data_dir)
    cols = CATEGORICAL_REVIEW_COLUMNS + ["verified"]
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
    ])
    total = reviews.count()
    counts = reviews.select(F.explode(pairs).alias("_p")).groupBy("_p.column_name", "_p.value").agg(
        F.count(F.lit(1)).alias("n")
    )
    return counts.withColumn("share", F.col("n") / F.lit(float(total)) if total else F.lit(None))


def encode_review_features(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Fit and save one indexer per category column, encode, assemble and write the table."""
    reviews = _reviews(spark, data_dir)
    root = output_path or work_dir(spark, "encoded-reviews")
    out = reviews
    for column in CATEGORICAL_REVIEW_COLUMNS:
        indexer = LabelIndexer.fit(reviews, column)
        indexer.save(f"{root}/indexers/{column}")
        out = LabelIndexer.load(spark, f"{root}/indexers/{column}").transform(out, f"{column}_idx", column)
    vec, valid = assemble(
        [F.col(f"{c}_idx") for c in CATEGORICAL_REVIEW_COLUMNS]
        + [F.col(c) for c in NUMERIC_REVIEW_FEATURES]
    )
    encoded = out.where(valid).select(
        "record_id", *[f"{c}_idx" for c in CATEGORICAL_REVIEW_COLUMNS], "price_eur", vec.alias("features")
    )
    encoded = sanitize(encoded)
    encoded.write.mode("overwrite").parquet(f"{root}/table")
    return spark.read.parquet(f"{root}/table")


def cast_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Atomic review columns cast to strings with Spark's standard casts."""
    cols = ["verified", "stars", "price_eur", "helpful_votes", "posted_on"]
    return _reviews(spark, data_dir).select("record_id", *[F.col(c).cast("string").alias(c) for c in cols])


def sanitize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review table with every column name made safe."""
    return sanitize(_reviews(spark, data_dir))
