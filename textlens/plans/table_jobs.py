"""Query jobs for row identity, ordering, positional pairing and plain table steps."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.operators.ordinals import with_ordinal, zip_by_position
from textlens.plans.common import distinct_submissions, table

# DuckDB reference SQL: the scored rows reduced to the id and the prediction.
PROJECT_COLUMNS_SQL = f"""SELECT submission_id AS id, sentiment AS prediction FROM (
{(Path(__file__).parent / "sql" / "analyze_sentiment.sql").read_text()}
)"""
REFERENCE_SQL = {"project_columns": PROJECT_COLUMNS_SQL}


def add_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """A dense, 1-based, stable row id over all submission rows in arrival order."""
    subs = table(spark, data_dir, "submissions").select("submission_id", "received_at")
    numbered = with_ordinal(subs, ["received_at", "submission_id"], name="row_id")
    return numbered.select("row_id", "submission_id", "received_at")


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """All submission rows in ascending submission_id order, with their ordinal."""
    subs = table(spark, data_dir, "submissions").select("submission_id", "received_at")
    numbered = with_ordinal(subs, ["submission_id"], name="ordinal")
    return numbered.select("ordinal", "submission_id", "received_at").orderBy("ordinal")


def zip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left fits by id ascending paired by position with right fits by id descending."""
    fits = table(spark, data_dir, "regression_fits")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    left = fits.select(F.col("fit_id").alias("left_fit_id"), "label").repartition(max(1, n // 2))
    right = fits.select(F.col("fit_id").alias("right_fit_id"), "fitted").repartition(n)
    pairs = zip_by_position(left, ["left_fit_id"], right, [F.col("right_fit_id").desc()])
    return pairs.select("position", "left_fit_id", "label", "right_fit_id", "fitted")


def dedupe_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per submission_id; rows logged twice are dropped."""
    return distinct_submissions(spark, data_dir)


def drop_nulls(spark: SparkSession, data_dir: str, columns=("text", "lang", "channel")) -> DataFrame:
    """Rows with no null in the given columns; repeated rows kept as they occur."""
    subs = table(spark, data_dir, "submissions")
    return subs.na.drop(subset=list(columns)).select("submission_id", "lang", "channel", "text")


def join_on_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classifier log rows joined to their labelled texts on text_id."""
    log = table(spark, data_dir, "prediction_log").select("eval_id", "text_id", "run_name", "prediction")
    texts = table(spark, data_dir, "training_texts").select("text_id", "text", "label")
    return log.join(texts, "text_id", "inner").select(
        "eval_id", "text_id", "run_name", "prediction", "text", "label"
    )


def project_for_model(df: DataFrame, renames: dict[str, str], keep: list[str]) -> DataFrame:
    """Rename inputs to the names a model expects and keep only ``keep``.

    A target name already present is dropped first, so applying the step twice
    gives the same columns.
    """
    out = df
    for src, dst in renames.items():
        if src in out.columns:
            if dst in out.columns and dst != src:
                out = out.drop(dst)
            out = out.withColumnRenamed(src, dst)
    return out.select(*keep)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows reduced to ``id`` and ``prediction``."""
    from textlens.plans.sentiment_jobs import analyze_sentiment

    scored = analyze_sentiment(spark, data_dir)
    renames = {"submission_id": "id", "sentiment": "prediction"}
    once = project_for_model(scored, renames, ["id", "prediction"])
    return project_for_model(once, renames, ["id", "prediction"])
