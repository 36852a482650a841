"""Query jobs that write and read files: sinks, exports and checked reads."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.sources import files
from textlens.sources.schemas import SUBMISSIONS, TRAINING_TEXTS
from textlens.plans.common import table
from textlens.session import work_dir

MAX_TEXT_CHARS = 1000

# DuckDB reference SQL for the sinks whose read-back rows are scored rows.
_SCORING_SQL = (Path(__file__).parent / "sql" / "analyze_sentiment.sql").read_text()
TEXT_SINK_SQL = f"""SELECT CAST(submission_id AS VARCHAR) || chr(9) || coalesce(sentiment, '') AS line,
       2 * count(*) AS n
FROM (
{_SCORING_SQL}
) GROUP BY 1"""
EXPORT_SCORED_CSV_SQL = f"""SELECT submission_id, user_handle, submitted_at, lang, text, score, sentiment FROM (
{_SCORING_SQL}
)"""
REFERENCE_SQL = {"text_sink": TEXT_SINK_SQL, "export_scored_csv": EXPORT_SCORED_CSV_SQL}


def parquet_sink(
    spark: SparkSession, data_dir: str, location: str | None = None,
    user: str | None = "analyst7", name: str = "eval_log",
) -> DataFrame:
    """Write the classifier log under a per-user name and report where it went."""
    log = table(spark, data_dir, "prediction_log")
    table_name, path = files.write_user_parquet(log, location or work_dir(spark, "sink"), user, name)
    rows = spark.read.parquet(path).count()
    return spark.createDataFrame([(table_name, path, rows)], "name string, path string, rows bigint")


def json_sink(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write labelled texts as JSON (overwrite, then append) and read them back."""
    texts = table(spark, data_dir, "training_texts")
    path = folder or work_dir(spark, "json-sink")
    files.write_json(texts, path, mode="overwrite")
    files.write_json(texts, path, mode="append")
    return files.read_json(spark, path, TRAINING_TEXTS)


def json_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read multi-line JSON submission documents with the declared schema."""
    return files.read_json(spark, path, SUBMISSIONS, multi_line=True)


def line_counts(spark: SparkSession, path: str) -> DataFrame:
    """Distinct lines of a text folder with how often each occurs."""
    return files.read_lines(spark, path).groupBy(F.col("value").alias("line")).agg(
        F.count(F.lit(1)).alias("n")
    )


def text_sink(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Append ``submission_id<TAB>sentiment`` lines twice and count the lines read back."""
    from textlens.plans.sentiment_jobs import analyze_sentiment

    scored = analyze_sentiment(spark, data_dir)
    value = F.concat_ws("\t", F.col("submission_id").cast("string"), F.coalesce("sentiment", F.lit("")))
    path = folder or work_dir(spark, "text-sink")
    files.append_lines(value, scored, path)
    files.append_lines(value, scored, path)
    return line_counts(spark, path)


def export_scored_csv(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Export scored rows as CSV with a header, nested columns dropped, and read them back."""
    from textlens.functions.text import word_tokens
    from textlens.plans.sentiment_jobs import analyze_sentiment

    scored = analyze_sentiment(spark, data_dir).withColumn("tokens", word_tokens(F.col("text")))
    path = folder or work_dir(spark, "csv-export")
    flat = files.write_csv(scored, path)
    return files.read_csv(spark, path, flat.schema)


def quarantine_reason(text: str = "text") -> F.Column:
    t = F.col(text)
    return (
        F.when(t.isNull() | t.rlike(r"^[ \t\r\n]*$"), F.lit("no_text"))
        .when(F.char_length(t) > MAX_TEXT_CHARS, F.lit("too_long"))
        .when(F.col("received_at") < F.col("submitted_at"), F.lit("clock_skew"))
    )


def read_submissions_checked(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate raw submissions, quarantine bad rows with a reason and keep the good ones.

    Files whose stored schema differs from the declared one are refused.
    """
    path = f"{data_dir.rstrip('/')}/submissions.parquet"
    raw = files.read_checked(spark, path, SUBMISSIONS)
    checked = raw.select(
        "submission_id", "user_handle", "submitted_at", "received_at", "text",
        quarantine_reason().alias("reason"),
    )
    root = output or work_dir(spark, "checked-submissions")
    # One scan writes both tables: status=quarantine holds bad rows, status=clean good ones.
    status = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    checked.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(root)
    return read_checked_output(spark, root)


def read_checked_output(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined and clean rows of a checked read, back as one table."""
    return spark.read.parquet(root).drop("status").select(
        "submission_id", "user_handle", "submitted_at", "received_at", "text", "reason"
    )
