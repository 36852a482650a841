"""Streaming query jobs over the submissions table, run to completion."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from textlens.plans.common import sentiment_model
from textlens.session import work_dir
from textlens.sources.tables import table_path
from textlens.streaming import scoring

# DuckDB reference SQL for the final results of the streaming jobs, which
# must equal the batch results over the whole table.
_SCORING_SQL = (Path(__file__).parent.parent / "plans" / "sql" / "analyze_sentiment.sql").read_text()
_SCORED_SQL = f"""WITH scored AS (
  SELECT DISTINCT submission_id, score, sentiment FROM (
{_SCORING_SQL}
)),
subs AS (SELECT DISTINCT submission_id, user_handle, submitted_at, received_at, text FROM submissions),
d AS (SELECT * FROM subs JOIN scored USING (submission_id))"""

SCORE_STREAM_SQL = f"""{_SCORED_SQL}
SELECT submission_id, received_at, score, sentiment,
       CASE WHEN text IS NULL THEN 'no_text' ELSE 'ok' END AS status
FROM d"""

STREAM_DEDUPE_SUBMISSIONS_SQL = """SELECT DISTINCT submission_id, user_handle, submitted_at, received_at, text
FROM submissions"""

SENTIMENT_BY_USER_HOUR_SQL = f"""{_SCORED_SQL}
SELECT lower(trim(user_handle)) AS user, date_trunc('hour', submitted_at) AS hour, count(*) AS n_total,
       count(*) FILTER (WHERE sentiment = 'positive') AS n_positive,
       count(*) FILTER (WHERE sentiment = 'negative') AS n_negative,
       count(*) FILTER (WHERE sentiment = 'na') AS n_na,
       count(*) FILTER (WHERE received_at > submitted_at + INTERVAL 1 HOUR) AS n_late
FROM d GROUP BY 1, 2"""

REFERENCE_SQL = {
    "score_stream": SCORE_STREAM_SQL,
    "stream_dedupe_submissions": STREAM_DEDUPE_SUBMISSIONS_SQL,
    "sentiment_by_user_hour": SENTIMENT_BY_USER_HOUR_SQL,
}


def _source(data_dir: str, source: str | None) -> tuple[str, str | None]:
    """Folder and file-name filter for streaming the submissions table.

    A table stored as a single Parquet file is streamed from its folder with
    a name filter; a table stored as a folder is streamed as is.
    """
    if source is not None:
        return source, None
    path = table_path(data_dir, "submissions")
    if "://" not in path and os.path.isfile(path):
        return os.path.dirname(path), os.path.basename(path)
    return path, None


def score_stream(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Score the submissions stream to completion and return one row per submission."""
    model = sentiment_model(spark, data_dir)
    root = work_dir(spark, "score-stream")
    folder, glob = _source(data_dir, source)
    scoring.score_stream(spark, model, folder, f"{root}/out", f"{root}/checkpoint", glob=glob)
    return scoring.read_scored(spark, f"{root}/out")


def stream_dedupe_submissions(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """De-duplicate the submissions stream and return what was emitted."""
    root = work_dir(spark, "dedupe-stream")
    folder, glob = _source(data_dir, source)
    scoring.dedupe_stream(spark, folder, f"{root}/out", f"{root}/checkpoint", glob=glob)
    return spark.read.parquet(f"{root}/out")


def sentiment_by_user_hour(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Streaming per-user, per-hour sentiment counts, returned after the stream completes."""
    model = sentiment_model(spark, data_dir)
    root = work_dir(spark, "user-hour-stream")
    folder, glob = _source(data_dir, source)
    scoring.user_hour_counts(spark, model, folder, f"{root}/out", f"{root}/checkpoint", glob=glob)
    return scoring.read_user_hour_counts(spark, f"{root}/out")
