"""Streaming jobs resume from their checkpoint and end equal to the batch result."""

from __future__ import annotations

from pyspark.sql import functions as F

from textlens.operators.sentiment import SentimentModel
from textlens.sources.schemas import SUBMISSIONS
from textlens.streaming import scoring


def _write_parts(spark, rows, folder, parts):
    df = spark.createDataFrame(rows, SUBMISSIONS)
    for i, part in enumerate(parts):
        df.where(F.col("submission_id").isin(part)).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/part-{i:03d}"
        )


def _rows():
    import datetime as dt

    base = dt.datetime(2026, 1, 1, 12, 0, 0)
    texts = ["good fun", "not good", None, "bad film", "great", "zzz"]
    rows = []
    for i, t in enumerate(texts, start=1):
        ts = base + dt.timedelta(minutes=i)
        rows.append((i, f" User{i % 2} ", None, ts - dt.timedelta(hours=2 * (i == 4)), ts, "web", "en", t))
    rows.append(rows[0])  # a request logged twice
    return rows


def test_score_stream_restart_equals_batch(spark, tmp_path):
    texts = spark.createDataFrame(
        [(1, "good fun", "POS"), (2, "great", "POS"), (3, "bad film", "NEG"), (4, "not good", "NEG")],
        "text_id bigint, text string, label string",
    )
    model = SentimentModel.train(texts, work_path=str(tmp_path / "m"), max_n=1, min_count=1)
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    rows = _rows()
    _write_parts(spark, rows, src, [[1, 2]])
    scoring.score_stream(spark, model, src + "/*", out, ck)
    _write_parts(spark, rows, src, [[1, 2], [3, 4, 1], [5, 6]])
    scoring.score_stream(spark, model, src + "/*", out, ck)
    scoring.score_stream(spark, model, src + "/*", out, ck)
    streamed = sorted(
        (r["submission_id"], r["score"], r["sentiment"], r["status"]) for r in scoring.read_scored(spark, out).collect()
    )
    batch = model.score(spark.createDataFrame(rows, SUBMISSIONS).dropDuplicates(["submission_id"]), "submission_id")
    expected = sorted(
        (r["submission_id"], r["score"], r["sentiment"], "no_text" if r["text"] is None else "ok")
        for r in batch.collect()
    )
    assert streamed == expected


def test_user_hour_counts_count_late_rows_once(spark, tmp_path):
    texts = spark.createDataFrame([(1, "good", "POS"), (2, "bad", "NEG")], "text_id bigint, text string, label string")
    model = SentimentModel.train(texts, work_path=str(tmp_path / "m"), max_n=1, min_count=1)
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    rows = _rows()
    _write_parts(spark, rows, src, [[1, 2, 3], [4, 5, 6]])
    scoring.user_hour_counts(spark, model, src + "/*", out, ck, files_per_batch=1)
    scoring.user_hour_counts(spark, model, src + "/*", out, ck, files_per_batch=1)
    got = scoring.read_user_hour_counts(spark, out).agg(
        F.sum("n_total"), F.sum("n_late")
    ).first()
    assert tuple(got) == (6, 1)


def test_dedupe_keeps_first_arrivals_from_files_out_of_order(spark, tmp_path):
    import datetime as dt

    src, out, ck = (str(tmp_path / name) for name in ("src", "out", "ck"))
    start = dt.datetime(2026, 1, 1)
    for days in ((9, 10), (1, 2, 9), (5, 10, 3)):  # made-up requests, one a day
        rows = [(d, "u", None, start + dt.timedelta(days=d), start + dt.timedelta(days=d), "web", "en", "t") for d in days]
        spark.createDataFrame(rows, SUBMISSIONS).coalesce(1).write.mode("append").parquet(src)
        scoring.dedupe_stream(spark, src, out, ck, files_per_batch=1)
    assert sorted(r.submission_id for r in spark.read.parquet(out).collect()) == [1, 2, 3, 5, 9, 10]
