"""Checked reads, keyed upserts and count merges: refusals, quarantine and idempotence."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from textlens.operators.incremental import CountStore, KeyedTable
from textlens.operators.sentiment import FeatureSpec
from textlens.plans import io_jobs
from textlens.sources.files import write_user_parquet
from textlens.sources.schemas import SCHEMAS
from textlens.sources.tables import SchemaMismatch

T0 = dt.datetime(2026, 2, 1, 8, 0, 0)


def _submission(i, text, received_delta=5):
    return (i, "u", None, T0, T0 + dt.timedelta(seconds=received_delta), "web", "en", text)


def test_checked_read_refuses_a_drifted_file(spark, tmp_path):
    drifted = spark.createDataFrame([("1", "hello")], "submission_id string, text string")
    drifted.write.parquet(str(tmp_path / "submissions.parquet"))
    with pytest.raises(SchemaMismatch):
        io_jobs.read_submissions_checked(spark, str(tmp_path), output=str(tmp_path / "out"))


def test_checked_read_quarantines_with_first_reason(spark, tmp_path):
    rows = [
        _submission(1, "fine text"),
        _submission(2, None),
        _submission(3, " \t\r\n"),
        _submission(4, "x" * 1001, received_delta=-5),  # too long wins over clock skew
        _submission(5, "early", received_delta=-5),
        _submission(5, "early", received_delta=-5),  # an exact repeated row is kept
        _submission(6, "y" * 1000),
        _submission(7, ""),
    ]
    spark.createDataFrame(rows, SCHEMAS["submissions"]).write.parquet(str(tmp_path / "submissions.parquet"))
    out = str(tmp_path / "out")
    got = io_jobs.read_submissions_checked(spark, str(tmp_path), output=out)
    reasons = sorted((r["submission_id"], r["reason"]) for r in got.collect())
    assert reasons == [
        (1, None), (2, "no_text"), (3, "no_text"), (4, "too_long"), (5, "clock_skew"),
        (5, "clock_skew"), (6, None), (7, "no_text"),
    ]
    clean = spark.read.parquet(f"{out}/status=clean")
    quarantine = spark.read.parquet(f"{out}/status=quarantine")
    assert sorted(r["submission_id"] for r in clean.collect()) == [1, 6]
    assert quarantine.where(F.col("reason").isNull()).count() == 0 and quarantine.count() == 6


def test_keyed_table_keeps_latest_row_and_ignores_a_repeated_batch(spark, tmp_path):
    schema = "submission_id bigint, received_at timestamp_ntz, score double"
    day1 = spark.createDataFrame([(1, T0, 1.0), (2, T0, 2.0)], schema)
    day2 = spark.createDataFrame([(2, T0 + dt.timedelta(days=1), -2.0), (3, T0, 3.0)], schema)
    table = KeyedTable(spark, str(tmp_path / "t"), key="submission_id", order_col="received_at")
    table.merge(day1, "2026-02-01")
    table.merge(day2, "2026-02-02")
    first = sorted(tuple(r) for r in table.read().select("submission_id", "score").collect())
    table.merge(day1, "2026-02-01")
    again = sorted(tuple(r) for r in table.read().select("submission_id", "score").collect())
    assert first == again == [(1, 1.0), (2, -2.0), (3, 3.0)]


def test_count_store_counts_a_text_once(spark, tmp_path):
    schema = "text_id bigint, text string, label string"
    old = spark.createDataFrame([(1, "good film", "POS"), (2, "bad film", "NEG")], schema)
    new = spark.createDataFrame([(3, "good good", "POS"), (3, "good good", "POS"), (4, None, "NEG")], schema)
    store = CountStore(spark, str(tmp_path / "store"), FeatureSpec(max_n=1))
    assert store.merge(old) == 2
    assert store.merge(new) == 1
    assert store.merge(new) == 0
    counts = {r["feature"]: (r["pos"], r["neg"]) for r in store.counts().collect()}
    assert counts["good"] == (2, 0) and counts["film"] == (1, 1) and counts["bad"] == (0, 1)


@pytest.mark.parametrize(
    "user,name,table_name",
    [("analyst7", "eval_log", "ANALYST7EVAL_LOG"), (None, "eval_log", "EVAL_LOG"), ("", "x", "X")],
)
def test_user_parquet_name_and_overwrite(spark, tmp_path, user, name, table_name):
    location = str(tmp_path / "sink") + "/"
    first = spark.createDataFrame([(1,), (2,)], "v int")
    got_name, path = write_user_parquet(first, location, user, name)
    assert got_name == table_name and path == f"{str(tmp_path / 'sink')}/{table_name}.parquet"
    write_user_parquet(spark.createDataFrame([(3,)], "v int"), location, user, name)
    assert [r["v"] for r in spark.read.parquet(path).collect()] == [3]


def test_parquet_sink_reports_rows_written(spark, sf001, tmp_path):
    out = io_jobs.parquet_sink(spark, sf001, location=str(tmp_path)).collect()
    assert len(out) == 1 and out[0]["name"] == "ANALYST7EVAL_LOG"
    assert out[0]["path"] == f"{tmp_path}/ANALYST7EVAL_LOG.parquet"
    written = spark.read.parquet(out[0]["path"])
    source = spark.read.parquet(f"{sf001}/prediction_log.parquet")
    assert out[0]["rows"] == source.count() == written.count()
    assert sorted(written.collect()) == sorted(source.collect())
