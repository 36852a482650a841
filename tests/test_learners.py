"""Learners, clause-aware features and aspects on small tables. All texts and numbers are made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import functions as F

from textlens.functions.annotations import split_sentences
from textlens.functions.text import letter_tokens_by_clause, mark_negation_by_clause
from textlens.operators.learners import ColumnEncoder, LeastSquares, fit_rising_curve
from textlens.operators.sentiment import SentimentModel
from textlens.plans import learning_jobs


def test_least_squares_with_dependent_columns(spark, tmp_path):
    rng = np.random.default_rng(3)
    kind = rng.integers(0, 3, 400)
    table = np.column_stack([rng.normal(size=400) * 1e6 + 1e7, np.eye(3)[kind], np.full(400, 5.0), rng.pareto(1, 400)])
    table = np.column_stack([table, table[:, 0] * 2 - table[:, 5]])
    target = 3 + kind + 1e-6 * table[:, 0] + rng.normal(size=400)
    rows = [(k, x.tolist(), float(y)) for k, (x, y) in enumerate(zip(table, target))]
    data = spark.createDataFrame(rows, "id int, features array<double>, label double").repartition(5)
    LeastSquares.fit(data).save(spark, str(tmp_path / "fit"))
    found = data.select("id", LeastSquares.load(spark, str(tmp_path / "fit")).fitted(F.col("features")).alias("y")).orderBy("id")
    full = np.column_stack([np.ones(400), table])
    full = (full - np.where(np.arange(8) > 0, full.mean(0), 0)) / np.maximum(full.std(0), 1)
    expected = full @ np.linalg.lstsq(full, target, rcond=1e-10)[0]
    assert np.abs(np.array([r.y for r in found.collect()]) - expected).max() < 1e-6
    one = spark.createDataFrame([([1.0, 2.0], 4.0)], "features array<double>, label double")
    assert one.select(LeastSquares.fit(one).fitted(F.col("features"))).first()[0] == 4.0
    assert LeastSquares.fit(one.where("false")) == LeastSquares(0.0, [])


def test_rising_curve(spark):
    rng = np.random.default_rng(5)
    score = np.round(rng.normal(size=300), 1)
    outcome = (rng.random(300) < 1 / (1 + np.exp(-score))).astype(float)
    points = spark.createDataFrame([(float(s), float(y)) for s, y in zip(score, outcome)], "score double, outcome double").repartition(4)
    # The curve at a score is the least over later ends of the greatest mean over earlier starts.
    levels = np.unique(score)
    mean = lambda a, b: outcome[(score >= a) & (score <= b)].mean()
    expected = [min(max(mean(a, b) for a in levels[levels <= x]) for b in levels[levels >= x]) for x in levels]
    asked = [(float(x),) for x in [-99.0, *levels, 99.0, (levels[3] + levels[4]) / 2]]
    model = fit_rising_curve(points, "score", "outcome")
    found = {r.score: r.probability for r in model.transform(spark.createDataFrame(asked, "score double")).collect()}
    wanted = [expected[0], *expected, expected[-1], (expected[3] + expected[4]) / 2]
    assert [found[x] for (x,) in asked] == pytest.approx(wanted)
    assert fit_rising_curve(points.where("false"), "score", "outcome") is None


def test_column_encoder(spark, tmp_path):
    rows = [("b", True, 1, "yes"), ("a", None, 2, "no"), ("b", False, 3, None), (None, True, 4, "no"), ("c", True, 5, "no")]
    data = spark.createDataFrame(rows, "colour string, sold boolean, size int, label string")
    for null_values in (False, True):
        ColumnEncoder.fit(data, ["colour", "sold"], ["size"], "label", null_values=null_values).save(spark, str(tmp_path / "encoder"))
        encoder = ColumnEncoder.load(spark, str(tmp_path / "encoder"))
        new = data.union(spark.createDataFrame([("unseen", True, 6, "maybe")], data.schema))
        found = {r.size: (r.features, r.label) for r in new.select("size", encoder.features().alias("features"), encoder.label_index().alias("label")).collect()}
        if null_values:
            assert encoder.names == ["colour=b", "colour=", "colour=a", "colour=c", "sold=true", "sold=", "sold=false", "size"]
            assert found[4][0] == [0, 1, 0, 0, 1, 0, 0, 4]
        else:
            assert encoder.names == ["colour=b", "colour=a", "colour=c", "sold=true", "sold=false", "size"]
            assert found == {1: ([1, 0, 0, 1, 0, 1], 1), 2: ([0, 1, 0, 0, 0, 2], 0), 3: ([1, 0, 0, 0, 1, 3], None), 4: ([0, 0, 0, 1, 0, 4], 0),
                             5: ([0, 0, 1, 1, 0, 5], 0), 6: ([0, 0, 0, 1, 0, 6], None)}


def test_saved_learners_apply_to_new_rows(spark, sf001, tmp_path):
    judged = {r.text_id: r for r in learning_jobs.train_text_classifier(spark, sf001, str(tmp_path / "texts")).collect()}
    model = PipelineModel.load(str(tmp_path / "texts/classifier"))
    assert len(model.stages[0].vocabulary) == 500
    new = model.transform(spark.createDataFrame([(["unheardof"],), ([],)], "terms array<string>")).select("term_weights", "prediction").collect()
    assert [r.term_weights.numNonzeros() for r in new] == [0, 0]
    assert spark.read.parquet(str(tmp_path / "texts/confusion_matrix")).agg(F.sum("n")).first()[0] == len(judged)
    report = {r["class"]: r for r in spark.read.parquet(str(tmp_path / "texts/report")).collect()}
    assert report["accuracy"].precision == pytest.approx(np.mean([r.label == r.prediction for r in judged.values()]))
    rows = learning_jobs.prepare_training_set(spark, sf001, str(tmp_path / "reviews"))
    tables = {part: spark.read.parquet(str(tmp_path / "reviews" / part)) for part in ("train", "test")}
    assert sum(t.count() for t in tables.values()) == rows.count()
    fitted = LogisticRegression(maxIter=3).fit(tables["train"])
    assert fitted.numFeatures == spark.read.parquet(str(tmp_path / "reviews/feature_names")).count()
    scored = learning_jobs.calibrate_scores(spark, sf001, str(tmp_path / "curve")).where("score is not null")
    again = IsotonicRegressionModel.load(str(tmp_path / "curve")).transform(scored.withColumnRenamed("probability", "before"))
    assert again.where("probability <> before or probability not between 0 and 1").count() == 0


def test_clauses(spark, tmp_path):
    texts = ["Good,bad", "don't like, good", "Not\r\nbad; not x: y! No\u0002t z?", "", None, "never ever"]
    data = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "text_id int, text string").withColumn("t", letter_tokens_by_clause("text"))
    marked = [r.m for r in data.select("text_id", mark_negation_by_clause("t").alias("m")).orderBy("text_id").collect()]
    assert marked == [["good", "bad"], ["dont", "not_like", "good"], ["not", "bad", "not", "not_x", "y", "not", "not_z"], [], None, ["never", "not_ever"]]
    labelled = spark.createDataFrame([(k, t, "POS" if k % 2 else "NEG") for k, t in enumerate(["not, good", "good", "not. good", "good now"])], "text_id int, text string, label string")
    SentimentModel.train(labelled, work_path=str(tmp_path / "work"), max_n=2, clauses=True).save(str(tmp_path / "model"))
    model = SentimentModel.load(spark, str(tmp_path / "model"))
    assert {(r.feature, r.pos, r.neg) for r in model.weights.collect()} == {("good", 2, 2), ("not", 0, 2), ("not good", 0, 2)}
    scores = [r.score for r in model.score_texts(spark, ["Not; GOOD", "not: good", "not good"]).orderBy("text_id").collect()]
    assert scores[0] == scores[1] != scores[2]


def test_sentences_after_contractions(spark):
    text = "I don't. Really. Plan b. is it o'no. Yes! 't. x"
    found = spark.createDataFrame([(text,)], "text string").select(split_sentences(F.col("text"))).first()[0]
    assert found == ["I don't.", "Really.", "Plan b. is it o'no.", "Yes!", "'t. x"]
