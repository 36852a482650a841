"""Judging labels, runs and recommendations. All texts and reviews here are made up for the tests."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from textlens.functions.stats import toss_chance
from textlens.operators.label_review import scores_by_others
from textlens.operators.sentiment import FeatureSpec, SentimentModel, feature_counts
from textlens.plans import learning_jobs

TEXTS = [
    (1, "good fine day", "POS"), (2, "good fine film", "POS"), (3, "bad poor film", "NEG"), (4, "bad poor day", "POS"),
    (5, "good bad day", "NEG"), (6, "alone", "NEG"), (7, "", "POS"), (8, "not good film", "NEG"), (9, "good fine day", "POS"),
]


def judged(spark, rows):
    docs = spark.createDataFrame(rows, "text_id long, text string, label string")
    docs = docs.withColumn("label", F.when(F.col("label") == "POS", "positive").otherwise("negative"))
    spec = FeatureSpec()
    return {r.text_id: r for r in scores_by_others(docs, feature_counts(docs, spec, "text", "label", ["text_id"]), spec).collect()}


def test_scores_by_others_equal_models_trained_without_the_text(spark, tmp_path):
    found = judged(spark, TEXTS)
    assert sorted(found) == [t[0] for t in TEXTS]
    for one in TEXTS[:8]:
        others = spark.createDataFrame([t for t in TEXTS if t != one], "text_id long, text string, label string")
        model = SentimentModel.train(others, work_path=str(tmp_path / str(one[0])))
        expected = model.score_texts(spark, [one[1]]).first()
        assert found[one[0]].score == pytest.approx(expected.score, abs=1e-9)
        assert found[one[0]].sentiment == expected.sentiment
    assert found[6].sentiment == found[7].sentiment == "na"
    assert found[4].sentiment == "negative"  # labelled positive
    turned = judged(spark, [(k, text, "NEG" if k == 1 else label) for k, text, label in TEXTS])
    assert turned[1].score == found[1].score


def test_toss_chance():
    for a, b in [(0, 0), (3, 3), (0, 1), (0, 5), (2, 9), (30, 17), (400, 470)]:
        n, few = a + b, min(a, b)
        tail = sum(math.comb(n, k) for k in range(few + 1)) / 2**n
        assert toss_chance(a, b) == pytest.approx(min(1.0, 2 * tail), rel=1e-9)
    assert toss_chance(500_000_000, 500_040_000) == pytest.approx(math.erfc(40_000 / math.sqrt(2 * 1_000_040_000)), rel=1e-3)


def test_recommendations(spark, tmp_path):
    rows = [
        (k, "Toys" if k % 3 else "Books", "north", "web", None, k % 5 + 1, float("nan") if k == 7 else 9.5, k, 100,
         None if k % 10 == 0 else "yes" if k % 5 > 1 else "no")
        for k in range(600)
    ]
    schema = ("record_id long, product_category string, store_region string, device string, verified boolean, stars int, "
              "price_eur double, helpful_votes long, review_chars int, recommend string")
    folder = str(tmp_path / "data")
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/review_facts.parquet")
    found = learning_jobs.predict_recommendation(spark, folder, str(tmp_path / "out")).collect()
    assert {r.record_id for r in found if r.part == "new"} == set(range(0, 600, 10))
    tested = [r for r in found if r.part == "test"]
    assert 60 < len(tested) < 160 and all(r.record_id != 7 for r in found)
    assert sum(r.recommend == r.prediction for r in tested) > 0.95 * len(tested)
    assert all(0.5 <= r.probability <= 1 for r in found)
    importance = {r.feature: r.importance for r in spark.read.parquet(str(tmp_path / "out" / "importance")).collect()}
    assert max(importance, key=importance.get) == "stars" and importance["price_eur"] == 0
    report = {r["class"]: r for r in spark.read.parquet(str(tmp_path / "out" / "report")).collect()}
    assert report["yes"].support + report["no"].support == len(tested)
