"""The polarity model on the hand fixture: weights, scores, labels and persistence."""

from __future__ import annotations

import pytest

from textlens.operators.lexicon import Lemmatizer
from textlens.operators.sentiment import SentimentModel

TRAIN = [
    (1, "good fun", "POS"),
    (2, "good good film", "POS"),
    (3, "great", "POS"),
    (4, "bad film", "NEG"),
    (5, "not good", "NEG"),
    (5, "not good", "NEG"),  # an exact repeated row counts once
    (6, "ignored", "pos"),
    (7, None, "POS"),
]

WEIGHTS = {
    "good": 1.011601, "fun": 0.606136, "great": 0.606136, "film": -0.087011,
    "bad": -0.780159, "not": -0.780159, "not_good": -0.780159,
}


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    texts = spark.createDataFrame(TRAIN, "text_id bigint, text string, label string")
    work = str(tmp_path_factory.mktemp("model"))
    return SentimentModel.train(texts, work_path=work, max_n=1, min_count=1)


def test_weights(model):
    rows = {r["feature"]: r for r in model.weights.collect()}
    assert set(rows) == set(WEIGHTS)
    for f, w in WEIGHTS.items():
        assert rows[f]["weight"] == pytest.approx(w, abs=1e-6)
    assert (rows["good"]["pos"], rows["good"]["neg"]) == (2, 0)
    assert (rows["film"]["pos"], rows["film"]["neg"]) == (1, 1)


def test_scores_and_labels(spark, model):
    df = spark.createDataFrame(
        [(1, "Good film!"), (2, "not good"), (3, "zzz"), (4, ""), (5, None), (5, None), (6, "Good film!")],
        "id bigint, text string",
    )
    out = {r["id"]: r for r in model.score(df, "id").collect()}
    assert out[1]["score"] == pytest.approx(0.924590, abs=1e-6) and out[1]["sentiment"] == "positive"
    assert out[2]["score"] == pytest.approx(-1.560317, abs=1e-6) and out[2]["sentiment"] == "negative"
    assert out[3]["score"] == 0 and out[3]["sentiment"] == "na"
    assert out[4]["score"] == 0 and out[4]["sentiment"] == "na"
    assert out[5]["score"] is None and out[5]["sentiment"] is None
    assert model.score(df, "id").count() == 7


def test_score_literal_texts(spark, model):
    out = model.score_texts(spark, ["Good film!", None, "not good"]).orderBy("text_id").collect()
    assert [r["text_id"] for r in out] == [0, 1, 2]
    assert out[0]["text"] == "Good film!" and out[0]["sentiment"] == "positive"
    assert out[1]["text"] is None and out[1]["score"] is None and out[1]["sentiment"] is None
    assert out[2]["sentiment"] == "negative"


def test_copies_score_like_one_row(spark, model):
    df = spark.createDataFrame([(1, "good fun"), (1, "good fun"), (1, "good fun")], "id bigint, text string")
    rows = model.score(df, "id").collect()
    assert len(rows) == 3
    for r in rows:
        assert r["score"] == pytest.approx(1.011601 + 0.606136, abs=1e-6)


def test_save_load_scores_identically(spark, model, tmp_path):
    path = str(tmp_path / "m")
    model.save(path)
    model.save(path)
    again = SentimentModel.load(spark, path)
    df = spark.createDataFrame([(1, "good film"), (2, "not great"), (3, None)], "id bigint, text string")
    a = sorted(model.score(df, "id").collect())
    b = sorted(again.score(df, "id").collect())
    assert a == b


def test_lemmas_and_trigrams(spark, tmp_path):
    lemma_dict = spark.createDataFrame(
        [("films", "film", "NNS", 1), ("films", "filmz", "NNS", 2), ("was", "be", "VBD", 1),
         ("was", "aaa", "VBD", 2), ("was", "be", "VBD", 1)],
        "form string, lemma string, tag string, rank int",
    )
    lem = Lemmatizer.from_dictionary(lemma_dict)
    df = spark.createDataFrame([(["films", "was", "zzz"],), ([],), (None,)], "t array<string>")
    got = [r["r"] for r in df.select(lem.column(df["t"]).alias("r")).collect()]
    assert got == [["film", "be", "zzz"], [], None]


def test_join_path_lemmas_equal_shipped_ones(spark):
    lemma_dict = spark.createDataFrame(
        [("films", "film", "NNS", 1), ("was", "be", "VBD", 1), ("was", "aaa", "VBD", 2)],
        "form string, lemma string, tag string, rank int",
    )
    shipped = Lemmatizer.from_dictionary(lemma_dict)
    joined = Lemmatizer.from_dictionary(lemma_dict, max_entries=0)
    assert shipped.shipped and not joined.shipped
    rows = [
        (1, ["films", "was", "films"]),
        (1, ["films", "was", "films"]),  # exact copies share their key
        (1, ["films", "was", "films"]),
        (2, []),
        (3, None),
        (4, ["zzz", "was"]),
    ]
    df = spark.createDataFrame(rows, "id bigint, t array<string>").repartition(3)
    a = sorted((r["id"], r["l"]) for r in shipped.apply_frame(df, "t", "l", ["id"]).collect())
    b = sorted((r["id"], r["l"]) for r in joined.apply_frame(df, "t", "l", ["id"]).collect())
    assert a == b
    assert a[0] == (1, ["film", "be", "film"]) and len(a) == 6
    assert (2, []) in a and (3, None) in a
