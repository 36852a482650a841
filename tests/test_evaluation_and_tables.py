"""Reports, diagnostics, encoders, ordinals and file round trips on small built tables."""

from __future__ import annotations

import math
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from textlens.functions.porter import porter_stem
from textlens.functions.stats import normal_quantile
from textlens.operators import evaluation as E
from textlens.operators.features import LabelIndexer, assemble, sanitize_columns, split_part
from textlens.operators import ordinals
from textlens.operators.ordinals import top_k, with_ordinal, zip_by_position
from textlens.sources import files


def test_classification_report(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (1, 0), (0, 0), (0, 0)], "label int, prediction int")
    rows = {r["class"]: r for r in E.classification_report(df, "label", "prediction", [0, 1]).collect()}
    assert rows["0"]["precision"] == pytest.approx(2 / 3) and rows["0"]["recall"] == 1
    assert rows["0"]["f1"] == pytest.approx(0.8) and rows["0"]["support"] == 2
    assert rows["1"]["precision"] == 1 and rows["1"]["recall"] == pytest.approx(2 / 3)
    assert rows["accuracy"]["f1"] == pytest.approx(0.8) and rows["accuracy"]["support"] == 5


def test_confusion_matrix_zero_fills(spark):
    df = spark.createDataFrame([("a", 1, 1), ("a", 1, 1), ("b", 0, 1)], "run string, label int, prediction int")
    rows = E.confusion_matrix(df, "label", "prediction", [0, 1], ["run"]).collect()
    assert len(rows) == 8
    got = {(r["run"], r["label"], r["prediction"]): r["n"] for r in rows}
    assert got[("a", 1, 1)] == 2 and got[("a", 0, 0)] == 0 and got[("b", 0, 1)] == 1


def test_scale_location_and_qq(spark):
    df = spark.createDataFrame([(1, 4.0, 3.0), (2, -9.0, -6.0), (3, 0.0, -2.0)], "id bigint, label double, fitted double")
    r = E.residuals()
    out = {x["id"]: x for x in df.select(
        "id", E.scaled_residual(r, F.col("label")).alias("s")
    ).withColumn("root", F.sqrt(F.abs("s"))).collect()}
    assert out[1]["s"] == pytest.approx(0.5) and out[1]["root"] == pytest.approx(0.707107, abs=1e-6)
    assert out[2]["s"] == pytest.approx(-1.0) and out[2]["root"] == pytest.approx(1.0)
    assert out[3]["s"] is None and out[3]["root"] is None
    res = df.select("id", r.alias("residual"))
    qq = sorted((x["rank"], x["theoretical"], x["observed"])
                for x in E.normal_qq(res, "residual", "id").collect())
    assert qq == [(1, -0.96742, -1.13389), (2, 0.0, 0.37796), (3, 0.96742, 0.75593)]


def test_normal_quantile_matches_python(spark):
    ps = [1e-12, 0.001, 0.02425, 0.1, 0.3, 0.5, 0.7, 0.97, 0.999999]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = [r["q"] for r in df.select(normal_quantile(F.col("p")).alias("q")).collect()]
    for p, q in zip(ps, got):
        assert q == pytest.approx(NormalDist().inv_cdf(p), rel=1e-12, abs=1e-12)


def test_label_indexer_roundtrip(spark, tmp_path):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, "c"), (4, "c"), (5, None)], "id bigint, v string")
    idx = LabelIndexer.fit(df, "v")
    idx.save(str(tmp_path / "ix"))
    enc = idx.transform(df, "i")
    assert [r["i"] for r in enc.orderBy("id").collect()] == [2.0, 1.0, 0.0, 0.0, 3.0]
    back = LabelIndexer.load(spark, str(tmp_path / "ix")).decode(enc, "i", "d")
    assert all(r["d"] == r["v"] for r in back.collect())
    oh = enc.select("id", idx.one_hot(F.col("i")).alias("o")).orderBy("id").collect()
    assert oh[0]["o"] == [0.0, 0.0, 1.0] and oh[4]["o"] == [0.0, 0.0, 0.0]


def test_assemble_skips_invalid(spark):
    df = spark.createDataFrame([(1.0, 2.0), (None, 1.0), (float("nan"), 1.0)], "a double, b double")
    vec, ok = assemble([F.col("a"), F.col("b")])
    assert [r["f"] for r in df.where(ok).select(vec.alias("f")).collect()] == [[1.0, 2.0]]


def test_sanitize_columns(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`unit price (eur)` int, `a b` int, a_b int")
    assert sanitize_columns(df).columns == ["unit_price__eur_", "a_b", "a_b_2"]


def test_ordinals_do_not_depend_on_partitioning(spark):
    rows = [(i % 7, 100 - i) for i in range(100)]
    a = spark.createDataFrame(rows, "g int, v int").repartition(1)
    b = spark.createDataFrame(rows, "g int, v int").repartition(4)
    oa = sorted(tuple(r) for r in with_ordinal(a, ["v"], name="o").collect())
    ob = sorted(tuple(r) for r in with_ordinal(b, ["v"], name="o").collect())
    assert oa == ob and sorted(r[2] for r in oa) == list(range(1, 101))
    grouped = with_ordinal(b, ["v"], partition_by=["g"], name="o").collect()
    for g in range(7):
        got = sorted((r["v"], r["o"]) for r in grouped if r["g"] == g)
        assert [o for _, o in got] == list(range(1, len(got) + 1))
    zipped = zip_by_position(a.select(F.col("v").alias("l")), ["l"], b.select(F.col("v").alias("r")), [F.col("r").desc()])
    assert zipped.count() == 100


@pytest.mark.parametrize("k", [1, 4, 7, 50])
def test_top_k_paths_agree(spark, monkeypatch, k):
    rows = [("b", 3), ("a", 3), ("c", 9), ("d", 1), ("e", 3), ("f", 0), ("g", 9)]
    df = spark.createDataFrame(rows, "term string, n long").repartition(3)
    order = [F.col("n").desc(), F.col("term").asc()]
    want = sorted(rows, key=lambda r: (-r[1], r[0]))[:k]
    want = [(t, n, i + 1) for i, (t, n) in enumerate(want)]
    small = top_k(df, order, k).select("term", "n", "rank").orderBy("rank").collect()
    monkeypatch.setattr(ordinals, "MAX_SINGLE_TASK_TOP_K", 0)
    spread = top_k(df, order, k).select("term", "n", "rank").orderBy("rank").collect()
    assert [tuple(r) for r in small] == want
    assert [tuple(r) for r in spread] == want


def test_ordinals_of_a_whole_table(spark):
    rows = [("b", 3), ("a", 3), ("c", 9), ("d", 1), ("e", 3), ("f", 0), ("g", 9)]
    df = spark.createDataFrame(rows, "term string, n long").repartition(3)
    want = [(t, n, i + 1) for i, (t, n) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))]
    ranked = with_ordinal(df, [F.col("n").desc(), F.col("term").asc()], name="rank")
    assert [tuple(r) for r in ranked.select("term", "n", "rank").orderBy("rank").collect()] == want


def test_split_is_stable(spark):
    df = spark.createDataFrame([(i,) for i in range(2000)], "id bigint")
    one = {r["id"]: r["p"] for r in df.select("id", split_part(F.col("id"), 0.8, 40).alias("p")).collect()}
    sub = df.where("id < 500").repartition(3)
    two = {r["id"]: r["p"] for r in sub.select("id", split_part(F.col("id"), 0.8, 40).alias("p")).collect()}
    assert all(one[k] == v for k, v in two.items())
    share = sum(v == "train" for v in one.values()) / len(one)
    assert abs(share - 0.8) < 3 / math.sqrt(len(one))


def test_porter_examples():
    pairs = {"caresses": "caress", "ponies": "poni", "agreed": "agre", "hopping": "hop",
             "relational": "relat", "generalizations": "gener", "oscillators": "oscil",
             "sky": "sky", "is": "is", "café": "café", "abc1": "abc1"}
    for word, stem in pairs.items():
        assert porter_stem(word) == stem


# Examples from Porter's 1980 paper for steps 1a to 1c, with their full-algorithm stems.
PORTER_STEP1_EXAMPLES = [
    ("caresses", "caress"), ("ponies", "poni"), ("ties", "ti"), ("caress", "caress"), ("cats", "cat"),
    ("feed", "feed"), ("agreed", "agre"), ("plastered", "plaster"), ("bled", "bled"),
    ("motoring", "motor"), ("sing", "sing"), ("conflated", "conflat"), ("troubled", "troubl"),
    ("sized", "size"), ("hopping", "hop"), ("tanned", "tan"), ("falling", "fall"), ("hissing", "hiss"),
    ("fizzed", "fizz"), ("failing", "fail"), ("filing", "file"), ("happy", "happi"), ("sky", "sky"),
]


@pytest.mark.parametrize("word,stem", PORTER_STEP1_EXAMPLES)
def test_porter_paper_examples(word, stem):
    assert porter_stem(word) == stem


def test_csv_round_trip(spark, tmp_path):
    # Made-up texts with quotes, commas, line breaks and blanks for the round trip.
    rows = [(1, 'a "quoted", text', 0.5), (2, "line\nbreak", None), (3, "  lead", -1.0), (4, "", 2.0), (5, None, 1e-7)]
    df = spark.createDataFrame(rows, "id bigint, text string, score double").withColumn("arr", F.array(F.lit("x")))
    path = str(tmp_path / "csv")
    flat = files.write_csv(df, path)
    back = files.read_csv(spark, path, flat.schema)
    assert sorted(back.collect()) == sorted(df.drop("arr").collect())


def test_json_round_trip(spark, tmp_path):
    rows = [(1, 'quote " and ü\nnewline', None)]
    df = spark.createDataFrame(rows, "id bigint, text string, lang string").withColumn(
        "ts", F.lit("2026-01-02 03:04:05.123456").cast("timestamp_ntz")
    )
    path = str(tmp_path / "js")
    files.write_json(df, path)
    files.write_json(df, path, mode="append")
    back = files.read_json(spark, path, df.schema)
    assert back.collect() == df.collect() * 2
