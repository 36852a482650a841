"""Hand fixtures for the text column functions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from textlens.functions import annotations as A
from textlens.functions import text as T
from textlens.functions.porter import porter_stem
from textlens.operators.lexicon import remove_words


def _one(spark, value, expr_fn, schema="t string"):
    df = spark.createDataFrame([(value,)], schema)
    return df.select(expr_fn(F.col("t")).alias("r")).first()["r"]


CLEAN_CASES = [
    ("Good,bad.Ugly", "GoodbadUgly", ["good", "bad", "ugly"]),
    ("I don't like it!", "I dont like it", ["i", "don", "t", "like", "it"]),
    ("line one\nline two", "line oneline two", ["line", "one", "line", "two"]),
    ("café 10/10 :)", "caf  ", ["caf", "10", "10"]),
    ("  A_b  c ", "  Ab  c ", ["a_b", "c"]),
    ("123", "", ["123"]),
    ("", "", []),
    (None, None, None),
]


@pytest.mark.parametrize("raw,clean,tokens", CLEAN_CASES)
def test_clean_and_tokenize(spark, raw, clean, tokens):
    assert _one(spark, raw, T.clean_text) == clean
    assert _one(spark, raw, T.word_tokens) == tokens


def test_clean_is_idempotent_and_never_grows(spark):
    df = spark.createDataFrame([("Ça va? Très bien!\t\r\n 😀",), ("a,b",), ("",)], "t string")
    once = df.select(T.clean_text(F.col("t")).alias("a"), T.clean_text_unicode(F.col("t")).alias("u"))
    twice = once.select(T.clean_text(F.col("a")).alias("a2"), T.clean_text_unicode(F.col("u")).alias("u2"), "a", "u")
    for r in twice.collect():
        assert r["a2"] == r["a"] and r["u2"] == r["u"]
    assert _one(spark, "Ça va", T.clean_text_unicode) == "Ça va"


def test_remove_words_keeps_order_and_repeats(spark):
    df = spark.createDataFrame([(["The", "not", "good", "good", "dont"],), ([],), (None,)], "t array<string>")
    got = [r["r"] for r in df.select(remove_words(F.col("t"), ["the", "not"]).alias("r")).collect()]
    assert got == [["good", "good", "dont"], [], None]


def test_ngrams(spark):
    df = spark.createDataFrame(
        [(["The", "not", "good", "good", "dont"],), (["x"],), ([],), (None,)], "t array<string>"
    )
    got = [r["r"] for r in df.select(T.ngrams(F.col("t"), 2).alias("r")).collect()]
    assert got == [["The not", "not good", "good good", "good dont"], [], [], None]
    tri = df.select(T.ngrams(F.col("t"), 3).alias("r")).first()["r"]
    assert tri == ["The not good", "not good good", "good good dont"]


def test_extended_grams_equal_direct_grams(spark):
    rows = [(["a", "b", "c", "d", "a", "b"],), (["a", "b"],), (["a"],), ([],), (None,)]
    df = spark.createDataFrame(rows, "t array<string>")
    t = F.col("t")
    g2 = T.extend_ngrams(t, t, 2)
    out = df.select(
        g2.alias("g2"), T.ngrams(t, 2).alias("n2"),
        T.extend_ngrams(g2, t, 3).alias("g3"), T.ngrams(t, 3).alias("n3"),
    ).collect()
    for r in out:
        assert r["g2"] == r["n2"] and r["g3"] == r["n3"]
    assert out[0]["g3"] == ["a b c", "b c d", "c d a", "d a b"]


def test_mark_negation(spark):
    df = spark.createDataFrame([(["not", "good", "not", "bad"],), ([],)], "t array<string>")
    got = [r["r"] for r in df.select(T.mark_negation(F.col("t")).alias("r")).collect()]
    assert got == [["not", "not_good", "not_not", "bad"], []]


def test_mark_negation_resets_per_clause(spark):
    text = "I don't like it, it is good. Never bad\nnot fun"
    got = _one(spark, text, T.mark_negation_in_text)
    assert got == ["i", "don't", "not_like", "not_it", "it", "is", "good", "never", "not_bad", "not", "not_fun"]
    assert _one(spark, None, T.mark_negation_in_text) is None
    assert _one(spark, "?!", T.mark_negation_in_text) == []


def test_normalize_tokens(spark):
    assert _one(spark, "a,b  c1d\tx!! 42", T.normalize_tokens) == ["ab", "cd", "x"]
    assert _one(spark, "  \t ", T.normalize_tokens) == []
    assert _one(spark, None, T.normalize_tokens) is None


def test_split_sentences(spark):
    text = "Dr. Smith came. He said no. Really?! Yes\r\nNew line. e.g. this J. Doe etc. end"
    got = _one(spark, text, A.split_sentences)
    assert got == ["Dr. Smith came.", "He said no. Really?!", "Yes", "New line.",
                   "e.g. this J. Doe etc. end"]
    assert _one(spark, "   ", A.split_sentences) == []


def test_annotations_offsets_cover_text(spark):
    text = "Héllo, wörld! don't 42x"
    df = spark.createDataFrame([(text,), ("",), (None,)], "t string")
    df = df.withColumn("p", A.pieces(F.col("t"))).withColumn("b", A.piece_offsets(F.col("p")))
    rows = df.select(
        A.document_annotation(F.col("t")).alias("d"), A.token_annotations(F.col("p"), F.col("b")).alias("k")
    ).collect()
    doc, toks = rows[0]["d"], rows[0]["k"]
    assert (doc["begin"], doc["end"], doc["result"]) == (0, len(text) - 1, text)
    results = [a["result"] for a in toks]
    assert results == ["Héllo", ",", "wörld", "!", "don't", "42x"]
    for a in toks:
        assert text[a["begin"]: a["end"] + 1] == a["result"]
    assert (rows[1]["d"]["begin"], rows[1]["d"]["end"], rows[1]["k"]) == (0, -1, [])
    assert rows[2]["d"] is None and rows[2]["k"] is None


def test_stem_of_a_long_run_of_y():
    assert porter_stem("y" * 12_500)[:3] == "yyy"
    assert [porter_stem(w) for w in ("syzygy", "toying", "enjoyed", "crying")] == ["syzygi", "toi", "enjoi", "cry"]
