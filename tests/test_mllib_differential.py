"""Token, stop-word, n-gram and IDF jobs against Spark MLlib's stages at sf0.01."""

from __future__ import annotations

import pytest
from pyspark.ml.feature import IDF, CountVectorizerModel, NGram, RegexTokenizer, StopWordsRemover
from pyspark.sql import functions as F

from textlens.operators.lexicon import StopWords
from textlens.plans import text_jobs
from textlens.plans.common import distinct_submissions, table


@pytest.fixture(scope="module")
def texts(spark, sf001):
    return distinct_submissions(spark, sf001, "text").where(F.col("text").isNotNull()).cache()


@pytest.fixture(scope="module")
def mllib_tokens(texts):
    tokenizer = RegexTokenizer(inputCol="text", outputCol="tokens", pattern="[a-z0-9_]+", gaps=False)
    return tokenizer.transform(texts).select("submission_id", "tokens").cache()


def _by_id(df, col):
    return {r["submission_id"]: r[col] for r in df.collect()}


def test_tokens_equal_regex_tokenizer(spark, sf001, mllib_tokens):
    ours = _by_id(text_jobs.tokenize(spark, sf001).where(F.col("tokens").isNotNull()), "tokens")
    assert ours == _by_id(mllib_tokens, "tokens")


def test_stop_words_equal_stop_words_remover(spark, sf001, mllib_tokens):
    words = StopWords.load(table(spark, sf001, "word_lists"), "stop", "en").by_lang[None]
    remover = StopWordsRemover(inputCol="tokens", outputCol="content", stopWords=words, caseSensitive=False)
    theirs = _by_id(remover.transform(mllib_tokens), "content")
    ours = _by_id(text_jobs.remove_stop_words(spark, sf001).where(F.col("content").isNotNull()), "content")
    assert ours == theirs


def test_trigrams_equal_ngram_stage(spark, sf001, mllib_tokens):
    theirs = _by_id(NGram(n=3, inputCol="tokens", outputCol="grams").transform(mllib_tokens), "grams")
    ours = _by_id(text_jobs.ngrams(spark, sf001).where(F.col("grams").isNotNull()), "grams")
    assert ours == theirs


def test_tf_idf_weights_equal_idf_stage(spark, sf001):
    ours = text_jobs.tf_idf(spark, sf001).collect()
    idf_ours = {r["term"]: r["tfidf"] / r["tf"] for r in ours}
    vocabulary = sorted(idf_ours)
    docs = text_jobs.remove_stop_words(spark, sf001).where(F.col("content").isNotNull())
    counts = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="content", outputCol="tf").transform(docs)
    idf = IDF(inputCol="tf", outputCol="w", minDocFreq=5).fit(counts).idf.toArray()
    for term, weight in zip(vocabulary, idf):
        assert idf_ours[term] == pytest.approx(float(weight), rel=1e-12, abs=1e-12), term
