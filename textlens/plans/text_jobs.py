"""Query jobs over submission texts: cleaning, tokens, annotations, term statistics."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.functions import annotations as A
from textlens.functions import text as T
from textlens.functions.arrow_helpers import make_string_mapper
from textlens.functions.porter import porter_stem
from textlens.operators.arrays import explode_array, posexplode_array
from textlens.operators.features import Vocabulary, document_frequency as doc_freq, term_counts_by_row
from textlens.operators.lexicon import StopWords, stem_tokens
from textlens.operators.spelling import correct_texts, find_typos, word_documents
from textlens.plans.common import distinct_submissions, lemmatizer, normalized_lang, stop_words, table
from textlens.session import materialize, work_dir

# Heavy hitters: a term is reported when its count reaches this share of all tokens.
HEAVY_HITTER_SHARE = 0.0045


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_submissions(spark, data_dir, "text")


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """ASCII-only and letter-only cleaned forms of each submission text."""
    return _texts(spark, data_dir).select(
        "submission_id",
        T.clean_text(F.col("text")).alias("clean"),
        T.clean_text_unicode(F.col("text")).alias("clean_unicode"),
    )


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case word tokens of each submission and their number."""
    return _texts(spark, data_dir).select(
        "submission_id", T.word_tokens(F.col("text")).alias("tokens")
    ).withColumn("n_tokens", F.size("tokens").cast("int"))


def normalize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank-separated pieces stripped to ASCII letters, empty ones dropped."""
    return _texts(spark, data_dir).select(
        "submission_id", T.normalize_tokens(F.col("text")).alias("normalized")
    )


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per sentence: submission id, 0-based position, trimmed sentence."""
    sentences = posexplode_array(
        _texts(spark, data_dir), A.split_sentences(F.col("text")), "sentence_no", "sentence",
        keep=["submission_id"],
    )
    return sentences.withColumn("sentence_no", F.col("sentence_no").cast("int"))


def annotate_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document and token annotations with code-point offsets."""
    subs = _texts(spark, data_dir).withColumn("_pieces", A.pieces(F.col("text")))
    subs = subs.withColumn("_begins", A.piece_offsets(F.col("_pieces")))
    return subs.select(
        "submission_id",
        A.document_annotation(F.col("text")).alias("document"),
        A.token_annotations(F.col("_pieces"), F.col("_begins")).alias("tokens"),
    )


def finish_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain strings out of the annotations; no struct column remains."""
    ann = annotate_tokens(spark, data_dir)
    return ann.select(
        "submission_id",
        F.col("document.result").alias("document"),
        A.annotation_results(F.col("tokens")).alias("tokens"),
    )


def lemmatize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each token replaced by its dictionary lemma; order and length kept."""
    lem = lemmatizer(spark, data_dir)
    tok = _texts(spark, data_dir).select("submission_id", T.word_tokens(F.col("text")).alias("tokens"))
    return lem.apply_frame(tok, "tokens", "lemmas", ["submission_id"]).select("submission_id", "lemmas")


def join_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each submission's lemmas joined back into one space-separated string."""
    return lemmatize(spark, data_dir).select("submission_id", T.join_tokens(F.col("lemmas")).alias("joined"))


def annotate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned text with document, token and lemma annotations (the scoring path's document step)."""
    lem = lemmatizer(spark, data_dir)
    subs = _texts(spark, data_dir).withColumn("cleaned", T.clean_text(F.col("text")))
    subs = subs.withColumn("_pieces", A.pieces(F.col("cleaned")))
    subs = subs.withColumn("_begins", A.piece_offsets(F.col("_pieces")))
    subs = subs.select(
        "submission_id",
        "cleaned",
        A.document_annotation(F.col("cleaned")).alias("document"),
        A.token_annotations(F.col("_pieces"), F.col("_begins")).alias("tokens"),
    )
    subs = subs.withColumn(
        "_lower", F.transform(A.annotation_results(F.col("tokens")), lambda t: F.lower(t))
    )
    subs = lem.apply_frame(subs, "_lower", "_lemmas", ["submission_id"])
    return subs.select(
        "submission_id", "cleaned", "document", "tokens",
        A.relabel(F.col("tokens"), F.col("_lemmas")).alias("lemmas"),
    )


def preprocess_chain(spark: SparkSession, data_dir: str, drop_stop: bool = False) -> DataFrame:
    """Sentences, tokens, stems, letters-only normalization, optional stop words, flat array."""
    subs = _texts(spark, data_dir)
    per_sentence = F.transform(
        A.split_sentences(F.col("text")),
        lambda s: F.filter(
            F.regexp_extract_all(s, F.lit(A.PIECE), 0),
            lambda p: ~p.rlike(r"^\p{IsWhite_Space}+$"),
        ),
    )
    subs = subs.withColumn("_tokens", F.transform(F.flatten(per_sentence), lambda t: F.lower(t)))
    subs = subs.withColumn("_stems", stem_tokens(F.col("_tokens")))
    letters = F.filter(
        F.transform(F.col("_stems"), lambda t: F.regexp_replace(t, r"[^A-Za-z]", "")),
        lambda t: t != F.lit(""),
    )
    subs = subs.withColumn("final", F.coalesce(letters, F.array().cast("array<string>")))
    if drop_stop:
        subs = stop_words(spark, data_dir).remove(subs, "final", "final", ["submission_id"])
    return subs.select("submission_id", "final")


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens without English stop words, order and repeats kept."""
    tok = _texts(spark, data_dir).select("submission_id", T.word_tokens(F.col("text")).alias("tokens"))
    content = stop_words(spark, data_dir).remove(tok, "tokens", "content", ["submission_id"])
    return content.select("submission_id", "content")


def remove_custom_stop_words(spark: SparkSession, data_dir: str, list_name: str = "stop") -> DataFrame:
    """Stop words chosen per row by its language from a named list; ``lang`` is trimmed and lower-cased."""
    words = StopWords.load(table(spark, data_dir, "word_lists"), list_name)
    tok = distinct_submissions(spark, data_dir, "lang", "text").select(
        "submission_id", F.lower(F.trim(F.col("lang"))).alias("lang"), T.word_tokens(F.col("text")).alias("tokens")
    )
    content = words.remove(tok, "tokens", "content", ["submission_id"], "lang")
    return content.select("submission_id", "lang", "content")


def ngrams(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Word n-grams of each submission's tokens."""
    tok = _texts(spark, data_dir).select("submission_id", T.word_tokens(F.col("text")).alias("tokens"))
    return tok.select("submission_id", T.ngrams(F.col("tokens"), n).alias("grams"))


def stem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-to-stem table over the whole vocabulary, with document counts."""
    vocab = (
        explode_array(_texts(spark, data_dir), F.array_distinct(T.word_tokens(F.col("text"))), "token")
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("n_docs"))
    )
    stemmer = make_string_mapper(porter_stem)
    return vocab.select("token", stemmer(F.col("token")).alias("stem"), "n_docs")


def correct_misspellings(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Each submission with its misspelled words corrected, so that a model knows them again.

    A rare word that is in no dictionary or word list gives way to a word one edit away
    that 50 times as many texts hold. Writes the misspelled words with their corrections
    under ``output_path``.
    """
    path = output_path or work_dir(spark, "typos")
    texts = _texts(spark, data_dir)
    lemmas, lists = table(spark, data_dir, "lemma_dict"), table(spark, data_dir, "word_lists")
    known = lemmas.select(F.explode(F.array("form", "lemma")).alias("word")).union(lists.select(F.trim("word")))
    known = known.select(F.lower("word").alias("word")).distinct()
    find_typos(materialize(word_documents(texts)), known).write.mode("overwrite").parquet(path)
    corrected = correct_texts(texts, spark.read.parquet(path), "submission_id")
    return corrected.select("submission_id", "corrected", "n_corrected")


def preprocess_texts(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the token table: clean text, tokens, content, bigrams and lemmas."""
    lem = lemmatizer(spark, data_dir)
    subs = _texts(spark, data_dir).select(
        "submission_id",
        T.clean_text(F.col("text")).alias("clean"),
        T.word_tokens(F.col("text")).alias("tokens"),
    )
    subs = stop_words(spark, data_dir).remove(subs, "tokens", "content", ["submission_id"])
    subs = subs.withColumn("bigrams", T.ngrams(F.col("content"), 2))
    subs = lem.apply_frame(subs, "content", "lemmas", ["submission_id"])
    path = output_path or work_dir(spark, "token-table")
    subs.select("submission_id", "clean", "tokens", "content", "bigrams", "lemmas").write.mode(
        "overwrite"
    ).parquet(path)
    return spark.read.parquet(path)


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each content term per submission."""
    return term_counts_by_row(remove_stop_words(spark, data_dir), "submission_id", "content")


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of submissions whose content holds each term."""
    return doc_freq(remove_stop_words(spark, data_dir), "submission_id", "content")


def count_vectorize(
    spark: SparkSession, data_dir: str, k: int = 262_144, vocabulary_path: str | None = None
) -> DataFrame:
    """Fit and save a frequency-ordered vocabulary, then count its terms per submission.

    The per-submission term counts are computed once and checkpointed; the
    vocabulary is fitted from their totals and applied to them.
    """
    tok = _texts(spark, data_dir).select("submission_id", T.word_tokens(F.col("text")).alias("tokens"))
    tf = materialize(term_counts_by_row(tok.where(F.col("tokens").isNotNull()), "submission_id", "tokens"))
    path = vocabulary_path or work_dir(spark, "vocabulary")
    Vocabulary.fit_counts(tf, k).save(path)
    return Vocabulary.load(spark, path).transform_counts(tf, "submission_id")


def tf_idf(spark: SparkSession, data_dir: str, vocab: int = 500, min_df: int = 5) -> DataFrame:
    """IDF-weighted counts of the most frequent content terms.

    The document count comes from the id column alone (copies share their
    text); only the per-document term counts are checkpointed, since both the
    vocabulary and the output read them.
    """
    subs = table(spark, data_dir, "submissions")
    n_docs = subs.where(F.col("text").isNotNull()).select("submission_id").distinct().count()
    docs = remove_stop_words(spark, data_dir).where(F.col("content").isNotNull())
    tf = materialize(term_counts_by_row(docs, "submission_id", "content"))
    stats = tf.groupBy("term").agg(F.sum("tf").alias("n"), F.count(F.lit(1)).alias("df"))
    top = stats.orderBy(F.col("n").desc(), F.col("term").asc()).limit(vocab)
    idf = F.when(F.col("df") < min_df, F.lit(0.0)).otherwise(
        F.ln(F.lit(float(n_docs + 1)) / (F.col("df") + 1))
    )
    weights = F.broadcast(top.select("term", idf.alias("idf")))
    return tf.join(weights, "term").select(
        "submission_id", "term", F.col("tf").cast("double").alias("tf"),
        (F.col("tf") * F.col("idf")).alias("tfidf"),
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct tokens per language, with exact text counts."""
    subs = distinct_submissions(spark, data_dir, "lang", "text").where(F.col("text").isNotNull())
    ex = subs.select(
        normalized_lang().alias("lang"),
        F.posexplode_outer(T.word_tokens(F.col("text"))).alias("_pos", "token"),
    )
    return ex.groupBy("lang").agg(
        F.count_if(F.col("_pos").isNull() | (F.col("_pos") == 0)).alias("n_texts"),
        F.approx_count_distinct("token", rsd).cast("double").alias("distinct_tokens"),
    )


def heavy_hitter_terms(spark: SparkSession, data_dir: str, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Terms holding at least ``share`` of all tokens, from one scan of the texts.

    Counts are combined on the map side; the per-term table is checkpointed,
    and the total and the cut are read from it rather than from the texts.
    """
    counts = materialize(
        explode_array(_texts(spark, data_dir), T.word_tokens(F.col("text")), "term")
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    total = counts.agg(F.sum("n")).first()[0] or 0
    if total == 0:
        return counts.select("term", F.col("n").cast("double"), F.lit(0.0).alias("share")).limit(0)
    cut = math.ceil(share * total)
    return counts.where(F.col("n") >= cut).select(
        "term", F.col("n").cast("double").alias("n"), (F.col("n") / F.lit(float(total))).alias("share")
    )
