"""Corpus jobs: each takes `(spark, data_dir)`, reads whole tables and returns a digest of one operator's result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.llm import packing, pii, toxicity
from textlens.llm.compression_bands import judge_quality
from textlens.llm.decontaminate import find_contamination, is_contaminated
from textlens.llm.html_text import extract_main_text
from textlens.llm.ngram_join import similarity_groups
from textlens.llm.secret_scan import KINDS as SECRET_KINDS
from textlens.llm.secret_scan import scan_secrets, sorted_spans
from textlens.llm.simhash import fingerprint_groups, fingerprint_text
from textlens.llm.suffix_dedup import remove_repeats
from textlens.llm.url_filter import judge_addresses
from textlens.sources.tables import read_table

URL_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
TOKENIZER_FILE = "word_bpe_49k.json"


def tokenizer_path() -> str:
    """The tokenizer file in the folder that `TOKENIZER_DIR` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def is_held_out(doc_id: Column) -> Column:
    """A third of the documents, by id; their labels are never learned from."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(3)) == 1


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["first"], s["last"])), ",")


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of each document that lie in 200-byte strings found elsewhere, and a hash of the rest."""
    found = remove_repeats(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics, compression ratios and the verdict on each document."""
    return judge_quality(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its address; the documents give the word counts."""
    return judge_addresses(read_table(spark, data_dir, "pages"), read_table(spark, data_dir, "documents"), URL_RULES)


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of each document: counts by kind, a hash of those found by form, and all spans."""
    found = scan_secrets(read_table(spark, data_dir, "documents"))
    counts = [_count("form_spans", kind).alias(f"n_{kind}") for kind in SECRET_KINDS[:3]]
    spans = sorted_spans(F.concat("form_spans", "random_spans"))
    return found.select("doc_id", *counts, F.sha2(_joined(F.col("form_spans")), 256).alias("base_sha256"), _joined(spans).alias("spans"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    pieces = packing.token_pieces(read_table(spark, data_dir, "documents"), tokenizer_path(), with_ids=False)
    return packing.pack(pieces)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of each document: counts by kind, a hash of the pattern spans, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = pii.tag_personal_data(docs, pii.fit_tagger(docs)).drop("text")
    place = lambda s: F.array_position(F.array(*map(F.lit, pii.KINDS)), s["kind"])
    keyed = F.transform(F.concat("pattern_spans", "added_spans"), lambda s: F.struct(place(s).alias("place"), s["first"].alias("first"), s.alias("span")))
    spans = F.transform(F.array_sort(keyed), lambda s: s["span"])
    counts = [_count("pattern_spans", kind).alias(f"n_{kind}") for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined(F.col("pattern_spans")), 256).alias("base_sha256"), _joined(spans).alias("spans"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of each document under links of 75 % shared five-word shingles."""
    return similarity_groups(read_table(spark, data_dir, "documents"))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fitted on labelled documents that aren't held out."""
    labels = read_table(spark, data_dir, "labels").where(~is_held_out(F.col("doc_id"))).select("doc_id", "toxic")
    return toxicity.fit_toxicity(read_table(spark, data_dir, "documents").select("doc_id", "text").join(labels, "doc_id"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, from its text alone."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, data_dir))
    return scored.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity_score").alias("score"), F.col("is_toxic").cast("int").alias("predicted")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    found = find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )


def fingerprint_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of each document, and its group under links of three differing bits at most."""
    groups = fingerprint_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", fingerprint_text(F.col("fingerprint")))
