"""Training corpus from raw documents: five filtering and shaping stages, each written and read again.

Every stage takes `(spark, docs, data_dir)`, where `docs` is what the stage before
kept. All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.llm import packing, pii, toxicity
from textlens.llm.decontaminate import remove_contaminated
from textlens.llm.jobs import tokenizer_path, toxicity_model
from textlens.llm.ngram_join import similarity_groups
from textlens.session import work_dir
from textlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, data_dir))
    return scored.where("not is_toxic").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document of least id of every group of near duplicates."""
    groups = similarity_groups(docs)
    others = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    return remove_contaminated(docs, read_table(spark, data_dir, "benchmark")).select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data in `text` replaced by its kind and `n_chars` counted anew."""
    clean = pii.redact(docs, pii.fit_tagger(docs))
    changed = F.when(F.col("n_chars").isNotNull(), F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return clean.withColumn("n_chars", changed)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of all documents with their place in sequences of 4096 tokens."""
    return packing.pack(packing.token_pieces(docs, tokenizer_path()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs, root = read_table(spark, data_dir, "documents"), work_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{root}/{k}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
