"""Feature engineering: term statistics, vocabularies, label indexers, splits.

Fitted state (vocabularies, label lists) is a small table saved as Parquet,
so it can be reloaded in another job. Lookups join against it, broadcasting
only when its row count is under a checked bound.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.functions.arrow_helpers import count_items
from textlens.operators.arrays import explode_array
from textlens.operators.ordinals import top_k, with_ordinal

MAX_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only when the table is proven to hold at most ``limit`` rows."""
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def split_part(key: Column, ratio: float, seed: int) -> Column:
    """``train`` or ``test`` from a seeded 64-bit hash of the key.

    The assignment depends only on the key and seed, so it is identical on
    every run, partitioning and subset, and copies of a row land together.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1_000_000)).cast("double") / 1_000_000.0
    return F.when(bucket < ratio, F.lit("train")).otherwise(F.lit("test"))


def term_counts(df: DataFrame, key_col: str, terms_col: str) -> DataFrame:
    """``(key, term, tf)``: occurrences of each term per key (partial aggregation map-side)."""
    return (
        explode_array(df, F.col(terms_col), "term", keep=[key_col])
        .groupBy(key_col, "term")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def term_counts_by_row(df: DataFrame, key_col: str, terms_col: str) -> DataFrame:
    """:func:`term_counts` for one row per key: each text is counted on its own, so tasks hold no table of counts."""
    counted = df.select(key_col, count_items(F.col(terms_col)).alias("_counts"))
    return explode_array(counted, F.col("_counts"), "_count", keep=[key_col]).select(key_col, "_count.term", "_count.tf")


def document_frequency(df: DataFrame, key_col: str, terms_col: str) -> DataFrame:
    """``(term, df)``: rows (one per key) whose terms contain the term."""
    return (
        explode_array(df, F.array_distinct(terms_col), "term", keep=[key_col])
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("df"))
    )


def top_terms(counts: DataFrame, k: int, count_col: str = "n") -> DataFrame:
    """The k terms with the highest count, ties by term, with a 0-based ``term_index``."""
    top = top_k(counts, [F.col(count_col).desc(), F.col("term").asc()], k, name="_rank")
    return top.select("term", (F.col("_rank") - 1).cast("int").alias("term_index"), count_col)


@dataclass
class Vocabulary:
    """A fitted, frequency-ordered vocabulary ``(term, term_index)``."""

    table: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, terms_col: str, k: int) -> Vocabulary:
        totals = (
            explode_array(df, F.col(terms_col), "term")
            .groupBy("term")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        return cls(top_terms(totals, k).select("term", "term_index"))

    @classmethod
    def fit_counts(cls, tf: DataFrame, k: int) -> Vocabulary:
        """Fit from per-row term counts ``(key, term, tf)``, as :func:`term_counts` gives."""
        totals = tf.groupBy("term").agg(F.sum("tf").alias("n"))
        return cls(top_terms(totals, k).select("term", "term_index"))

    def save(self, path: str) -> None:
        self.table.write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Vocabulary:
        return cls(spark.read.parquet(path))

    def transform(self, df: DataFrame, key_col: str, terms_col: str) -> DataFrame:
        """``(key, term_index, term, count)`` for vocabulary terms present in each row."""
        return self.transform_counts(term_counts(df, key_col, terms_col), key_col)

    def transform_counts(self, tf: DataFrame, key_col: str) -> DataFrame:
        """:meth:`transform` for rows already reduced to term counts ``(key, term, tf)``."""
        vocab = bounded_broadcast(self.table)
        return tf.join(vocab, on="term", how="inner").select(
            key_col, "term_index", "term", F.col("tf").cast("double").alias("count")
        )


@dataclass
class LabelIndexer:
    """String indexer: labels by falling count, ties by value; null and unseen get ``L``."""

    column: str
    labels: DataFrame  # (label, index)
    size: int

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> LabelIndexer:
        counts = (
            df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).cast("string").alias("label"))
            .agg(F.count(F.lit(1)).alias("n"))
        )
        # One row per distinct value; many values are numbered across tasks.
        ranked = with_ordinal(counts, [F.col("n").desc(), F.col("label").asc()], name="_rank")
        labels = ranked.select("label", (F.col("_rank") - 1).cast("double").alias("index"))
        labels = labels.cache()
        size = labels.count()
        return cls(column=column, labels=labels, size=size)

    def save(self, path: str) -> None:
        self.labels.withColumn("column", F.lit(self.column)).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LabelIndexer:
        t = spark.read.parquet(path)
        column = t.select("column").first()["column"]
        labels = t.select("label", "index").cache()
        return cls(column=column, labels=labels, size=labels.count())

    def transform(self, df: DataFrame, out_col: str, in_col: str | None = None) -> DataFrame:
        src = in_col or self.column
        side = bounded_broadcast(self.labels).withColumnRenamed("label", "_label").withColumnRenamed(
            "index", "_index"
        )
        joined = df.join(side, F.col(src).cast("string") == F.col("_label"), "left")
        return joined.withColumn(
            out_col, F.coalesce(F.col("_index"), F.lit(float(self.size)))
        ).drop("_label", "_index")

    def decode(self, df: DataFrame, index_col: str, out_col: str) -> DataFrame:
        """Label at each index; the null bucket and out-of-range indices give null."""
        side = bounded_broadcast(self.labels).withColumnRenamed("label", out_col).withColumnRenamed(
            "index", "_index"
        )
        return df.join(side, F.col(index_col) == F.col("_index"), "left").drop("_index")

    def one_hot(self, index: Column) -> Column:
        """Array of length L with 1.0 at the index; the null bucket gives all zeros."""
        if self.size == 0:
            return F.array().cast("array<double>")
        return F.transform(
            F.sequence(F.lit(0), F.lit(self.size - 1)),
            lambda i: F.when(i.cast("double") == index, F.lit(1.0)).otherwise(F.lit(0.0)),
        )


def decode_with_list(index: Column, labels: Sequence[str]) -> Column:
    """Exact lookup of an integer index in a short literal label list; misses give null."""
    arr = F.array(*[F.lit(x) for x in labels])
    i = index.cast("int")
    return F.when((i >= 0) & (i < len(labels)), F.get(arr, i))


def safe_name(name: str) -> str:
    return re.sub(r"[^A-Za-z0-9]", "_", name)


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Replace each non-alphanumeric character of every column name with ``_``.

    When names collide, the later column gets ``_2``, ``_3``, ...
    """
    seen: dict[str, int] = {}
    used: set[str] = set()
    names = []
    for c in df.columns:
        base = safe_name(c)
        name = base
        if name in used:
            k = seen.get(base, 1)
            while True:
                k += 1
                name = f"{base}_{k}"
                if name not in used:
                    break
            seen[base] = k
        used.add(name)
        names.append(name)
    return df.toDF(*names)


def assemble(columns: Sequence[Column]) -> tuple[Column, Column]:
    """``(features, valid)``: the values as ``array<double>``, and whether none is null or NaN."""
    vals = [c.cast("double") for c in columns]
    valid = F.lit(True)
    for v in vals:
        valid = valid & v.isNotNull() & ~F.isnan(v)
    return F.array(*vals), valid
