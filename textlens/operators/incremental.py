"""Incremental tables on plain Parquet: keyed upserts and mergeable count tables.

Both keep immutable, numbered parts under one folder. A write goes to its own
part folder with overwrite, so repeating it changes nothing, and readers
never see a half-replaced table. The current state is derived on read with
one grouped aggregation.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from textlens.operators.sentiment import FeatureSpec, feature_counts, training_documents


def _safe_id(batch_id: str) -> str:
    return re.sub(r"[^A-Za-z0-9_-]", "_", batch_id)


class KeyedTable:
    """A table keyed by one column, fed by batches; the latest row per key wins.

    Each batch is stored under ``batch=<id>``; merging the same batch again
    overwrites that part with identical rows. "Latest" is the largest
    ``order_col``, then the larger batch id.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, order_col: str):
        self.spark, self.path, self.key, self.order_col = spark, path.rstrip("/"), key, order_col

    def merge(self, batch: DataFrame, batch_id: str) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch={_safe_id(batch_id)}")

    def merge_batches(self, rows: DataFrame, batch_col: str) -> None:
        """Merge many batches in one job, one part per value of ``batch_col``.

        Only the parts present in ``rows`` are replaced (dynamic partition
        overwrite), so each batch behaves as if merged on its own. Rows are
        rebalanced by batch before the write, so each part gets few files,
        while adaptive execution still splits an oversized batch over
        several tasks.
        """
        rows.withColumnRenamed(batch_col, "batch").hint("rebalance", "batch").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch").parquet(self.path)

    def read(self) -> DataFrame:
        try:
            parts = self.spark.read.parquet(self.path)
        except AnalysisException:
            return None
        cols = [c for c in parts.columns if c != "batch"]
        latest = F.max_by(F.struct(*cols), F.struct(F.col(self.order_col), F.col("batch")))
        return parts.groupBy(self.key).agg(latest.alias("_row")).select("_row.*")


class CountStore:
    """Per-feature ``pos`` / ``neg`` document counts that grow by merging new texts.

    Version ``n`` holds the full, unfiltered count table and the ids of the
    texts that the merge added. A merge skips texts whose id is already recorded,
    adds the remaining texts' counts feature by feature and writes version
    ``n + 1``; its id list is written last and marks the version complete.
    """

    def __init__(self, spark: SparkSession, path: str, spec: FeatureSpec, key: str = "text_id"):
        self.spark, self.path, self.spec, self.key = spark, path.rstrip("/"), spec, key

    def _version(self) -> int:
        try:
            return self.spark.read.parquet(f"{self.path}/merged").agg(F.max("v")).first()[0] or 0
        except AnalysisException:
            return 0

    def counts(self) -> DataFrame:
        v = self._version()
        if v == 0:
            return self.spark.createDataFrame([], "feature string, pos bigint, neg bigint")
        return self.spark.read.parquet(f"{self.path}/counts/v={v}")

    def merged_ids(self) -> DataFrame | None:
        if self._version() == 0:
            return None
        return self.spark.read.parquet(f"{self.path}/merged").select(self.key)

    def merge(self, texts: DataFrame, text_col: str = "text", label_col: str = "label") -> int:
        """Merge labelled texts; returns the number of newly counted documents."""
        docs = training_documents(texts, text_col, label_col, [self.key])
        seen = self.merged_ids()
        if seen is not None:
            docs = docs.join(seen, on=self.key, how="left_anti")
        docs = docs.cache()
        n_new = docs.count()
        if n_new == 0:
            docs.unpersist()
            return 0
        delta = feature_counts(docs, self.spec, text_col, "_polarity", [self.key])
        current = self.counts()
        merged = (
            current.unionByName(delta)
            .groupBy("feature")
            .agg(F.sum("pos").cast("long").alias("pos"), F.sum("neg").cast("long").alias("neg"))
        )
        v = self._version() + 1
        merged.write.mode("overwrite").parquet(f"{self.path}/counts/v={v}")
        docs.select(self.key).write.mode("overwrite").parquet(f"{self.path}/merged/v={v}")
        docs.unpersist()
        return n_new
