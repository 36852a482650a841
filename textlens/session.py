"""Session-level helpers: the shared work folder and lineage cuts.

Jobs that write intermediate tables (models, merges, stream outputs) put them
under the folder the cluster names in ``spark.checkpoint.dir``. Only a local
session without that setting gets a fresh private folder, as tests do.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a private one only in local mode."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="textlens-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return spark.sparkContext.getCheckpointDir() or root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one job run."""
    root = ensure_checkpoint_dir(spark)
    return f"{root}/textlens-work/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint so reuse never recomputes values."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
