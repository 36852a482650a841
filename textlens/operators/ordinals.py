"""Dense, gap-free ordinals over a total order, computed without a single-task window.

``row_number()`` over an unpartitioned window (or a window per hot group)
funnels all rows through one task. Instead the rows are range-partitioned on
the full sort key, sorted within each partition, and numbered by position
inside their partition. A small table of per-partition (and per-group)
counts, at most one row per partition and group boundary, turns positions
into global ordinals. The numbered rows are checkpointed before the counts
are taken, so every later use sees the same ordinals even if tasks rerun.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textlens.session import materialize

# Offsets tables at or below this many rows are broadcast; larger ones are shuffle-joined.
MAX_BROADCAST_OFFSETS = 1_000_000
# Top-k cuts up to this k let every task keep its own best k rows and merge
# those in one task; a larger k would send tasks x k rows to that one task,
# so it ranks the whole input across tasks instead.
MAX_SINGLE_TASK_TOP_K = 10_000


def _sort_cols(order_by: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def with_ordinal(
    df: DataFrame,
    order_by: Sequence[Column | str],
    *,
    partition_by: Sequence[str] = (),
    name: str = "ordinal",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order_by`` order.

    With ``partition_by`` the count restarts for each group (like
    ``row_number()`` over ``partitionBy(...).orderBy(...)``), but a group
    larger than one partition is still spread over many tasks. ``order_by``
    should end in a unique key so that the numbering is deterministic; rows
    that tie on every sort key get interchangeable ordinals.
    """
    spark = df.sparkSession
    groups = list(partition_by)
    keys = [F.col(g) for g in groups] + _sort_cols(order_by)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    pid = F.spark_partition_id()
    numbered = ranged.withColumn("_part", pid).withColumn(
        "_pos", F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    )
    numbered = materialize(numbered)

    counts = numbered.groupBy("_part", *groups).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    # The counts table has about one row per partition plus one per group
    # boundary; its window below is small whatever the data size.
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        "_part", *groups, "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    offsets = materialize(offsets)
    side = F.broadcast(offsets) if offsets.count() <= MAX_BROADCAST_OFFSETS else offsets
    joined = numbered.join(side, on=["_part", *groups], how="inner")
    ordinal = F.col("_offset") + (F.col("_pos") - F.col("_first")) + 1
    return joined.withColumn(name, ordinal.cast("long")).drop("_part", "_pos", "_first", "_offset")


def top_k(
    df: DataFrame, order_by: Sequence[Column | str], k: int, *, name: str = "rank"
) -> DataFrame:
    """The first ``k`` rows in ``order_by`` order, with their 1-based position as ``name``.

    ``order_by`` should end in a unique key so that the cut is deterministic.
    """
    keys = _sort_cols(order_by)
    if k <= MAX_SINGLE_TASK_TOP_K:
        top = df.orderBy(*keys).limit(k)
        # At most k rows reach this window.
        return top.withColumn(name, F.row_number().over(Window.orderBy(*keys)).cast("long"))
    return with_ordinal(df, keys, name=name).where(F.col(name) <= k)


def zip_by_position(
    left: DataFrame,
    left_order: Sequence[Column | str],
    right: DataFrame,
    right_order: Sequence[Column | str],
    name: str = "position",
) -> DataFrame:
    """Pair the i-th row of ``left`` with the i-th row of ``right``, each in its own order.

    Works whatever the two sides' partitioning; rows beyond the shorter side are dropped.
    """
    lpos = with_ordinal(left, left_order, name=name)
    rpos = with_ordinal(right, right_order, name=name)
    return lpos.join(rpos, on=name, how="inner")
