"""Judging each training text by what all other labelled texts say."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlens.operators.arrays import explode_array
from textlens.operators.features import bounded_broadcast
from textlens.operators.sentiment import (
    DOC_MARKER,
    MAX_BROADCAST_FEATURES,
    FeatureSpec,
    label_from_score,
    units_to_score,
    weight_units,
)


def scores_by_others(
    docs: DataFrame, counts: DataFrame, spec: FeatureSpec, *, key_col: str = "text_id", text_col: str = "text", label_col: str = "label", min_count: int = 2
) -> DataFrame:
    """`(key, label, score, sentiment)` of each document, by the polarity model of all other documents.

    `counts` are the feature counts of exactly these documents, one row per key. No
    model is trained again: what a document added to the counts and their totals is
    taken off while it is scored. A feature that only reaches `min_count` with the
    document is unknown to the others. Documents that share no feature get 0 and `na`.
    """
    pos, neg = F.col("pos"), F.col("neg")
    kept = counts.where((F.col("feature") != DOC_MARKER) & (pos + neg >= min_count)).select("feature", "pos", "neg")
    sums = [F.coalesce(F.sum(c), F.lit(0)) for c in (pos, neg)]
    total_pos, total_neg, known = kept.agg(*sums, F.count(F.lit(1))).first()

    features = spec.features(docs.select(key_col, label_col, text_col), text_col, [key_col], "_features")
    own_pos = (F.col(label_col) == "positive").cast("long")
    rows = explode_array(features, F.col("_features"), "feature", keep=[key_col, own_pos.alias("own")])
    rows = rows.join(bounded_broadcast(kept, MAX_BROADCAST_FEATURES), "feature")
    own, lost = F.col("own"), pos + neg == min_count
    others = F.struct((pos - own).alias("pos"), (neg - 1 + own).alias("neg"))
    by_text = rows.groupBy(key_col).agg(
        (total_pos - F.sum(F.when(lost, pos).otherwise(own))).alias("total_pos"),
        (total_neg - F.sum(F.when(lost, neg).otherwise(1 - own))).alias("total_neg"),
        (known - F.count_if(lost)).alias("known"),
        F.collect_list(F.when(~lost, others)).alias("others"),
    )

    def odds(side: str, entry: Column) -> Column:
        return F.ln((entry[side] + 1) / (F.col(f"total_{side}") + F.col("known")).cast("double"))

    units = F.transform("others", lambda e: weight_units(F.round(odds("pos", e) - odds("neg", e), 9)))
    summed = by_text.select(key_col, F.aggregate(units, F.lit(0).cast("long"), lambda total, w: total + w).alias("units"))
    scored = docs.select(key_col, label_col).join(summed, key_col, "left")
    scored = scored.select(key_col, label_col, units_to_score(F.coalesce("units", F.lit(0))).alias("score"))
    return scored.withColumn("sentiment", label_from_score(F.col("score")))
