"""Classifier reports and regression diagnostics as single-pass aggregations.

Per-class counts come from one grouped aggregation with conditional counts
(map-side partial aggregation, one small row per group); report rows are then
produced by exploding an array of structs, with no cross join and nothing
collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlens.functions.stats import normal_quantile
from textlens.operators.features import bounded_broadcast
from textlens.operators.ordinals import with_ordinal
from textlens.session import materialize


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` with 0/0 (or any zero denominator) giving 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def _report_row(name: Column | str, p: Column, r: Column, f1: Column, support: Column) -> Column:
    return F.struct(
        (F.lit(name) if isinstance(name, str) else name).alias("class"),
        p.alias("precision"), r.alias("recall"), f1.alias("f1"),
        support.cast("long").alias("support"),
    )


def classification_report(
    df: DataFrame,
    truth: str,
    prediction: str,
    classes: Sequence,
    *,
    group_cols: Sequence[str] = (),
    class_names: Sequence[str] | None = None,
) -> DataFrame:
    """Precision, recall, F1 and support per class, plus accuracy, macro and weighted rows.

    A prediction outside ``classes`` (for example ``na``) counts as predicting
    none of them. Every zero denominator gives 0.
    """
    names = list(class_names) if class_names else [str(c) for c in classes]
    t, p = F.col(truth), F.col(prediction)
    aggs = [F.count(F.lit(1)).alias("_n"), F.count_if(t == p).alias("_ok")]
    for i, c in enumerate(classes):
        aggs += [
            F.count_if(t == F.lit(c)).alias(f"_t{i}"),
            F.count_if(p == F.lit(c)).alias(f"_p{i}"),
            F.count_if((t == F.lit(c)) & (p == F.lit(c))).alias(f"_tp{i}"),
        ]
    stats = df.groupBy(*group_cols).agg(*aggs)

    per_class = []
    for i, _ in enumerate(classes):
        prec = safe_ratio(F.col(f"_tp{i}"), F.col(f"_p{i}"))
        rec = safe_ratio(F.col(f"_tp{i}"), F.col(f"_t{i}"))
        f1 = safe_ratio(F.lit(2.0) * prec * rec, prec + rec)
        per_class.append((prec, rec, f1, F.col(f"_t{i}")))
    k = float(len(classes))
    n = F.col("_n")
    acc = safe_ratio(F.col("_ok"), n)
    macro = [sum((m[j] for m in per_class), F.lit(0.0)) / F.lit(k) for j in range(3)]
    weighted = [
        safe_ratio(sum((m[j] * m[3] for m in per_class), F.lit(0.0)), sum((m[3] for m in per_class), F.lit(0)))
        for j in range(3)
    ]
    rows = [_report_row(names[i], *per_class[i]) for i in range(len(classes))]
    rows.append(_report_row("accuracy", acc, acc, acc, n))
    rows.append(_report_row("macro avg", *macro, n))
    rows.append(_report_row("weighted avg", *weighted, n))
    return stats.select(*group_cols, F.explode(F.array(*rows)).alias("_r")).select(
        *group_cols, "_r.*"
    )


def confusion_matrix(
    df: DataFrame, truth: str, prediction: str, classes: Sequence, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Zero-filled counts for every (truth, prediction) pair of ``classes`` per group."""
    t, p = F.col(truth), F.col(prediction)
    cells = [(a, b) for a in classes for b in classes]
    stats = df.groupBy(*group_cols).agg(
        *[F.count_if((t == F.lit(a)) & (p == F.lit(b))).alias(f"_c{i}") for i, (a, b) in enumerate(cells)]
    )
    structs = [
        F.struct(F.lit(a).alias(truth), F.lit(b).alias(prediction), F.col(f"_c{i}").cast("long").alias("n"))
        for i, (a, b) in enumerate(cells)
    ]
    return stats.select(*group_cols, F.explode(F.array(*structs)).alias("_c")).select(*group_cols, "_c.*")


def valid_double(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def feature_stats(df: DataFrame, features: Sequence[str], digits: int = 4) -> DataFrame:
    """count, mean, sample stddev, min and max of each feature in one pass; ties-to-even rounding."""
    aggs = []
    for f in features:
        v = F.when(valid_double(F.col(f).cast("double")), F.col(f).cast("double"))
        aggs += [
            F.count(v).alias(f"{f}__count"), F.avg(v).alias(f"{f}__mean"),
            F.stddev_samp(v).alias(f"{f}__stddev"), F.min(v).alias(f"{f}__min"),
            F.max(v).alias(f"{f}__max"),
        ]
    stats = df.agg(*aggs)
    rows = []
    for f in features:
        cnt = F.col(f"{f}__count")
        for stat in ("count", "mean", "stddev", "min", "max"):
            val = F.col(f"{f}__{stat}").cast("double")
            if stat == "stddev":
                val = F.when(cnt >= 2, val)
            if stat != "count":
                val = F.bround(val, digits)
            rows.append(F.struct(F.lit(f).alias("feature"), F.lit(stat).alias("stat"), val.alias("value")))
    return stats.select(F.explode(F.array(*rows)).alias("_s")).select("_s.*")


def standardize(df: DataFrame, col: str, out_col: str = "z") -> DataFrame:
    """``(x - mean) / sample stddev`` against the whole table; invalid inputs give null.

    The two moments are one small aggregation brought back as literals.
    """
    v = F.col(col).cast("double")
    ok = valid_double(v)
    m = df.agg(
        F.avg(F.when(ok, v)).alias("mean"),
        F.stddev_samp(F.when(ok, v)).alias("sd"),
        F.count(F.when(ok, v)).alias("n"),
    ).first()
    if m["n"] < 2 or m["sd"] is None or m["sd"] == 0:
        return df.withColumn(out_col, F.lit(None).cast("double"))
    return df.withColumn(out_col, F.when(ok, (v - F.lit(m["mean"])) / F.lit(m["sd"])))


def residuals(label: str = "label", fitted: str = "fitted") -> Column:
    """``label - fitted``; null and NaN propagate."""
    return F.col(label) - F.col(fitted)


def scaled_residual(residual: Column, label: Column) -> Column:
    """``residual / sqrt(|label|)``; a zero label gives null instead of an error."""
    return F.try_divide(residual, F.sqrt(F.abs(label)))


def normal_qq(
    df: DataFrame,
    value_col: str,
    tie_col: str,
    group_cols: Sequence[str] = (),
    digits: int = 5,
) -> DataFrame:
    """Per group: rank, theoretical normal quantile and observed z-score of each value.

    Values must be valid (no null or NaN). Groups with fewer than two values
    or zero spread give no rows. Ranks come from :func:`with_ordinal`, so a
    large group is ranked across many tasks.
    """
    groups = list(group_cols)
    if not groups:
        return normal_qq(df.withColumn("_all", F.lit(0)), value_col, tie_col, ["_all"], digits).drop("_all")
    v = F.col(value_col)
    moments = df.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("_n"), F.avg(v).alias("_mean"), F.stddev_samp(v).alias("_sd")
    ).where((F.col("_n") >= 2) & (F.col("_sd") > 0))
    ranked = with_ordinal(df, [value_col, tie_col], partition_by=groups, name="_rank")
    joined = ranked.join(bounded_broadcast(materialize(moments)), on=groups, how="inner")
    i = F.col("_rank").cast("double")
    theo = normal_quantile((i - F.lit(0.5)) / F.col("_n"))
    z = (v - F.col("_mean")) / F.col("_sd")
    return joined.withColumn("theoretical", F.round(theo, digits)).withColumn(
        "observed", F.round(z, digits)
    ).withColumnRenamed("_rank", "rank").drop("_n", "_mean", "_sd")
