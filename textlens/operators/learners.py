"""Learners on encoded features: texts, category columns, least squares and score calibration.

Everything fitted is small next to the data (a vocabulary, the values of category
columns, one coefficient a feature, the steps of a curve), is saved as files and
can be applied to new rows after a reload. Fitting needs sums over the rows only.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, CountVectorizerModel
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.operators.features import Vocabulary

MAX_VALUES = 10_000
"""Distinct values of all category columns together, at most: each becomes a feature."""
MAX_PREDICTORS = 4_000


def fit_text_classifier(
    train: DataFrame, terms_col: str, label_col: str, *, vocabulary: int = 500, min_df: int = 5
) -> PipelineModel:
    """Term counts, inverse document frequencies and naive Bayes, fitted on lists of terms with 0/1 labels.

    The vocabulary holds the most frequent terms, ties by term. Terms in fewer than
    `min_df` texts weigh nothing. The returned pipeline adds sparse vectors
    (`term_counts`, `term_weights`), `probability` and `prediction` to any table with the
    terms column; texts without a known term get the share of each class.
    """
    table = Vocabulary.fit(train, terms_col, vocabulary).table
    terms = [r["term"] for r in table.orderBy("term_index").collect()]
    if not terms:
        raise ValueError("the training texts hold no terms")
    counts = CountVectorizerModel.from_vocabulary(terms, inputCol=terms_col, outputCol="term_counts")
    weights = IDF(inputCol="term_counts", outputCol="term_weights", minDocFreq=min_df)
    learner = NaiveBayes(featuresCol="term_weights", labelCol=label_col)
    return Pipeline(stages=[counts, weights, learner]).fit(train)


@dataclass
class ColumnEncoder:
    """Category and number columns as one list of numbers a row, in an order with names.

    Each value of a category column has a 0/1 entry, values by falling count, then by
    name; the number columns follow. With `null_values` null is a value like others,
    otherwise it leaves all entries of its column at 0, as unknown values always do.
    """

    categories: dict[str, list[str | None]]
    numbers: list[str]
    label: str | None = None
    label_values: list[str] | None = None

    @classmethod
    def fit(
        cls, df: DataFrame, categories: Sequence[str], numbers: Sequence[str], label: str | None = None, *, null_values: bool = False
    ) -> ColumnEncoder:
        """Collect the values of all category columns and the label in one pass."""
        counts = value_counts(df, [*categories, *([label] if label else [])])
        rows = counts.limit(MAX_VALUES + 1).collect()
        if len(rows) > MAX_VALUES:
            raise ValueError(f"the category columns have more than {MAX_VALUES} values")
        found: dict[str, list[str | None]] = {c: [] for c in [*categories, *([label] if label else [])]}
        for r in sorted(rows, key=lambda r: (-r["n"], r["value"] is not None, r["value"] or "")):
            if r["value"] is not None or (null_values and r["column_name"] != label):
                found[r["column_name"]].append(r["value"])
        values = found.pop(label) if label else None
        return cls(found, list(numbers), label, values)

    @property
    def names(self) -> list[str]:
        """The feature names, in the order of the features."""
        return [f"{c}={'' if v is None else v}" for c, values in self.categories.items() for v in values] + self.numbers

    def features(self) -> Column:
        """All features of a row as an array of numbers."""

        def entries(column: str, values: list[str | None]) -> Column:
            value = F.col(column).cast("string")
            # Null is in a column's list only if it counts as a value there.
            return F.transform(F.array(*[F.lit(v).cast("string") for v in values]), lambda v: v.eqNullSafe(value).cast("double"))

        parts = [entries(column, values) for column, values in self.categories.items() if values]
        return F.concat(*parts, F.array(*[F.col(c).cast("double") for c in self.numbers]).cast("array<double>"))

    def label_index(self) -> Column:
        """The place of the label among its values; null for null and unknown labels."""
        found = F.array_position(F.array(*[F.lit(v) for v in self.label_values or [""]]), F.col(self.label).cast("string"))
        return F.when(found > 0, (found - 1).cast("double"))

    def save(self, spark: SparkSession, path: str) -> None:
        text = json.dumps([self.categories, self.numbers, self.label, self.label_values])
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ColumnEncoder:
        return cls(*json.loads(spark.read.text(path).first()["value"]))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """`(column_name, value, n)`: rows of each value of each column, null included."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    counts = df.select(F.explode(pairs).alias("pair")).groupBy("pair.column_name", "pair.value")
    return counts.agg(F.count(F.lit(1)).alias("n"))


@dataclass
class LeastSquares:
    """A linear fit on a features column that minimises the sum of squared residuals."""

    intercept: float
    coefficients: list[float]

    @classmethod
    def fit(cls, df: DataFrame, features_col: str = "features", label_col: str = "label") -> LeastSquares:
        """Fit on sums of products, which each task combines first; no row reaches the driver.

        The second pass works on columns of mean 0 and spread 1, so units and offsets
        don't matter. Of columns that depend on each other the shortest solution is taken.
        """
        rows = df.select(F.concat(F.col(features_col), F.array(F.col(label_col).cast("double"))).alias("row"))
        sums = _product_sums(rows, None)
        if sums is None:
            return cls(0.0, [])
        count = sums[0, 0]
        mean = sums[0, 1:] / count
        spread = np.sqrt(np.maximum(np.diag(sums)[1:] / count - mean**2, 0))
        constant = spread <= 1e-12 * np.sqrt(np.diag(sums)[1:] / count)
        spread[constant] = np.inf  # a column that never changes adds nothing to the intercept
        sums = _product_sums(rows, (mean, spread))
        shift = sums[0, 1:] / count
        products = sums[1:, 1:] / count - np.outer(shift, shift)
        slopes = np.linalg.lstsq(products[:-1, :-1], products[:-1, -1], rcond=1e-11)[0]
        scale = spread[-1] if np.isfinite(spread[-1]) else 0.0
        slopes = slopes / spread[:-1] * scale
        centre = mean + np.where(np.isfinite(spread), spread, 0.0) * shift
        return cls(float(centre[-1] - slopes @ centre[:-1]), slopes.tolist())

    def fitted(self, features: Column) -> Column:
        products = F.zip_with(features, F.array(*map(F.lit, self.coefficients)), lambda x, b: x * b)
        return F.aggregate(products, F.lit(self.intercept), lambda total, x: total + x)

    def save(self, spark: SparkSession, path: str) -> None:
        row = [(self.intercept, self.coefficients)]
        spark.createDataFrame(row, "intercept double, coefficients array<double>").coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LeastSquares:
        return cls(*spark.read.parquet(path).first())


def _product_sums(rows: DataFrame, scaling: tuple[np.ndarray, np.ndarray] | None) -> np.ndarray | None:
    """Sums over all rows of the products of every two columns, the first column being 1."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if not len(batch):
                continue
            table = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            if scaling is not None:
                table = (table - scaling[0]) / scaling[1]
            table = np.column_stack((np.ones(len(table)), table))
            total = table.T @ table if total is None else total + table.T @ table
        if total is not None:
            place = np.arange(total.size)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel())], ["place", "value"])

    sums = rows.mapInArrow(add, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    found = sums.limit((MAX_PREDICTORS + 2) ** 2 + 1).toPandas().sort_values("place")
    size = int(round(len(found) ** 0.5))
    if size > MAX_PREDICTORS + 2:
        raise ValueError(f"more than {MAX_PREDICTORS} predictors")
    return found["value"].to_numpy().reshape(size, size) if size else None


def fit_rising_curve(points: DataFrame, score_col: str, outcome_col: str) -> IsotonicRegressionModel | None:
    """The curve that never falls as the score rises and is nearest to the 0/1 outcomes; None without points.

    Points of equal score are merged first. Neighbours that fall are pooled within each
    range of scores, then across the ranges. Between scores that have points the curve
    is a straight line, beyond them it is level.
    """
    merged = points.groupBy(F.col(score_col).cast("double").alias("score")).agg(
        F.avg(F.col(outcome_col).cast("double")).alias("outcome"), F.count(F.lit(1)).cast("double").alias("weight")
    )
    if merged.isEmpty():
        return None
    return IsotonicRegression(featuresCol="score", labelCol="outcome", weightCol="weight", predictionCol="probability").fit(merged)
