"""Negation-aware Naive Bayes polarity model, trained and applied as Spark jobs.

Model, in short:

* tokens: the text with everything but ASCII letters and spaces deleted,
  lower-cased, split on spaces, each token replaced by its lemma;
* negation: a token preceded by an odd number of negators gets ``not_``;
* features: a text's distinct 1- to ``max_n``-grams of marked tokens;
* counts: ``pos`` / ``neg`` = training texts of each class holding a feature;
  features with ``pos + neg < min_count`` are dropped;
* weight: ``ln((pos+1)/(T_pos+V)) - ln((neg+1)/(T_neg+V))`` rounded to 9
  places, where ``T_*`` sum the kept counts and ``V`` counts kept features;
* score: the sum of the weights of a text's known features, summed as
  whole nano-units so the addition order can never flip a sign. ``> 0`` is positive,
  ``< 0`` negative, ``0`` (no known feature included) ``na``.

Training is one aggregation keyed by feature (partial aggregation on the map
side absorbs hot features). The model is a table; scoring explodes each
text's features, joins them to the broadcast model and sums per text key, so
nothing but one small row per text crosses the shuffle before the final join
back to the caller's rows. Of a model above a checked row count tasks hold the
most frequent features, and only features that may be among the others are
shuffled to them.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.functions.text import (
    extend_ngrams,
    letter_tokens,
    letter_tokens_by_clause,
    mark_negation,
    mark_negation_by_clause,
)
from textlens.operators.arrays import explode_array
from textlens.operators.lexicon import Lemmatizer
from textlens.operators.ordinals import top_k as first_k
from textlens.operators.weight_lookup import WeightLookup
from textlens.sources.files import texts_frame

# Feature-name stand-in whose count row holds the number of documents per class.
DOC_MARKER = "\u0000documents"
# Largest model table joined by broadcast; of bigger models so many features are sent to tasks.
MAX_BROADCAST_FEATURES = 2_000_000
# Weights carry 9 decimal places and are summed as whole nano-units (longs):
# the sums are exact, so the order of addition can never flip a sign, and
# long arithmetic avoids Spark's object-backed wide decimals.
WEIGHT_UNITS = 1_000_000_000


def weight_units(weight: Column) -> Column:
    """A weight as a whole number of nano-units, rounded half up at 9 places."""
    return (weight.cast("decimal(38,9)") * F.lit(WEIGHT_UNITS)).cast("long")


def units_to_score(units: Column) -> Column:
    """A sum of nano-units as a double score."""
    return units.cast("double") / F.lit(float(WEIGHT_UNITS))


def recode_polarity(label: Column) -> Column:
    """``POS`` -> positive, ``NEG`` -> negative, anything else (case and blanks count) -> null."""
    return F.when(label == "POS", F.lit("positive")).when(label == "NEG", F.lit("negative"))


def label_from_score(score: Column) -> Column:
    return (
        F.when(score.isNull(), F.lit(None).cast("string"))
        .when(score > 0, F.lit("positive"))
        .when(score < 0, F.lit("negative"))
        .otherwise(F.lit("na"))
    )


@dataclass
class FeatureSpec:
    """How a text becomes model features."""

    max_n: int = 3
    lemmatizer: Lemmatizer | None = None
    spaced: bool = False  # commas and full stops keep words apart
    clauses: bool = False  # all clause ends keep words apart, and negation stops there

    def tokens(self, df: DataFrame, text_col: str, key_cols: Sequence[str]) -> DataFrame:
        text = F.col(text_col)
        out = df.withColumn("_tokens", letter_tokens_by_clause(text) if self.clauses else letter_tokens(text, self.spaced))
        if self.lemmatizer is not None:
            out = self.lemmatizer.apply_frame(out, "_tokens", "_tokens", key_cols)
        return out

    def features(self, df: DataFrame, text_col: str, key_cols: Sequence[str], out_col: str) -> DataFrame:
        """Add ``out_col``: the distinct features of each text (null for null text)."""
        tok = self.tokens(df, text_col, key_cols)
        # Each step gets its own column: n-gram slicing reads its input several
        # times, and a column is computed once where an inlined expression
        # would be recomputed for every read. Longer grams extend the column
        # of the next shorter ones.
        mark = mark_negation_by_clause if self.clauses else mark_negation
        out = tok.withColumn("_marked", mark(F.col("_tokens")))
        grams = ["_marked"]
        for n in range(2, self.max_n + 1):
            name = f"_grams{n}"
            out = out.withColumn(name, extend_ngrams(F.col(grams[-1]), F.col("_marked"), n))
            grams.append(name)
        return out.withColumn(
            out_col, F.array_distinct(F.concat(*[F.col(g) for g in grams]))
        ).drop("_tokens", *grams)


def feature_counts(
    docs: DataFrame, spec: FeatureSpec, text_col: str, polarity_col: str, key_cols: Sequence[str]
) -> DataFrame:
    """``(feature, pos, neg)`` document counts, with the class totals under :data:`DOC_MARKER`.

    ``docs`` must hold one row per document and a polarity of positive or negative.
    """
    feats = spec.features(docs, text_col, key_cols, "_features")
    is_pos = (F.col(polarity_col) == "positive").cast("long")
    exploded = explode_array(
        feats, F.concat(F.array(F.lit(DOC_MARKER)), F.col("_features")), "feature",
        keep=[is_pos.alias("_pos")],
    )
    return exploded.groupBy("feature").agg(
        F.sum("_pos").alias("pos"), F.sum(1 - F.col("_pos")).alias("neg")
    )


def training_documents(
    texts: DataFrame, text_col: str, label_col: str, key_cols: Sequence[str] | None
) -> DataFrame:
    """Rows with text and a POS/NEG label, one per key (copies count once)."""
    docs = texts.where(F.col(text_col).isNotNull()).withColumn(
        "_polarity", recode_polarity(F.col(label_col))
    ).where(F.col("_polarity").isNotNull())
    if key_cols:
        docs = docs.dropDuplicates(list(key_cols))
    return docs


def weights_from_counts(counts: DataFrame, min_count: int) -> DataFrame:
    """Apply ``min_count`` and turn counts into weights (one small scalar job for the totals)."""
    kept = counts.where(
        (F.col("feature") != DOC_MARKER) & ((F.col("pos") + F.col("neg")) >= min_count)
    )
    totals = kept.agg(
        F.coalesce(F.sum("pos"), F.lit(0)).alias("tp"),
        F.coalesce(F.sum("neg"), F.lit(0)).alias("tn"),
        F.count(F.lit(1)).alias("v"),
    ).first()
    return weights_with_totals(kept, totals["tp"], totals["tn"], totals["v"])


def weights_with_totals(kept: DataFrame, tp: int, tn: int, v: int) -> DataFrame:
    tp, tn, v = float(tp), float(tn), float(v)
    weight = F.ln((F.col("pos") + 1) / F.lit(tp + v)) - F.ln((F.col("neg") + 1) / F.lit(tn + v))
    return kept.select(
        "feature",
        F.col("pos").cast("long").alias("pos"),
        F.col("neg").cast("long").alias("neg"),
        F.round(weight, 9).alias("weight"),
    )


def mutual_information(counts: DataFrame, min_count: int) -> DataFrame:
    """``(feature, pos, neg, mi)`` for kept features; mi is rounded to 9 places."""
    docs = counts.where(F.col("feature") == DOC_MARKER).select("pos", "neg").first()
    p_docs = float(docs["pos"]) if docs else 0.0
    q_docs = float(docs["neg"]) if docs else 0.0
    n = p_docs + q_docs
    kept = counts.where(
        (F.col("feature") != DOC_MARKER) & ((F.col("pos") + F.col("neg")) >= min_count)
    )
    pos, neg = F.col("pos").cast("double"), F.col("neg").cast("double")
    has = pos + neg
    lacks = F.lit(n) - has

    def cell(count: Column, row_total: Column, col_total: float) -> Column:
        term = (count / F.lit(n)) * F.ln(F.lit(n) * count / (row_total * F.lit(col_total)))
        return F.when(count > 0, term).otherwise(F.lit(0.0))

    mi = (
        cell(pos, has, p_docs)
        + cell(neg, has, q_docs)
        + cell(F.lit(p_docs) - pos, lacks, p_docs)
        + cell(F.lit(q_docs) - neg, lacks, q_docs)
    )
    return kept.select("feature", "pos", "neg", F.round(mi, 9).alias("mi"))


def rank_features(counts: DataFrame, min_count: int, top_k: int) -> DataFrame:
    """Top ``top_k`` features by mutual information, ties by feature; ``rank`` from 1."""
    order = [F.col("mi").desc(), F.col("feature").asc()]
    return first_k(mutual_information(counts, min_count), order, top_k, name="rank")


def _reads_only(df: DataFrame, path: str) -> bool:
    """Whether ``df`` is a plain read of the Parquet folder ``path`` (so it is already saved)."""
    try:
        files = df.inputFiles()
    except Exception:
        return False
    prefix = path.split("://")[-1].rstrip("/") + "/"
    return bool(files) and all(f.split("://")[-1].startswith(prefix) for f in files) and (
        len(df.columns) == 3
    )


@dataclass
class SentimentModel:
    """A trained polarity model: a weight table plus how features are built."""

    weights: DataFrame
    spec: FeatureSpec
    min_count: int = 2
    top_k: int | None = None
    counts: DataFrame | None = field(default=None, repr=False)
    _lookup: WeightLookup | None = field(default=None, init=False, repr=False)

    # ---- training -------------------------------------------------------
    @classmethod
    def train(
        cls,
        texts: DataFrame,
        *,
        work_path: str,
        text_col: str = "text",
        label_col: str = "label",
        key_cols: Sequence[str] | None = ("text_id",),
        max_n: int = 3,
        min_count: int = 2,
        top_k: int | None = None,
        lemmatizer: Lemmatizer | None = None,
        spaced: bool = False,
        clauses: bool = False,
    ) -> SentimentModel:
        """Train from raw ``POS``/``NEG`` labels; counts are written under ``work_path``."""
        spec = FeatureSpec(max_n=max_n, lemmatizer=lemmatizer, spaced=spaced, clauses=clauses)
        docs = training_documents(texts, text_col, label_col, key_cols)
        keys = list(key_cols) if key_cols else []
        counts = feature_counts(docs, spec, text_col, "_polarity", keys)
        counts.write.mode("overwrite").parquet(f"{work_path}/counts")
        saved = texts.sparkSession.read.parquet(f"{work_path}/counts")
        return cls.from_counts(saved, spec, min_count=min_count, top_k=top_k)

    @classmethod
    def from_counts(
        cls, counts: DataFrame, spec: FeatureSpec, *, min_count: int = 2, top_k: int | None = None
    ) -> SentimentModel:
        if top_k is None:
            weights = weights_from_counts(counts, min_count)
        else:
            top = rank_features(counts, min_count, top_k).select("feature", "pos", "neg")
            rows = top.agg(
                F.coalesce(F.sum("pos"), F.lit(0)).alias("tp"),
                F.coalesce(F.sum("neg"), F.lit(0)).alias("tn"),
                F.count(F.lit(1)).alias("v"),
            ).first()
            weights = weights_with_totals(top, rows["tp"], rows["tn"], rows["v"])
        return cls(weights=weights, spec=spec, min_count=min_count, top_k=top_k, counts=counts)

    # ---- persistence ----------------------------------------------------
    def params(self) -> dict:
        return {"max_n": self.spec.max_n, "min_count": self.min_count, "top_k": self.top_k,
                "lemmas": self.spec.lemmatizer is not None, "spaced": self.spec.spaced,
                "clauses": self.spec.clauses, "format": 1}

    def save(self, path: str) -> None:
        """Write weights, counts, lemma table and parameters under ``path``, replacing it."""
        spark = self.weights.sparkSession
        self.weights.write.mode("overwrite").parquet(f"{path}/weights")
        counts_path = f"{path.rstrip('/')}/counts"
        if self.counts is not None and not _reads_only(self.counts, counts_path):
            self.counts.write.mode("overwrite").parquet(counts_path)
        if self.spec.lemmatizer is not None:
            self.spec.lemmatizer.table.select("form", "lemma").write.mode("overwrite").parquet(
                f"{path}/lemmas"
            )
        spark.createDataFrame([(json.dumps(self.params()),)], "params string").coalesce(1).write.mode(
            "overwrite"
        ).text(f"{path}/params")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SentimentModel:
        params = json.loads(spark.read.text(f"{path}/params").first()["value"])
        lemmatizer = None
        if params.get("lemmas"):
            lemmatizer = Lemmatizer.from_table(spark.read.parquet(f"{path}/lemmas"))
        options = {name: params.get(name, False) for name in ("spaced", "clauses")}
        spec = FeatureSpec(max_n=params["max_n"], lemmatizer=lemmatizer, **options)
        weights = spark.read.parquet(f"{path}/weights")
        try:
            counts = spark.read.parquet(f"{path}/counts")
        except Exception:
            counts = None
        return cls(weights=weights, spec=spec, min_count=params["min_count"],
                   top_k=params.get("top_k"), counts=counts)

    # ---- scoring --------------------------------------------------------
    def lookup(self) -> WeightLookup | None:
        """How tasks find weights of a model too large to broadcast, or None if it is small enough."""
        if self._lookup is None and self.weights.count() > MAX_BROADCAST_FEATURES:
            rows = self.weights.select(
                "feature", weight_units(F.col("weight")).alias("units"), (F.col("pos") + F.col("neg")).alias("seen")
            )
            self._lookup = WeightLookup.build(rows, MAX_BROADCAST_FEATURES)
        return self._lookup

    def _weighed(self, feats: DataFrame, key_col: str) -> DataFrame:
        """Rows to sum per key: ``_w`` and ``_n``, sum and number of known weights.

        Each text has one row whose ``_pos`` is null or 0; ``_null`` marks null texts.
        """
        lookup = self.lookup()
        if lookup is None:
            exploded = feats.select(
                key_col,
                F.col("_features").isNull().alias("_null"),
                F.posexplode_outer("_features").alias("_pos", "feature"),
            )
            side = self.weights.select("feature", weight_units(F.col("weight")).alias("_w"))
            joined = exploded.join(F.broadcast(side), on="feature", how="left")
            return joined.withColumn("_n", F.col("_w").isNotNull().cast("long"))
        found = lookup.totals(feats.select(key_col, "_features"), "_features")
        rows = found.select(key_col, "units", "known", F.posexplode_outer("open").alias("_pos", "_hash"))
        # Only a text's first row carries what is known of the text; the others stay small in the shuffle.
        is_first = F.coalesce(F.col("_pos"), F.lit(0)) == 0
        rows = rows.select(
            key_col, "_pos", "_hash", F.when(is_first, F.col("units").isNull()).alias("_null"),
            *(F.when(is_first, F.col(c)).alias(c) for c in ("units", "known")),
        )
        # Texts with nothing left to join are spread by their key instead of meeting in one task.
        joined = rows.withColumn("_hash", F.coalesce("_hash", F.xxhash64(key_col))).join(lookup.rest, "_hash", "left")
        rest = F.when(F.col("_pos").isNotNull(), F.col("_rest"))
        return joined.where(is_first | rest.isNotNull()).select(
            key_col, "_pos", "_null",
            (F.coalesce(rest, F.lit(0)) + F.coalesce("units", F.lit(0))).alias("_w"),
            (rest.isNotNull().cast("long") + F.coalesce("known", F.lit(0))).alias("_n"),
        )

    def predictions(
        self, df: DataFrame, key_col: str, text_col: str = "text", with_known: bool = False
    ) -> DataFrame:
        """One row per key: ``key, score, sentiment`` (and ``n_known`` on request).

        ``n_known`` is the number of the text's features found in the model.

        Rows sharing a key must be exact copies. Every copy contributes its
        features, and the sum is divided by the number of copies, which is
        exact in whole nano-units; this avoids a shuffle of the texts.
        """
        feats = self.spec.features(
            df.select(key_col, text_col), text_col, [key_col], "_features"
        )
        agg = self._weighed(feats, key_col).groupBy(key_col).agg(
            F.max("_null").alias("_null"),
            F.sum("_w").alias("_sum"),
            F.count_if(F.col("_pos").isNull() | (F.col("_pos") == 0)).alias("_copies"),
            F.sum("_n").alias("_known"),
        )
        score = F.when(
            F.col("_null"), F.lit(None).cast("double")
        ).otherwise(
            units_to_score(F.coalesce(F.expr("_sum div _copies"), F.lit(0)))
        )
        out = agg.select(
            key_col, score.alias("score"), (F.col("_known") / F.col("_copies")).cast("long").alias("n_known")
        ).withColumn("sentiment", label_from_score(F.col("score")))
        cols = [key_col, "score", "sentiment"] + (["n_known"] if with_known else [])
        return out.select(*cols)

    def score_texts(self, spark: SparkSession, texts) -> DataFrame:
        """``(text_id, text, score, sentiment)`` for literal texts, ids in the given order."""
        return self.score(texts_frame(spark, texts), "text_id")

    def score(
        self, df: DataFrame, key_col: str, text_col: str = "text", with_known: bool = False
    ) -> DataFrame:
        """The caller's rows, unchanged and all kept, with ``score`` and ``sentiment`` joined back."""
        preds = self.predictions(df, key_col, text_col, with_known)
        return df.join(preds, on=key_col, how="left")
