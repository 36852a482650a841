"""Toxicity scores from compression distance.

Two zstandard dictionaries are trained on labelled texts: one holds the words
that set toxic texts apart, the other the usual words of ordinary texts. Each
word of a text is a window that is compressed with both. A window that the toxic
dictionary shortens by a large part of its length is a hit, even if only its stem
is known. Hit counts at thresholds calibrated on the labelled texts give the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from textlens.llm.byte_arrays import NOT_LETTERS, lower_ascii, text_pieces, word_bounds, word_hashes
from textlens.llm.native_text import letter_words
from textlens.llm.native_text import lower_ascii as lower_ascii_text

SAMPLE_ROWS = 12_000
"""Labelled texts that the dictionaries and the calibration are fitted on, at most."""
TOXIC_WORDS, ORDINARY_WORDS = 2_000, 4_000
MIN_USES, MIN_RATIO, MIN_Z = 4, 5.0, 3.5
"""A toxic word has so many uses in toxic texts, is so many times as usual there, and by so many standard errors."""
MAX_WINDOW = 64
"""Longer words are compared in windows of this many bytes."""
CACHED_WINDOWS = 400_000

_FRAME = bytes(range(0xC8, 0xD8))
_TAIL = bytes(0x80 + (37 * k + 11) % 64 for k in range(32))
"""Ends both dictionaries and every window: zstandard looks for no match in the
last bytes, and stores windows raw that hardly shrink; with a known tail it does neither."""


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries, saving thresholds (parts of a window's length) and logistic weights."""

    toxic: bytes
    ordinary: bytes
    thresholds: tuple[float, ...] = (0.35, 0.45)
    weights: tuple[float, ...] = ()

    def features(self, texts: pa.Array) -> np.ndarray:
        """Per text, for each threshold: log hits and hits per 100 windows."""
        distance = _Distance(self)
        rows = [np.zeros((0, 2 * len(self.thresholds)))]
        for _, data, offsets in text_pieces(texts):
            data = lower_ascii(data)
            starts, ends, _ = word_bounds(data, offsets, NOT_LETTERS)
            saved = distance.savings(data, starts, ends)
            firsts = np.searchsorted(starts, offsets)
            count = np.diff(firsts)
            columns = []
            for threshold in self.thresholds:
                sums = np.concatenate(([0], np.cumsum(saved >= threshold)))
                hits = sums[firsts[1:]] - sums[firsts[:-1]]
                columns += [np.log1p(hits), np.minimum(100 * hits / (count + 20), 10)]
            rows.append(np.stack(columns, axis=1))
        return np.concatenate(rows)

    def scores(self, texts: pa.Array) -> np.ndarray:
        features = self.features(texts)
        return _logistic(features @ np.array(self.weights[1:]) + self.weights[0])


class _Distance:
    """Compressed lengths of windows under both dictionaries, remembered by hash."""

    def __init__(self, model: ToxicityModel) -> None:
        self.coders = [_compressor(model.ordinary), _compressor(model.toxic)]
        self.known: dict[int, float] = {}

    def savings(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How much shorter each word gets with the toxic dictionary, as part of its length."""
        unique, first, place = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > CACHED_WINDOWS:
            self.known.clear()
        values = np.zeros(len(unique))
        for k, (key, a, b) in enumerate(zip(unique.tolist(), starts[first].tolist(), ends[first].tolist())):
            value = self.known.get(key)
            if value is None:
                value = self.known[key] = self._saving(data[a:b].tobytes())
            values[k] = value
        return values[place]

    def _saving(self, word: bytes) -> float:
        best = 0.0
        for low in range(0, len(word), MAX_WINDOW):
            window = b" " + word[low : low + MAX_WINDOW] + b" " + _TAIL
            ordinary, toxic = (len(coder.compress(window)) for coder in self.coders)
            if ordinary - toxic >= 2:
                best = max(best, (ordinary - toxic) / (len(window) - len(_TAIL) - 2))
        return best


def _compressor(words: bytes) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(words + b" " + _FRAME + _TAIL, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    settings = zstandard.ZstdCompressionParameters(
        window_log=17, hash_log=15, chain_log=15, search_log=6, min_match=4, target_length=16,
        strategy=zstandard.STRATEGY_GREEDY, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False, write_checksum=False, write_dict_id=False,
    )
    return zstandard.ZstdCompressor(dict_data=content, compression_params=settings)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Fit on the rows `(doc_id, text, toxic)`, at most `SAMPLE_ROWS` of them, chosen by a hash of the id.

    Rows without a label are left out. Without texts of both classes the model
    gives every text the share of toxic labels (0 without any label).
    """
    spark = labelled.sparkSession
    labelled = labelled.where("toxic is not null").select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
    chosen = labelled.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS).distinct()
    sample = labelled.join(F.broadcast(chosen), "doc_id").persist()
    try:
        totals = dict(sample.groupBy("toxic").count().collect())
        n_toxic, n_ordinary = totals.get(1, 0), totals.get(0, 0)
        share = min(max((n_toxic + 0.5) / (n_toxic + n_ordinary + 1), 1e-6), 1 - 1e-6) if n_toxic else 1e-6
        flat = ToxicityModel(b"", b"", weights=(float(np.log(share / (1 - share))), 0.0, 0.0, 0.0, 0.0))
        if not (n_toxic and n_ordinary):
            return flat
        toxic, ordinary = _dictionary_words(sample)
        draft = ToxicityModel(b" ".join(toxic), b" ".join(ordinary), weights=flat.weights)
        shared = spark.sparkContext.broadcast(draft)

        def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = shared.value.features(batch.column("text"))
                columns = [batch.column("toxic"), *(pa.array(found[:, k]) for k in range(found.shape[1]))]
                yield pa.RecordBatch.from_arrays(columns, ["y", "a", "b", "c", "d"])

        rows = sample.mapInArrow(describe, "y int, a double, b double, c double, d double").toPandas()
        weights = _fit_logistic(rows[["a", "b", "c", "d"]].to_numpy(), rows["y"].to_numpy())
        return ToxicityModel(draft.toxic, draft.ordinary, draft.thresholds, tuple(float(w) for w in weights))
    finally:
        sample.unpersist()


def _dictionary_words(sample: DataFrame) -> tuple[list[bytes], list[bytes]]:
    """The words for both dictionaries, the most telling last, where references are cheapest.

    Uses of a word count once for each pair of neighbours, so that a text that was
    copied many times doesn't make its words telling.
    """
    around = lambda w, k: F.struct(
        w.alias("word"), F.xxhash64(F.get("words", k - 1), F.get("words", k + 1)).alias("between")
    )
    uses = (
        sample.select("toxic", letter_words(lower_ascii_text(F.col("text"))).alias("words"))
        .select("toxic", F.explode_outer(F.transform("words", around)).alias("use"))
        .where("length(use.word) between 1 and 64")
        .select("toxic", "use.*").distinct()
    )
    counts = uses.groupBy("word").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("o")).persist()
    try:
        n_toxic, n_ordinary = counts.agg(F.coalesce(F.sum("t"), F.lit(0)), F.coalesce(F.sum("o"), F.lit(0))).first()
        ratio = F.ln((F.col("t") + 0.5) / (n_toxic + 1.0)) - F.ln((F.col("o") + 0.5) / (n_ordinary + 1.0))
        z = ratio / F.sqrt(1 / (F.col("t") + 0.5) + 1 / (F.col("o") + 0.5))
        telling = (F.col("t") >= MIN_USES) & (z >= MIN_Z) & (ratio >= float(np.log(MIN_RATIO)))
        toxic = counts.where(telling).orderBy(F.desc(z), "word").limit(TOXIC_WORDS)
        usual = counts.where(~telling & (F.col("o") > 0)).orderBy(F.desc("o"), "word").limit(ORDINARY_WORDS)
        return tuple([r["word"].encode() for r in reversed(rows.select("word").collect())] for rows in (toxic, usual))
    finally:
        counts.unpersist()


def _fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Weights of a ridge logistic regression by Newton steps, the constant first."""
    x = np.column_stack((np.ones(len(x)), x))
    weights, ridge = np.zeros(x.shape[1]), np.diag([0.0] + [penalty] * (x.shape[1] - 1))
    for _ in range(50):
        p = _logistic(x @ weights)
        step = np.linalg.solve(
            x.T @ (x * (p * (1 - p))[:, None]) + ridge + 1e-9 * np.eye(len(weights)), x.T @ (y - p) - ridge @ weights
        )
        weights = weights + np.clip(step, -3, 3)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, threshold: float = 0.7) -> DataFrame:
    """All columns of `docs` with `toxicity_score` (0 to 1) and `is_toxic` from the whole `text`.

    A null or empty text has no window and gets the score of a text without
    hits. Columns of these two names are replaced.
    """
    docs = docs.drop("toxicity_score", "is_toxic")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.scores(batch.column("text"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "toxicity_score"])

    schema = StructType([*docs.schema.fields, StructField("toxicity_score", DoubleType())])
    return docs.mapInArrow(score, schema).withColumn("is_toxic", F.col("toxicity_score") >= threshold)
