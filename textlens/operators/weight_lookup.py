"""Looking up the features of texts in a weight table that is too large to broadcast.

Every task gets the weights of the features seen most in training and a filter of the
hashes of all others. That finds or rules out most features where the text is; only those
that pass the filter are joined to the rest of the table. Features go by their 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FILTER_BITS_A_FEATURE = 12
"""So large at least is the filter for each feature in it; about one unknown feature in a hundred then passes."""
MAX_FILTER_WORDS = 1 << 23
"""Most words of 64 bits in the filter (64 MB). From 45 million features on, a fuller filter lets more through to the join."""
MAX_SEEN = 10_000
"""Features seen more often than this in training count as equally frequent."""
MARKS = (0, 6, 12)
"""A feature sets one bit of its word for each of these parts of its hash."""
UNKNOWN, IN_REST = -(1 << 62) - 1, -(1 << 62)
"""Stand for the weight of a feature that the table lacks, and of one that passed the filter."""


@dataclass
class WeightLookup:
    """The part of a weight table that tasks hold, and the ``rest`` as ``(_hash, _rest)``."""

    held: Broadcast
    rest: DataFrame

    @classmethod
    def build(cls, weights: DataFrame, limit: int) -> WeightLookup:
        """From ``(feature, units, seen)``; tasks hold the weights of at most ``limit`` features."""
        seen = F.least(F.coalesce("seen", F.lit(0)), F.lit(MAX_SEEN))
        rows = weights.where("units is not null").select(
            F.xxhash64("feature").alias("_hash"), F.col("units").alias("_rest"), seen.alias("_seen")
        )
        sizes = rows.groupBy("_seen").agg(F.count(F.lit(1)).alias("n")).collect()
        least, room = MAX_SEEN + 1, limit
        for size in sorted(sizes, key=lambda r: -r["_seen"]):
            room -= size["n"]
            if room < 0:
                break
            least = size["_seen"]
        common = rows.where(F.col("_seen") >= least).select("_hash", "_rest").toArrow()
        known, units = (common[c].to_numpy() for c in ("_hash", "_rest"))
        order = np.argsort(known)
        rest = rows.where(F.col("_seen") < least).select("_hash", "_rest")
        n_rest = sum(size["n"] for size in sizes if size["_seen"] < least)
        n_words = 1 << 10
        while n_words < min(n_rest * FILTER_BITS_A_FEATURE / 64, MAX_FILTER_WORDS):
            n_words *= 2
        word = F.shiftrightunsigned("_hash", _word_shift(n_words)).alias("word")
        marks = " | ".join(f"shiftleft(1L, cast(shiftright(_hash, {s}) & 63 as int))" for s in MARKS)
        marked = rest.groupBy(word).agg(F.bit_or(F.expr(marks)).alias("bits")).toArrow()
        bits = np.zeros(n_words, np.int64)
        bits[marked["word"].to_numpy()] = marked["bits"].to_numpy()
        return cls(weights.sparkSession.sparkContext.broadcast((known[order], units[order], bits)), rest)

    def totals(self, df: DataFrame, features: str) -> DataFrame:
        """``features`` replaced by the sum (``units``) and number (``known``) of the weights found and the hashes left to join (``open``).

        The sum is null for a null text.
        """
        held = self.held

        def total(lists: pa.Array) -> list[pa.Array]:
            flat, ends = _flat(lists)
            units = _find(flat, *held.value)
            is_open, found = units == IN_REST, units > IN_REST
            sums = lambda values: np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[ends]
            return [
                pa.array(np.diff(sums(np.where(found, units, 0))), mask=lists.is_null().to_numpy(zero_copy_only=False)),
                pa.array(np.diff(sums(found))),
                pa.ListArray.from_arrays(pa.array(sums(is_open).astype(np.int32)), pa.array(flat[is_open])),
            ]

        return _replace(df, features, total, "units long, known long, open array<long>")

    def each(self, df: DataFrame, features: str) -> DataFrame:
        """Add ``units``: the weight of each feature, :data:`UNKNOWN` or :data:`IN_REST`."""
        held = self.held

        def each(lists: pa.Array) -> list[pa.Array]:
            flat, ends = _flat(lists)
            return [pa.ListArray.from_arrays(pa.array(ends), pa.array(_find(flat, *held.value)))]

        return _replace(df.withColumn("_kept", F.col(features)), features, each, "units array<long>").withColumnRenamed("_kept", features)


def _replace(df: DataFrame, features: str, change: Callable[[pa.Array], list[pa.Array]], schema: str) -> DataFrame:
    """The other columns of ``df`` and what ``change`` makes of the hashes of ``features``."""
    others = df.drop(features)
    rows = df.select(*others.columns, F.transform(features, lambda f: F.xxhash64(f)).alias("_hashes"))
    schema = StructType(others.schema.fields + StructType.fromDDL(schema).fields)

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *kept, lists = batch.columns
            yield pa.RecordBatch.from_arrays([*kept, *change(lists)], schema.names)

    return rows.mapInArrow(replace, schema)


def _flat(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of the lists, and where each list begins and the last one ends."""
    offsets = lists.offsets.to_numpy()
    return lists.flatten().to_numpy(), offsets - offsets[0]


def _word_shift(n_words: int) -> int:
    """The first bits of a hash, less so many at its end, number its word in the filter."""
    return 65 - n_words.bit_length()


def _find(wanted: np.ndarray, known: np.ndarray, units: np.ndarray, bits: np.ndarray) -> np.ndarray:
    words = bits[wanted.view(np.uint64) >> np.uint64(_word_shift(len(bits)))]
    passed = np.ones(len(wanted), bool)
    for shift in MARKS:
        passed &= (words >> ((wanted >> shift) & 63)) & 1 == 1
    found = np.where(passed, IN_REST, UNKNOWN)
    if len(known):
        place = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
        found = np.where(known[place] == wanted, units[place], found)
    return found
