"""Small Arrow-batched helpers for the few steps Spark has no primitive for.

Each helper works on whole Arrow batches with ``pyarrow.compute`` kernels
(hash lookups, cumulative sums), never row by row in Python, except the
stemmer, which runs once per distinct word of a batch.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType


def _rebuild_list(like: pa.Array, values: pa.Array) -> pa.Array:
    """A list array with ``like``'s shape and nulls and the given flat values."""
    offsets = pc.subtract(like.offsets, like.offsets[0])
    list_type = type(like)
    return list_type.from_arrays(offsets, values, mask=like.is_null())


def _as_array(a: pa.Array | pa.ChunkedArray) -> pa.Array:
    return a.combine_chunks() if isinstance(a, pa.ChunkedArray) else a


def make_list_lookup(keys: list[str], values: list[str]) -> Callable[[Column], Column]:
    """Return ``tokens -> tokens`` that replaces each listed key by its value.

    Lookups use Arrow's hash-based ``index_in`` over a whole batch; tokens
    without an entry stay as they are. Order, length and nulls are kept.
    """
    key_arr = pa.array(keys, type=pa.string())
    val_arr = pa.array(values, type=pa.string())

    @arrow_udf(ArrayType(StringType()))
    def lookup(tokens: pa.Array) -> pa.Array:
        tokens = _as_array(tokens)
        flat = tokens.flatten()
        idx = pc.index_in(flat, value_set=key_arr)
        found = pc.take(val_arr, idx)
        return _rebuild_list(tokens, pc.coalesce(found, flat))

    return lookup


@arrow_udf(ArrayType(IntegerType()))
def exclusive_prefix_sums(lengths: pa.Array) -> pa.Array:
    """Per list, the sum of the elements before each position (0 for the first)."""
    lengths = _as_array(lengths)
    flat = lengths.flatten().cast(pa.int64())
    if len(flat) == 0:
        return _rebuild_list(lengths, pa.array([], type=pa.int32()))
    running = pc.cumulative_sum(flat)
    exclusive = pc.subtract(running, flat)
    offsets = pc.subtract(lengths.offsets, lengths.offsets[0]).to_numpy()
    counts = offsets[1:] - offsets[:-1]
    starts = np.repeat(exclusive.to_numpy()[np.minimum(offsets[:-1], len(flat) - 1)], counts)
    out = exclusive.to_numpy() - starts
    return _rebuild_list(lengths, pa.array(out.astype("int32")))


@arrow_udf(ArrayType(StructType().add("term", StringType()).add("tf", LongType())))
def count_items(tokens: pa.Array) -> pa.Array:
    """Per list, its distinct items with their number of occurrences."""
    tokens = _as_array(tokens)
    encoded = pc.dictionary_encode(tokens.flatten())
    offsets = tokens.offsets.to_numpy()
    rows = np.repeat(np.arange(len(tokens)), np.diff(offsets))
    size = max(len(encoded.dictionary), 1)
    found, counts = np.unique(rows * size + encoded.indices.to_numpy(), return_counts=True)
    starts = np.searchsorted(found, np.arange(len(tokens) + 1) * size).astype(np.int32)
    items = pa.StructArray.from_arrays([encoded.dictionary.take(pa.array(found % size)), pa.array(counts, pa.int64())], ["term", "tf"])
    return pa.ListArray.from_arrays(pa.array(starts), items, mask=tokens.is_null())


def make_word_mapper(fn: Callable[[str], str]) -> Callable[[Column], Column]:
    """Return ``tokens -> tokens`` applying ``fn`` once per distinct word of a batch."""

    @arrow_udf(ArrayType(StringType()))
    def mapper(tokens: pa.Array) -> pa.Array:
        tokens = _as_array(tokens)
        flat = tokens.flatten()
        encoded = pc.dictionary_encode(flat).combine_chunks() if isinstance(
            flat, pa.ChunkedArray
        ) else pc.dictionary_encode(flat)
        mapped = pa.array([fn(w) for w in encoded.dictionary.to_pylist()], type=pa.string())
        return _rebuild_list(tokens, pc.take(mapped, encoded.indices))

    return mapper


def make_string_mapper(fn: Callable[[str], str]) -> Callable[[Column], Column]:
    """Return ``word -> word`` applying ``fn`` once per distinct value of a batch."""

    @arrow_udf(StringType())
    def mapper(words: pa.Array) -> pa.Array:
        words = _as_array(words)
        encoded = pc.dictionary_encode(words)
        mapped = pa.array([fn(w) for w in encoded.dictionary.to_pylist()], type=pa.string())
        return pc.take(mapped, encoded.indices)

    return mapper
