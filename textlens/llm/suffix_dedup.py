"""Removing passages that occur more than once, by enhanced suffix arrays.

A passage counts from 200 bytes on. Suffixes are compared where they can matter
only: at anchors, the 50-byte strings of least hash in every stretch of 200 bytes.
Both copies of a passage choose the same anchors, so equal anchors bring its
occurrences together. Each task sorts the suffixes at its anchors, scans their
common-prefix intervals with a stack, and tests how the occurrences of an interval
extend to the left; that gives each occurrence its longest repeat.

An anchor with very many different surroundings, as at the ends of a passage that
much of the corpus shares, never meets in one task: there the 200-byte strings
around it are counted by hash, which gives the same ranges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlens.llm.byte_arrays import _BYTE_CODES, _MULTIPLIER, mix, rolling_hashes, text_pieces
from textlens.llm.small_tables import broadcast_if_small
from textlens.session import materialize

REPEAT, GRAM = 200, 50
LEFT = REPEAT - GRAM
"""An anchor in a repeated passage starts at most this many bytes after the passage."""
GROUP_OCCURRENCES = 10_000
"""Up to so many different surroundings of an anchor (350 bytes each) are sorted in one task."""


def _least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of `width` values, by doubling."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[: len(values) - size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def _range_hashes(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """One hash for each range of bytes, from running sums that are shifted to one start."""
    inverse = np.full(len(data) + 1, pow(int(_MULTIPLIER), -1, 1 << 64), np.uint64)
    power = np.full(len(data), _MULTIPLIER)
    inverse[:1] = power[:1] = 1
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_CODES[data] * np.multiply.accumulate(power), dtype=np.uint64)))
    shifted = (sums[last] - sums[first]) * np.multiply.accumulate(inverse)[first]
    return mix(shifted + (last - first).astype(np.uint64))


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, position in the text, hash, hash of the surroundings) of the anchors of each text."""
    none = np.zeros(0, np.int64)
    if len(data) < REPEAT:
        return none, none, none, none
    grams = rolling_hashes(data, GRAM)
    packed = ((grams >> np.uint64(33)) << np.uint64(32)).view(np.int64) | np.arange(len(grams))
    least = _least_in_windows(packed, LEFT + 1)
    starts = np.zeros(len(data) + 1, np.int64)
    np.add.at(starts, offsets[:-1], 1)
    text = np.cumsum(starts[: len(least)]) - 1
    least = least[np.arange(len(least)) + REPEAT <= offsets[text + 1]]
    at = np.unique(least & 0xFFFFFFFF)
    text = np.searchsorted(offsets, at, side="right") - 1
    around = _range_hashes(data, np.maximum(at - LEFT, offsets[text]), np.minimum(at + REPEAT, offsets[text + 1]))
    return text, at - offsets[text], grams[at].view(np.int64), around.view(np.int64)


def longest_repeats(group: np.ndarray, left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each occurrence, how far its repeats of `REPEAT` bytes or more reach left and right.

    `left` and `right` hold the bytes on both sides of the anchor, the left ones
    backwards; occurrences match only within a group. 0 and 0 if nothing repeats.
    """
    count = len(group)
    reach_left, reach_right = np.zeros(count, np.int64), np.zeros(count, np.int64)
    suffixes = np.ascontiguousarray(right).view(f"S{right.shape[1]}").ravel()
    order = np.lexsort((suffixes, group))
    a, b = order[:-1], order[1:]
    prefix = _common(right[a], right[b], n_right[a], n_right[b])
    prefix[group[a] != group[b]] = 0
    stack: list[tuple[int, int]] = []  # open intervals: common prefix, first suffix
    for k, common in enumerate([*prefix.tolist(), 0]):
        first = k
        while stack and stack[-1][0] > common:
            depth, first = stack.pop()
            _extend_left(order[first : k + 1], depth, left, n_left, reach_left, reach_right)
        if common >= GRAM and (not stack or stack[-1][0] < common):
            stack.append((common, first))
    return reach_left, reach_right


def _common(x: np.ndarray, y: np.ndarray, n_x: np.ndarray, n_y: np.ndarray) -> np.ndarray:
    """Equal leading bytes of rows, within their lengths."""
    differs = x != y
    same = np.where(differs.any(axis=-1), differs.argmax(axis=-1), x.shape[-1])
    return np.minimum(same, np.minimum(n_x, n_y))


def _extend_left(members: np.ndarray, depth: int, left: np.ndarray, n_left: np.ndarray, reach_left: np.ndarray, reach_right: np.ndarray) -> None:
    """Occurrences of an interval that share enough bytes before the anchor repeat as a whole.

    Sorted by what precedes them, neighbours share most, so one pass finds for
    each occurrence the longest left extension it has in common with another.
    """
    if len(members) > 2:
        before = np.ascontiguousarray(left[members]).view(f"S{left.shape[1]}").ravel()
        members = members[np.argsort(before, kind="stable")]
    a, b = members[:-1], members[1:]
    shared = _common(left[a], left[b], n_left[a], n_left[b])
    for one, common in ((a, shared), (b, shared)):
        fits = common >= REPEAT - depth
        one, common = one[fits], common[fits]
        reach_left[one] = np.maximum(reach_left[one], common)
        reach_right[one] = np.maximum(reach_right[one], depth)


def row_key() -> Column:
    """One number for the id and text of a row, so that rows equal in both share their result."""
    return F.xxhash64("doc_id", "text").alias("row")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """`(row, firsts, lasts)`: the byte ranges that repeats cover, merged and in order.

    `row` is the hash of id and text that `row_key` gives. Texts without any are
    left out.
    """
    keyed = docs.select(row_key(), "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_pieces(batch.column("text")):
                text, at, gram, around = anchors(data, offsets)
                rows = pa.array(text + first)
                size = np.diff(offsets)[text]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").take(rows), pa.array(gram), pa.array(around), pa.array(at, pa.int32()),
                     pa.array(np.minimum(at + REPEAT, size), pa.int32())],
                    ["row", "gram", "around", "at", "last"],
                )

    found = materialize(keyed.mapInArrow(describe, "row long, gram long, around long, at int, last int"))
    # Anchors that occur once repeat nothing; where all surroundings are equal too, all of them repeat.
    repeated = found.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
    found = materialize(found.join(broadcast_if_small(materialize(repeated)), "gram"))
    contexts = found.groupBy("gram", "around").agg(F.count("*").alias("n"), F.min(F.struct("row", "at")).alias("one"))
    contexts = materialize(contexts)
    mixed = contexts.groupBy("gram").agg(F.count("*").alias("kinds")).where("kinds > 1")
    whole = found.join(contexts.where("n > 1").select("gram", "around"), ["gram", "around"])
    whole = whole.select("row", F.greatest(F.col("at") - LEFT, F.lit(0)).alias("first"), "last").where(F.col("last") - F.col("first") >= REPEAT)
    edges = materialize(contexts.join(mixed, "gram").select("gram", "kinds", "one.*"))
    spans = whole.union(_edge_repeats(keyed, edges.where(F.col("kinds") <= GROUP_OCCURRENCES)))
    spans = spans.union(_counted_repeats(keyed, edges.where(F.col("kinds") > GROUP_OCCURRENCES))).groupBy("row")
    spans = spans.agg(F.collect_set(F.struct("first", "last")).alias("spans"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged = [_merge(spans) for spans in batch.column("spans").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *(pa.array([[s[k] for s in m] for m in merged], pa.list_(pa.int32())) for k in (0, 1))],
                ["row", "firsts", "lasts"],
            )

    return spans.mapInArrow(merge, "row long, firsts array<int>, lasts array<int>")


def _edge_repeats(keyed: DataFrame, edges: DataFrame) -> DataFrame:
    """Spans at anchors whose surroundings differ between occurrences: the ends of repeated passages."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, columns = [], {n: [] for n in ("gram", "at", "left", "right")}
            for k, (text, places) in enumerate(zip(batch.column("text"), batch.column("places").to_pylist())):
                data = text.as_py().encode()
                for place in places:
                    at = place["at"]
                    rows.append(k)
                    columns["gram"].append(place["gram"])
                    columns["at"].append(at)
                    columns["left"].append(data[max(at - LEFT, 0) : at][::-1])
                    columns["right"].append(data[at : at + REPEAT])
            take = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").take(take), pa.array(columns["gram"], pa.int64()),
                 pa.array(columns["at"], pa.int32()), pa.array(columns["left"], pa.binary()), pa.array(columns["right"], pa.binary())],
                ["row", "gram", "at", "left", "right"],
            )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            sides = []
            for name, width in (("left", LEFT), ("right", REPEAT)):
                column = table[name].combine_chunks()
                ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
                size = np.diff(ends)
                flat = np.frombuffer(column.buffers()[2], np.uint8)[ends[0] : ends[-1]] if ends[-1] > ends[0] else np.zeros(0, np.uint8)
                matrix = np.zeros((len(column), width), np.uint8)
                matrix[np.arange(width) < size[:, None]] = flat
                sides.append((matrix, size.astype(np.int64)))
            (left, n_left), (right, n_right) = sides
            before, after = longest_repeats(table["gram"].to_numpy(), left, right, n_left, n_right)
            rows = pa.array(np.flatnonzero(after))
            at = table["at"].to_numpy()
            yield pa.RecordBatch.from_arrays(
                [table["row"].combine_chunks().take(rows),
                 pa.array(at - before, pa.int32()).take(rows), pa.array(at + after, pa.int32()).take(rows)],
                ["row", "first", "last"],
            )

    cuts = _with_places(keyed, edges).mapInArrow(cut, "row long, gram long, at int, left binary, right binary")
    sorted_cuts = cuts.repartition("gram").sortWithinPartitions("gram")
    return sorted_cuts.mapInArrow(scan, "row long, first int, last int")


def _with_places(keyed: DataFrame, edges: DataFrame) -> DataFrame:
    """`(row, text, places)`: the texts that hold anchors of `edges`, and where."""
    places = edges.groupBy("row").agg(F.collect_list(F.struct("gram", "at")).alias("places"))
    return keyed.join(broadcast_if_small(places), "row").select("row", "text", "places")


def _counted_repeats(keyed: DataFrame, edges: DataFrame) -> DataFrame:
    """The spans of `_edge_repeats` for anchors with any number of occurrences.

    Each string of `REPEAT` bytes around an anchor becomes a row. Those found more
    than once are told by a count that combines before the shuffle, so no task
    holds the occurrences of an anchor.
    """

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text, places in zip(batch.column("row"), batch.column("text"), batch.column("places").to_pylist()):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                for place in places:
                    at = place["at"]
                    first = max(at - LEFT, 0)
                    around = data[first : at + REPEAT]
                    if len(around) < REPEAT:
                        continue
                    hashes = rolling_hashes(around, REPEAT).view(np.int64)
                    size = len(hashes)
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(row, size), pa.repeat(place["gram"], size), pa.repeat(pa.scalar(at, pa.int32()), size),
                         pa.array(np.arange(first, first + size), pa.int32()), pa.array(hashes)],
                        ["row", "gram", "at", "first", "string"],
                    )

    found = _with_places(keyed, edges).mapInArrow(strings, "row long, gram long, at int, first int, string long")
    found = materialize(found.withColumn("before", F.col("at") - F.col("first")))
    key = ["gram", "before", "string"]
    repeated = materialize(found.groupBy(*key).agg(F.count("*").alias("n")).where("n > 1").select(*key))
    reach = found.join(broadcast_if_small(repeated), key).groupBy("row", "at")
    return reach.agg(F.min("first").alias("first"), (F.max("first") + REPEAT).alias("last")).select("row", "first", "last")


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches of rows sorted by `gram`, cut so that no group spans two of them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        gram = batch.column("gram").to_numpy()
        cut = int(np.searchsorted(gram, gram[-1]))
        if held and (cut or held[-1].column("gram")[-1].as_py() != gram[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _merge(spans: list[dict]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, last in sorted((s["first"], s["last"]) for s in spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per row of `docs`: `doc_id`, `n_bytes`, `removed` (ranges of bytes) and `kept`, the remaining bytes.

    A byte goes if it lies in a string of 200 bytes that also starts elsewhere,
    in this or another text; all are judged on the input. What remains of a
    character cut in two stays as bytes, hence `kept` is binary. A null text is empty.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    spans = materialize(repeated_spans(docs))
    keyed = docs.select("doc_id", row_key(), "text")
    joined = keyed.join(broadcast_if_small(spans), "row", "left").select("doc_id", "text", "firsts", "lasts")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
        for batch in batches:
            removed, kept, sizes = [], [], []
            for text, firsts, lasts in zip(*(batch.column(name) for name in ("text", "firsts", "lasts"))):
                data = (text.as_py() or "").encode()
                gone = list(zip(firsts.as_py() or (), lasts.as_py() or ()))
                ends = [0, *(x for s in gone for x in s), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(ends[::2], ends[1::2])))
                removed.append([{"first": a, "last": b} for a, b in gone])
                sizes.append(len(data))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, ranges), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "removed", "kept"],
            )

    return joined.mapInArrow(remove, f"doc_id {kind}, n_bytes long, removed array<struct<first:long,last:long>>, kept binary")
