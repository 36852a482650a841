"""Similarity self-join of documents on their word n-grams.

Two documents link when the Jaccard similarity of their n-gram sets reaches a
threshold. Candidates come from rare-first prefix filtering: with n-grams in one
global order, rarest first, linked sets share an n-gram within a short prefix.
The join never lists the pairs of a group: each prefix n-gram points its
documents at one of them, the hub, so documents that share any prefix n-gram
share a hub. Pairs are then compared inside the hub's group, after length and
position filters, and only links that connect new documents leave the task.

A group too large for one task is cut into blocks that a few members, the pivots,
all visit. Members found connected to one pivot are one component already, so only
the rest still has to meet the other blocks. A large group of near copies thus costs
time in proportion to its size.

Documents that share several hubs would send their sets to each of them. So members that
parity bits leave as possible links are gathered under one name before any set is sent.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from textlens.llm.byte_arrays import lower_ascii, mix, text_pieces, window_hashes, word_bounds, word_hashes
from textlens.llm.components import connected_components
from textlens.operators.features import bounded_broadcast
from textlens.session import materialize

SKETCH_BITS = 18
"""The rarity sketch has 2**18 counters however large the corpus is."""
BLOCK_SHINGLES = 4_000_000
"""A hub's group is compared in blocks of about this many n-grams (32 MB)."""
TOKEN_MASK = (1 << 48) - 1
"""Shared n-grams are looked for by 48 bits of their hash, which saves a sixth of the largest shuffle.
Two n-grams that agree by chance only add a candidate, which the comparison of whole sets rules out."""
PIVOTS = 8
"""So many members of a group of several blocks visit every block."""
PLACES_AT_ONCE = 500_000
"""About so many members of groups are compared at a time; each time reads the texts again, but makes sets of its members only."""


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text.

    ASCII letters count as lower case. A text of fewer than `width` words has its
    whole word sequence as its only n-gram; without words the set is empty.
    """
    for _, data, offsets in text_pieces(texts):
        data = lower_ascii(data)
        starts, ends, firsts = word_bounds(data, offsets)
        words = word_hashes(data, starts, ends)
        windows = window_hashes(words, width)
        for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
            if b - a >= width:
                yield np.unique(windows[a : b - width + 1])
            else:
                yield window_hashes(words[a:b], b - a) if b > a else windows[:0]


def _sketch(docs: DataFrame, width: int) -> np.ndarray:
    """How many documents hold the n-grams of each counter, over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 << SKETCH_BITS, np.int64)
        for batch in batches:
            for shingles in shingle_sets(batch.column(0), width):
                np.add.at(totals, _counter(shingles), 1)
        held = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(totals[held])], ["counter", "n"])

    rows = docs.select("text").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n"))
    held = rows.toPandas()
    totals = np.zeros(1 << SKETCH_BITS, np.int64)
    totals[held["counter"].to_numpy()] = held["n"].to_numpy()
    return totals


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64((1 << SKETCH_BITS) - 1)).astype(np.int64)


def _rarity_classes(totals: np.ndarray) -> np.ndarray:
    """0 for counters within the noise of the mean, then two classes a doubling of the excess, at most 31."""
    mean = max(totals.mean(), 1.0)
    noise = 4 * np.sqrt(mean)
    return np.clip(np.ceil(2 * np.log2(np.maximum(totals - mean, 1) / noise)), 0, 31).astype(np.uint64)


def _ordered(shingles: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """N-grams as 63-bit numbers whose order is the global one: rarity class, then hash."""
    return np.sort((classes[_counter(shingles)] << np.uint64(58)) | (shingles >> np.uint64(6))).view(np.int64)


def _set_keys(tokens: np.ndarray) -> tuple[int, int]:
    values = mix(tokens.view(np.uint64))
    return int(values.sum(dtype=np.uint64).view(np.int64)), int(mix(values).sum(dtype=np.uint64).view(np.int64))


def _prefix_length(size: int, percent: int) -> int:
    return size + 1 - -(-percent * size // 100)


def similarity_groups(docs: DataFrame, *, width: int = 5, percent: int = 75) -> DataFrame:
    """`(doc_id, n_shingles, component_id)` for every row of `docs(doc_id, text)`.

    Documents link when `100 * |A and B| >= percent * |A or B|` over their n-gram
    sets; `component_id` is the least id reachable by links. Null, empty and
    blank texts have an empty set and link with nothing. Rows with a null id are
    returned but name no group. Other columns are ignored. `percent` is above 50.
    """
    if not 50 < percent <= 100:
        raise ValueError(f"percent must be above 50 and at most 100, not {percent}")
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    classes = spark.sparkContext.broadcast(_rarity_classes(_sketch(docs, width)))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_ordered(s, classes.value) for s in shingle_sets(batch.column("text"), width)]
            keys = [_set_keys(r) if len(r) else (None, None) for r in rows]
            prefixes = [r[: _prefix_length(len(r), percent)] & TOKEN_MASK if len(r) else r for r in rows]
            ends = np.concatenate(([0], np.cumsum([len(p) for p in prefixes]))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    pa.array([len(r) for r in rows], pa.int64()),
                    pa.array([k[0] for k in keys], pa.int64()),
                    pa.array([k[1] for k in keys], pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*prefixes, np.zeros(0, np.int64)]))),
                    pa.array([_parity_bits(r) for r in rows], pa.binary()),
                ],
                ["doc_id", "n_shingles", "key", "key2", "prefix", "bits"],
            )

    schema = "doc_id long, n_shingles long, key long, key2 long, prefix array<long>, bits binary"
    described = materialize(docs.mapInArrow(describe, schema))
    summary = described.drop("prefix", "bits")
    # Documents with the same set are one node, named by the least id among them.
    nodes = (
        summary.where("key is not null and doc_id is not null")
        .groupBy("key", "key2")
        .agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("size"))
    )
    entries = described.where("doc_id is not null").select("key", F.explode_outer("prefix").alias("token")).where("token is not null")
    alike = Window.partitionBy("token")
    held = entries.select("key", F.min("key").over(alike).alias("hub"), F.max("key").over(alike).alias("other"))
    members = materialize(held.where("hub <> other").select("hub", "key").distinct())
    for _ in range(2):  # a hub that has a hub itself hands its group on, so that groups of one kind meet once
        onward = members.groupBy(F.col("key").alias("hub")).agg(F.min("hub").alias("next"))
        members = materialize(members.join(onward, "hub").select(F.col("next").alias("hub"), "key").distinct())
    links = _links(docs, members, nodes, described.select(F.col("doc_id").alias("node"), "key", "bits"), classes, width, percent)
    groups = nodes.join(connected_components(links), "node", "left").select(
        "key", "key2", F.coalesce("component", "node").alias("component_id")
    )
    return summary.join(groups, ["key", "key2"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _links(docs: DataFrame, members: DataFrame, nodes: DataFrame, bits: DataFrame, classes, width: int, percent: int) -> DataFrame:
    """Edges `(a, b)` between nodes that connect all nodes linked within a hub's group."""

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_ordered(s, classes.value) for s in shingle_sets(batch.column("text"), width)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    pa.array([_set_keys(r)[0] if len(r) else None for r in rows], pa.int64()),
                    pa.array([_packed(r) for r in rows], pa.binary()),
                ],
                ["node", "key", "tokens"],
            )

    def compare(group: pa.Table) -> pa.Table:
        node, pivot = group["node"].to_numpy(), group["pivot"].to_numpy(zero_copy_only=False)
        tokens = [_unpacked(t.as_buffer()) for t in group["tokens"].combine_chunks()]
        label = _connect(tokens, group["block"].to_numpy(), percent)
        moved = node[label] != node
        # Per component, a pivot's key; members of components without one have none.
        key = group["key"].to_numpy()
        names = dict(zip(label[pivot].tolist(), key[pivot].tolist()))
        named = [names.get(x) for x in label.tolist()]
        out = pa.table(
            {"a": pa.array(node), "b": pa.array(node[label]), "hub": group["hub"], "key": group["key"], "pivot": pa.array(named, pa.int64())}
        )
        return out.filter(pa.array(moved | np.array([x is not None for x in named], bool)))

    def pick(group: pa.Table) -> pa.Table:
        label = _plausible(group["size"].to_numpy(), group["bits"].to_pylist(), percent)
        least = np.full(len(label), np.iinfo(np.int64).max)
        np.minimum.at(least, label, group["key"].to_numpy())
        kept = group.select(["hub", "low", "high", "key", "block", "pivot", "free", "size"]).append_column("near", pa.array(least[label]))
        return kept.filter(pa.array(np.bincount(label, minlength=len(label))[label] > 1))

    wanted = members.select("key").distinct().join(nodes, "key").select("node", "key", "size")
    wanted = materialize(wanted.join(bits, ["node", "key"]))
    sized = wanted.select("key", "size")

    links_schema = "a long, b long, hub long, key long, pivot long"

    def compared(placed: DataFrame) -> DataFrame:
        # Parity bits rule out most members before any set of n-grams is sent.
        rows = placed.join(wanted.select("key", "size", "bits"), "key").groupBy("hub", "low", "high")
        picked = "hub long, low int, high int, key long, block int, pivot boolean, free boolean, size long, near long"
        placed = materialize(_gathered(materialize(rows.applyInArrow(pick, picked))))
        # Every group lies in one slice. A slice's places are few enough for every task to hold them.
        slices = placed.count() // PLACES_AT_ONCE + 1
        slice_of = F.pmod(F.xxhash64("hub", "low", "high"), F.lit(slices))
        found = [sets_by_group(placed.where(slice_of == k)).applyInArrow(compare, links_schema) for k in range(slices)]
        return materialize(reduce(DataFrame.union, found))

    def sets_by_group(places: DataFrame) -> GroupedData:
        chosen = places.select("key").distinct().join(wanted, "key").select(F.col("node").alias("doc_id")).distinct()
        texts = docs.join(bounded_broadcast(materialize(chosen)), "doc_id")
        sets = texts.select("doc_id", "text").mapInArrow(sets_of, "node long, key long, tokens binary")
        # The places come to the sets, so that sets are shuffled once, straight to their groups.
        return sets.join(bounded_broadcast(places), "key").groupBy("hub", "low", "high")

    blocks = lambda size: F.coalesce(F.ceil(F.sum(size) / BLOCK_SHINGLES), F.lit(0)).cast("int")
    block_of = lambda count: F.pmod(F.xxhash64("key"), F.greatest(count, F.lit(1))).cast("int")
    pivots = F.array(*(F.min(F.when(F.pmod(F.xxhash64("key"), F.lit(PIVOTS)) == k, F.col("key"))) for k in range(PIVOTS)))
    groups = members.join(sized, "key").groupBy("hub").agg(blocks(F.col("size")).alias("blocks"), F.array_compact(pivots).alias("pivots"))
    pivot = (F.col("blocks") > 1) & F.array_contains("pivots", F.col("key"))
    placed = members.join(materialize(groups), "hub").select("hub", "key", "blocks", pivot.alias("pivot"))
    visits = F.when(F.col("pivot"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(block_of(F.col("blocks"))))
    within = placed.select("hub", "key", "pivot", (F.col("blocks") <= 1).alias("free"), F.explode(visits).alias("low"))
    links = compared(within.select("hub", "key", "pivot", "free", "low", F.col("low").alias("high"), F.lit(0).alias("block")))

    # The members connected to the pivot that has most need not meet each other again.
    counts = links.where("pivot is not null").groupBy("hub", "pivot").agg(F.count("*").alias("n"))
    most = counts.groupBy("hub").agg(F.max_by("pivot", F.struct("n", "pivot")).alias("pivot"))
    settled = links.join(most, ["hub", "pivot"]).select("hub", "key", F.lit(True).alias("settled")).distinct()
    several = placed.where("blocks > 1").select("hub", "key").join(settled, ["hub", "key"], "left").fillna(False, ["settled"])
    several = materialize(several)
    rest = several.join(sized, "key").groupBy("hub").agg(
        blocks(F.when(~F.col("settled"), F.col("size"))).alias("open"), blocks(F.when(F.col("settled"), F.col("size"))).alias("done")
    )
    block = F.when(F.col("settled"), F.col("open") + block_of(F.col("done"))).otherwise(block_of(F.col("open")))
    meets = F.sequence(F.lit(0), F.col("open") - 1 + F.when(F.col("settled"), 0).otherwise(F.col("done")))
    across = several.join(rest.where("open > 0"), "hub").select("hub", "key", block.alias("block"), F.explode(meets).alias("with"))
    across = materialize(across.select(
        "hub", "key", F.lit(False).alias("pivot"), F.lit(True).alias("free"),
        F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"), "block",
    ))
    if not across.isEmpty():
        links = links.union(compared(across))
    return links.select("a", "b")


def _gathered(picked: DataFrame) -> DataFrame:
    """Members by the groups to compare them in, each once a group.

    Free members with the same `near` meet in one group, whichever hubs and blocks they
    come from, unless it would be larger than a block. The others stay where they are.
    """
    sizes = picked.where("free").select("near", "key", "size").distinct().groupBy("near").agg(F.sum("size").alias("total"))
    fitting = sizes.where(F.col("total") <= BLOCK_SHINGLES).select("near", F.lit(True).alias("fits"))
    placed, moves = picked.join(fitting, "near", "left"), F.col("free") & F.col("fits").isNotNull()
    return placed.select(
        F.when(moves, F.col("near")).otherwise(F.col("hub")).alias("hub"),
        *(F.when(moves, F.lit(-1)).otherwise(F.col(c)).alias(c) for c in ("low", "high")),
        "key", F.when(moves, F.lit(0)).otherwise(F.col("block")).alias("block"), "pivot",
    ).distinct()


def _packed(tokens: np.ndarray) -> bytes:
    """A sorted set in about three quarters of its bytes: steps from token to token, by byte place."""
    steps = np.diff(tokens, prepend=0)
    return zstandard.compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    places = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(places.T).view(np.int64).ravel())


def _parity_bits(tokens: np.ndarray) -> bytes:
    """For each of about as many places as tokens, whether an odd number of tokens falls there."""
    places = 1 << max(6, int(len(tokens)).bit_length())
    return np.packbits(np.bincount(tokens & (places - 1), minlength=places).astype(np.uint8) & 1).tobytes()


def _plausible(sizes: np.ndarray, bits: list[bytes], percent: int) -> np.ndarray:
    """For each set the index of one set, the same for all that may be linked directly or through others.

    A token that only one of two sets holds changes one bit at most, so the bits
    that differ bound the overlap from above. Maps of twice the places fold to the
    shorter ones; sets whose maps differ more in length are too unlike in size.
    """
    label, lengths = np.arange(len(sizes)), np.array([len(b) for b in bits])
    for length in np.unique(lengths):
        own, longer = np.flatnonzero(lengths == length), np.flatnonzero(lengths == 2 * length)
        table = np.frombuffer(b"".join(bits[k] for k in own), np.uint64).reshape(len(own), -1)
        if len(longer):
            twice = np.frombuffer(b"".join(bits[k] for k in longer), np.uint64).reshape(len(longer), 2, -1)
            table = np.concatenate((table, twice[:, 0] ^ twice[:, 1]))
        rows = np.concatenate((own, longer))
        for k, one in enumerate(own.tolist()):
            others = rows[k + 1 :]
            low, high = np.minimum(sizes[one], sizes[others]), np.maximum(sizes[one], sizes[others])
            near = np.flatnonzero(100 * low >= percent * high)
            both = sizes[one] + sizes[others[near]]
            differing = np.bitwise_count(table[k] ^ table[k + 1 :][near]).sum(axis=1, dtype=np.int64)
            near = others[near[(100 + percent) * (both - differing) >= 2 * percent * both]]
            if (label[near] != label[one]).any():
                label[np.isin(label, label[near])] = label[one]
    return label


def _connect(sets: list[np.ndarray], block: np.ndarray, percent: int) -> np.ndarray:
    """For each set the index of one set of its component, the same for all of them.

    With two blocks only pairs across them are compared. Sets already connected
    aren't compared again.
    """
    count = len(sets)
    if count < 2:
        return np.arange(count)
    order = np.argsort(block, kind="stable")
    sets, block = [sets[k] for k in order], block[order]
    across = int(np.searchsorted(block, block[0], side="right"))
    sizes = np.array([len(s) for s in sets])
    parts = np.array([np.bincount(_part(s), minlength=32) for s in sets])
    bits = _shared_bits(sets, sizes)
    label = np.arange(count)
    for first in range(across if across < count else count):
        others = np.arange(across if across < count else first + 1, count)
        others = others[label[others] != label[first]]
        low, high = np.minimum(sizes[first], sizes[others]), np.maximum(sizes[first], sizes[others])
        others = others[100 * low >= percent * high]
        need = -(-percent * (sizes[first] + sizes[others]) // (100 + percent))
        near = np.minimum(parts[first], parts[others]).sum(axis=1) >= need
        others, need = others[near], need[near]
        if len(others):
            common = np.zeros(len(others), np.int64)
            for part in bits:
                common += np.bitwise_count(part[first] & part[others]).sum(axis=1, dtype=np.int64)
            linked = np.unique(label[others[common >= need]])
            if len(linked):
                label[np.isin(label, linked)] = label[first]
    out = np.empty(count, np.int64)
    out[order] = order[label]
    return out


def _part(tokens: np.ndarray) -> np.ndarray:
    """The stretch of the global order that a token lies in: 16 of rare ones, 16 of common ones.

    Two sets share at most the smaller of their counts in each stretch, which
    filters pairs by the positions of all their tokens, prefix and suffix alike.
    """
    return ((tokens >> 58) > 0) * 16 + ((tokens >> 54) & 15)


def _shared_bits(sets: list[np.ndarray], sizes: np.ndarray) -> list[np.ndarray]:
    """Per set a bit for every token that at least two sets hold, in slices of columns."""
    values, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    keep = held[column] > 1
    number = np.cumsum(held > 1) - 1
    column, owner = number[column[keep]], owner[keep]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    out, step = [], 8192
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        a, b = np.searchsorted(column, (low, low + step))
        width = min(step, -(-(int(column[b - 1]) + 1 - low) // 64) * 64)
        table = np.zeros((len(sets), width), bool)
        table[owner[a:b], column[a:b] - low] = True
        out.append(np.packbits(table, axis=1).view(np.uint64))
    return out
