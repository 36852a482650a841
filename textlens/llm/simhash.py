"""Near duplicates by SimHash: texts with almost equal 64-bit fingerprints.

A fingerprint holds the majority of every bit over the hashes of a text's word
n-grams. Two fingerprints that differ in at most `distance` bits agree in all but
`distance` blocks of any cut into more blocks, so each fingerprint is filed under
every choice of the other blocks, and only fingerprints filed together are compared.
The number of blocks follows from the number of fingerprints, which keeps the files
short; a file that is long all the same is cut into parts that meet two by two. Per
file only the connected groups leave the task, never their pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlens.llm.byte_arrays import BLANKS, lower_ascii, text_pieces, word_bounds
from textlens.llm.components import connected_components
from textlens.llm.small_tables import broadcast_if_small
from textlens.session import materialize

HASH_SEED = 42
BITS = 64
FILE_ROWS = 20_000
"""Fingerprints compared in one group, about; longer files are cut."""
COMMON_COPIES = 10_000
"""Fingerprints of more documents than this are joined by broadcast, apart from the rest."""


def majority_bits(hashes: np.ndarray) -> int:
    """The bits that are set in over half of the hashes; 0 without hashes."""
    votes = np.zeros(BITS, np.int64)
    for low in range(0, len(hashes), 1 << 16):
        part = hashes[low : low + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def text_fingerprints(texts: pa.Array, width: int) -> Iterator[int]:
    """The fingerprint of each text; n-grams count as often as they occur."""
    for _, data, offsets in text_pieces(texts):
        data = lower_ascii(data)
        starts, ends, firsts = word_bounds(data, offsets)
        # The words of the piece with one space between them, and where each now begins and ends.
        inside = ~BLANKS[data]
        kept = inside.copy()
        kept[1:] |= inside[:-1]
        place = np.cumsum(kept)
        joined = np.where(inside, data, np.uint8(0x20))[kept].tobytes()
        starts, ends = place[starts] - 1, place[ends - 1]
        for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
            size = min(width, b - a)
            spans = zip(starts[a : b - size + 1].tolist(), ends[a + size - 1 : b].tolist()) if size else ()
            hashes = (xxhash.xxh64_intdigest(joined[i:j], HASH_SEED) for i, j in spans)
            yield majority_bits(np.fromiter(hashes, np.uint64))


def fingerprints(docs: DataFrame, *, width: int = 3) -> DataFrame:
    """`(doc_id, fingerprint)` for every row of `docs(doc_id, text)`, the fingerprint as a signed 64-bit number.

    A-Z count as lower case and words are separated by ASCII white space. A text of
    fewer than `width` words has its whole word sequence as its only n-gram; null,
    empty and blank texts have the fingerprint zero. Other columns are ignored.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter(text_fingerprints(batch.column("text"), width), np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, "doc_id long, fingerprint long")


def block_masks(count: int, distance: int) -> list[int]:
    """One mask for each choice of blocks that must agree, for `count` fingerprints.

    As few blocks as give a choice of them more values than there are fingerprints,
    and two that must agree at least.
    """
    blocks = distance + 2
    while blocks < 16 and (blocks - distance) * BITS // blocks < math.log2(max(count, 2)):
        blocks += 1
    edges = [BITS * k // blocks for k in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, blocks - distance)]


def connected_labels(values: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint the index of one member of its group, under links of at most `distance` bits.

    Each found member is compared with those not found yet only, so a group of near
    copies takes time in proportion to its size.
    """
    label = np.arange(len(values))
    left = np.arange(len(values))
    while len(left):
        first, left = left[0], left[1:]
        todo = [first]
        while todo and len(left):
            near = np.bitwise_count(values[left] ^ values[todo.pop()]) <= distance
            found = left[near]
            label[found] = first
            todo.extend(found.tolist())
            left = left[~near]
    return label


def close_links(nodes: DataFrame, *, distance: int = 3) -> DataFrame:
    """Edges `(a, b)` that connect all `nodes(fingerprint, node)` linked by at most `distance` differing bits."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files = batch.column("filed")
            values = files.flatten().field("fingerprint").to_numpy().view(np.uint64)
            node = files.flatten().field("node").to_numpy()
            sizes = np.diff(files.offsets.to_numpy())
            begins = np.cumsum(sizes) - sizes
            pairs = begins[sizes == 2]
            pairs = pairs[np.bitwise_count(values[pairs] ^ values[pairs + 1]) <= distance]
            a, b = [node[pairs]], [node[pairs + 1]]
            for low, size in zip(begins[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
                label = connected_labels(values[low : low + size], distance)
                moved = np.flatnonzero(label != np.arange(size))
                a.append(node[low + moved])
                b.append(node[low + label[moved]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    masks = [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in block_masks(nodes.count(), distance)]
    keys = F.array(*(F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long")) for mask in masks))
    filed = nodes.select("fingerprint", "node", F.posexplode(keys).alias("choice", "key"))
    long_files = filed.groupBy("choice", "key").count().where(F.col("count") > FILE_ROWS)
    long_files = materialize(long_files.select("choice", "key", F.ceil(F.col("count") / FILE_ROWS).alias("parts")))
    filed = filed.join(broadcast_if_small(long_files), ["choice", "key"], "left").fillna(1, ["parts"])
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    filed = filed.select("*", part.alias("part"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
    meeting = ["choice", "key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")]
    groups = filed.groupBy(*meeting).agg(F.collect_list(F.struct("fingerprint", "node")).alias("filed"))
    return groups.where(F.size("filed") > 1).select("filed").mapInArrow(compare, "a long, b long")


def fingerprint_groups(docs: DataFrame, *, width: int = 3, distance: int = 3) -> DataFrame:
    """`(doc_id, fingerprint, component_id)` for every row of `docs(doc_id, text)`.

    Documents link when their fingerprints differ in at most `distance` bits;
    `component_id` is the least id reachable by links, the document's own included.
    Rows with a null id are returned but name no group. An empty table gives an
    empty result; repeated rows are returned each.
    """
    described = materialize(fingerprints(docs, width=width))
    nodes = described.where("doc_id is not null").groupBy("fingerprint")
    nodes = materialize(nodes.agg(F.min("doc_id").alias("node"), F.count("*").alias("copies")))
    components = connected_components(close_links(nodes.drop("copies"), distance=distance))
    groups = nodes.join(components, "node", "left").select(
        "fingerprint", "copies", F.coalesce("component", "node").alias("component_id")
    )
    groups = materialize(groups)
    common = broadcast_if_small(groups.where(F.col("copies") > COMMON_COPIES).drop("copies"))
    rare = groups.where(F.col("copies") <= COMMON_COPIES).drop("copies")
    rest = described.join(common, "fingerprint", "left_anti").join(rare, "fingerprint", "left")
    return described.join(common, "fingerprint").unionByName(rest).select("doc_id", "fingerprint", "component_id")


def fingerprint_text(fingerprint: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")
