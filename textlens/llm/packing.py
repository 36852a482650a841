"""Packing tokenised documents into training sequences of one length.

Documents are tokenised whole; only those longer than a sequence are cut. Which
lengths go together is decided on the histogram of lengths, which has at most one
row for each token count and so stays small for any corpus: a configuration linear
program, solved by multiplicative weights with a knapsack for pricing, and rounded;
what is left over is packed best-fit. Spark then ranks the pieces of each length
and gives every piece the place the plan has for its rank.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlens.llm.byte_arrays import lower_ascii, text_pieces, word_bounds, word_hashes
from textlens.session import materialize

SEQUENCE_TOKENS = 4096
END_TOKEN = 1
CACHED_WORDS, WORDS_AT_ONCE = 1_000_000, 500
TOKENS_AT_ONCE = 1 << 18
"""A task hands its pieces on whenever it holds about this many tokens."""
RANKED_TOGETHER = 50_000
"""About so many pieces are ranked in one group, however many share a length."""

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(ord("a"), ord("z") + 1)]] = True
_MARKS = np.zeros(256, bool)
_MARKS[[c for c in range(0x21, 0x7F) if not chr(c).isalnum() and chr(c) != "'"]] = True
"""ASCII punctuation; an apostrophe may belong to the letters after it."""


class WordTokenizer:
    """Token ids of whole texts, encoding each distinct word once a worker.

    For tokenizers that lower-case, drop white space and never join letters to
    ASCII punctuation. Words are known by hash; ids lie in one flat array.
    """

    _shared: dict[str, WordTokenizer] = {}

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    @classmethod
    def shared(cls, path: str) -> WordTokenizer:
        """The worker process's own tokenizer, with the words that earlier tasks met."""
        if path not in cls._shared:
            cls._shared[path] = cls(path)
        return cls._shared[path]

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.begins, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for _, data, offsets in text_pieces(texts):
            cuts = None
            if b"<|" not in data.tobytes():  # no special token, which is taken as it is spelled
                data = lower_ascii(data)
                letters, marks = _LETTERS[data], _MARKS[data]
                cuts = np.zeros(len(data), bool)
                cuts[1:] = letters[1:] & marks[:-1] | marks[1:] & letters[:-1]
            starts, ends, firsts = word_bounds(data, offsets, cuts=cuts)
            keys, first, place = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
            if len(self.keys) > CACHED_WORDS:
                self._forget()
            new = np.flatnonzero(~np.isin(keys, self.keys, assume_unique=True))
            if len(new):
                bounds = zip(starts[first[new]].tolist(), ends[first[new]].tolist())
                self._learn(keys[new], [data[a:b].tobytes().decode() for a, b in bounds])
            at = np.searchsorted(self.keys, keys)
            count = self.lengths[at][place]
            ends_at = np.concatenate(([0], np.cumsum(count)))
            tokens = self.ids[np.arange(ends_at[-1]) + np.repeat(self.begins[at][place] - ends_at[:-1], count)]
            for a, b in zip(ends_at[firsts[:-1]].tolist(), ends_at[firsts[1:]].tolist()):
                yield tokens[a:b]

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        ids, lengths = [self.ids], []
        for low in range(0, len(words), WORDS_AT_ONCE):
            part = words[low : low + WORDS_AT_ONCE]
            found = self.tokenizer.encode(" ".join(part), add_special_tokens=False)
            ends = np.cumsum([len(w) + 1 for w in part])
            begins = np.array([a for a, _ in found.offsets], np.int64)
            lengths.append(np.bincount(np.searchsorted(ends, begins, side="right"), minlength=len(part)))
            ids.append(np.array(found.ids, np.uint32))
        lengths = np.concatenate(lengths)
        begins = len(self.ids) + np.cumsum(lengths) - lengths
        self.ids = np.concatenate(ids)
        keys = np.concatenate((self.keys, keys))
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.begins = np.concatenate((self.begins, begins))[order]
        self.lengths = np.concatenate((self.lengths, lengths))[order]


def token_pieces(docs: DataFrame, tokenizer_path: str, *, size: int = SEQUENCE_TOKENS, with_ids: bool = True) -> DataFrame:
    """`(doc_id, piece, start, length, ids_crc32[, ids])`: each document's tokens with an end token, cut at `size`.

    A null or empty text is the end token alone. `ids_crc32` is the checksum of
    the ids as little-endian 32-bit numbers.
    """

    def batch_of(rows: list[tuple], ids: list[np.ndarray]) -> pa.RecordBatch:
        columns = list(zip(*rows)) if rows else [[]] * 5
        arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
        if with_ids:
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            flat = np.concatenate([*ids, np.zeros(0, np.uint32)]).view(np.int32)
            arrays.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)))
        return pa.RecordBatch.from_arrays(arrays, names[: len(arrays)])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer.shared(tokenizer_path)
        for batch in batches:
            rows, parts, held = [], [], 0
            for doc_id, tokens in zip(batch.column("doc_id").to_pylist(), tokenizer.encode(batch.column("text"))):
                tokens = np.append(tokens, np.uint32(END_TOKEN))
                for piece, start in enumerate(range(0, len(tokens), size)):
                    ids = tokens[start : start + size]
                    rows.append((doc_id, piece, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    if with_ids:
                        parts.append(ids)
                held += len(tokens)
                if held >= TOKENS_AT_ONCE:
                    yield batch_of(rows, parts)
                    rows, parts, held = [], [], 0
            yield batch_of(rows, parts)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


@dataclass(frozen=True)
class Plan:
    """For each length, ranges of ranks and where they go; sorted by length, then rank."""

    key: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    RANKS = 1 << 44

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        wanted = length * self.RANKS + rank
        slot = np.searchsorted(self.key, wanted, side="right") - 1
        return self.sequence[slot] + wanted - self.key[slot], self.offset[slot]


def best_configuration(value: np.ndarray, size: int) -> np.ndarray:
    """The lengths (with repeats) that fit into `size` tokens and are worth most; `value` is by length."""
    lengths = np.flatnonzero(value > 0)
    worth = value[lengths]
    best, choice = np.zeros(size + 1), np.zeros(size + 1, np.int64)
    upto = np.searchsorted(lengths, np.arange(size + 1), side="right")
    for room in range(1, size + 1):
        n = upto[room]
        if n:
            total = best[room - lengths[:n]] + worth[:n]
            k = int(total.argmax())
            best[room], choice[room] = total[k], lengths[k]
    out, room = [], size
    while room > 0 and choice[room]:
        out.append(int(choice[room]))
        room -= out[-1]
    return np.array(out, np.int64)


def solve_configurations(counts: np.ndarray, size: int, rounds: int = 150, rate: float = 0.5) -> dict[tuple[int, ...], float]:
    """Fractional numbers of sequences of each configuration, by multiplicative weights.

    Each round prices lengths by their weights, takes the best configuration and
    lowers the weights of what it covers.
    """
    weight = np.where(counts > 0, np.arange(len(counts), dtype=float), 0.0)
    used: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        config = best_configuration(weight, size)
        if not len(config):
            break
        lengths, copies = np.unique(config, return_counts=True)
        step = float((counts[lengths] / copies).min())
        key = tuple(config.tolist())
        used[key] = used.get(key, 0.0) + step
        weight[lengths] *= np.exp(-rate * step * copies / counts[lengths])
    covered = np.zeros(len(counts))
    for config, n in used.items():
        np.add.at(covered, np.array(config), n)
    # Scaled so that no length is used more often than it occurs.
    return {c: n / max(1.0, float((covered[list(c)] / counts[list(c)]).max())) for c, n in used.items()}


def plan_packing(counts: np.ndarray, size: int = SEQUENCE_TOKENS) -> Plan:
    """Places for `counts[length]` pieces of each length; every piece gets exactly one."""
    left = counts.astype(np.int64).copy()
    rows: list[tuple[int, int, int]] = []
    ranks = np.zeros(len(counts), np.int64)
    sequences = 0

    def use(config: list[int], times: int) -> None:
        nonlocal sequences
        offset = 0
        for length in config:
            rows.append((length * Plan.RANKS + int(ranks[length]), sequences, offset))
            ranks[length] += times
            left[length] -= times
            offset += length
        sequences += times

    if left[size]:
        use([size], int(left[size]))
    for config, n in sorted(solve_configurations(left, size).items(), key=lambda x: (-x[1], x[0])) if left.any() else ():
        if int(n):
            use(list(config), int(n))
    present = np.flatnonzero(left)
    while len(present):  # the rest: largest first, each gap filled with the largest piece that fits
        config, room, taken = [], size, {}
        while room:
            k = int(np.searchsorted(present, room, side="right")) - 1
            while k >= 0 and taken.get(int(present[k]), 0) >= left[present[k]]:
                k -= 1
            if k < 0:
                break
            length = int(present[k])
            config.append(length)
            taken[length] = taken.get(length, 0) + 1
            room -= length
        use(config, int(min(left[length] // n for length, n in taken.items())))
        present = present[left[present] > 0]
    rows.sort()
    return Plan(*np.array(rows, np.int64).reshape(-1, 3).T)


def pack(pieces: DataFrame, *, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """All columns of `pieces` with `sequence_id` and the piece's `offset` in it.

    `pieces` needs `doc_id`, `piece` and `length` (1 to `size`). Sequences have no
    gaps; an empty table gives an empty result. Columns of the two new names are
    replaced.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    counts = np.zeros(size + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    plan = spark.sparkContext.broadcast(plan_packing(counts, size))
    groups = int(counts.sum()) // RANKED_TOGETHER + 16
    placed = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    order = "row_number() over (partition by length, _group order by doc_id, piece) - 1"
    before = "sum(n) over (partition by length order by _group rows between unbounded preceding and 1 preceding)"
    sizes = placed.groupBy("length", "_group").agg(F.count("*").alias("n"))
    sizes = sizes.select("length", "_group", F.expr(f"coalesce({before}, 0)").alias("_before"))
    ranked = placed.withColumn("_place", F.expr(order)).join(sizes, ["length", "_group"])

    @F.pandas_udf("sequence_id long, offset long")
    def place(length, rank):
        import pandas as pd

        sequence, offset = plan.value.place(length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    return ranked.select(*pieces.columns, place("length", F.col("_before") + F.col("_place")).alias("_at")).select(
        *pieces.columns, "_at.*"
    )
