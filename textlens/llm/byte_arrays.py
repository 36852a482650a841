"""Whole-batch numpy views of text columns: bytes, words, hashes and shingles.

Texts are handled as UTF-8 bytes laid end to end, as Arrow stores them, so one
numpy pass covers every text of a piece instead of one Python call per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 2 << 20
"""Texts are taken in pieces of about this many bytes (a longer text is a piece
of its own), which bounds the temporary arrays."""

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BLANKS = np.zeros(256, dtype=bool)
BLANKS[[0x20, *range(0x09, 0x0E)]] = True
"""ASCII white space."""
NOT_LETTERS = np.ones(256, dtype=bool)
NOT_LETTERS[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = False
"""All but digits, lower-case ASCII letters and bytes of other characters."""
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def text_pieces(texts: pa.Array, piece_bytes: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of successive runs of texts; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + piece_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(count: int) -> np.ndarray:
    """The first `count` powers of the hash multiplier, modulo 2**64."""
    out = np.full(count, _MULTIPLIER)
    out[:1] = 1
    return np.multiply.accumulate(out)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def word_bounds(
    data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = BLANKS, cuts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs of bytes that aren't separators), and
    per text the index of its first word, with the total at the end. `cuts` marks
    bytes that begin a new word although no separator precedes them."""
    inside = ~separators[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    if cuts is not None:
        edge[:-1] |= cuts
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    after = np.empty_like(inside)
    after[-1:] = False
    after[:-1] = inside[1:]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash a word, equal for equal bytes wherever the word stands."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    if lengths.max() == 0:
        return np.zeros(len(starts), np.uint64)
    firsts = np.concatenate(([0], np.cumsum(lengths)))
    place = np.arange(firsts[-1]) - np.repeat(firsts[:-1], lengths)
    values = _BYTE_CODES[data[place + np.repeat(starts, lengths)]] * powers(int(lengths.max()))[place]
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))
    return mix(sums[firsts[1:]] - sums[firsts[:-1]])


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of `width` neighbours; windows may cross texts."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k, factor in enumerate(powers(width + 1)[1:]):
        total += hashes[k : k + count] * factor
    return mix(total)


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of `width` bytes, by doubling shorter runs."""
    size, total, done = 1, _BYTE_CODES[data], 0
    out: np.ndarray | None = None
    left = width
    while left:
        if left & 1:
            part = total[done : done + len(data) - width + 1]
            out = part.copy() if out is None else mix(out * _MULTIPLIER + part)
            done += size
        left >>= 1
        if left:
            total = mix(total[: len(total) - size] * _MULTIPLIER + total[size:])
            size *= 2
    return out if out is not None else np.zeros(0, np.uint64)
