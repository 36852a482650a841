"""Text quality from word statistics and compression ratios.

Repetitive text compresses too well and noise too badly. Each text is compressed
as a whole and in chunks of one size; what is usual depends on the length, as short
texts give the compressor little to refer to, so every length band has its limits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from textlens.llm.byte_arrays import text_pieces, window_hashes, word_bounds, word_hashes

CHUNK_BYTES = 4096
MAX_ODD = 0.5
"""A text fails if more of it than this lies in chunks outside the limits for their length."""
REPEAT_WORDS = 8
MIN_WORDS, MAX_REPEATED_PERCENT = 20, 30
BANDS = (
    (0, 0.0, 99.0), (64, 0.25, 1.15), (96, 0.25, 1.0), (128, 0.25, 0.96), (192, 0.25, 0.90), (256, 0.20, 0.84), (384, 0.20, 0.78), (512, 0.20, 0.74),
    (768, 0.20, 0.68), (1024, 0.16, 0.625), (1536, 0.16, 0.59), (2048, 0.16, 0.58), (3072, 0.16, 0.57), (4096, 0.12, 0.55), (32768, 0.08, 0.55),
)
"""From so many bytes on, the least and greatest part of its size that a text compresses to.

The greatest lies just above that of texts labelled good. Base64 stays above it from
96 bytes on and random words from 1,536; shorter ones compress like good text.
"""
OTHER_SCRIPTS = 0.25
OTHER_BANDS = ((0, 0.0, 99.0), (256, 0.20, 0.95), (1024, 0.16, 0.85), (4096, 0.12, 0.80), (32768, 0.08, 0.78))
"""The same for texts with more than this part of their bytes outside ASCII, as scripts of several bytes a letter compress less."""
_OUTSIDE_ASCII = bytes(range(128, 256))
_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True

COLUMNS = {
    "n_words": LongType(), "word_chars": LongType(), "n_symbols": LongType(), "n_dup_lines": LongType(),
    "n_repeat_words": LongType(), "ratio": DoubleType(), "odd_chunks": DoubleType(), "base_failed": BooleanType(), "kept": BooleanType(),
}


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[bounds[1:]] - total[bounds[:-1]]


def repeated_words(windows: np.ndarray, n_words: int) -> int:
    """Words that lie in a window found twice or more."""
    _, place, count = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(count[place] > 1)
    change = np.zeros(n_words + 1, np.int64)
    change[starts] += 1
    change[starts + REPEAT_WORDS] -= 1
    return int((np.cumsum(change) > 0).sum())


def repeated_lines(text: bytes) -> int:
    """Lines with a word that are equal to an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def in_band(text: bytes, ratio: float) -> bool:
    other = len(text) - len(text.translate(None, _OUTSIDE_ASCII)) > OTHER_SCRIPTS * len(text)
    low, high = next((low, high) for least, low, high in reversed(OTHER_BANDS if other else BANDS) if len(text) >= least)
    return low <= ratio <= high


def compression(text: bytes, coder: zstandard.ZstdCompressor) -> tuple[float, float, bool]:
    """Compressed part of the whole text, the part of it in chunks outside their limits, and whether both are usual."""
    if not text:
        return 1.0, 0.0, True
    ratio = len(coder.compress(text)) / len(text)
    usual = in_band(text, ratio)
    if len(text) <= CHUNK_BYTES:
        return ratio, float(not usual), usual
    chunks = [text[a : a + CHUNK_BYTES] for a in range(0, len(text), CHUNK_BYTES)]
    odd = sum(len(c) for c in chunks if not in_band(c, len(coder.compress(c)) / len(c))) / len(text)
    return ratio, odd, usual and odd <= MAX_ODD


def judge_quality(docs: DataFrame) -> DataFrame:
    """All columns of `docs` with the statistics, `base_failed` and `kept` of the whole `text`.

    Null and empty texts have no words, so they fail. `ratio` is the compressed
    part of a text's bytes (1 if it has none). Columns of the new names are replaced.
    """
    docs = docs.drop(*COLUMNS)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            parts = [np.zeros((0, len(COLUMNS)))]
            for _, data, offsets in text_pieces(batch.column("text")):
                starts, ends, firsts = word_bounds(data, offsets)
                windows = window_hashes(word_hashes(data, starts, ends), REPEAT_WORDS)
                points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
                n_words = np.diff(firsts)
                repeats = [
                    repeated_words(windows[a : b - REPEAT_WORDS + 1], b - a) if b - a > REPEAT_WORDS else 0
                    for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist())
                ]
                texts = [data[a:b].tobytes() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
                packed = np.array([compression(t, coder) for t in texts], float)
                failed = (n_words < MIN_WORDS) | (100 * np.array(repeats) > MAX_REPEATED_PERCENT * n_words)
                kept = ~failed & (packed[:, 2] > 0)
                parts.append(np.column_stack((
                    n_words, _sums(points[ends] - points[starts], firsts), _sums(_SYMBOLS[data], offsets),
                    [repeated_lines(t) for t in texts], repeats, packed[:, :2], failed, kept,
                )))
            found = np.concatenate(parts)
            kinds = {LongType: np.int64, DoubleType: float, BooleanType: bool}
            columns = [pa.array(found[:, k].astype(kinds[type(t)])) for k, t in enumerate(COLUMNS.values())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *COLUMNS])

    return docs.mapInArrow(judge, StructType([*docs.schema.fields, *(StructField(k, t) for k, t in COLUMNS.items())]))
