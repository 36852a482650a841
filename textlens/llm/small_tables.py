"""Broadcasts of tables whose size in bytes is known."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 64 << 20
ROW_BYTES = 32
"""What a row takes beyond its values."""


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast only if all rows, written out as text, take at most `limit` bytes.

    A count of rows is no bound where rows hold arrays or texts. Larger tables
    are joined by a shuffle.
    """
    row = F.octet_length(F.to_json(F.struct("*"))) + ROW_BYTES
    return F.broadcast(df) if (df.agg(F.sum(row)).first()[0] or 0) <= limit else df
