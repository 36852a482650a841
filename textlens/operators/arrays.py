"""Exploding computed arrays without computing them twice.

For an inner ``explode`` Spark infers a filter ``size(array) > 0`` and pushes
it below the projections that build the array, inlining the whole expression
chain into the filter. For token, n-gram and feature arrays that chain is the
expensive part, so it would run once for the filter and again for the rows
(and several times over when the chain reads a column more than once).
``explode_outer`` infers no such filter; dropping the single null row it emits
for a null or empty array gives the inner result. The arrays exploded here
hold no null elements.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_array(df: DataFrame, array: Column, name: str, keep: Sequence[Column | str] = ()) -> DataFrame:
    """One row per element of ``array`` as ``name``, with the ``keep`` columns."""
    return df.select(*keep, F.explode_outer(array).alias(name)).where(F.col(name).isNotNull())


def posexplode_array(
    df: DataFrame, array: Column, pos_name: str, name: str, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """One row per element with its 0-based position as ``pos_name``."""
    out = df.select(*keep, F.posexplode_outer(array).alias(pos_name, name))
    return out.where(F.col(pos_name).isNotNull())
