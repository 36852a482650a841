"""Statistical column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wichura (1988), algorithm AS 241 (PPND16): coefficients of the three rational
# approximations, highest power first, for the central region |p - 0.5| <= 0.425,
# the intermediate tail (r <= 5) and the far tail.
_CENTRAL_NUM = (
    2509.0809287301226727, 33430.575583588128105, 67265.770927008700853,
    45921.953931549871457, 13731.693765509461125, 1971.5909503065514427,
    133.14166789178437745, 3.387132872796366608,
)
_CENTRAL_DEN = (
    5226.495278852545610, 28729.085735721942674, 39307.895800092710610,
    21213.794301586595867, 5394.1960214247511077, 687.18700749205790830,
    42.313330701600911252, 1.0,
)
_MID_NUM = (
    7.7454501427834140764e-4, 0.0227238449892691845833, 0.24178072517745061177,
    1.27045825245236838258, 3.64784832476320460504, 5.7694972214606914055,
    4.6303378461565452959, 1.42343711074968357734,
)
_MID_DEN = (
    1.05075007164441684324e-9, 5.475938084995344946e-4, 0.0151986665636164571966,
    0.14810397642748007459, 0.68976733498510000455, 1.6763848301838038494,
    2.05319162663775882187, 1.0,
)
_TAIL_NUM = (
    2.01033439929228813265e-7, 2.71155556874348757815e-5, 0.0012426609473880784386,
    0.026532189526576123093, 0.29656057182850489123, 1.7848265399172913358,
    5.4637849111641143699, 6.6579046435011037772,
)
_TAIL_DEN = (
    2.04426310338993978564e-15, 1.4215117583164458887e-7, 1.8463183175100546818e-5,
    7.868691311456132591e-4, 0.0148753612908506148525, 0.13692988092273580531,
    0.59983220655588793769, 1.0,
)


def _poly(coeffs, x: Column) -> Column:
    acc = F.lit(coeffs[0])
    for c in coeffs[1:]:
        acc = acc * x + F.lit(c)
    return acc


def normal_quantile(p: Column) -> Column:
    """Standard normal quantile of ``p`` in (0, 1), evaluated inside the JVM."""
    q = p - F.lit(0.5)
    r_c = F.lit(0.180625) - q * q
    central = q * _poly(_CENTRAL_NUM, r_c) / _poly(_CENTRAL_DEN, r_c)
    r = F.sqrt(-F.ln(F.when(q <= 0, p).otherwise(F.lit(1.0) - p)))
    mid = _poly(_MID_NUM, r - F.lit(1.6)) / _poly(_MID_DEN, r - F.lit(1.6))
    tail = _poly(_TAIL_NUM, r - F.lit(5.0)) / _poly(_TAIL_DEN, r - F.lit(5.0))
    outer = F.when(r <= 5.0, mid).otherwise(tail)
    outer = F.when(q < 0, -outer).otherwise(outer)
    return F.when(F.abs(q) <= 0.425, central).otherwise(outer)


def toss_chance(a: int, b: int) -> float:
    """The chance that `a + b` tosses of a fair coin split at least as unevenly as `a` to `b`, in either direction."""
    n, k = a + b, min(a, b)
    if a == b:
        return 1.0
    term = total = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) - n * math.log(2))
    while k and term > total * 1e-17:  # the terms fall from here on
        term *= k / (n - k + 1)
        total += term
        k -= 1
    return min(1.0, 2 * total)


def even_split_chance(a: Column, b: Column) -> Column:
    """`toss_chance` of two counts, for tables of few rows."""

    @F.pandas_udf("double")
    def chance(a, b):
        import pandas as pd

        return pd.Series([toss_chance(int(x), int(y)) for x, y in zip(a, b)], dtype="float64")

    return chance(a, b)


def growth_strength(n: Column, size: Column, m: Column, size_before: Column) -> Column:
    """Log-likelihood ratio of `n` hits among `size` texts against `m` among `size_before`; 0 if equally common."""
    hits, misses, whole = n + m, size + size_before - n - m, size + size_before
    cells = [(n, size * hits), (m, size_before * hits), (size - n, size * misses), (size_before - m, size_before * misses)]
    parts = [F.when(seen > 0, seen * F.ln(seen / (expected / whole))).otherwise(0.0) for seen, expected in cells]
    return 2 * (parts[0] + parts[1] + parts[2] + parts[3])
