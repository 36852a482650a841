"""textlens: text cleaning, features, sentiment scoring and diagnostics on Spark.

Every operator is a pure function on Spark columns or DataFrames, so the same
code scores one text, a 100 TB table or a stream. Query jobs that read whole
tables live in :mod:`textlens.plans`; streaming jobs in :mod:`textlens.streaming`.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
