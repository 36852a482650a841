"""Terms are counted text by text, without a table of all counts in a task."""

from __future__ import annotations

import re

from textlens.operators.features import term_counts, term_counts_by_row
from textlens.plans import text_jobs


def test_counts_by_row_equal_grouped_counts(spark):
    rows = [(1, ["b", "a", "b"]), (2, None), (3, []), (None, ["a", ""]), (4, ["b"] * 3)]
    df = spark.createDataFrame(rows, "id long, terms array<string>").coalesce(1)
    found = sorted(term_counts_by_row(df, "id", "terms").collect(), key=str)
    assert found == sorted(term_counts(df, "id", "terms").collect(), key=str)
    assert (1, "b", 2) in found and (None, "", 1) in found


def test_term_frequency_keeps_no_counts_in_a_hash_table(spark, sf0001, capsys):
    text_jobs.term_frequency(spark, sf0001).explain()
    assert not re.search(r"Aggregate\(keys=\[[^]]*term", capsys.readouterr().out)
