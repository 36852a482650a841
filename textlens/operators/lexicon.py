"""Dictionary-driven token operators: lemmas, stop words, stems.

Resource tables (lemma dictionaries, word lists) are reduced with Spark first
and shipped to tasks only when their reduced size is below a checked bound;
a larger dictionary goes through a shuffle join instead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlens.functions.arrow_helpers import make_list_lookup, make_word_mapper
from textlens.functions.porter import porter_stem
from textlens.operators.arrays import posexplode_array

# Largest reduced dictionary or word list shipped to every task.
MAX_SHIPPED_ENTRIES = 200_000


def _collect_if_small(df: DataFrame, limit: int | None) -> list | None:
    """All rows, or None if there are more than ``limit`` (:data:`MAX_SHIPPED_ENTRIES` unless given)."""
    limit = MAX_SHIPPED_ENTRIES if limit is None else limit
    rows = df.limit(limit + 1).collect()
    return rows if len(rows) <= limit else None


def _change_tokens(
    df: DataFrame, tokens_col: str, out_col: str, key_cols: Sequence[str],
    change: Callable[[DataFrame], DataFrame], keep: Sequence[str] = (),
) -> DataFrame:
    """Add ``out_col``: the tokens as ``change`` leaves them, in their order.

    ``change`` gets one row per token (``_token``, and the ``keep`` columns) and
    returns the rows to keep with ``_new``. Rows sharing ``key_cols`` must be
    exact copies, of which one is exploded. Without keys the token lists
    themselves are the key.
    """
    keys = list(key_cols) or ["_same"]
    if not key_cols:
        df = df.withColumn("_same", F.col(tokens_col))
    one_each = df.select(*keys, *keep, F.col(tokens_col).alias("_list")).dropDuplicates(keys)
    tokens = posexplode_array(one_each, F.col("_list"), "_pos", "_token", keep=[*keys, *keep])
    changed = change(tokens).groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("_pos", "_new"))).alias("_pairs")
    )
    rebuilt = F.coalesce(F.transform("_pairs", lambda s: s["_new"]), F.array().cast("array<string>"))
    return df.join(changed, on=keys, how="left").withColumn(
        out_col, F.when(F.col(tokens_col).isNotNull(), rebuilt)
    ).drop("_pairs", "_same")


def reduce_lemma_dict(lemma_dict: DataFrame) -> DataFrame:
    """One lemma per form: the lowest rank, then the smallest lemma."""
    best = F.min(F.struct(F.col("rank"), F.col("lemma")))
    return (
        lemma_dict.where(F.col("form").isNotNull() & F.col("lemma").isNotNull())
        .groupBy("form")
        .agg(best["lemma"].alias("lemma"))
    )


@dataclass
class Lemmatizer:
    """Maps token arrays to lemma arrays, one lemma per token.

    ``table`` is the reduced ``(form, lemma)`` table. When it is small enough
    the pairs are shipped to tasks and looked up by hash inside each Arrow
    batch; otherwise :meth:`apply_frame` joins and regroups by row key.
    """

    table: DataFrame
    forms: list[str] | None = None
    lemmas: list[str] | None = None

    @classmethod
    def from_dictionary(cls, lemma_dict: DataFrame, max_entries: int | None = None):
        return cls.from_table(reduce_lemma_dict(lemma_dict), max_entries)

    @classmethod
    def from_table(cls, table: DataFrame, max_entries: int | None = None):
        rows = _collect_if_small(table.select("form", "lemma"), max_entries)
        if rows is None:
            return cls(table=table)
        rows.sort(key=lambda r: r["form"])
        return cls(
            table=table,
            forms=[r["form"] for r in rows],
            lemmas=[r["lemma"] for r in rows],
        )

    @property
    def shipped(self) -> bool:
        return self.forms is not None

    def column(self, tokens: Column) -> Column:
        """Lemma array for a token array column (shipped dictionaries only)."""
        if not self.shipped:
            raise ValueError("dictionary too large to ship; use apply_frame")
        return make_list_lookup(self.forms, self.lemmas)(tokens)

    def apply_frame(
        self, df: DataFrame, tokens_col: str, out_col: str, key_cols: Sequence[str]
    ) -> DataFrame:
        """Add ``out_col`` with lemmas; rows sharing ``key_cols`` must be exact copies."""
        if self.shipped:
            return df.withColumn(out_col, self.column(F.col(tokens_col)))
        lemmas = self.table.select(F.col("form").alias("_token"), F.col("lemma").alias("_lemma"))
        return _change_tokens(
            df, tokens_col, out_col, key_cols,
            lambda tokens: tokens.join(lemmas, "_token", "left").withColumn(
                "_new", F.coalesce("_lemma", "_token")
            ),
        )


@dataclass
class StopWords:
    """Words to drop from token arrays, in every row or in rows of one language.

    ``table`` is ``(lang, word)``; a null ``lang`` stands for every row. Below the
    bound the words are part of the expression, above it tokens are joined to them.
    """

    table: DataFrame
    by_lang: dict[str | None, list[str]] | None = None

    @classmethod
    def load(
        cls, word_lists: DataFrame, list_name: str, lang: str | None = None, max_entries: int | None = None
    ) -> StopWords:
        """Trimmed, lower-cased words of a list: those of ``lang`` for every row, or each for its language."""
        rows = word_lists.where(F.col("list_name") == list_name)
        code = F.lower(F.trim("lang"))
        if lang is not None:
            rows, code = rows.where(F.col("lang") == lang), F.lit(None).cast("string")
        table = rows.select(code.alias("lang"), F.lower(F.trim("word")).alias("word"))
        table = table.where(F.col("word") != "").distinct()
        small = _collect_if_small(table, max_entries)
        if small is None:
            return cls(table)
        by_lang: dict[str | None, list[str]] = {}
        for r in sorted(small, key=lambda r: r["word"]):
            by_lang.setdefault(r["lang"], []).append(r["word"])
        return cls(table, by_lang)

    def remove(
        self, df: DataFrame, tokens_col: str, out_col: str, key_cols: Sequence[str], lang_col: str | None = None
    ) -> DataFrame:
        """Add ``out_col``: the tokens without stop words; rows sharing ``key_cols`` must be exact copies."""
        if self.by_lang is not None:
            tokens = F.col(tokens_col)
            if lang_col is None:
                return df.withColumn(out_col, remove_words(tokens, self.by_lang.get(None, [])))
            return df.withColumn(out_col, remove_words_by_lang(tokens, F.col(lang_col), self.by_lang))
        listed = self.table.groupBy(F.col("word").alias("_word")).agg(
            F.bool_or(F.col("lang").isNull()).alias("_everywhere"), F.collect_set("lang").alias("_langs")
        )
        is_stop = F.coalesce(F.col("_everywhere"), F.lit(False))
        if lang_col is not None:
            is_stop = is_stop | F.coalesce(F.array_contains("_langs", F.col(lang_col)), F.lit(False))
        return _change_tokens(
            df, tokens_col, out_col, key_cols,
            lambda tokens: tokens.withColumn("_word", F.lower("_token")).join(listed, "_word", "left")
            .where(~is_stop).withColumn("_new", F.col("_token")),
            keep=[lang_col] if lang_col else [],
        )


def remove_words(tokens: Column, words: Sequence[str]) -> Column:
    """Drop tokens equal (ignoring case) to a listed word; order and repeats kept."""
    words = list(words)
    if not words:
        return tokens
    return F.filter(tokens, lambda t: ~F.lower(t).isin(words))


def remove_words_by_lang(tokens: Column, lang: Column, by_lang: dict[str | None, list[str]]) -> Column:
    """Per-row stop words: the row language's list plus the all-language list."""
    common = by_lang.get(None, [])
    expr = remove_words(tokens, common)
    for code, words in sorted((k, v) for k, v in by_lang.items() if k is not None):
        expr = F.when(lang == code, remove_words(tokens, sorted(set(words) | set(common)))).otherwise(expr)
    return expr


def stem_tokens(tokens: Column) -> Column:
    """Porter stems of a token array, computed once per distinct word of a batch."""
    return make_word_mapper(porter_stem)(tokens)
