"""Finding misspelled words by how often their neighbours are written, and correcting them in texts.

Two words are neighbours when one edit turns one into the other: a letter inserted,
deleted or replaced, or two adjacent letters swapped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlens.operators.arrays import explode_array
from textlens.operators.features import bounded_broadcast
from textlens.operators.lexicon import Lemmatizer

WORD_CHARS = r"\p{L}\p{M}\p{N}_"
# A whole word of ASCII letters; the possessive repeat keeps long words linear.
ASCII_WORD = rf"(?<![{WORD_CHARS}])[A-Za-z]++(?![{WORD_CHARS}])"
PIECE = rf"[{WORD_CHARS}]+|[^{WORD_CHARS}]+"


def word_documents(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """``(word, df)``: lower-cased ASCII words with the number of rows whose text holds them."""
    # Lower-casing turns a few other letters into ASCII ones, so words are taken from the text as written.
    words = F.array_distinct(F.transform(F.regexp_extract_all(text_col, F.lit(ASCII_WORD), 0), F.lower))
    return explode_array(texts, words, "word").groupBy("word").agg(F.count(F.lit(1)).alias("df"))


def _shortened(words: DataFrame, name: str) -> DataFrame:
    """Each word as it is (``cut`` 0) and without its letter number ``cut``, as ``key``."""
    word = F.col("word")
    cuts = F.explode(F.sequence(F.lit(0), F.length(word))).alias("cut")
    rows = words.select("word", "df", cuts)
    key = F.when(F.col("cut") == 0, word).otherwise(
        F.concat(F.expr("substr(word, 1, cut - 1)"), F.expr("substr(word, cut + 1)"))
    )
    return rows.select(key.alias("key"), F.struct("word", "df", "cut", F.expr("substr(word, cut, 1)").alias("letter")).alias(name))


def _one_edit_apart(a: Column, b: Column) -> Column:
    """Whether two different words with a common shortened form are neighbours."""
    inserted = (a["cut"] == 0) | (b["cut"] == 0)
    replaced = a["cut"] == b["cut"]
    swapped = (F.abs(a["cut"] - b["cut"]) == 1) & (a["letter"] == b["letter"])
    return (a["word"] != b["word"]) & (inserted | replaced | swapped)


def find_typos(words: DataFrame, known: DataFrame, *, ratio: int = 50, min_length: int = 4) -> DataFrame:
    """``(typo, correction)`` for the words of ``words(word, df)`` that look misspelled.

    A typo has ``min_length`` letters or more, isn't in ``known(word)``, and has a
    neighbour that at least ``ratio`` times as many texts hold. Its correction is the
    neighbour that most texts hold, then the first in alphabetical order.

    Neighbours share a form with one letter left out at most. Few words can share
    one (26 for each place of a letter), so no key of the join grows with the data.
    Words are shortened only where a frequent word of about their length exists,
    which spares long runs of letters.
    """
    frequent = words.where(F.col("df") >= ratio)
    near_lengths = F.explode(F.expr("sequence(length(word) - 1, length(word) + 1)")).alias("n")
    lengths = bounded_broadcast(frequent.select(near_lengths).distinct())
    rare = words.where(F.length("word") >= min_length).join(known.select("word"), "word", "left_anti")
    rare = rare.join(lengths, F.length("word") == F.col("n"), "left_semi")
    pairs = _shortened(rare, "rare").join(_shortened(frequent, "other"), "key")
    a, b = F.col("rare"), F.col("other")
    pairs = pairs.where((b["df"] >= ratio * a["df"]) & _one_edit_apart(a, b))
    best = F.min(F.struct((-b["df"]).alias("order"), b["word"].alias("word")))
    return pairs.groupBy(a["word"].alias("typo")).agg(best["word"].alias("correction"))


def correct_texts(df: DataFrame, typos: DataFrame, key_col: str, text_col: str = "text") -> DataFrame:
    """``df`` with ``corrected``, the text with each typo replaced, and ``n_corrected``, how many were.

    Everything else of a text stays as it is; a null text gives nulls. Rows sharing
    ``key_col`` must be exact copies.
    """
    lookup = Lemmatizer.from_table(typos.select(F.col("typo").alias("form"), F.col("correction").alias("lemma")))
    plain = lambda piece: F.when(piece.rlike("^[A-Za-z]+$"), F.lower(piece)).otherwise(piece)
    rows = df.withColumn("_pieces", F.regexp_extract_all(text_col, F.lit(PIECE), 0))
    rows = rows.withColumn("_plain", F.transform("_pieces", plain))
    rows = lookup.apply_frame(rows, "_plain", "_fixed", [key_col])
    # A correction always differs from its typo, so an unchanged piece is no typo.
    changed = F.zip_with("_plain", "_fixed", lambda old, new: F.when(old != new, new))
    rows = rows.withColumn("_changed", changed)
    text = F.array_join(F.zip_with("_pieces", "_changed", lambda old, new: F.coalesce(new, old)), "")
    count = F.array_size(F.filter("_changed", lambda new: new.isNotNull()))
    return rows.select(*df.columns, text.alias("corrected"), count.cast("int").alias("n_corrected"))
