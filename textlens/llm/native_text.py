"""Text expressions that stay inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_ascii(text: Column) -> Column:
    """A-Z lower-cased and nothing else; `lower` also changes other scripts."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))


def letter_words(text: Column) -> Column:
    """Runs of digits, lower-case ASCII letters and non-ASCII characters; none for null.

    Splits at the other characters: `regexp_extract_all` copies the whole text at
    every match, so its time grows with the square of a text's length.
    """
    words = F.array_remove(F.split(text, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")
    return F.coalesce(words, F.array().cast("array<string>"))


def match_spans(text: Column, pattern: str) -> Column:
    """`(first, last, found)` of the leftmost non-overlapping matches of a pattern.

    Offsets are code points from 0, `last` exclusive. The pattern must match at
    least one character and no control character. Matches are marked in one
    pass, then the marked text is split and the lengths of its parts summed.
    """
    mark, other = "\x01", "\x02"
    marked = F.regexp_replace(F.translate(text, mark, other), pattern, f"{mark}$0{mark}")
    parts = F.when(text.rlike(pattern), F.split(marked, r"\x01"))
    start = F.struct(
        F.lit(0).alias("at"), F.lit(False).alias("inside"),
        F.array().cast("array<struct<first:int,last:int,found:string>>").alias("spans"),
    )

    def add(state: Column, part: Column) -> Column:
        end = state["at"] + F.char_length(part)
        span = F.struct(state["at"].alias("first"), end.alias("last"), part.alias("found"))
        spans = F.when(state["inside"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), (~state["inside"]).alias("inside"), spans.alias("spans"))

    spans = F.aggregate(parts, start, add, lambda state: state["spans"])
    return F.coalesce(spans, F.array().cast("array<struct<first:int,last:int,found:string>>"))
