"""Annotation structs (``begin``, ``end``, ``result``) and sentence splitting.

Offsets count code points from 0 with an inclusive end, so
``substring(text, begin + 1, end - begin + 1) == result``. The text is cut
into tokens and blank runs that together cover every character; offsets are
exclusive prefix sums of the piece lengths, computed per Arrow batch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from textlens.functions.arrow_helpers import exclusive_prefix_sums

# A token: letters or digits of any script (an apostrophe may join two runs), or any
# single character that is neither letter, digit nor white space.
TOKEN = r"[\p{L}\p{Nd}]+(?:'[\p{L}\p{Nd}]+)*|[^\p{L}\p{Nd}\p{IsWhite_Space}]"
PIECE = TOKEN + r"|\p{IsWhite_Space}+"

ANNOTATION = "struct<begin:int,end:int,result:string>"


def document_annotation(text: Column) -> Column:
    """``(0, length - 1, text)``; null for null text."""
    return F.when(
        text.isNotNull(),
        F.struct(
            F.lit(0).alias("begin"),
            (F.char_length(text) - 1).cast("int").alias("end"),
            text.alias("result"),
        ),
    )


def pieces(text: Column) -> Column:
    """Tokens and blank runs, in order, covering every character of the text."""
    return F.regexp_extract_all(text, F.lit(PIECE), 0)


def piece_offsets(parts: Column) -> Column:
    """Begin offset of each piece (exclusive prefix sums of code-point lengths)."""
    return exclusive_prefix_sums(F.transform(parts, lambda p: F.char_length(p).cast("int")))


def token_annotations(parts: Column, begins: Column) -> Column:
    """Annotations of the non-blank pieces, given pieces and their begin offsets."""
    spans = F.zip_with(
        parts,
        begins,
        lambda p, b: F.struct(
            b.cast("int").alias("begin"),
            (b + F.char_length(p) - 1).cast("int").alias("end"),
            p.alias("result"),
        ),
    )
    return F.filter(spans, lambda a: ~a["result"].rlike(r"^\p{IsWhite_Space}+$"))


def annotation_results(annotations: Column) -> Column:
    """The ``result`` strings of an annotation array, in order."""
    return F.transform(annotations, lambda a: a["result"])


def relabel(annotations: Column, results: Column) -> Column:
    """Same spans with new results (arrays of equal length)."""
    return F.zip_with(
        annotations,
        results,
        lambda a, r: F.struct(a["begin"].alias("begin"), a["end"].alias("end"), r.alias("result")),
    )


# Words whose closing '.' does not end a sentence (matched ignoring case), besides any
# single letter.
ABBREVIATIONS = ("mr", "mrs", "ms", "dr", "st", "vs", "etc", "e.g", "i.e", "no")


def split_sentences(text: Column) -> Column:
    """Trimmed, non-empty sentences of a text, in order; null text gives null.

    A sentence ends after a run of ``.``, ``!`` or ``?`` followed by white
    space or the end of the text, and at each line break (LF or CR LF). A
    single ``.`` closing an abbreviation or a single letter does not end one;
    an apostrophe joins letters to one word, so ``don't.`` ends a sentence.
    """
    words = "|".join(w.replace(".", r"\.") for w in ABBREVIATIONS)
    begins_word = r"(?<![\p{L}\p{Nd}])(?<![\p{L}\p{Nd}]['\u2019])"
    ends = r"(?<=[.!?])(?<!" + begins_word + r"(?i:" + words + r"|\p{L})\.)(?=\p{IsWhite_Space}|\z)"
    parts = F.split(text, r"\r?\n|" + ends)
    trimmed = F.transform(
        parts, lambda p: F.regexp_replace(p, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", "")
    )
    return F.filter(trimmed, lambda p: p != F.lit(""))
