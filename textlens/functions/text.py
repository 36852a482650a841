"""Column expressions for text cleaning, tokenizing, n-grams and negation.

All functions map ``Column -> Column`` and stay inside the JVM, so they run in
whole-stage code generation next to the scan. Array work uses higher-order
functions whose lambda bodies only touch lambda variables; that keeps every
step linear in the token count even for very long texts.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Negation words without apostrophes, as left by cleaning that deletes punctuation.
NEGATORS: tuple[str, ...] = (
    "no", "not", "never", "cannot",
    "dont", "doesnt", "didnt", "isnt", "wasnt", "arent", "werent", "cant", "couldnt",
    "wont", "wouldnt", "shouldnt", "hasnt", "havent", "hadnt", "aint",
)
# The same contractions written with their apostrophe.
NEGATORS_WITH_APOSTROPHE: tuple[str, ...] = (
    "don't", "doesn't", "didn't", "isn't", "wasn't", "aren't", "weren't", "can't", "couldn't",
    "won't", "wouldn't", "shouldn't", "hasn't", "haven't", "hadn't", "ain't",
)
ALL_NEGATORS: tuple[str, ...] = NEGATORS + NEGATORS_WITH_APOSTROPHE

NEGATION_PREFIX = "not_"
CLAUSE_BREAK = r"[.,;:!?\r\n]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(text: Column | str, spaced: bool = False) -> Column:
    """Delete every character that is not an ASCII letter or a space.

    Case is kept and nothing is trimmed, so ``Good,bad`` becomes ``Goodbad``
    and line breaks glue words together. With ``spaced``, commas and full stops
    become spaces first, which gives ``Good bad``.
    """
    source = F.translate(_col(text), ",.", "  ") if spaced else _col(text)
    return F.regexp_replace(source, r"[^A-Za-z ]", "")


def clean_text_unicode(text: Column | str) -> Column:
    """Like :func:`clean_text` but keeps letters of every script."""
    return F.regexp_replace(_col(text), r"[^\p{L} ]", "")


def word_tokens(text: Column | str) -> Column:
    """Runs of ASCII letters, digits and ``_`` in the lower-cased text."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(r"[a-z0-9_]+"), 0)


def letter_tokens(text: Column | str, spaced: bool = False) -> Column:
    """Lower-cased runs of ASCII letters after :func:`clean_text`.

    This is the scoring path's tokenization: punctuation is deleted first, so
    words around it are glued unless ``spaced``, then the text is split on spaces.
    """
    # The cleaned text holds only letters and spaces, so splitting on single
    # spaces and dropping the empty pieces gives the letter runs without a
    # second regular-expression pass.
    return F.filter(F.split(F.lower(clean_text(text, spaced)), " "), lambda t: t != F.lit(""))


# Stands between the clauses of a token list; never part of a token.
CLAUSE_MARK = "\u0002"


def letter_tokens_by_clause(text: Column | str) -> Column:
    """Like :func:`letter_tokens`, with :data:`CLAUSE_MARK` as a token of its own at each clause end.

    Clauses end at ``. , ; : ! ?`` and at line breaks, which therefore keep words
    apart: ``Good,bad`` gives ``good``, the mark and ``bad``.
    """
    ends = ".,;:!?\r\n"
    marked = F.translate(_col(text), ends + CLAUSE_MARK, CLAUSE_MARK * len(ends))
    letters = F.regexp_replace(marked, f"[^A-Za-z {CLAUSE_MARK}]", "")
    spaced = F.replace(F.lower(letters), F.lit(CLAUSE_MARK), F.lit(f" {CLAUSE_MARK} "))
    return F.filter(F.split(spaced, " "), lambda t: t != F.lit(""))


def normalize_tokens(text: Column | str) -> Column:
    """Split on blanks, strip non-letters from each piece, drop empty pieces."""
    pieces = F.split(_col(text), r"[ \t\r\n]+")
    stripped = F.transform(pieces, lambda t: F.regexp_replace(t, r"[^A-Za-z]", ""))
    return F.filter(stripped, lambda t: t != F.lit(""))


def join_tokens(tokens: Column | str, sep: str = " ") -> Column:
    """Join an array into one string; a null array stays null."""
    return F.array_join(_col(tokens), sep)


def ngrams(tokens: Column | str, n: int) -> Column:
    """Space-joined runs of ``n`` adjacent tokens; empty when there are fewer.

    Built from ``n`` shifted slices zipped together, so no lambda reads the
    source array and the cost stays linear in its length. Pass a column
    reference: the input is read once per slice.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    arr = _col(tokens)
    length = F.greatest(F.size(arr) - F.lit(n - 1), F.lit(0))
    acc = F.slice(arr, 1, length)
    for k in range(1, n):
        acc = F.zip_with(acc, F.slice(arr, k + 1, length), lambda a, b: F.concat(a, F.lit(" "), b))
    return acc


def extend_ngrams(shorter: Column, tokens: Column, n: int) -> Column:
    """The ``n``-grams of ``tokens``, given its ``(n - 1)``-grams as ``shorter``.

    Each shorter gram is joined with the token that follows it, so a chain of
    gram columns builds every length with one concatenation per gram.
    """
    length = F.greatest(F.size(tokens) - F.lit(n - 1), F.lit(0))
    return F.zip_with(
        F.slice(shorter, 1, length), F.slice(tokens, n, length), lambda a, b: F.concat(a, F.lit(" "), b)
    )


def _mark_clauses(clauses: Column, negators: Iterable[str]) -> Column:
    """Prefix ``not_`` to tokens preceded by an odd number of negators, per clause.

    ``clauses`` is ``array<array<string>>``. A clause is cut after each of its
    negators; every second piece is marked. Each token is in one piece, so the
    cost grows with the tokens, however many of them are negators.
    """
    negs = list(negators)
    with_cuts = F.transform(
        clauses,
        lambda ts: F.struct(
            ts.alias("t"),
            F.concat(
                F.array(F.lit(-1)),
                F.filter(
                    F.transform(ts, lambda x, i: F.when(x.isin(negs), i).otherwise(F.lit(-1))),
                    lambda p: p >= 0,
                ),
                F.array(F.size(ts) - 1),
            ).alias("cuts"),
        ),
    )

    def piece(s: Column, cut: Column, k: Column) -> Column:
        tokens = F.slice(s["t"], cut + 2, F.get(s["cuts"], k + 1) - cut)
        return F.when(k % 2 == 0, tokens).otherwise(
            F.transform(tokens, lambda x: F.concat(F.lit(NEGATION_PREFIX), x))
        )

    return F.transform(
        with_cuts,
        lambda s: F.when(F.size(s["cuts"]) == 2, s["t"]).otherwise(
            F.flatten(
                F.transform(
                    F.slice(s["cuts"], 1, F.size(s["cuts"]) - 1), lambda cut, k: piece(s, cut, k)
                )
            )
        ),
    )


def mark_negation(tokens: Column | str, negators: Iterable[str] = NEGATORS) -> Column:
    """Negation marks over one token array treated as a single clause.

    ``[not, good, not, bad]`` becomes ``[not, not_good, not_not, bad]``.
    """
    arr = _col(tokens)
    return F.flatten(_mark_clauses(F.array(arr), negators))


def mark_negation_by_clause(tokens: Column | str, negators: Iterable[str] = NEGATORS) -> Column:
    """Negation marks over tokens with clause marks, which start the count anew and are dropped."""
    between = "\u0001"
    clauses = F.split(F.array_join(_col(tokens), between), CLAUSE_MARK)
    lists = F.transform(clauses, lambda c: F.filter(F.split(c, between), lambda t: t != F.lit("")))
    return F.flatten(_mark_clauses(lists, negators))


def clause_tokens(text: Column | str) -> Column:
    """Tokens of letters and apostrophes, grouped by clause (``array<array<string>>``)."""
    clauses = F.split(F.lower(_col(text)), CLAUSE_BREAK)
    return F.transform(clauses, lambda c: F.regexp_extract_all(c, F.lit(r"[a-z']+"), 0))


def mark_negation_in_text(text: Column | str, negators: Iterable[str] = ALL_NEGATORS) -> Column:
    """Negation marks on raw text, resetting the count at each clause break."""
    return F.flatten(_mark_clauses(clause_tokens(text), negators))
