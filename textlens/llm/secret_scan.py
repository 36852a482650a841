"""Secrets in texts: known forms, and strings that look drawn at random.

Passwords and tokens assigned by name, access keys and long hexadecimal strings are
found by their form. Other long strings of letters and digits take a battery of
randomness tests for the alphabet they seem to use: how evenly its characters occur,
runs of high and low characters, and correlation of neighbours. A string is dismissed
as ordinary where the tests reject randomness; the rejections are controlled per
length band, so that of the strings dismissed at most a set share was random. Strings
without a digit are mostly words and paths; they are counted apart and take one more
test, for the letters that words consist of.
All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from textlens.llm.native_text import match_spans
from textlens.session import materialize

KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
ALPHABETS = {  # the first that holds all characters is taken for the encoding
    "hex": "0123456789abcdef",
    "upper hex": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": "0123456789abcdefghijklmnopqrstuvwxyz",
    "base62": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64 for urls": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
COMMON_LETTERS = "acdehilnorstu"
"""Half of the letters, which make up most of English, French, German and Spanish words."""
LENGTH_BANDS = (20, 28, 40, 64)
WRONGLY_DISMISSED = 0.05
"""Share of random strings allowed among the dismissed ones of a length band."""
SPAN = "struct<kind:string,first:int,last:int>"


def _named(spans: Column, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["first"].alias("first"), s["last"].alias("last")))


def _tail(z: Column) -> Column:
    """Upper tail of the standard normal distribution (Abramowitz and Stegun 26.2.17)."""
    x = F.abs(z)
    t = 1 / (1 + 0.2316419 * x)
    series = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    tail = F.exp(-x * x / 2) * 0.3989422804014327 * series
    return F.when(z >= 0, tail).otherwise(1 - tail)


def _without_digit() -> Column:
    return ~F.col("found").rlike("[0-9]")


def randomness(candidates: DataFrame) -> DataFrame:
    """Rows of `candidates` whose `found` fits an alphabet, with `encoding`, `length` and `p_random`.

    `p_random` is the chance that a random string fails some test as clearly,
    with Bonferroni's correction for the three tests. Strings without a digit are
    compared with random ones that happen to have none, in four tests.
    """
    encoding, alphabet = F.lit(None).cast("string"), F.lit(None).cast("string")
    for name, letters in reversed(ALPHABETS.items()):
        fits = F.translate("found", letters, "") == ""
        encoding, alphabet = F.when(fits, name).otherwise(encoding), F.when(fits, letters).otherwise(alphabet)
    alphabet = F.when(_without_digit(), F.translate(alphabet, "0123456789", "")).otherwise(alphabet)
    rows = candidates.select("*", encoding.alias("encoding"), alphabet.alias("_alphabet")).where("encoding is not null")
    letters = F.filter(F.split("found", ""), lambda c: c != "")
    rows = rows.select("*", F.char_length("found").alias("length"), F.char_length("_alphabet").alias("_size"), letters.alias("_letters"))
    codes = F.transform("_letters", lambda c: F.instr(F.col("_alphabet"), c) - (F.col("_size") + 1) / 2)
    rows = rows.withColumn("_codes", codes)
    n, k = F.col("length"), F.col("_size")
    add = lambda a, x: a + x
    counts = F.transform(F.array_distinct("_letters"), lambda c: n - F.char_length(F.replace("found", c, F.lit(""))))
    squares = F.aggregate(counts, F.lit(0.0), lambda a, c: a + c * c)
    chi = (k * squares / n - n) / (k - 1)
    spread = 2 / (9 * (k - 1))
    uneven = (F.pow(F.greatest(chi, F.lit(0.0)), F.lit(1 / 3)) - (1 - spread)) / F.sqrt(spread)
    steps = F.sequence(F.lit(1), n - 1)
    high = F.aggregate(F.transform("_codes", lambda x: F.when(x > 0, 1.0).otherwise(0.0)), F.lit(0.0), add)
    turns = F.transform(steps, lambda i: F.when((F.get("_codes", i) > 0) != (F.get("_codes", i - 1) > 0), 1.0).otherwise(0.0))
    runs = 1 + F.aggregate(turns, F.lit(0.0), add)
    usual = 2 * high * (n - high) / n
    runs_z = F.when((high > 0) & (high < n), (runs - 1 - usual) / F.sqrt(F.greatest(usual * (usual - 1) / (n - 1), F.lit(0.25)))).otherwise(9.0)
    product = F.aggregate(F.transform(steps, lambda i: F.get("_codes", i) * F.get("_codes", i - 1)), F.lit(0.0), add)
    energy = F.aggregate("_codes", F.lit(0.0), lambda a, x: a + x * x)
    serial_z = product / F.greatest(energy, F.lit(1e-9)) * F.sqrt(n)
    least = F.least(_tail(uneven), 2 * _tail(F.abs(runs_z)), 2 * _tail(F.abs(serial_z)))
    word_letters = F.char_length(F.regexp_replace("found", "[^A-Za-z]", ""))
    common = F.char_length(F.regexp_replace("found", f"(?i)[^{COMMON_LETTERS}]", ""))
    wordlike = _tail((common - 0.5 - word_letters / 2) / F.sqrt(F.greatest(word_letters, F.lit(1)) / 4))
    p_random = F.when(_without_digit(), 4 * F.least(least, wordlike)).otherwise(3 * least)
    return rows.withColumn("p_random", F.least(p_random, F.lit(1.0))).drop("_alphabet", "_size", "_letters", "_codes")


def undismissed(tested: DataFrame) -> DataFrame:
    """Rows whose randomness isn't rejected, by the Benjamini-Hochberg rule within each length band.

    Strings without a digit have bands of their own, as most of them are ordinary.
    P-values are counted in steps of a tenth of a power of ten, 300 at most, so
    the counts stay small however many strings there are.
    """
    band = F.lit(0)
    for k, least in enumerate(LENGTH_BANDS):
        band = F.when(F.col("length") >= least, k).otherwise(band)
    band = F.when(_without_digit(), band + len(LENGTH_BANDS)).otherwise(band)
    step = F.least(F.floor(-10 * F.log10(F.greatest("p_random", F.lit(1e-30)))), F.lit(299)).cast("int")
    rows = tested.withColumns({"_band": band, "_step": step})
    counts = rows.groupBy("_band", "_step").agg(F.count("*").alias("n"))
    smaller = Window.partitionBy("_band").orderBy(F.desc("_step"))
    share = F.sum("n").over(smaller) / F.sum("n").over(Window.partitionBy("_band"))
    passed = counts.select("_band", "_step", (F.pow(F.lit(10.0), -F.col("_step") / 10) <= WRONGLY_DISMISSED * share).alias("rejected"))
    limits = passed.where("rejected").groupBy("_band").agg(F.min("_step").alias("_limit"))  # a row a band
    rows = rows.join(F.broadcast(limits), "_band", "left").where("_limit is null or _step < _limit")
    return rows.drop("_band", "_step", "_limit")


def scan_secrets(docs: DataFrame) -> DataFrame:
    """`(doc_id, form_spans, random_spans)` for every row: arrays of (kind, first, last).

    Offsets are code points of the whole `text`, `last` exclusive; both arrays are
    sorted by start, then in the order of `KINDS`. Random spans overlap no span
    found by form. Null and empty texts have none.
    """
    text = F.coalesce("text", F.lit(""))
    assign = F.filter(match_spans(text, ASSIGN), lambda s: F.char_length(F.regexp_extract(s["found"], ASSIGN, 2)) >= 6)
    lettered = F.filter(match_spans(text, CANDIDATE), lambda s: s["found"].rlike("[A-Za-z]"))
    rows = docs.select("doc_id", assign.alias("a"), match_spans(text, ACCESS).alias("b"), match_spans(text, HEX).alias("c"), lettered.alias("candidates"))
    named = F.concat(_named(F.col("a"), "assign"), _named(F.col("b"), "access"), _named(F.col("c"), "hex"))
    rows = materialize(rows.select(F.monotonically_increasing_id().alias("_row"), "doc_id", sorted_spans(named).alias("form_spans"), "candidates"))
    free = F.filter("candidates", lambda c: ~F.exists("form_spans", lambda s: (s["first"] < c["last"]) & (s["last"] > c["first"])))
    candidates = rows.select("_row", "form_spans", F.explode_outer(free).alias("c")).where("c is not null").select("_row", "c.*")
    random = undismissed(materialize(randomness(candidates)))
    span = F.struct(F.lit("random").alias("kind"), "first", "last")
    random = random.groupBy("_row").agg(sorted_spans(F.collect_list(span)).alias("random_spans"))
    out = rows.join(random, "_row", "left")
    return out.select("doc_id", "form_spans", F.coalesce("random_spans", F.array().cast(f"array<{SPAN}>")).alias("random_spans"))


def sorted_spans(spans: Column) -> Column:
    """By start, then kind in the order of `KINDS`."""
    place = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s["kind"])
    keyed = F.transform(spans, lambda s: F.struct(s["first"].alias("first"), place(s).alias("place"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda s: s["span"])
