"""Finding and removing benchmark passages in training documents.

Both sides are cut into normalised words. The windows of the benchmark form a
hash table that is broadcast while it is small; every window of every document
is looked up in it, and a hit counts only if the words themselves are equal.
Everything runs as DataFrame expressions inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlens.llm.native_text import letter_words, lower_ascii
from textlens.llm.small_tables import broadcast_if_small
from textlens.session import materialize

WINDOW = 13


def normalised_words(text: Column) -> Column:
    """Words of digits, letters and non-ASCII characters, A-Z lower-cased; none for null."""
    return letter_words(lower_ascii(text))


def _lookup(words: DataFrame, passages: DataFrame, width: int) -> DataFrame:
    """`(doc_id, first, last, hash)` of the windows of `width` words that are benchmark passages.

    A window is hashed only where its first two words open some passage: that test
    is one short lambda a word, and all after it is generated code. (In a lambda,
    `slice` would copy the whole array for every window.)
    """
    opening = lambda a, b: F.xxhash64(a, b) if width > 1 else F.xxhash64(a)
    openings = passages.select(opening(F.get("passage", F.lit(0)), F.get("passage", F.lit(1))).alias("opening")).distinct()
    starts = F.transform("words", lambda w, k: opening(w, F.get("words", k + 1)))
    windows = words.select("doc_id", "words", starts.alias("starts"))
    windows = windows.select("doc_id", "words", F.posexplode_outer("starts").alias("first", "opening"))
    windows = windows.join(broadcast_if_small(openings), "opening").where(F.col("first") + width <= F.size("words"))
    window = F.slice("words", F.col("first") + 1, F.lit(width))
    windows = windows.select("doc_id", (F.col("first") + 1).alias("first"), window.alias("window"))
    hits = windows.withColumn("hash", F.xxhash64("window")).join(broadcast_if_small(passages), "hash").where("window = passage")
    return hits.select("doc_id", "first", (F.col("first") + width - 1).alias("last"), "hash")


def benchmark_windows(benchmark: DataFrame, width: int = WINDOW) -> DataFrame:
    """`(item_id, hash, n, passage)`: the distinct windows of each item, the whole item if it is shorter."""
    words = benchmark.select("item_id", normalised_words(F.col("text")).alias("words")).where("size(words) > 0")
    n = F.least(F.size("words"), F.lit(width))
    found = words.select("item_id", n.alias("n"), "words", F.explode(F.sequence(F.lit(1), F.size("words") - n + 1)).alias("k"))
    found = found.select("item_id", "n", F.expr("slice(words, k, n)").alias("passage"))
    return found.select("item_id", F.xxhash64("passage").alias("hash"), "n", "passage").distinct()


def find_contamination(docs: DataFrame, benchmark: DataFrame, *, width: int = WINDOW) -> DataFrame:
    """Per row of `docs`: `doc_id`, `n_words`, `n_hit`, `item_ids` and `hit_words`.

    A word is hit if it lies in an occurrence of a benchmark window.
    `hit_words` are the merged runs of hit words as `(first, last)`, from 1, and
    `item_ids` the items found, sorted as strings. A null or empty text has no
    words and no hits; rows sharing a `doc_id` share their hits, so ids should be
    unique. Items without an id or words are left out.
    """
    items = materialize(benchmark_windows(benchmark.where("item_id is not null"), width))
    passages = items.select("hash", "n", "passage").distinct()
    lengths = sorted(r["n"] for r in passages.select("n").distinct().collect())
    words = docs.select("doc_id", normalised_words(F.col("text")).alias("words"))
    found = None
    for n in lengths:  # the full width, and one pass for each length of shorter items
        hits = _lookup(words, passages.where(F.col("n") == n).select("hash", "passage"), n)
        found = hits if found is None else found.union(hits)
    sizes = words.select("doc_id", F.size("words").cast("long").alias("n_words"))
    none = F.array().cast("array<struct<first:int,last:int>>")
    if found is None:
        return sizes.select(
            "doc_id", "n_words", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("item_ids"), none.alias("hit_words")
        )
    found = materialize(found)
    spans = found.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("first", "last"))).alias("spans"))
    named = found.select("doc_id", "hash").distinct().join(items.select("hash", F.col("item_id").cast("string")), "hash")
    named = named.groupBy("doc_id").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    out = sizes.join(_merged(spans).join(named, "doc_id"), "doc_id", "left")
    n_hit = F.aggregate("hit_words", F.lit(0).cast("long"), lambda total, s: total + s["last"] - s["first"] + 1)
    return out.select(
        "doc_id", "n_words", F.coalesce(n_hit, F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"), F.coalesce("hit_words", none).alias("hit_words"),
    )


def _merged(spans: DataFrame) -> DataFrame:
    """`spans` of each document as `hit_words`, with overlapping and touching ones joined."""
    places = F.flatten(F.transform("spans", lambda s: F.sequence(s["first"], s["last"])))
    hit = spans.select("doc_id", F.array_sort(F.array_distinct(places)).alias("hit"))
    firsts = F.filter("hit", lambda p, i: (i == 0) | (F.get("hit", i - 1) < p - 1))
    lasts = F.filter("hit", lambda p, i: (i == F.size("hit") - 1) | (F.get("hit", i + 1) > p + 1))
    return hit.select("doc_id", F.arrays_zip(firsts.alias("first"), lasts.alias("last")).alias("hit_words"))


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least a twentieth of the words are benchmark text."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, *, width: int = WINDOW) -> DataFrame:
    """The rows of `docs` without those of which a twentieth or more is benchmark text."""
    found = find_contamination(docs, benchmark, width=width)
    bad = found.where(is_contaminated(F.col("n_hit"), F.col("n_words"))).select("doc_id").distinct()
    return docs.join(bad, "doc_id", "left_anti")
