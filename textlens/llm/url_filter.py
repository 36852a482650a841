"""Allowing and blocking pages by their address.

Rules name hosts and paths and decide first; the longest that fits wins. All other
addresses are judged by their words. Host names are often several words run
together, so they are first split into the most likely words of the corpus
(unigram Viterbi). A multinomial naive Bayes model, trained on the addresses that
the rules decide, then scores the words of host and path.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlens.llm.native_text import letter_words, lower_ascii
from textlens.llm.small_tables import broadcast_if_small
from textlens.session import materialize

MAX_WORD = 20
"""Longer words of the corpus don't take part in splitting."""
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"

Rule = tuple[str, str]
"""Host and path, such as `example.com/en/`, and `allow` or `block`."""


def parse_address(pages: DataFrame) -> DataFrame:
    """`pages` with `host` (A-Z lower-cased) and `path` of `url`; both empty without `://`."""
    url = F.coalesce("url", F.lit(""))
    return pages.withColumns({"host": lower_ascii(F.regexp_extract(url, ADDRESS, 1)), "path": F.regexp_extract(url, ADDRESS, 2)})


def matching_rule(rules: Sequence[Rule]) -> Column:
    """The longest rule that fits `host` or a parent of it and starts `path`, as (rule, verdict), else null."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit(slash + path))
        out = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def split_words(label: str, known: dict[tuple[int, int], int], total: int) -> list[str]:
    """The most likely split of a label; `known` has the corpus count of the words at (start, length).

    An unknown word of n letters is as likely as ten uses in a corpus 10**n times as large.
    """
    best: list[tuple[float, int]] = [(0.0, 0)]
    scale = math.log(total + 1)
    for end in range(1, len(label) + 1):
        options = []
        for start in range(max(0, end - MAX_WORD), end):
            n = known.get((start, end - start), 0)
            chance = math.log(n) - scale if n else math.log(10) * (1 - (end - start)) - scale
            options.append((best[start][0] + chance, start))
        best.append(max(options))
    words, end = [], len(label)
    while end:
        words.append(label[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def segment_labels(labels: DataFrame, corpus: DataFrame) -> DataFrame:
    """`(label, words)` for each distinct `label`, split by the word counts of the whole corpus `text`.

    Only words that stand somewhere in a label are looked up, so neither the
    vocabulary nor the labels have to fit into one task.
    """
    labels = labels.select("label").where("length(label) > 0").distinct()
    starts = labels.select("label", F.explode(F.sequence(F.lit(0), F.char_length("label") - 1)).alias("start"))
    longest = F.least(F.char_length("label") - F.col("start"), F.lit(MAX_WORD))
    parts = starts.select("label", "start", F.explode(F.sequence(F.lit(1), longest)).alias("size"))
    parts = materialize(parts.select("label", "start", "size", F.expr("substring(label, start + 1, size)").alias("word")))
    words = corpus.select(F.explode_outer(letter_words(lower_ascii(F.col("text")))).alias("word"))
    counts = materialize(words.where(f"length(word) between 1 and {MAX_WORD}").groupBy("word").agg(F.count("*").alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    known = parts.join(counts, "word").groupBy("label").agg(F.collect_list(F.struct("start", "size", "n")).alias("known"))

    @F.pandas_udf("array<string>")
    def split(label, known):
        import pandas as pd

        found = [{(e["start"], e["size"]): e["n"] for e in k} if k is not None else {} for k in known]
        return pd.Series([split_words(name, k, total) for name, k in zip(label, found)])

    return labels.join(known, "label", "left").select("label", split("label", "known").alias("words"))


def judge_addresses(pages: DataFrame, corpus: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Per row of `pages(page_id, url)`: `page_id`, `host`, `path`, `rule`, `verdict` and `block_score`.

    `block_score` is the log odds of a block from the words; above 0 an address
    without a rule is blocked. Words that stand in a rule say nothing beyond it and
    are left out. Null urls, and those without `://`, have no words and are judged
    by the shares of both verdicts alone; without any address that a rule decides,
    all are allowed.
    """
    in_rules = sorted({w for rule, _ in rules for w in rule.replace("/", ".").split(".") if w})
    pages = parse_address(pages.select("page_id", "url")).withColumn("_rule", matching_rule(rules))
    pages = materialize(pages.select("page_id", "host", "path", "_rule.rule", "_rule.verdict"))
    telling = lambda words: F.array_except(F.filter(words, lambda w: w.rlike("[^0-9]")), F.array(*map(F.lit, in_rules)).cast("array<string>"))
    path_words = telling(letter_words(lower_ascii(F.col("path"))))

    hosts = pages.groupBy("host").agg(
        F.count_if(F.col("verdict") == "block").alias("block"), F.count_if(F.col("verdict") == "allow").alias("allow")
    )
    labels = hosts.select("host", "block", "allow", F.explode_outer(telling(letter_words(F.col("host")))).alias("label"))
    split = segment_labels(labels, corpus)
    host_words = labels.join(broadcast_if_small(materialize(split)), "label").select("host", "block", "allow", F.explode("words").alias("word"))
    host_words = materialize(host_words.where(~F.col("word").isin(in_rules)))

    ruled = pages.where("verdict is not null")
    uses = ruled.select((F.col("verdict") == "block").cast("long").alias("block"), F.explode_outer(path_words).alias("word"))
    uses = uses.select("word", "block", (1 - F.col("block")).alias("allow")).where("word is not null")
    counts = host_words.select("word", "block", "allow").union(uses).groupBy("word").agg(F.sum("block").alias("b"), F.sum("allow").alias("a"))
    counts = materialize(counts)
    n_words, b, a = counts.agg(F.count("*"), F.coalesce(F.sum("b"), F.lit(0)), F.coalesce(F.sum("a"), F.lit(0))).first()
    blocked, decided = ruled.agg(F.count_if(F.col("verdict") == "block"), F.count("*")).first()
    prior = math.log((blocked + 1) / (decided - blocked + 1)) if decided else -1.0
    weight = F.ln((F.col("b") + 1) / (b + n_words + 1.0)) - F.ln((F.col("a") + 1) / (a + n_words + 1.0))
    weights = broadcast_if_small(counts.select("word", weight.alias("weight")))

    host_scores = host_words.join(weights, "word").groupBy("host").agg(F.sum("weight").alias("by_host"))
    path_scores = pages.where("rule is null").select("path").distinct().select("path", F.explode_outer(path_words).alias("word"))
    path_scores = path_scores.join(weights, "word").groupBy("path").agg(F.sum("weight").alias("by_path"))
    scored = pages.join(broadcast_if_small(materialize(host_scores)), "host", "left").join(broadcast_if_small(materialize(path_scores)), "path", "left")
    score = prior + F.coalesce("by_host", F.lit(0.0)) + F.coalesce("by_path", F.lit(0.0))
    scored = scored.withColumn("block_score", score)
    verdict = F.coalesce("verdict", F.when(F.col("block_score") > 0, "block").otherwise("allow"))
    return scored.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "block_score")
