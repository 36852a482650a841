"""Whole-table checks at sf0.01 against plain-Python versions of the rules."""

from __future__ import annotations

import math
from statistics import NormalDist, fmean, stdev

import duckdb
import pytest
import regex

from textlens.functions.porter import porter_stem
from textlens.plans import review_jobs, text_jobs

ABBREVIATIONS = {"mr", "mrs", "ms", "dr", "st", "vs", "etc", "e.g", "i.e", "no"}


def _submissions(data_dir: str) -> dict[int, str | None]:
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT DISTINCT submission_id, text FROM read_parquet('{data_dir}/submissions.parquet')"
    ).fetchall()
    return dict(rows)


def _is_word_char(c: str) -> bool:
    return c.isalpha() or c.isdecimal()


def _protected_dot(line: str, i: int) -> bool:
    """Whether the single '.' at ``i`` closes an abbreviation or a single letter."""
    words = set(ABBREVIATIONS)
    if i > 0 and line[i - 1].isalpha():
        words.add(line[i - 1].lower())
    for word in words:
        start = i - len(word)
        joined = start > 1 and line[start - 1] in "'\u2019" and _is_word_char(line[start - 2])
        if start >= 0 and line[start:i].lower() == word and not joined and (start == 0 or not _is_word_char(line[start - 1])):
            return True
    return False


def sentences(text: str) -> list[str]:
    """Sentence rule written as a character scan, one line at a time."""
    out = []
    for line in text.replace("\r\n", "\n").split("\n"):
        start, i = 0, 0
        while i < len(line):
            if line[i] in ".!?":
                j = i
                while j < len(line) and line[j] in ".!?":
                    j += 1
                at_end = j == len(line) or line[j].isspace()
                single_dot = j - i == 1 and line[i] == "."
                if at_end and not (single_dot and _protected_dot(line, i)):
                    out.append(line[start:j])
                    start = j
                i = j
            else:
                i += 1
        out.append(line[start:])
    return [s.strip() for s in out if s.strip()]


def test_split_sentences_whole_table(spark, sf001):
    texts = _submissions(sf001)
    got: dict[int, list[tuple[int, str]]] = {}
    for r in text_jobs.split_sentences(spark, sf001).collect():
        got.setdefault(r["submission_id"], []).append((r["sentence_no"], r["sentence"]))
    for sid, text in texts.items():
        want = sentences(text) if text is not None else []
        have = [s for _, s in sorted(got.get(sid, []))]
        assert have == want, (sid, text)
        assert [n for n, _ in sorted(got.get(sid, []))] == list(range(len(want)))


def test_token_offsets_whole_table(spark, sf001):
    texts = _submissions(sf001)
    rows = text_jobs.annotate_tokens(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["submission_id"]]
        if text is None:
            assert r["document"] is None and r["tokens"] is None
            continue
        assert tuple(r["document"]) == (0, len(text) - 1, text)
        covered = []
        last_end = -1
        for begin, end, result in r["tokens"]:
            assert text[begin : end + 1] == result and begin > last_end
            assert result.strip() == result and result
            last_end = end
            covered.append(result)
        # Every non-blank character belongs to exactly one token.
        assert "".join(covered) == "".join(c for c in text if not c.isspace())


def _qq_rows(data_dir: str):
    con = duckdb.connect()
    rows = con.execute(
        f"""SELECT fit_id, model_name, label - fitted FROM read_parquet('{data_dir}/regression_fits.parquet')
            WHERE label IS NOT NULL AND fitted IS NOT NULL AND NOT isnan(label) AND NOT isnan(fitted)"""
    ).fetchall()
    by_model: dict[str, list[tuple[float, int]]] = {}
    for fit_id, model, res in rows:
        by_model.setdefault(model, []).append((res, fit_id))
    out = {}
    for model, pairs in by_model.items():
        pairs.sort()
        n = len(pairs)
        if n < 2:
            continue
        values = [r for r, _ in pairs]
        mean, sd = fmean(values), stdev(values)
        if sd == 0:
            continue
        for i, (res, fit_id) in enumerate(pairs, start=1):
            theo = round(NormalDist().inv_cdf((i - 0.5) / n), 5)
            out[(model, i)] = (theo, round((res - mean) / sd, 5))
    return out


def test_normal_qq_whole_table(spark, sf001):
    want = _qq_rows(sf001)
    got = {(r["model_name"], r["rank"]): (r["theoretical"], r["observed"])
           for r in review_jobs.normal_qq(spark, sf001).collect()}
    assert set(got) == set(want)
    for key, (theo, obs) in want.items():
        assert got[key][0] == pytest.approx(theo, abs=1.01e-5)
        assert got[key][1] == pytest.approx(obs, abs=1.01e-5)
        assert not math.isnan(got[key][1])


def test_regression_diagnostics_whole_table(spark, sf001):
    con = duckdb.connect()
    rows = con.execute(
        f"""SELECT fit_id, model_name, label, fitted FROM read_parquet('{sf001}/regression_fits.parquet')
            WHERE label IS NOT NULL AND fitted IS NOT NULL AND NOT isnan(label) AND NOT isnan(fitted)"""
    ).fetchall()
    by_model: dict[str, list[tuple[float, int, float, float]]] = {}
    for fit_id, model, label, fitted in rows:
        by_model.setdefault(model, []).append((label - fitted, fit_id, label, fitted))
    want = {}
    for model, items in by_model.items():
        items.sort()
        n = len(items)
        values = [r for r, _, _, _ in items]
        sd = stdev(values) if n >= 2 else 0.0
        mean = fmean(values)
        for i, (res, fit_id, label, fitted) in enumerate(items, start=1):
            scaled = None if label == 0 else res / math.sqrt(abs(label))
            root = None if scaled is None else math.sqrt(abs(scaled))
            theo = round(NormalDist().inv_cdf((i - 0.5) / n), 5)
            obs = round((res - mean) / sd, 5) if n >= 2 and sd > 0 else None
            want[fit_id] = (model, fitted, res, scaled, root, i, theo, obs)
    got = {r["fit_id"]: r for r in review_jobs.regression_diagnostics(spark, sf001).collect()}
    assert set(got) == set(want)
    for fit_id, (model, fitted, res, scaled, root, rank, theo, obs) in want.items():
        r = got[fit_id]
        assert (r["model_name"], r["fitted"], r["qq_rank"]) == (model, fitted, rank)
        assert r["residual"] == pytest.approx(res, rel=1e-12, abs=1e-12)
        for have, expect in ((r["scaled"], scaled), (r["root_scaled"], root), (r["observed"], obs)):
            assert (have is None) == (expect is None)
            if expect is not None:
                assert have == pytest.approx(expect, rel=1e-9, abs=1.01e-5)
        assert r["theoretical"] == pytest.approx(theo, abs=1.01e-5)


# A token: a run of letters or digits of any script (an apostrophe may join two
# runs), or one character that is neither a letter, a digit nor white space.
TOKEN = regex.compile(r"[\p{L}\p{Nd}]+(?:'[\p{L}\p{Nd}]+)*|[^\p{L}\p{Nd}\p{White_Space}]")


def _chain(text: str | None) -> list[str]:
    if text is None:
        return []
    out = []
    for sentence in sentences(text):
        for token in TOKEN.findall(sentence):
            word = token.lower()
            stem = porter_stem(word) if regex.fullmatch(r"[a-z]+", word) else word
            letters = regex.sub(r"[^A-Za-z]", "", stem)
            if letters:
                out.append(letters)
    return out


def test_preprocess_chain_whole_table(spark, sf001):
    texts = _submissions(sf001)
    got = {r["submission_id"]: r["final"] for r in text_jobs.preprocess_chain(spark, sf001).collect()}
    assert set(got) == set(texts)
    for sid, text in texts.items():
        assert got[sid] == _chain(text), (sid, text)


def test_finished_annotations_are_the_results(spark, sf001):
    annotated = {r["submission_id"]: r for r in text_jobs.annotate_tokens(spark, sf001).collect()}
    finished = text_jobs.finish_annotations(spark, sf001)
    assert all(f.dataType.typeName() != "struct" for f in finished.schema.fields)
    rows = finished.collect()
    assert len(rows) == len(annotated)
    for r in rows:
        a = annotated[r["submission_id"]]
        if a["document"] is None:
            assert r["document"] is None and r["tokens"] is None
            continue
        assert r["document"] == a["document"]["result"]
        assert r["tokens"] == [t["result"] for t in a["tokens"]]


def test_stem_table_whole_vocabulary(spark, sf001):
    con = duckdb.connect()
    want = dict(
        (token, n)
        for token, n in con.execute(
            f"""SELECT token, count(DISTINCT submission_id) FROM (
                  SELECT submission_id, unnest(regexp_extract_all(lower(text), '[a-z0-9_]+')) AS token
                  FROM read_parquet('{sf001}/submissions.parquet')) GROUP BY token"""
        ).fetchall()
    )
    got = {r["token"]: (r["stem"], r["n_docs"]) for r in text_jobs.stem(spark, sf001).collect()}
    assert set(got) == set(want)
    for token, n in want.items():
        stem, n_docs = got[token]
        assert n_docs == n
        if not regex.fullmatch(r"[a-z]+", token) or len(token) <= 2:
            assert stem == token
        else:
            assert stem == porter_stem(token)
