"""Conversation repair, hard negatives and fingerprints against brute-force versions. All rows are made up for the tests."""

import hashlib
import itertools
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from textlens.llm import conversation_repair, hard_negatives, simhash

FOLLOWS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def cheapest(turns):
    """Least (cost, edits, repaired turns) over all ways to edit `(role, text, fault)` rows, one row after the other."""

    def insert(best):
        for _ in range(3):
            for state, (cost, edits, out) in list(best.items()):
                for role in ("user", "assistant"):
                    keep(best, FOLLOWS.get((state, role[0])), (cost + 3, edits + "I", [*out, (role, "")]))
        return best

    def keep(best, state, found):
        if state is not None and (state not in best or found[:2] < best[state][:2]):
            best[state] = found

    best = insert({"": (0, "", [])})
    for role, text, fault in turns:
        after = {}
        for state, (cost, edits, out) in best.items():
            keep(after, state, (cost + 4, edits + "D", out))
            if fault in ("", "truncated"):
                cost += 3 * (fault != "")
                keep(after, FOLLOWS.get((state, role[:1])), (cost, edits + "K", [*out, (role, text)]))
                for name in ("user", "assistant"):
                    keep(after, FOLLOWS.get((state, name[0])), (cost + 3, edits + "R", [*out, (name, text)]))
        best = insert(after)
    return min((best[state] for state in ("", "a") if state in best), key=lambda found: found[:2])


def test_conversation_repair(spark):
    rng = np.random.default_rng(4)
    roles, texts = ["system", "user", "assistant", "tool", None, ""], ["Yes.", "No?", "And then", " \t\n", "", None, "Stop! \n", "é."]
    rows = []
    for conversation in range(120):
        for turn in range(int(rng.integers(1, 14)) if conversation else 300):
            role = roles[rng.choice(6, p=[0.1, 0.4, 0.4, 0.04, 0.03, 0.03])]
            text = texts[rng.integers(8)] if rng.random() < 0.4 else f"Turn {rng.integers(1000)}."
            rows.append((conversation, None if rng.random() < 0.05 else turn + int(rng.integers(2)), role, text, "x"))
    rows += [(None, 1, "user", "Left out.", "x"), (500, None, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string").repartition(5)
    found = {r.conv_id: tuple(r)[1:] for r in conversation_repair.repair_report(turns).collect()}
    assert len(found) == 121
    for key, group in itertools.groupby(sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]), lambda r: r[0]):
        one = sorted(((t is not None, t or 0, r if r is not None else " ", x if x is not None else " ") for _, t, r, x, _ in group))
        seen, judged = set(), []
        for _, _, role, text in one:
            end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
            fault = "blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated"
            judged.append((role, text, fault))
            seen.add((role, text))
        numbers = [t for known, t, _, _ in one if known]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        counts = [sum(f == name for _, _, f in judged) for name in ("blank", "duplicate", "truncated")]
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(judged))
        cost, edits, out = cheapest(judged)
        digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in out).encode()).hexdigest()
        assert found[key] == (gaps, *counts, illegal, cost, edits, digest)
    assert conversation_repair.repair_report(turns.where("false")).count() == 0


@pytest.fixture(scope="module")
def vectors():
    """Vectors of four labels around few centres, with equal ones, short ones and rows that take no part."""
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(9, 20))
    rows = [(k, [float(np.float32(x)) for x in centres[k % 9] + rng.normal(size=20) * 0.4], int(rng.integers(4)), "x") for k in range(400)]
    rows += [(k, rows[7][1], k % 3, "x") for k in range(400, 420)]
    odd = [float("nan"), float("inf"), None]
    rows += [(500 + k, [1.0, x], 1, "x") for k, x in enumerate(odd)] + [(510, None, 1, "x"), (520, [1.0], None, "x"), (None, [1.0], 1, "x")]
    return rows + [(530, [], 1, "x"), (540, [-3.0, 2.0], 2, "x"), (550, [0.0] * 20, 9, "x")]


@pytest.mark.parametrize("cells", [1 << 21, 300])
def test_hard_negatives(spark, vectors, monkeypatch, cells):
    monkeypatch.setattr(hard_negatives, "TABLE_CELLS", cells)
    monkeypatch.setattr(hard_negatives, "SLICE_BYTES", 40 * cells)
    data = spark.createDataFrame([*vectors, vectors[3]], "vec_id long, embedding array<float>, label int, rank string").repartition(3)
    found = sorted(map(tuple, hard_negatives.mine_hard_negatives(data, F.col("vec_id") % 10 == 0).collect()))
    known = [(k, v, label) for k, v, label, _ in vectors if None not in (k, v, label) and all(x is not None and np.isfinite(x) for x in v)]
    whole = {k: np.floor(256 * np.pad(np.array(v, float), (0, 20 - len(v)))).astype(int) for k, v, _ in known}
    expected = []
    for anchor, _, label in known:
        if anchor % 10:
            continue
        ranked = sorted((-int(whole[anchor] @ whole[k]), k, other) for k, _, other in known if k != anchor)
        for score, positive, _ in [r for r in ranked if r[2] == label][:5]:
            near = [r for r in ranked if r[2] != label and -80 * score <= -100 * r[0] <= -100 * score][:5]
            expected += [(anchor, positive, n + 1, k, -score, -s) for n, (s, k, _) in enumerate(near)]
    assert found == sorted(expected)
    assert hard_negatives.mine_hard_negatives(data.where("false"), F.lit(True)).count() == 0


def test_fingerprint_groups(spark, monkeypatch):
    rng = np.random.default_rng(9)
    words = ["".join(rng.choice(list("abcdeéÉXY"), rng.integers(1, 7))) for _ in range(300)]
    texts = [" ".join(rng.choice(words, n)) for n in (3, 40, 300, 20_000)]
    for _ in range(60):
        copy = texts[2].split()
        copy[rng.integers(len(copy))] = "changed"
        texts.append("\n ".join(copy))
    texts += [None, "", " \t", "one", "ONE  two", texts[1], texts[1].upper().replace("É", "é"), "a\x00b \x01 c d"]
    expected = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = [" ".join(found[k : k + 3]) for k in range(max(len(found) - 2, min(len(found), 1)))]
        hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        expected.append(sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)))
    group = list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.product(range(len(texts)), repeat=2):
            if (expected[a] ^ expected[b]).bit_count() <= 3:
                group[a] = group[b] = min(group[a], group[b])
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, fingerprint int").repartition(3)
    for file_rows, common in ((20_000, 10_000), (4, 1)):
        monkeypatch.setattr(simhash, "FILE_ROWS", file_rows)
        monkeypatch.setattr(simhash, "COMMON_COPIES", common)
        rows = simhash.fingerprint_groups(docs).withColumn("fingerprint", simhash.fingerprint_text(F.col("fingerprint"))).collect()
        assert sorted(map(tuple, rows)) == [(k, f"{expected[k]:016x}", group[k]) for k in range(len(texts))]
    assert simhash.fingerprint_groups(docs.where("false")).count() == 0


def test_fingerprints_are_filed_so_that_close_ones_meet():
    rng = np.random.default_rng(1)
    for count in (10, 10**5, 10**7, 10**10):
        masks = simhash.block_masks(count, 3)
        for _ in range(200):
            change = sum(1 << int(bit) for bit in rng.choice(64, 3, replace=False))
            assert any(mask & change == 0 for mask in masks)
        assert min(mask.bit_count() for mask in masks) >= np.log2(count) - 4
