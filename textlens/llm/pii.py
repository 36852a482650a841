"""Personal data in texts: patterns, widened by a character-level tagger.

E-mail addresses, IPv4 addresses, payment cards and phone numbers that follow
their written form exactly are found by patterns. The spans so found also label a
sample on which a bidirectional LSTM with CRF transitions is trained, in numpy. Copies
of the sample write them in looser ways, such as `10[.]0[.]0[.]1` or a phone number
without its plus sign, or put a date or an order number in their place. The tagger
reads every stretch of text with a digit or an at sign and adds the spans that the
patterns miss, if their digits can be what it takes them for. Long stretches are tagged in overlapping windows,
whose scores are joined before one best path is chosen for the whole stretch.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

KINDS = ("email", "ip", "card", "phone")
MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

SAMPLE_ROWS = 4_000
"""Texts with a digit or an at sign that the tagger is trained on, at most."""
HIDDEN, WINDOW, OVERLAP, MARGIN = 12, 96, 32, 12
LOOSE_COPIES = 3
"""Copies of each training text in which spans are written in looser ways."""
MIN_SCORE = 0.5
"""Mean share of the tags of an added span in the tag layer's scores, at least."""
_SYMBOLS = " .-+@()_%:/,;'\"=#*$&|!?"
SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("first", IntegerType()), StructField("last", IntegerType())]))

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _mail_spans(text: str) -> Iterator[Span]:
    """E-mail addresses, each found from its at sign outwards, in time proportional to the text."""
    done = 0
    for domain in MAIL_DOMAIN.finditer(text):
        first = domain.start()
        while first > done and text[first - 1] in MAILBOX:
            first -= 1
        if first < domain.start():
            yield "email", first, domain.end()
            done = domain.end()


def _is_address(match: str) -> bool:
    parts = [part.lstrip("0") or "0" for part in match.split(".")]
    return all(len(part) < 4 and int(part) <= 255 for part in parts)


def pattern_spans(text: str, check_cards: bool = True) -> list[Span]:
    """`(kind, start, end)` in code points, by kind, then start; matches that fail a check are dropped.

    Without `check_cards`, numbers written like a card's count whatever their check digit.
    """
    out: list[Span] = []
    if "@" in text:
        out += _mail_spans(text)
    out += [("ip", *m.span()) for m in ADDRESS.finditer(text) if _is_address(m[0])]
    for m in CARD.finditer(text):
        digits = re.sub(r"[\x20-]", "", m[0])
        if 13 <= len(digits) <= 19 and (not check_cards or passes_luhn(digits)):
            out.append(("card", *m.span()))
    if "+" in text:
        out += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return out


def is_plausible(kind: str, found: str) -> bool:
    """Whether a loosely written span can be of its kind: its digits, or the address without its blanks."""
    digits = re.sub("[^0-9]", "", found)
    if kind == "email":
        return any(True for _ in _mail_spans(re.sub(r"\s", "", found)))
    if kind == "ip":
        parts = re.findall("[0-9]+", found)
        return len(parts) == 4 and _is_address(".".join(parts))
    if kind == "card":
        return 13 <= len(digits) <= 19 and passes_luhn(digits)
    return 9 <= len(digits) <= 15


def loose_form(kind: str, found: str, rng: np.random.Generator) -> str:
    """Another way in which people write an address or number that a pattern found."""
    pick = lambda *forms: forms[rng.integers(len(forms))]
    if kind == "email":
        name, host = found.split("@", 1)
        return pick(f"{name} @ {host}", f"{name} @{host}", f"{name}@ {host}", f"{name} @ {host.replace('.', ' . ')}")
    if kind == "ip":
        return found.replace(".", pick("[.]", "(.)", " . ", ". "))
    digits = re.sub("[^0-9]", "", found)
    if kind == "card":
        return pick(".", "/", "_", "  ", " - ").join(digits[k : k + 4] for k in range(0, len(digits), 4))
    country, area, first, last = digits[:-10], digits[-10:-7], digits[-7:-4], digits[-4:]
    return pick(
        f"({area}) {first}-{last}", f"{area}-{first}-{last}", f"{area}.{first}.{last}", f"{area} {first} {last}",
        f"00{country} {area} {first} {last}", f"+{country}.{area}.{first}.{last}", f"+{country}/{area}/{first}{last}",
    )


def look_alike(rng: np.random.Generator) -> str:
    """A number that is no personal data: a date, a time, a sum, a version, a reference."""
    a, b, c = (int(x) for x in rng.integers((1, 1, 1000), (13, 29, 999_999)))
    forms = (f"20{b:02}-{a:02}-{b:02}", f"{b:02}.{a:02}.20{b:02}", f"{b:02}/{a:02}/20{b:02} {a:02}:{b:02}", f"20{b:02}-{a:02}-{b:02}T{a:02}:{b:02}:{b:02}",
             f"{a},{c % 900 + 100},{b + 100}.{b:02}", f"{a}.{b}", f"v{a}.{b}.{a}", f"#{c}", f"{c}{c}", f"{c}-{b}", f"{a} {b} {c}", f"@{a}", f"{b} @ {a}.{b:02}")
    return forms[rng.integers(len(forms))]


def rewrite_spans(part: str, spans: list[Span], rng: np.random.Generator) -> tuple[str, list[Span]]:
    """The text with each span written loosely or, one time in three, replaced by a look-alike, and its new spans."""
    out, new, done = "", [], 0
    for kind, a, b in sorted(spans, key=lambda s: s[1]):
        if a < done:
            continue
        out += part[done:a]
        if rng.random() < 1 / 3:
            out += look_alike(rng)
        else:
            loose = loose_form(kind, part[a:b], rng)
            new.append((kind, len(out), len(out) + len(loose)))
            out += loose
        done = b
    return out + part[done:], new


def _codes(text: str) -> np.ndarray:
    """Character classes: digits, letters by case, white space, each usual symbol, the rest."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return _TABLE[np.minimum(points, 0x80)]


_TABLE = np.full(0x81, 1, np.int64)
for _k, _range in enumerate(("09", "az", "AZ")):
    _TABLE[ord(_range[0]) : ord(_range[1]) + 1] = 2 + _k
_TABLE[[9, 10, 11, 12, 13]] = 5
for _k, _c in enumerate(_SYMBOLS):
    _TABLE[ord(_c)] = 6 + _k
N_CODES = 6 + len(_SYMBOLS)
N_TAGS = 1 + 2 * len(KINDS)  # none, then first and later characters of each kind


def stretches(text: str) -> list[tuple[int, int]]:
    """The parts of a text within `MARGIN` characters of a digit or an at sign.

    No kind of span lies wholly outside them, so nothing is lost.
    """
    out: list[tuple[int, int]] = []
    for m in re.finditer(r"[0-9@]+", text):
        first, last = max(0, m.start() - MARGIN), min(len(text), m.end() + MARGIN)
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], last)
        else:
            out.append((first, last))
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Tagger:
    """Weights of the two LSTM directions, the tag layer and the CRF transitions."""

    weights: dict[str, np.ndarray]

    @classmethod
    def start(cls, seed: int = 5) -> Tagger:
        rng = np.random.default_rng(seed)
        shape = {"o": (2 * HIDDEN, N_TAGS), "ob": (N_TAGS,), "t": (N_TAGS, N_TAGS)}
        for side in "fb":
            shape |= {side + "x": (N_CODES, 4 * HIDDEN), side + "h": (HIDDEN, 4 * HIDDEN)}
        weights = {k: rng.normal(0, 0.2, s) for k, s in shape.items()}
        for side in "fb":
            weights[side + "x"][:, HIDDEN : 2 * HIDDEN] += 1.0  # remember at first
        return cls(weights)

    def _run(self, codes: np.ndarray, side: str, keep: list | None = None) -> np.ndarray:
        """Hidden states (batch, time, hidden) in one direction; code 0 is padding and resets the state."""
        wx, wh = self.weights[side + "x"], self.weights[side + "h"]
        batch, time = codes.shape
        h, c, out = np.zeros((batch, HIDDEN)), np.zeros((batch, HIDDEN)), np.zeros((batch, time, HIDDEN))
        for t in range(time) if side == "f" else range(time - 1, -1, -1):
            gates = wx[codes[:, t]] + h @ wh
            i, f, o = (_sigmoid(gates[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
            g = np.tanh(gates[:, 3 * HIDDEN :])
            live = (codes[:, t] > 0)[:, None]
            new = (f * c + i * g) * live
            if keep is not None:
                keep.append((t, h, c, i, f, o, g, new, live))
            c = new
            h = o * np.tanh(c) * live
            out[:, t] = h
        return out

    def emissions(self, codes: np.ndarray) -> np.ndarray:
        states = np.concatenate((self._run(codes, "f"), self._run(codes, "b")), axis=2)
        return states @ self.weights["o"] + self.weights["ob"]

    def gradient(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tags and its gradient."""
        w, steps = self.weights, {"f": [], "b": []}
        states = np.concatenate((self._run(codes, "f", steps["f"]), self._run(codes, "b", steps["b"])), axis=2)
        scores = states @ w["o"] + w["ob"]
        loss, d_scores, d_t = _crf_gradient(scores, w["t"], tags, codes > 0)
        grad = {"o": np.einsum("bth,btk->hk", states, d_scores), "ob": d_scores.sum((0, 1)), "t": d_t}
        d_states = d_scores @ w["o"].T
        for n, side in enumerate("fb"):
            wh, d_out = w[side + "h"], d_states[:, :, n * HIDDEN : (n + 1) * HIDDEN]
            gx, gh = np.zeros_like(w[side + "x"]), np.zeros_like(wh)
            dh, dc = np.zeros_like(d_out[:, 0]), np.zeros_like(d_out[:, 0])
            for t, h, c, i, f, o, g, new, live in reversed(steps[side]):
                dh = (dh + d_out[:, t]) * live
                tanh = np.tanh(new)
                dc = (dc + dh * o * (1 - tanh**2)) * live
                d = np.concatenate((dc * g * i * (1 - i), dc * c * f * (1 - f), dh * tanh * o * (1 - o), dc * i * (1 - g**2)), axis=1)
                np.add.at(gx, codes[:, t], d)
                gh += h.T @ d
                dh, dc = d @ wh.T, dc * f
            grad[side + "x"], grad[side + "h"] = gx, gh
        return loss, grad

    def fit(self, codes: np.ndarray, tags: np.ndarray, *, steps: int = 240, rate: float = 0.03, seed: int = 6) -> None:
        """Adam on batches of 48 windows."""
        rng = np.random.default_rng(seed)
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(codes), 48)
            time = int((codes[rows] > 0).sum(1).max())
            _, grad = self.gradient(codes[rows, :time], tags[rows, :time])
            norm = np.sqrt(sum(float((g**2).sum()) for g in grad.values()))
            for k, g in grad.items():
                g = g * min(1.0, 5.0 / (norm + 1e-9))
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                size = rate * (1 - step / (steps + 1))
                self.weights[k] -= size * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)

    def stretch_scores(self, parts: list[np.ndarray]) -> list[np.ndarray]:
        """Tag scores of each stretch; where windows overlap, the one whose edge is farther counts."""
        windows = [(k, a) for k, p in enumerate(parts) for a in range(0, max(len(p) - OVERLAP, 1), WINDOW - OVERLAP)]
        out = [np.zeros((len(p), N_TAGS)) for p in parts]
        for low in range(0, len(windows), 2048):
            some = windows[low : low + 2048]
            codes = np.zeros((len(some), WINDOW), np.int64)
            for row, (k, a) in enumerate(some):
                piece = parts[k][a : a + WINDOW]
                codes[row, : len(piece)] = piece
            scores = self.emissions(codes)
            for row, (k, a) in enumerate(some):
                first = a + OVERLAP // 2 if a else 0
                last = min(a + WINDOW, len(parts[k]))
                out[k][first:last] = scores[row, first - a : last - a]
        return out

    def spans(self, text: str, part: tuple[int, int], scores: np.ndarray) -> list[Span]:
        """Spans on the best path through a stretch, with a mean share of `MIN_SCORE` or more."""
        path = _best_path(scores, self.weights["t"])
        sure = np.exp(scores - scores.max(1, keepdims=True))
        sure = (sure / sure.sum(1, keepdims=True))[np.arange(len(path)), path]
        out, k = [], 0
        while k < len(path):
            tag, first = path[k], k
            k += 1
            if tag % 2 == 1:
                while k < len(path) and path[k] == tag + 1:
                    k += 1
                if sure[first:k].mean() >= MIN_SCORE:
                    out.append((KINDS[tag // 2], part[0] + first, part[0] + k))
        return out


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def _crf_gradient(scores: np.ndarray, moves: np.ndarray, tags: np.ndarray, live: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Loss and gradients of a linear-chain CRF by the forward-backward algorithm."""
    batch, time, _ = scores.shape
    before, after = np.zeros_like(scores), np.zeros_like(scores)
    before[:, 0] = scores[:, 0]
    for t in range(1, time):
        step = _log_sum(before[:, t - 1][:, :, None] + moves, 1) + scores[:, t]
        before[:, t] = np.where(live[:, t, None], step, before[:, t - 1])
    for t in range(time - 2, -1, -1):
        step = _log_sum(moves + (scores[:, t + 1] + after[:, t + 1])[:, None, :], 2)
        after[:, t] = np.where(live[:, t + 1, None], step, after[:, t + 1])
    total = _log_sum(before[:, -1], 1)
    rows = np.arange(batch)
    expected = np.exp(before + after - total[:, None, None]) * live[:, :, None]
    gold = (scores[rows[:, None], np.arange(time), tags] * live).sum()
    d_moves = np.zeros_like(moves)
    for t in range(1, time):
        pair = before[:, t - 1][:, :, None] + moves + (scores[:, t] + after[:, t])[:, None, :] - total[:, None, None]
        d_moves += (np.exp(np.minimum(pair, 0)) * live[:, t, None, None]).sum(0)
        np.add.at(d_moves, (tags[live[:, t], t - 1], tags[live[:, t], t]), -1.0)
        gold += moves[tags[live[:, t], t - 1], tags[live[:, t], t]].sum()
    expected[rows[:, None], np.arange(time), tags] -= live
    return float(total.sum() - gold) / batch, expected / batch, d_moves / batch


def _best_path(scores: np.ndarray, moves: np.ndarray) -> list[int]:
    best, back = scores[0], []
    for row in scores[1:]:
        total = best[:, None] + moves
        back.append(total.argmax(0))
        best = total.max(0) + row
    path = [int(best.argmax())]
    for step in reversed(back):
        path.append(int(step[path[-1]]))
    return path[::-1]


def fit_tagger(docs: DataFrame) -> Tagger | None:
    """A tagger trained on the pattern spans of at most `SAMPLE_ROWS` texts, chosen by a hash of the text.

    None if no text of the sample has a span.
    """
    some = docs.where(F.col("text").rlike("[0-9@]"))
    some = some.select(F.xxhash64("text").alias("h"), F.col("text"))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for h, text in zip(batch.column("h").to_pylist(), batch.column("text").to_pylist()):
                found = pattern_spans(text, check_cards=False)
                for n, (a, b) in enumerate(stretches(text)[:4]):
                    b = min(b, a + WINDOW)
                    marks = [(k, max(s, a) - a, min(e, b) - a) for k, s, e in found if s < b and e > a]
                    rows.append((h, n, text[a:b], "".join(f"{KINDS.index(k)}:{s}:{e};" for k, s, e in marks)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.string(), pa.string()))] if rows
                else [pa.array([], t) for t in (pa.int64(), pa.int32(), pa.string(), pa.string())],
                ["h", "n", "part", "spans"],
            )

    rows = some.mapInArrow(windows, "h long, n int, part string, spans string").dropDuplicates(["part"])
    rows = rows.orderBy("h", "n", "part").limit(SAMPLE_ROWS).collect()
    if not any(r["spans"] for r in rows):
        return None
    examples = []
    for r in rows:
        spans = [(KINDS[int(k)], int(a), int(b)) for k, a, b in (s.split(":") for s in r["spans"].split(";") if s)]
        examples.append((r["part"], spans))
    rng = np.random.default_rng(7)
    # Spans that a window may have cut are left out of the loose copies.
    whole = [(part, spans) for part, spans in examples if spans and all(0 < a and b < len(part) for _, a, b in spans)]
    examples += [rewrite_spans(part, spans, rng) for part, spans in whole for _ in range(LOOSE_COPIES)]
    codes, tags = np.zeros((len(examples), WINDOW), np.int64), np.zeros((len(examples), WINDOW), np.int64)
    for k, (part, spans) in enumerate(examples):
        codes[k, : min(len(part), WINDOW)] = _codes(part[:WINDOW])
        for kind, a, b in (s for s in spans if s[1] < WINDOW):
            tags[k, a:b] = 2 + 2 * KINDS.index(kind)
            tags[k, a : a + 1] = 1 + 2 * KINDS.index(kind)
    tagger = Tagger.start()
    tagger.fit(codes, tags)
    return tagger


def find_spans(texts: list[str], tagger: Tagger | None) -> list[tuple[list[Span], list[Span]]]:
    """Per text the pattern spans and the spans that the tagger adds; added ones overlap no other."""
    base = [pattern_spans(t) if t else [] for t in texts]
    out: list[tuple[list[Span], list[Span]]] = [(b, []) for b in base]
    if tagger is None:
        return out
    parts = []
    for k, text in enumerate(texts):
        for part in stretches(text or ""):
            # A stretch whose digits and at signs all lie in pattern spans can add nothing.
            rest = list(text[part[0] : part[1]])
            for _, a, b in base[k]:
                if a < part[1] and b > part[0]:
                    rest[max(a, part[0]) - part[0] : b - part[0]] = " " * (min(b, part[1]) - max(a, part[0]))
            if re.search("[0-9@]", "".join(rest)):
                parts.append((k, part))
    scores = tagger.stretch_scores([_codes(texts[k][a:b]) for k, (a, b) in parts])
    for (k, part), score in zip(parts, scores):
        for span in tagger.spans(texts[k], part, score):
            if not any(span[1] < b and span[2] > a for _, a, b in base[k]) and is_plausible(span[0], texts[k][span[1] : span[2]]):
                out[k][1].append(span)
    return out


def tag_personal_data(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """All columns of `docs` with `pattern_spans` and `added_spans`, arrays of (kind, first, last).

    Offsets are code points of `text`, `last` exclusive. Null and empty texts have
    no spans. Columns of the two new names are replaced.
    """
    docs = docs.drop("pattern_spans", "added_spans")
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("first", pa.int32()), ("last", pa.int32())]))

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = find_spans(batch.column("text").to_pylist(), shared.value)
            columns = [pa.array([[dict(zip(("kind", "first", "last"), s)) for s in row[k]] for row in found], kind) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "pattern_spans", "added_spans"])

    schema = StructType([*docs.schema.fields, StructField("pattern_spans", SPANS), StructField("added_spans", SPANS)])
    return docs.mapInArrow(tag, schema)


def redact(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """`docs` with each found span of `text` replaced by its kind in angle brackets, such as `<email>`."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for k, found in enumerate(find_spans(texts, shared.value)):
                done, out = 0, []
                for kind, a, b in sorted(found[0] + found[1], key=lambda s: (s[1], -s[2])):
                    if b > done:
                        out += [texts[k][done : max(a, done)], f"<{kind}>"]
                        done = b
                if out:
                    texts[k] = "".join(out) + texts[k][done:]
            column = batch.schema.get_field_index("text")
            yield batch.set_column(column, batch.schema.field(column), pa.array(texts, batch.schema.field(column).type))

    return docs.mapInArrow(clean, docs.schema)
