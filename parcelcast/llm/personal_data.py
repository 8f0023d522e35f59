"""Personal data in text: fixed patterns and a span classifier trained without labels.

E-mail addresses, IP addresses, card and phone numbers with a country code follow fixed
patterns.  Other spans are only candidates: phone numbers without a country code,
bank accounts and access keys.  Four labelers vote on each candidate, by its exact
shape, a list of cue words, the characters around it and its variety.  Expectation
maximisation over the votes of the whole corpus estimates how reliable each labeler is, and
a logistic classifier learns the resulting probabilities from the spans' own features.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelcast.llm.wordblocks import text_function

#: Fixed patterns in the order of their kinds.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
KINDS = ("email", "ip", "card", "phone")
_NOT_SPACE = re.compile(r"(?<!\S)[^\s@]*+@\S*")

#: Candidates and the words that announce them.
CANDIDATES = {
    "local_phone": re.compile(r"(?<![\w+.-])\(?[0-9]{3,5}\)?[ ./-]?[0-9]{3,4}[ .-][0-9]{3,4}(?![\w-])"),
    "account": re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"),
    "access_key": re.compile(r"(?<![\w/+-])[A-Za-z0-9][\w/+-]{19,}+"),
}
CUES = {
    "local_phone": ("call", "cell", "fax", "mobile", "phone", "tel", "telephone"),
    "account": ("account", "bank", "iban", "konto"),
    "access_key": ("apikey", "bearer", "key", "passwd", "password", "secret", "token"),
}
N_LABELERS = 4
#: Votes: 0 against, 1 for, 2 none.  A candidate's code is its kind, votes and features.
_SIZES = (len(CANDIDATES), 3, 3, 3, 3, 4, 4, 4)
ACCEPT = 0.5


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _iban(text: str) -> bool:
    text = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of the fixed patterns, in order."""
    found = []
    if "@" in text:
        for word in _NOT_SPACE.finditer(text):  # no address holds white space
            found += [(m.start(), 0, m.end()) for m in EMAIL.finditer(text, *word.span())]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(p := part.lstrip("0")) < 4 and int(p or 0) < 256 for part in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found)


def _candidates(text: str) -> list[tuple[int, int, int, int]]:
    """(start, candidate number, end, code) outside the fixed spans."""
    taken, found = bytearray(len(text)), []
    for start, _, end in fixed_spans(text):
        taken[start:end] = bytes([1]) * (end - start)
    for number, (kind, pattern) in enumerate(CANDIDATES.items()):
        for m in pattern.finditer(text):
            start, end = m.span()
            span = m[0]
            digits = sum(map(str.isdigit, span))
            if not digits or taken.find(1, start, end) >= 0:
                continue
            variety = len(set(span)) / len(span)
            words = re.findall(r"[a-z]+", text[max(0, start - 40) : start].lower())[-3:]
            before, after = text[max(0, start - 2) : start], text[end : end + 1]
            shape = {
                "local_phone": lambda: 9 <= digits <= 11, "account": lambda: _iban(span),
                "access_key": lambda: 4 <= digits < len(span) and (span.isalnum() or "_" in span),
            }[kind]()
            votes = (
                int(shape),
                1 if any(w in CUES[kind] for w in words) else 2,
                1 if before.strip()[-1:] in tuple("=:\"'(") and before.strip() else 0 if before[-1:].isalnum() or after.isalnum() else 2,
                2 if kind != "access_key" else int(variety > 0.3 and digits >= 4),
            )
            features = (min(3, len(span) // 12), min(3, 4 * digits // len(span)), min(3, int(4 * variety)))
            taken[start:end] = bytes([1]) * (end - start)
            found.append((start, number, end, int(np.ravel_multi_index((number, *votes, *features), _SIZES))))
    return found


def _codes(texts: pa.Array) -> pa.Array:
    return pa.array([[c[3] for c in _candidates(t)] if t and re.search("[0-9]", t) else [] for t in texts.to_pylist()], pa.list_(pa.int32()))


@dataclass
class SpanModel:
    """Acceptance probability of each candidate code seen in the corpus."""

    accepted: dict[int, float] = field(default_factory=dict)


def _reliabilities(votes: np.ndarray, n: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Each vote pattern's probability of being personal data, by expectation maximisation.

    Labelers err independently given the truth; each starts out right in 8 of 10 votes."""
    prior, right = 0.5, np.full((2, N_LABELERS), 0.8)  # right[t]: share of right votes where the truth is t
    for _ in range(rounds):
        logs = [np.log(p) + sum(
            np.where(votes[:, i] == 2, 0.0, np.log(np.where(votes[:, i] == truth, right[truth, i], 1 - right[truth, i])))
            for i in range(N_LABELERS)) for truth, p in ((0, 1 - prior), (1, prior))]
        yes = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
        prior = (yes @ n + 1) / (n.sum() + 2)
        for truth, share in ((0, 1 - yes), (1, yes)):
            for i in range(N_LABELERS):
                voted = share * n * (votes[:, i] != 2)
                # Eight of ten votes are added, so that a silent labeler keeps its start.
                right[truth, i] = (voted[votes[:, i] == truth].sum() + 8) / (voted.sum() + 10)
    return yes


def fit_spans(docs: DataFrame, text_col: str = "text") -> SpanModel:
    """Learn from all candidates of all texts.  Only counts of equal codes leave the
    executors; there are fewer of them than possible codes, whatever the corpus."""
    counts = docs.select(F.explode(text_function(_codes, "array<int>")(text_col)).alias("code")).groupBy("code").count().orderBy("code").collect()
    if not counts:
        return SpanModel()
    codes, n = np.array([r["code"] for r in counts]), np.array([r["count"] for r in counts], dtype=float)
    parts = np.stack(np.unravel_index(codes, _SIZES), axis=1)
    target = np.zeros(len(codes))
    for kind in np.unique(parts[:, 0]):
        own = parts[:, 0] == kind
        target[own] = _reliabilities(parts[own, 1 : 1 + N_LABELERS], n[own])
    # One column for every value of every part; weighted logistic regression by gradient steps.
    x = np.concatenate([np.eye(size)[parts[:, i]] for i, size in enumerate(_SIZES)], axis=1)
    w, share = np.zeros(x.shape[1]), n / n.sum()
    for _ in range(2000):
        w += 2.0 * (x.T @ (share * (target - 1 / (1 + np.exp(-x @ w)))) - 1e-4 * w)
    return SpanModel(dict(zip(codes.tolist(), (1 / (1 + np.exp(-x @ w))).tolist())))


def find_personal_data(docs: DataFrame, model: SpanModel, text_col: str = "text") -> DataFrame:
    """`docs` with a column `personal`, a struct of spans (kind, start, end in
    characters, end exclusive, in order) and masked (the text with each span's kind in
    its place, as [EMAIL]).

    Spans of the fixed patterns always stay; a candidate is added if the model accepts
    it.  NULL texts have no spans and stay NULL.  An existing column `personal` is
    replaced.
    """
    names = [*KINDS, *CANDIDATES]

    def run(texts: pa.Array) -> pa.Array:
        spans, masked = [], []
        for text in texts.to_pylist():
            found = []
            if text and re.search("[0-9@]", text):
                found = fixed_spans(text) + [
                    (a, len(KINDS) + kind, b) for a, kind, b, code in _candidates(text) if model.accepted.get(code, 0) >= ACCEPT]
                found.sort()
            spans.append([{"kind": names[k], "start": a, "end": b} for a, k, b in found])
            if found:
                parts, at = [], 0
                for a, k, b in found:
                    if a >= at:
                        parts += [text[at:a], f"[{names[k].upper()}]"]
                    at = max(at, b)
                text = "".join([*parts, text[at:]])
            masked.append(text)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.StructArray.from_arrays([pa.array(spans, kind), pa.array(masked, pa.string())], ["spans", "masked"])

    return docs.withColumn("personal", text_function(run, "spans array<struct<kind: string, start: int, end: int>>, masked string")(text_col))
