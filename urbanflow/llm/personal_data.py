"""Personal data in texts: fixed patterns, and a classifier that learns from labelers that disagree.

Four patterns find e-mail addresses, IP addresses, payment cards and phone
numbers in their usual forms.  Other spans may be personal too: numbers that run
into each other, veiled addresses, names.  Nobody has labelled them, so three
labelers vote: one on a span's form, one by word lists, one by the words around.
Expectation-maximisation finds out how far each can be trusted from how often
they agree, and a logistic classifier is trained on the resulting probabilities.

Votes and features have few values each, so all spans of a corpus come down to
a table of some hundred signatures with counts.  Only that table is collected.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Report order of the fixed kinds where spans start together; learnt kinds follow by name.
KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A run of digits that gives no match from its start gives none from a later digit, so runs are tried once.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
_DIGITS = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Spans that may be personal, by kind.
CANDIDATES = {
    "likely_phone": re.compile(r"(?<![0-9])(?:\+?[0-9]{1,3}[ .-]?)?\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])"),
    "likely_card": re.compile(r"(?<![0-9])(?:[0-9]{14,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])"),
    "likely_email": re.compile(r"\b[\w.+-]{2,40} ?[\[(]at[\])] ?[\w-]{2,40}(?: ?[\[(]dot[\])] ?|\.)[a-z]{2,10}\b", re.I),
    "likely_name": re.compile(r"\b(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Señor|Señora)\.? [A-Z]\w+(?: [A-Z]\w+)?"
                              r"|\b(?i:my name is|signed by|contact:?) [A-Z]\w+ [A-Z]\w+"),
}
FIRST_NAMES = frozenset((
    "james", "mary", "john", "patricia", "robert", "jennifer", "michael", "linda", "david", "elizabeth",
    "maria", "jose", "carlos", "ana", "pierre", "marie", "jean", "claire", "hans", "anna", "peter", "ursula"))
MAIL_HOSTS = frozenset(("gmail", "yahoo", "outlook", "hotmail", "proton", "example", "mail"))
CUES = re.compile(r"\b(?:phone|tel|telephone|mobile|call|fax|card|visa|account|payment|e-?mail|contact|write|"
                  r"name|signed|regards|address|teléfono|téléphone|telefon|correo|courriel)\b", re.I)
COUNTER_CUES = re.compile(r"\b(?:page|isbn|issn|version|total|price|figure|order|article|serial|part|model)\b", re.I)


def luhn(digits: str) -> bool:
    """The check of payment card numbers."""
    twice = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (twice + sum(int(d) for d in digits[-1::-2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def fixed_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) of the fixed patterns, by start and kind."""
    found, done = [], 0
    at = text.find("@")
    while at >= 0:
        if at >= done and (m := _DOMAIN.match(text, at)):
            start = at
            while start > done and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                found.append(("email", start, m.end()))
                done = m.end()
        at = text.find("@", at + 1)
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            found.append(("ip", *m.span()))
    for m in _DIGITS.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def votes(text: str, kind: str, start: int, end: int) -> tuple[int, int, int]:
    """What the labelers say of a span by form, word list and surroundings: 1 personal, -1 not, 0 nothing."""
    span = text[start:end]
    digits, words = _digits(span), re.findall(r"[^\W\d_]+", span.lower())
    if kind == "likely_card":
        form = 1 if luhn(digits) else -1
        listed = 1 if form > 0 and digits[0] in "3456" else -1  # issuers give out no number that fails the check
    elif kind == "likely_phone":
        form = 1 if span[0] in "+(" or "(" in span else 0
        listed = -1 if digits[-10] in "01" else 1  # area codes don't start so
    else:
        form = 1 if kind == "likely_email" else 0
        listed = 1 if (FIRST_NAMES if kind == "likely_name" else MAIL_HOSTS) & set(words) else 0
    before = text[max(0, start - 40):start]
    near = 1 if CUES.search(before) else -1 if COUNTER_CUES.search(before) else 0
    return form, listed, near


def candidates(text: str) -> list[tuple[str, int, int, str]]:
    """All spans: fixed ones with an empty signature, and others that overlap none with their votes."""
    fixed = fixed_spans(text)
    taken, found = [(a, b) for _, a, b in fixed], []
    for kind, pattern in CANDIDATES.items():
        for m in pattern.finditer(text):
            a, b = m.span()
            if not any(a < d and c < b for c, d in taken):
                taken.append((a, b))
                company = int(any(abs(a - c) < 120 for c, _ in taken[:len(fixed)]))
                found.append((kind, a, b, " ".join(map(str, (kind, *votes(text, kind, a, b), company)))))
    return [(*s, "") for s in fixed] + found


SPANS = "array<struct<kind: string, start: int, end: int, signature: string>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                             ("signature", pa.string())]))


def with_candidates(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the array ``spans``; null and empty texts have none."""
    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        names = ("kind", "start", "end", "signature")
        return pa.array([[dict(zip(names, s)) for s in candidates(t.as_py() or "")] for t in texts], type=_SPANS)

    return docs.withColumn("spans", spans(F.col(f"`{text}`")))


@dataclass
class Reliabilities:
    """How often each labeler votes 1 and -1 on personal spans (row 1) and on others (row 0)."""

    prior: float
    says: np.ndarray  # [labeler, personal, vote + 1]

    def probability(self, ballots: np.ndarray) -> np.ndarray:
        """Of being personal, for rows of votes."""
        logs = np.log([1 - self.prior, self.prior]) + sum(
            np.log(self.says[k][:, ballots[:, k] + 1]).T for k in range(ballots.shape[1]))
        return 1 / (1 + np.exp(np.clip(logs[:, 0] - logs[:, 1], -50, 50)))


def estimate(ballots: np.ndarray, counts: np.ndarray, rounds: int = 50) -> Reliabilities:
    """Expectation-maximisation over distinct rows of votes; labelers are first taken to be mostly right."""
    first = np.array([[0.3, 0.5, 0.2], [0.1, 0.4, 0.5]])
    found = Reliabilities(0.5, np.repeat(first[None], ballots.shape[1], axis=0))
    for _ in range(rounds if len(ballots) else 0):
        p = found.probability(ballots)
        weight = np.stack(((1 - p) * counts, p * counts))
        # A few made-up votes for the first guess keep every probability above zero.
        says = np.stack([np.stack([weight[:, ballots[:, k] == v].sum(axis=1) for v in (-1, 0, 1)], axis=1)
                         for k in range(ballots.shape[1])]) + 5 * first
        found = Reliabilities(float(np.clip(weight[1].sum() / counts.sum(), 0.02, 0.98)),
                              says / says.sum(axis=2, keepdims=True))
    return found


def _features(signatures: list[str]) -> np.ndarray:
    """A constant, the kind, each vote, and whether fixed personal data is near."""
    kinds, rows = list(CANDIDATES), []
    for s in signatures:
        kind, *rest = s.split(" ")
        *said, company = map(int, rest)
        rows.append([1, *(kind == k for k in kinds), *(v == x for v in said for x in (-1, 1)), company])
    return np.array(rows, float).reshape(len(rows), -1)


def personal_signatures(spans: DataFrame) -> list[str]:
    """Signatures that the trained classifier takes for personal data (``spans``: the column of ``with_candidates``)."""
    table = (spans.select(F.explode("spans").alias("s")).where("s.signature != ''")
             .groupBy("s.signature").agg(F.count(F.lit(1)).alias("n")).orderBy("signature").collect())
    if not table:
        return []
    signatures, counts = [r[0] for r in table], np.array([r[1] for r in table], float)
    ballots = np.array([[int(v) for v in s.split(" ")[1:-1]] for s in signatures])
    target = estimate(ballots, counts).probability(ballots)
    x, weight = _features(signatures), counts / counts.sum()
    slopes = np.zeros(x.shape[1])
    for _ in range(100):  # Newton's method with a small penalty
        p = 1 / (1 + np.exp(-x @ slopes))
        gradient = x.T @ (weight * (target - p)) - 1e-3 * slopes
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(slopes))
        slopes += np.clip(np.linalg.solve(curve, gradient), -2, 2)
    chosen = 1 / (1 + np.exp(-x @ slopes)) >= 0.5
    return [s for s, yes in zip(signatures, chosen) if yes]


def with_personal_data(found: DataFrame) -> DataFrame:
    """``found`` with only those ``spans`` that are of a fixed kind or that the classifier takes for personal.

    ``found`` comes from ``with_candidates`` and is read twice: checkpoint it first.
    """
    chosen = ["", *personal_signatures(found)]
    order: Column = F.filter("spans", lambda s: s["signature"].isin(*chosen))
    return found.withColumn("spans", F.array_sort(
        order, lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(0)))
