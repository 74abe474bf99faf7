"""Secrets in texts: fixed patterns, and passwords judged by how many guesses they cost.

Three patterns find secrets by their form.  Values that stand where a
credential is expected but have no fixed form are judged by the number of
guesses that an attacker needs who tries words, dates, repeats and keyboard
walks before anything else.  The cheapest way to put the value together from
such parts is found by dynamic programming.  Cheap values are placeholders,
dear ones are reported.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from math import log10

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Report order of the kinds where spans start together.
KINDS = ("assign", "access", "hex", "password")
#: log10 of the guesses from which a credential's value is reported.
MIN_COST = 8.0

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Places where a credential is expected, with values of any characters.
CREDENTIAL = re.compile(
    r"""(?:password|passwd|passphrase|passcode|pwd|secret|token|api[_-]?key)["']?\x20*[:=]\x20*"""
    r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"',;]+))""", re.ASCII | re.IGNORECASE)
_CUES = ("passw", "passp", "passc", "pwd", "secret", "token", "apikey", "api_key", "api-key")

#: The commonest parts of passwords and placeholders, commonest first.
COMMON_WORDS = (
    "password", "admin", "welcome", "letmein", "monkey", "dragon", "master", "login", "princess",
    "sunshine", "football", "baseball", "shadow", "superman", "iloveyou", "hello", "freedom",
    "whatever", "trustno", "secret", "summer", "winter", "spring", "autumn", "batman", "hunter",
    "pass", "user", "root", "test", "guest", "demo", "example", "sample", "changeme", "change",
    "default", "your", "here", "my", "the", "token", "key", "api", "value", "string", "none",
    "null", "true", "false", "required", "optional", "placeholder", "redacted", "hidden", "env",
    "config", "settings", "database", "server", "love", "magic", "qwerty", "ninja", "jordan",
    "michael", "jennifer", "charlie", "thomas", "daniel", "andrew", "joshua", "ashley", "george")
_LEET = str.maketrans("013457@$!", "oleastasi")
_ROWS = ("`1234567890-=", " qwertyuiop[]\\", " asdfghjkl;'", " zxcvbnm,./")
_KEY = {c: (x, y) for y, row in enumerate(_ROWS) for x, c in enumerate(row) if c != " "}
_DATE = re.compile(r"(?:19|20)\d\d(?:([-/.]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01]))?"
                   r"|(?:0[1-9]|[12]\d|3[01])([-/.]?)(?:0[1-9]|1[0-2])\2(?:(?:19|20)\d\d|\d\d)")


def _touch(a: str, b: str) -> bool:
    """Whether two keys are different neighbours on the keyboard."""
    p, q = _KEY.get(a), _KEY.get(b)
    return bool(p and q and p != q and abs(p[0] - q[0]) <= 1 and abs(p[1] - q[1]) <= 1)


def _runs(value: str, goes_on) -> list[tuple[int, int]]:
    """Longest runs of three or more characters in which each follows from the last."""
    runs, start = [], 0
    for i in range(1, len(value) + 1):
        if i == len(value) or not goes_on(value[i - 1], value[i]):
            if i - start >= 3:
                runs.append((start, i))
            start = i
    return runs


def parts(value: str, ranks: dict[str, int], longest_word: int) -> list[tuple[int, int, float]]:
    """Guessable parts of ``value``: start, end and log10 of the guesses each one costs."""
    lower = value.lower() if value.isascii() else "".join(c.lower() if c.isascii() else c for c in value)
    plain, found = lower.translate(_LEET), []
    for i in range(len(value)):
        for j in range(i + 2, min(len(value), i + longest_word) + 1):
            if rank := ranks.get(lower[i:j]) or ranks.get(plain[i:j]):
                turns = (lower[i:j] not in ranks) + (value[i:j] != lower[i:j])  # spelt in digits, or capitals
                found.append((i, j, log10(rank + 1) + turns * log10(4)))
        if value[i].isdigit() and (m := _DATE.match(value, i)):
            found.append((i, m.end(), log10(120 if m.end() - i == 4 else 120 * 365 * 4)))
    found += [(a, b, log10(95 * (b - a))) for a, b in _runs(lower, str.__eq__)]
    found += [(a, b, log10(94 * 4 * (b - a))) for a, b in _runs(lower, _touch)]
    return found


def _any_character(c: str) -> float:
    return log10(10 if c.isdigit() else 26 if c.isalpha() and c.isascii() else 33 if c.isascii() else 1000)


class GuessCost:
    """Costs of values, given words from the commonest to the rarest."""

    def __init__(self, words: Sequence[str] = COMMON_WORDS) -> None:
        self.ranks = {w: i for i, w in reversed(list(enumerate(words, 1)))}
        self.longest = max(map(len, words), default=0)

    def __call__(self, value: str) -> float:
        """log10 of the guesses for the cheapest way to put ``value`` together."""
        ending: dict[int, list[tuple[int, float]]] = {}
        for start, end, cost in parts(value, self.ranks, self.longest):
            ending.setdefault(end, []).append((start, cost))
        best = [0.0]
        for i, c in enumerate(value, 1):
            best.append(min([best[i - 1] + _any_character(c),
                             *(best[start] + cost for start, cost in ending.get(i, ()))]))
        return best[-1]


def secrets_of(text: str | None, cost_of: GuessCost, min_cost: float = MIN_COST) -> list[tuple[str, int, int, float | None]]:
    """Spans (kind, start, end, cost) in code points by start, then kind; cost only where a value is judged."""
    text = text or ""
    spans: list[tuple[str, int, int, float | None]] = []
    lower = text.lower()
    if any(cue in lower for cue in _CUES):
        spans += [("assign", *m.span(), cost_of(m[2])) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
        for m in CREDENTIAL.finditer(text):
            k = m.lastindex
            if (cost := cost_of(m[k])) >= min_cost:
                spans.append(("password", *m.span(k), cost))
    spans += [("access", *m.span(), None) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span(), None) for m in HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


SPANS = "array<struct<kind: string, start: int, end: int, cost: double>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                             ("cost", pa.float64())]))


def with_secrets(docs: DataFrame, text: str = "text", words: Sequence[str] = COMMON_WORDS,
                 min_cost: float = MIN_COST) -> DataFrame:
    """``docs`` with the array ``secrets``; null and empty texts have none.

    Spans of different kinds may overlap: a password in hexadecimal digits is
    an assignment, a run of digits and a costly value at once.
    """
    cost_of = GuessCost(words)

    @F.arrow_udf(SPANS)
    def secrets(texts: pa.Array) -> pa.Array:
        names = ("kind", "start", "end", "cost")
        return pa.array([[dict(zip(names, s)) for s in secrets_of(t.as_py(), cost_of, min_cost)] for t in texts],
                        type=_SPANS)

    return docs.withColumn("secrets", secrets(F.col(f"`{text}`")))


def redacted(docs: DataFrame, text: str = "text", mark: str = "[SECRET]", **options) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; overlapping spans become one mark.

    An assignment whose value is cheap to guess is a placeholder or plain prose
    (``password: required``) and stays.
    """
    cost_of = GuessCost(options.get("words", COMMON_WORDS))
    min_cost = options.get("min_cost", MIN_COST)

    @F.arrow_udf("string")
    def without(texts: pa.Array) -> pa.Array:
        cleaned = []
        for t in texts:
            whole, done, kept = t.as_py(), 0, []
            for _, start, end, cost in secrets_of(whole, cost_of, min_cost):
                if cost is not None and cost < min_cost:
                    continue
                if start >= done:
                    kept += [whole[done:start], mark]
                done = max(done, end)
            cleaned.append(whole if not kept else "".join(kept) + whole[done:])
        return pa.array(cleaned, type=pa.string())

    return docs.withColumn(text, without(F.col(f"`{text}`")))
