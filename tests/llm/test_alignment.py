"""Alignment of tokens: whole documents against the tokenizers' own output, and any way of cutting them into ranges."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import pytest

from urbanflow.llm import alignment

TEXTS = ["plain words", " lead  and   more ", "a \n b\n\n c \t\td", "aaaa" * 90, "<|endoftext|> </s> <0x41>", " ", "漢字かな交じり文" * 20,
         "a\x1c b \x1c c\xa0 d", "don't  we'll\r\n  ok ", "\x00a b\x00", "Grüße, naïve façade! 12345 6.7" * 8]


@pytest.fixture(scope="module")
def tokenizers() -> alignment.TokenPair:
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as first, \
            open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as second:
        return alignment.TokenPair(first.read(), second.read())


def groups_of(own: alignment.TokenPair, text: str) -> list[tuple[list[int], list[int]]]:
    """Groups of a whole text that is tokenized at once."""
    a, b = own.first.encode(" " + text, add_special_tokens=False).ids, own.second.encode(text)
    ends = [list(accumulate(len(table[i]) for i in ids)) for table, ids in ((own.bytes_first, a), (own.bytes_second, b))]
    assert ends[0][-1] == ends[1][-1] == len(text.encode()) + 1
    found, start = [], 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        found.append(tuple([i for i, e in zip(ids, es) if start < e <= end] for ids, es in zip((a, b), ends)))
        start = end
    return found


def linked(fragment: alignment.Fragment) -> Counter:
    found = Counter()
    for pair, times in zip(memoryview(fragment.links).cast("q"), memoryview(fragment.times).cast("q")):
        found[pair] += times
    return found


def written(groups: list) -> str:
    return ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)


@pytest.mark.parametrize("size", [1, 3, 7, 40, 10_000])
def test_fragments_of_any_ranges_join_to_the_whole(tokenizers, size):
    rng = random.Random(size)
    for text in TEXTS:
        parts = [tokenizers.range_fragment(*r) for r in alignment._ranges(text, size)]
        while len(parts) > 1:  # in any order
            i = rng.randrange(len(parts) - 1)
            parts[i:i + 2] = [alignment.join(*parts[i:i + 2])]
        want = groups_of(tokenizers, text)
        whole = alignment.join(alignment.EMPTY._replace(cut=True), parts[0])
        assert whole.groups == written(want) and not any(whole.tail)
        links = Counter((x << 32) + y for a, b in want for x in a for y in b)
        assert linked(whole) == links


def test_joining_is_associative(tokenizers):
    parts = [tokenizers.range_fragment(*r) for r in alignment._ranges("internationalisation of antidisestablishmentarianism", 3)]
    plain = lambda f: (f.head, f.tail, f.cut, f.counts, f.groups, f.links, f.times)
    for a, b, c in zip(parts, parts[1:], parts[2:]):
        assert plain(alignment.join(alignment.join(a, b), c)) == plain(alignment.join(a, alignment.join(b, c)))


@pytest.mark.parametrize("size,frequent", [(alignment.RANGE, alignment.FREQUENT), (64, 5)])
def test_link_counts(spark, monkeypatch, tokenizers, size, frequent):
    monkeypatch.setattr(alignment, "FREQUENT", frequent)
    texts = [*TEXTS, TEXTS[0], "x▁y", "", None]
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(None, "plain", 0)], "doc_id long, text string, a int")
    found = {r["doc_id"]: r for r in alignment.with_link_counts(alignment.aligned(rows, tokenizers, size=size)).collect()}
    links = {i: Counter((x, y) for a, b in groups_of(tokenizers, t) for x in a for y in b)
             for i, t in [*enumerate(TEXTS), (len(TEXTS), TEXTS[0]), (None, "plain")]}
    count = Counter(pair for own in links.values() for pair in own)
    best = {a: max(n for (x, _), n in count.items() if x == a) for a, _ in count}
    assert len(found) == len(texts) + 1
    for i, own in links.items():
        groups = groups_of(tokenizers, "plain" if i is None else texts[i])
        want = [sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), sum(own.values()),
                sum(n for pair, n in own.items() if count[pair] == best[pair[0]]), sum(n * count[pair] for pair, n in own.items()),
                hashlib.sha256(written(groups).encode()).hexdigest()]
        assert list(found[i])[1:] == want
    assert all(list(found[i])[1:] == [0] * 6 + [""] for i in range(len(TEXTS) + 1, len(texts)))


def test_no_documents(spark, tokenizers):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.with_link_counts(alignment.aligned(empty, tokenizers)).collect() == []
