"""Grouping of spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from urbanflow.llm import spellings


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def groups_by_all_pairs(counts: dict[str, int], times: int) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= times * counts[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {w: (form.get(w), root(w), n, len(near[w]), counts[form[w]] if w in form else None) for w, n in counts.items()}


@pytest.fixture
def counts() -> dict[str, int]:
    rng = random.Random(3)
    words = {"".join(rng.choices("abcé", k=rng.randint(1, 7))) for _ in range(700)}
    chain = {"x" * 30 + "a" * i: 2 ** i for i in range(9)}  # forms of forms
    return {w: rng.choice([1, 1, 2, 3, 8, 40]) for w in sorted(words)} | chain | {"漢字": 5, "漢": 1, "lonely word": 2}


@pytest.mark.parametrize("cell", [spellings.CELL, 40])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, counts, cell):
    monkeypatch.setattr(spellings, "CELL", cell)
    monkeypatch.setattr(spellings, "LEAF", 8)
    rows = spark.createDataFrame([*counts.items(), (None, 9), ("", 9)], "word string, n int")
    found = spellings.variant_groups(rows).collect()
    assert {r["word"]: tuple(r)[1:] for r in found} == groups_by_all_pairs(counts, 2) and len(found) == len(counts)


def test_a_tree_reaches_every_point_within_a_distance():
    points = np.random.default_rng(1).integers(0, 4, (500, spellings.COUNTS)).astype(np.int32)
    tree = spellings.Tree(points, 10)
    assert sorted(np.concatenate(tree.leaves).tolist()) == list(range(500))
    queries = points[:50] + (np.random.default_rng(2).random((50, spellings.COUNTS)) < 0.05)
    seen = {(q, p) for leaf, rows in tree.reach(queries, 4) for q in rows.tolist() for p in tree.leaves[leaf].tolist()}
    apart = np.abs(queries[:, None] - points).sum(axis=2)
    assert set(zip(*(x.tolist() for x in np.nonzero(apart <= 4)))) <= seen and len(seen) < 50 * 500
    home = tree.home(points)
    assert all(i in tree.leaves[leaf] for i, leaf in enumerate(home.tolist()))


def test_words_are_runs_of_letters(spark):
    texts = ["Straße straße STRASSE", "naïve-naïve×2 Éa", None, "", "abc1def Naïve"]
    rows = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    want = Counter({"straße": 2, "strasse": 1, "naïve": 2, "naïve×": 1})
    assert {r["word"]: r["n"] for r in spellings.word_counts(rows).collect()} == want


def test_no_words(spark):
    empty = spark.createDataFrame([], "word string, n long")
    assert spellings.variant_groups(empty).collect() == []
