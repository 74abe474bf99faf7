"""Spelling variants: words of a corpus that differ by one edit, grouped under their commonest form.

A word's letters are counted in a vector.  One inserted or deleted letter changes one
count by one, a replaced letter at most two counts, so near words of one length are at
most 2 apart in the sum of differences, and words whose lengths differ by one are 1 apart.
The words of each length are searched in k-d trees over these vectors: a query goes
down only into boxes within its distance.  The words found are then compared letter by letter.

The top of the trees is built from a bounded sample of the words and deals all words into
cells.  A word lives in one cell of its own length and visits the cells within its
distance, in the trees of its own length and of the next.  Each cell has a tree of its own,
in the task that holds it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanflow.llm.meetings import by_part

#: Letters are counted by their code point modulo this; letters that share a count only widen the search.
COUNTS = 32
#: Words in a leaf of a tree, words in a cell, and words in the sample that shapes the cells.
LEAF, CELL, SAMPLE = 256, 40_000, 200_000
#: Distinct words that a task counts before it hands them on.
HELD = 400_000


def _letters(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row each."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), -1)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    rows = np.repeat(np.arange(len(letters)), letters.shape[1])
    places = rows * COUNTS + letters.ravel() % COUNTS
    return np.bincount(places, minlength=len(letters) * COUNTS).reshape(-1, COUNTS).astype(np.int32)


class Tree:
    """A k-d tree: ``leaves`` hold the places of points, and each split halves the widest spread count."""

    def __init__(self, points: np.ndarray, leaf: int) -> None:
        self.points, self.leaves = points, []
        self.root = self._split(np.arange(len(points)), leaf)

    def _split(self, places: np.ndarray, leaf: int) -> tuple | int:
        own = self.points[places]
        if len(places) > leaf:
            axis = int(own.var(axis=0).argmax())
            values = np.sort(own[:, axis])
            cut = values[len(values) // 2]
            if cut == values[0]:
                cut = values[np.searchsorted(values, cut, "right") % len(values)]
            low = own[:, axis] < cut
            if low.any():
                return axis, int(cut), self._split(places[low], leaf), self._split(places[~low], leaf)
        self.leaves.append(places)  # few points, or equal ones
        return len(self.leaves) - 1

    def home(self, points: np.ndarray) -> np.ndarray:
        """The leaf whose box holds each point."""
        found = np.zeros(len(points), np.int64)

        def down(node: tuple | int, rows: np.ndarray) -> None:
            if isinstance(node, int):
                found[rows] = node
                return
            axis, cut, low, high = node
            below = points[rows, axis] < cut
            down(low, rows[below])
            down(high, rows[~below])

        down(self.root, np.arange(len(points)))
        return found

    def reach(self, points: np.ndarray, distance: int) -> Iterator[tuple[int, np.ndarray]]:
        """Leaves and the places of the points that are within ``distance`` of the leaf's box."""
        def down(node: tuple | int, rows: np.ndarray, gaps: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
            if not len(rows):
                return
            if isinstance(node, int):
                yield node, rows
                return
            axis, cut, low, high = node
            value = points[rows, axis]
            for child, outside in ((low, value - (cut - 1)), (high, cut - value)):
                # How far a box is away adds up over the counts; splits of one count share their gap.
                wider = gaps.copy()
                wider[:, axis] = np.maximum(gaps[:, axis], outside)
                near = wider.sum(axis=1) <= distance
                yield from down(child, rows[near], wider[near])

        yield from down(self.root, np.arange(len(points)), np.zeros((len(points), COUNTS), np.int16))


def one_edit(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Whether rows of letters differ by one replaced letter, or by one more letter in ``longer``."""
    size = shorter.shape[1]
    if size == longer.shape[1]:
        return (shorter != longer).sum(axis=1) == 1
    same_start = np.minimum.accumulate(shorter == longer[:, :size], axis=1).sum(axis=1)
    same_end = np.minimum.accumulate((shorter == longer[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return same_start + same_end >= size


def _marks(points: np.ndarray) -> np.ndarray:
    """Two bits for each count, set from 1 and from 2 on: differing bits never exceed the distance of two points."""
    bits = np.concatenate((points >= 1, points >= 2), axis=1)
    return np.packbits(bits, axis=1).view(np.uint64).ravel()


class _Words:
    """Distinct words of one length with their counts and their places in alphabetical order."""

    def __init__(self, words: list[str], n: np.ndarray) -> None:
        self.words, self.n, self.letters = words, n, _letters(words)
        self.points = letter_counts(self.letters)
        self.marks = _marks(self.points)
        self.order = np.empty(len(words), np.int64)
        self.order[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))


def _by_length(rows: pa.RecordBatch) -> Iterator[_Words]:
    lengths = rows.column("length").to_numpy()
    for length in np.unique(lengths).tolist():
        own = rows.filter(pa.array(lengths == length))
        yield _Words(own.column("word").to_pylist(), own.column("n").to_numpy())


def _pairs(queries: _Words, cell: _Words, tree: Tree) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``queries`` and in ``cell`` of words that are one edit apart."""
    distance = 2 if queries.letters.shape[1] == cell.letters.shape[1] else 1
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for leaf, rows in tree.reach(queries.points, distance):
        places = tree.leaves[leaf]
        for some in np.array_split(rows, len(rows) * len(places) // 1_000_000 + 1):
            apart = np.bitwise_count(queries.marks[some, None] ^ cell.marks[places])
            a, b = np.nonzero(apart <= distance)
            a, b = some[a], places[b]
            if queries is cell:  # each pair once
                a, b = a[a < b], b[a < b]
            near = one_edit(queries.letters[a], cell.letters[b])
            found.append((a[near], b[near]))
            if queries is cell:
                found.append((b[near], a[near]))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


NEAR = "word string, n_near long, form_n long, form string"


def _near(words: _Words, others: _Words, place: np.ndarray, other: np.ndarray) -> pa.RecordBatch:
    """For each place in ``words``: how many others are near, and the commonest, smallest one of them."""
    order = np.lexsort((others.order[other], -others.n[other], place))
    places, first, near = np.unique(place[order], return_index=True, return_counts=True)
    best = other[order][first]
    return pa.RecordBatch.from_arrays(
        [pa.array([words.words[i] for i in places.tolist()], pa.string()), pa.array(near, pa.int64()),
         pa.array(others.n[best], pa.int64()), pa.array([others.words[i] for i in best.tolist()], pa.string())],
        ["word", "n_near", "form_n", "form"])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words in each cell of a partition sorted by cell, with the words that live there first."""
    here, cell = None, None
    for place, visits, rows in by_part(batches):
        if place != here:
            here, cell = place, None
        if not visits:
            cell = next(_by_length(rows))
            tree = Tree(cell.points, LEAF)
            a, b = _pairs(cell, cell, tree)
            yield _near(cell, cell, a, b)
        elif cell:  # some cells have visitors only
            for words in _by_length(rows):
                a, b = _pairs(words, cell, tree)
                yield _near(words, cell, a, b)
                yield _near(cell, words, b, a)


def _cells_of(trees: dict[int, Tree]):
    """The cells of a word: its own first, then those that it visits; a cell is a tree's length and a leaf."""
    @F.arrow_udf("array<struct<length: int, leaf: int>>")
    def cells(words: pa.Array) -> pa.Array:
        given = words.to_pylist()
        sizes, found = np.array([len(w) for w in given], np.int64), [[] for _ in given]
        for size in np.unique(sizes).tolist():
            places = np.flatnonzero(sizes == size)
            points = letter_counts(_letters([given[i] for i in places.tolist()]))
            own = trees[size].home(points) if size in trees else np.zeros(len(places), np.int64)
            for i, leaf in zip(places.tolist(), own.tolist()):
                found[i].append((size, leaf))
            for length, distance in ((size, 2), (size + 1, 1)):
                if length not in trees:
                    if length > size:
                        for i in places.tolist():
                            found[i].append((length, 0))
                    continue
                for leaf, rows in trees[length].reach(points, distance):
                    rows = rows[own[rows] > leaf] if length == size else rows  # two words of one length meet once
                    for i in places[rows].tolist():
                        found[i].append((length, leaf))
        return pa.array([[{"length": a, "leaf": b} for a, b in f] for f in found],
                        pa.list_(pa.struct([("length", pa.int32()), ("leaf", pa.int32())])))

    return cells


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, form_n, form`` for every word with near words, given distinct ``word`` and ``n``.

    ``form`` is the commonest near word, of equal ones the smallest, and ``form_n`` its count.
    """
    total = words.count()
    sample = words.sample(min(1.0, SAMPLE / max(total, 1)), seed=7).select("word").limit(SAMPLE).toArrow()
    by_length: dict[int, list[str]] = {}
    for word in sample.column("word").to_pylist():
        by_length.setdefault(len(word), []).append(word)
    share = max(int(CELL * len(sample) / max(total, 1)), 1)
    trees = {size: Tree(letter_counts(_letters(found)), share) for size, found in by_length.items()}
    cells = sum(len(tree.leaves) for tree in trees.values()) + 1
    for tree in trees.values():
        tree.points = tree.leaves = None  # only the boxes are needed from here on

    placed = (words.select("word", "n", F.posexplode(_cells_of(trees)("word")).alias("turn", "at"))
              .select("word", "n", F.length("word").alias("length"), (F.col("turn") > 0).alias("visits"),
                      (F.shiftleft(F.col("at.length").cast("long"), 32) + F.col("at.leaf")).alias("part")))
    found = placed.repartition(cells, "part").sortWithinPartitions("part", "visits").mapInArrow(_search, NEAR)
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.less")).alias("form_n"), "best.form")


def with_roots(words: DataFrame) -> DataFrame:
    """``words`` with ``root``: the last word of the chain of ``form`` that starts at ``word``.

    Every turn doubles the length of the chains that are followed.
    """
    roots = words.select("word", F.coalesce("form", "word").alias("root")).checkpoint()
    while True:
        onward = roots.where("word != root").select(F.col("word").alias("root"), F.col("root").alias("next"))
        if onward.join(roots.where("word != root"), "root", "left_semi").isEmpty():
            return words.join(roots, "word")
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()


def variant_groups(words: DataFrame, times: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for distinct ``word`` with counts ``n``.

    A word's form is its commonest near word if that is at least ``times`` as common, else null.
    Chains of forms end, since counts grow along them.  Null and empty words are left out.
    """
    words = words.where("word != ''").select("word", F.col("n").cast("long").alias("n")).checkpoint()
    common = F.col("form_n") >= times * F.col("n")
    found = words.join(near_words(words), "word", "left").select(
        "word", F.when(common, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("form_n")).alias("form_n")).checkpoint()
    return with_roots(found).select("word", "form", "root", "n", "n_near", "form_n")


def word_counts(docs: DataFrame, text: str = "text", shortest: int = 5) -> DataFrame:
    """How often every word occurs in the texts: ``word, n``.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z lower-cased,
    of ``shortest`` letters or more.  Null counts as empty.
    """
    word = re.compile(f"[a-zÀ-ÿ]{{{shortest},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([*held], pa.string()), pa.array([*held.values()], pa.int64())], ["word", "n"])

        for batch in batches:
            for value in batch.column(0):
                held.update(word.findall((value.as_py() or "").encode().lower().decode()))
                if len(held) > HELD:
                    yield counted()
                    held.clear()
        yield counted()

    counts = docs.select(F.col(f"`{text}`")).mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))
