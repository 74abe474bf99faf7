"""Finding documents that hold test items of a benchmark, by greedy string tiling.

A document may hold an item with its passages in another order, so neither a
whole match nor one long common run is asked for.  Documents and items are
joined by their runs of ``least`` words; items that share enough runs with a
document are candidates.  For each, the longest common run of words that no tile
covers yet becomes a tile, again and again, until no run of ``least`` words is
left; running Karp-Rabin hashes find the runs.  An item has leaked when the tiles
cover enough of its words.  Shorter items are their own only run.
"""

from __future__ import annotations

import re
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from urbanflow.session import scratch_dir

#: Shortest run of words that counts as shared.
LEAST_RUN = 5
#: Share of an item's words that tiles must cover.
MIN_COVERAGE = 0.8
#: Fewest words of an item: single words stand in too many texts by chance.
SHORTEST_ITEM = 2

LEAKS = "array<struct<item_id: string, item_words: int, coverage: double, tiles: array<struct<item_start: int, doc_start: int, words: int>>>>"
_TILE = pa.struct([("item_start", pa.int32()), ("doc_start", pa.int32()), ("words", pa.int32())])
_LEAKS = pa.list_(pa.struct([("item_id", pa.string()), ("item_words", pa.int32()),
                             ("coverage", pa.float64()), ("tiles", pa.list_(_TILE))]))
#: Thai, Lao, Burmese, Khmer, Japanese and Chinese are written without spaces: each character is a word.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff"
_WORD = re.compile(rf"[{_UNSPACED}]|[^\W{_UNSPACED}]+")
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2 ** 64))


def words_of(text: str | None) -> list[str]:
    """Lower-cased runs of letters, digits and underscores; single characters in scripts without spaces."""
    return _WORD.findall((text or "").lower())


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """1, base, base ** 2, ... up to the power ``n``, modulo 2 ** 64."""
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


class RunningHashes:
    """Karp-Rabin hashes of all windows of any one length over a sequence of word numbers."""

    def __init__(self, numbers: np.ndarray) -> None:
        n = len(numbers)
        mixed = (numbers.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
        powers = _powers(_BASE, n)
        self.back = _powers(_INVERSE, n)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed * powers[:n], dtype=np.uint64)))

    def windows(self, length: int) -> np.ndarray:
        count = max(0, len(self.sums) - length)
        return (self.sums[length:] - self.sums[:count]) * self.back[:count]


def tile(item: np.ndarray, doc: np.ndarray, least: int = LEAST_RUN) -> list[tuple[int, int, int]]:
    """Greedy tiles (start in item, start in doc, length), longest first, of at least ``least`` words."""
    hashes = RunningHashes(item), RunningHashes(doc)
    free = np.ones(len(item), bool), np.ones(len(doc), bool)
    tiles: list[tuple[int, int, int]] = []

    def shared(length: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts of free windows in the item that are in the doc too, and their hashes' places there."""
        starts, values = [], []
        for side in (0, 1):
            taken = np.concatenate(([0], np.cumsum(~free[side])))
            at = np.flatnonzero(taken[length:] == taken[:-length])
            starts.append(at)
            values.append(hashes[side].windows(length)[at])
        order = np.argsort(values[1], kind="stable")
        place = np.searchsorted(values[1], values[0], sorter=order)
        place = order[np.minimum(place, len(order) - 1)] if len(order) else place[:0]
        same = values[1][place] == values[0][:len(place)]
        return starts[0][:len(place)][same], starts[1][place[same]]

    longest = min(len(item), len(doc))
    while longest >= least:
        low, high = least - 1, longest  # a common run of some length has shorter ones in it
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if len(shared(middle)[0]) else (low, middle - 1)
        longest = low
        if longest < least:
            break
        for a, b in zip(*(x.tolist() for x in shared(longest))):
            if (free[0][a:a + longest].all() and free[1][b:b + longest].all()):
                free[0][a:a + longest] = False
                free[1][b:b + longest] = False
                tiles.append((a, b, longest))
    return tiles


class Candidates:
    """Benchmark items indexed by their runs of ``least`` words."""

    def __init__(self, items: list[tuple[str, list[str]]], least: int) -> None:
        self.least, self.ids = least, [i for i, _ in items]
        self.numbers: dict[str, int] = {}
        self.items = [np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words])
                      for _, words in items]
        hashes = [RunningHashes(x).windows(least) for x in self.items]
        seeds = np.concatenate([*hashes, np.empty(0, np.uint64)])
        order = np.argsort(seeds, kind="stable")
        self.seeds = seeds[order]
        self.item = np.repeat(np.arange(len(items)), [len(h) for h in hashes])[order]
        self.start = np.concatenate([*(np.arange(len(h)) for h in hashes), np.empty(0, int)])[order]

    def leaks(self, words: list[str], min_coverage: float) -> list[dict]:
        known, least = self.numbers.get, self.least
        doc = np.array([known(w, 0) for w in words], dtype=np.int64)
        if len(doc) < least or not len(self.seeds):
            return []
        unknown = np.concatenate(([0], np.cumsum(doc == 0)))
        at = np.flatnonzero(unknown[least:] == unknown[:-least])
        if not len(at):
            return []
        windows = RunningHashes(doc).windows(least)[at]
        first = np.searchsorted(self.seeds, windows, "left")
        count = np.searchsorted(self.seeds, windows, "right") - first
        total = int(count.sum())
        if not total:
            return []
        # One row for each shared run: where it starts in the document, and the item's seed.
        doc_start = np.repeat(at, count)
        seed = np.arange(total) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)
        found = []
        for i in np.unique(self.item[seed]).tolist():
            mine, item = self.item[seed] == i, self.items[i]
            reach = np.unique(self.start[seed[mine]][:, None] + np.arange(least))
            if len(reach) < min_coverage * len(item):
                continue  # tiles can't cover more than the shared runs do
            places = np.unique(doc_start[mine][:, None] + np.arange(least))
            gaps = np.flatnonzero(np.diff(places) > 1) + 1
            places = np.insert(places, gaps, -1)  # runs don't go on across a gap
            tiles = tile(item, np.where(places < 0, 0, doc[places]), least)
            coverage = sum(n for *_, n in tiles) / len(item)
            if coverage >= min_coverage:
                found.append({"item_id": self.ids[i], "item_words": len(item), "coverage": coverage,
                              "tiles": [{"item_start": a, "doc_start": int(places[b]), "words": n}
                                        for a, b, n in tiles]})
        return found


class _WordHashes(dict):
    """Hashes of words, each worked out once."""

    def __missing__(self, word: str) -> int:
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


def _seeds(lengths: list[int]):
    """A function from texts to the hashes of all their runs of the given numbers of words."""

    @F.arrow_udf("array<bigint>")
    def seeds(texts: pa.Array) -> pa.Array:
        hashes, found, ends = _WordHashes(), [], [0]
        for text in texts:
            words = words_of(text.as_py())
            running = RunningHashes(np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)))
            runs = [running.windows(n) for n in lengths]
            found += runs
            ends.append(ends[-1] + sum(map(len, runs)))
        values = np.concatenate([*found, np.empty(0, np.uint64)]).view(np.int64)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))

    return seeds


@F.arrow_udf(IntegerType())
def _word_count(texts: pa.Array) -> pa.Array:
    return pa.array([len(words_of(t.as_py())) for t in texts], pa.int32())


def candidates(docs: DataFrame, items: DataFrame, least: int, min_coverage: float) -> DataFrame:
    """The items (``item``, ``body``) that share enough runs with each text, as ``held_text`` (a digest) and ``held``.

    Equal texts are one.  Spark sends the items' runs to the documents while they
    are few; beyond that both sides are shuffled by run, and runs that are in very
    many documents are split among tasks by adaptive execution.
    """
    counted = items.withColumn("words", _word_count("body")).where(F.col("words") >= SHORTEST_ITEM)
    lengths = sorted(n for n, in counted.select(F.least("words", F.lit(least))).distinct().collect())
    runs = None
    for n in lengths:
        own = counted.where(F.least("words", F.lit(least)) == n)
        part = own.select("item", "body", "words", F.explode(_seeds([n])("body")).alias("seed"))
        runs = part if runs is None else runs.unionByName(part)
    if runs is None:
        return items.select(F.lit("").alias("held_text"), F.array(F.struct("item", "body")).alias("held")).limit(0)
    # An item's text joins again once its candidates are known; until then its digest stands for it.
    place = F.struct(F.col("item"), F.md5("body").alias("digest"))
    runs = runs.groupBy("seed", place.alias("place"), "words").agg(F.count(F.lit(1)).alias("starts"))
    texts = docs.select(F.md5("text").alias("held_text"), F.explode(_seeds(lengths)("text")).alias("seed"))
    # Tiles have ``least`` words or more, so an item has at least one shared run for that many covered words.
    enough = F.sum("starts") * least >= min_coverage * F.first("words")
    pairs = texts.join(runs, "seed").groupBy("held_text", "place").agg(enough.alias("enough")).where("enough")
    bodies = items.select(place.alias("place"), "item", "body")
    return pairs.join(bodies, "place").groupBy("held_text").agg(F.collect_list(F.struct("item", "body")).alias("held"))


def _leaks(least: int, min_coverage: float):
    @F.arrow_udf(LEAKS)
    def leaks(texts: pa.Array, held: pa.Array) -> pa.Array:
        found = []
        for text, items in zip(texts, held):
            leaked = []
            if items.is_valid:
                words = words_of(text.as_py())
                bodies = sorted(((i["item"], words_of(i["body"])) for i in items.as_py()),
                                key=lambda i: (min(len(i[1]), least), i[0] or "", i[1]))
                for run, group in groupby(bodies, lambda i: min(len(i[1]), least)):
                    leaked += Candidates(list(group), run).leaks(words, min_coverage)
            found.append(leaked)
        return pa.array(found, type=_LEAKS)

    return leaks


def with_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_key: str = "item_id",
               item_text: str = "text", least: int = LEAST_RUN,
               min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """``docs`` with the array ``leaks``: the benchmark items that each document holds.

    Null and empty texts hold none.  Items of fewer than ``least`` words must be
    there whole; items of a single word can't be told from chance and are never
    reported.  Repeated items are each reported.
    """
    spark = docs.sparkSession
    whole = F.col(f"`{text}`").cast("string")
    items = benchmark.select(F.col(f"`{item_key}`").cast("string").alias("item"),
                             F.col(f"`{item_text}`").cast("string").alias("body"))
    found = candidates(docs.select(whole.alias("text")), items, least, min_coverage)
    path = scratch_dir(spark, "benchmark_candidates")  # written, so that Spark knows how few they are
    found.write.parquet(path)
    held = spark.read.schema(found.schema).parquet(path)
    return (docs.join(held, F.md5(whole) == F.col("held_text"), "left")
            .withColumn("leaks", _leaks(least, min_coverage)(whole, F.col("held"))).drop("held_text", "held"))
