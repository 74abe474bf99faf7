"""Aligning the tokens of two tokenizers, and counting which tokens stand for the same text.

Both tokenizers cut a text into tokens.  Where tokens of both end at the same byte,
a group ends; the tokens of a group stand for the same bytes.

A long text is cut into byte ranges, which different tasks work on.  A range yields a
fragment: the tokens before its first common end, the closed groups, and the tokens after
its last common end.  Two neighbouring fragments make one: the open end of the first and
the open start of the second form a group.  This joining is associative, so fragments are
joined in a tree, some neighbours at a time, until one is left for each text.

Neither tokenizer's tokens go on across the start of a word, so words are cut
into tokens and groups once and then looked up.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from urbanflow.llm.shipping import share
from urbanflow.session import scratch_dir

BLANK = "▁"
#: How byte-level vocabularies of this kind split a text before they merge bytes.
SPLITS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of a range, and how many neighbouring fragments are joined at a time.
RANGE, NEIGHBOURS = 1 << 16, 16
#: A worker forgets the words it has seen when they are this many.
MEMORY = 300_000
#: Words with more characters than this are aligned one by one.
LONG_WORD = 200
#: Links that are broadcast when links are looked up: the most frequent ones, 24 bytes each.  Others are joined.
FREQUENT = 500_000

_ODD_BLANKS = re.compile(r" \s|\s ")
#: A word starts with a blank that no blank comes before, unless white space surrounds the blank.
_WORD_START = re.compile(r"(?<! )(?= \S)|(?<=\S)(?= )")


def words_of(text: str) -> list[str]:
    """The words of a text that has a blank put before it, each with its first blank, which is left out here."""
    if not _ODD_BLANKS.search(" " + text):
        return text.split(" ")
    return [w[1:] for w in _WORD_START.split(" " + text) if w]


class Fragment(NamedTuple):
    """What a byte range says: open tokens at its start and end, and the groups between them.

    Tokens are ``(ids of the first tokenizer, ids of the second)``.  ``cut`` tells whether a
    group ends or starts in the range; without it all tokens are in ``head``.  ``links`` holds
    pairs of linked ids as one number each, and ``times`` how often each occurs: eight
    bytes a number.  A pair may stand in several places.
    """

    head: tuple[list[int], list[int]]
    tail: tuple[list[int], list[int]]
    cut: bool
    sound: bool
    counts: tuple[int, int, int]  # tokens of both and groups
    groups: str
    links: bytes
    times: bytes


OPEN = ([], [])
ONE = (1).to_bytes(8, "little")
EMPTY = Fragment(OPEN, OPEN, False, True, (0, 0, 0), "", b"", b"")


def _closed(groups: list[tuple[list[int], list[int]]]) -> Fragment:
    links, times, n_a, n_b = array("q"), array("q"), 0, 0
    for a, b in groups:
        n_a, n_b = n_a + len(a), n_b + len(b)
        if len(a) * len(b) < 10_000:
            pairs = [(x << 32) + y for x in a for y in b]
            links.extend(pairs)
            times.extend([1] * len(pairs))
        else:  # so many tokens repeat
            left, right = Counter(a).items(), Counter(b).items()
            links.extend([(x << 32) + y for x, _ in left for y, _ in right])
            times.extend([m * n for _, m in left for _, n in right])
    text = ";".join([f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups])
    return Fragment(OPEN, OPEN, True, True, (n_a, n_b, len(groups)), text, links.tobytes(), times.tobytes())


def _sum(parts: list[Fragment]) -> Fragment:
    """Closed fragments next to each other."""
    _, _, _, sound, counts, groups, links, times = zip(EMPTY, *parts)
    return Fragment(OPEN, OPEN, True, all(sound), tuple(map(sum, zip(*counts))), ";".join(filter(None, groups)),
                    b"".join(links), b"".join(times))


def join(left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two neighbouring ranges."""
    def both(x: tuple, y: tuple) -> tuple[list[int], list[int]]:
        return [*x[0], *y[0]], [*x[1], *y[1]]

    sound = left.sound and right.sound
    if not left.cut:
        return right._replace(head=both(left.head, right.head), sound=sound)
    if not right.cut:
        return left._replace(tail=both(left.tail, right.head), sound=sound)
    between = both(left.tail, right.head)
    closed = [left, _closed([between]), right] if any(between) else [left, right]
    return _sum(closed)._replace(head=left.head, tail=right.tail, sound=sound)


class TokenPair:
    """Two tokenizers, from the contents of a byte-level vocabulary and of a sentencepiece model."""

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        self.files = byte_level, pieces
        self._load()

    def __getstate__(self) -> tuple:
        return self.files

    def __setstate__(self, files: tuple) -> None:
        self.files = files
        self._load()

    def _load(self) -> None:
        self.first, self.second = Tokenizer.from_str(self.files[0]), sentencepiece.SentencePieceProcessor(model_proto=self.files[1])
        self.first.encode_special_tokens = True
        # Byte-level vocabularies write printable bytes as themselves and the others from code point 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        other = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
        own = sorted(self.first.get_vocab().items(), key=lambda item: item[1])
        if [i for _, i in own] != list(range(len(own))):
            raise ValueError("the ids of the byte-level vocabulary have gaps")
        self.bytes_first = [bytes(byte_of.get(c, 0) for c in token) for token, _ in own]
        self.bytes_second = [
            bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace(BLANK, " ").encode()
            for i, p in enumerate(map(self.second.id_to_piece, range(self.second.get_piece_size())))]
        self.sizes = [np.array([len(t) for t in texts]) for texts in (self.bytes_first, self.bytes_second)]
        self.written = [f"{i}{sign}" for i in range(max(map(len, self.sizes))) for sign in ",|;"]
        self.blank = self.second.piece_to_id(BLANK)
        # Ids follow the order of merges, so the vocabulary also tells which bytes to merge first.
        special = self.first.get_added_tokens_decoder()
        ranks = {token: i for i, token in enumerate(self.bytes_first) if i not in special}
        self.merge = tiktoken.Encoding("byte level", pat_str=SPLITS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.seen: dict[str, Fragment] = {}

    def tokens(self, words: list[str]) -> Iterator[tuple[list[int], list[int]]]:
        """Each word's ids, with the blank before it."""
        for word, other in zip(words, self.second.encode(words, num_threads=1)):
            yield self.merge(" " + word), other if word else [self.blank]  # the library has no tokens for an empty text

    def fragment(self, word: str, a: list[int], b: list[int], start: int = 0, stop: int | None = None) -> Fragment:
        """The fragment of the tokens that end after byte ``start`` and not after ``stop`` of a word."""
        whole = (" " + word).encode()
        stop = len(whole) if stop is None else stop
        texts = [self.bytes_first[i] for i in a], [self.bytes_second[i] for i in b]
        if b"".join(texts[0]) != whole or b"".join(texts[1]) != whole:
            return EMPTY._replace(cut=True, sound=False)
        groups, open_a, open_b = [], [], []
        i = j = end_a = end_b = 0
        while i < len(a) or j < len(b):
            if end_a <= end_b and i < len(a):
                end_a += len(texts[0][i])
                if start < end_a <= stop:
                    open_a.append(a[i])
                i += 1
            else:
                end_b += len(texts[1][j])
                if start < end_b <= stop:
                    open_b.append(b[j])
                j += 1
            if end_a == end_b and start < end_a <= stop:
                groups.append((open_a, open_b))
                open_a, open_b = [], []
        if not groups:
            return EMPTY._replace(head=(open_a, open_b)) if start else EMPTY._replace(tail=(open_a, open_b), cut=True)
        head = groups.pop(0) if start else ([], [])
        return _closed(groups)._replace(head=head, tail=(open_a, open_b))

    def learn(self, words: Iterable[str]) -> None:
        new = list({w for w in words if w not in self.seen})
        if len(self.seen) + len(new) > MEMORY:
            self.seen.clear()
            new = list(set(words))
        long = [w for w in new if len(w) > LONG_WORD]
        self.seen.update((w, self.fragment(w, a, b)) for w, (a, b) in zip(long, self.tokens(long)))
        short = [w for w in new if len(w) <= LONG_WORD]
        self._learn_together(short, list(self.tokens(short)))

    def _learn_together(self, words: list[str], tokens: list[tuple[list[int], list[int]]]) -> None:
        """Fragments of whole words, found for all of them at once."""
        if not words:
            return
        ids = [[i for t in tokens for i in t[side]] for side in (0, 1)]
        whole = "".join([" " + w for w in words]).encode()
        if any(b"".join([table[i] for i in own]) != whole for own, table in zip(ids, (self.bytes_first, self.bytes_second))):
            if len(words) == 1:
                self.seen[words[0]] = EMPTY._replace(cut=True, sound=False)
                return
            half = len(words) // 2
            self._learn_together(words[:half], tokens[:half])
            self._learn_together(words[half:], tokens[half:])
            return
        a, b = (np.array(own, np.int64) for own in ids)
        ends = [np.cumsum(sizes[own]) for sizes, own in zip(self.sizes, (a, b))]
        common = np.intersect1d(*ends, assume_unique=True)
        group_a, group_b = (np.searchsorted(common, e) for e in ends)
        in_a, in_b = (np.bincount(g, minlength=len(common)) for g in (group_a, group_b))
        upto_a, upto_b = np.cumsum(in_a), np.cumsum(in_b)

        # A group's text: ids of the first tokenizer, then of the second; the last of each has a sign of its own.
        order = np.empty(len(a) + len(b), np.int64)
        at_a, at_b = np.arange(len(a)), np.arange(len(b))
        order[at_a + (upto_b - in_b)[group_a]] = 3 * a + (at_a + 1 == upto_a[group_a])
        order[at_b + upto_a[group_b]] = 3 * b + 2 * (at_b + 1 == upto_b[group_b])
        texts = [self.written[i] for i in order.tolist()]

        partners = in_b[group_a]  # each token of the first is linked to all of the second in its group
        first = np.cumsum(partners) - partners
        other = np.arange(partners.sum()) + np.repeat((upto_b - in_b)[group_a] - first, partners)
        links = ((np.repeat(a, partners) << 32) + b[other]).tobytes()

        sizes_a, sizes_b = (np.array([len(t[side]) for t in tokens]) for side in (0, 1))
        end_a, end_b = np.cumsum(sizes_a), np.cumsum(sizes_b)
        groups = np.diff(group_a[end_a - 1] + 1, prepend=0)
        ends_links = 8 * (first + partners)[end_a - 1]
        rows = zip(words, sizes_a.tolist(), sizes_b.tolist(), groups.tolist(), (end_a + end_b).tolist(), ends_links.tolist())
        start = start_links = 0
        for word, n_a, n_b, n, end, end_links in rows:
            size = (end_links - start_links) // 8
            self.seen[word] = Fragment(OPEN, OPEN, True, True, (n_a, n_b, n), "".join(texts[start:end])[:-1],
                                       links[start_links:end_links], ONE * size)
            start, start_links = end, end_links

    def range_fragment(self, text: str, start: int, stop: int) -> Fragment:
        """The fragment of the bytes from ``start`` to ``stop`` of a text that has a blank put before it.

        All bytes but those of the first and last word must lie in the range.
        """
        words = words_of(text)
        self.learn(words[1:-1])
        inner = [self.seen[w] for w in words[1:-1]]
        ends = [words[0]] if len(words) == 1 else [words[0], words[-1]]
        before = len((" " + text).encode()) - len((" " + words[-1]).encode())
        parts = []
        for place, (word, (a, b)) in enumerate(zip(ends, self.tokens(ends))):
            skipped = before if place else 0
            parts.append(self.fragment(word, a, b, max(start - skipped, 0), stop - skipped))
        return reduce(join, [parts[0], _sum(inner), *parts[1:]] if inner else parts)


def _ranges(text: str, size: int) -> Iterator[tuple[str, int, int]]:
    """Byte ranges of a text: the words that they touch, and where they start and stop in them.

    Ranges end at multiples of ``size``, wherever in a word that is.  In a word that is longer
    than ``size`` none ends; it belongs to one range.
    """
    words = words_of(text)
    ends = np.cumsum([len(w.encode()) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    edges = np.arange(size, ends[-1], size)
    at = np.searchsorted(ends, edges)
    edges = np.unique(np.concatenate(([0], np.where(ends[at] - starts[at] > size, ends[at], edges), ends[-1:])))
    for a, b in zip(edges[:-1], edges[1:]):
        first, last = np.searchsorted(ends, a, "right"), np.searchsorted(ends, b)
        yield " ".join(words[first:last + 1]), int(a - starts[first]), int(b - starts[first])


_RESULT = ("n_a long, n_b long, n_groups long, groups_sha256 string, a array<int>, b array<int>, times array<int>")
_FRAGMENT = ("row long, part long, head_a array<int>, head_b array<int>, tail_a array<int>, tail_b array<int>, cut boolean, "
             "sound boolean, counts array<long>, groups string, links binary, times binary")


def _lists(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(v) for v in values]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.int64), *values])).cast(kind))


def _results(found: list[Fragment]) -> pa.StructArray:
    """Texts' columns from their whole fragments; texts that a tokenizer changes have no tokens."""
    found = [f if f.sound else EMPTY for f in found]
    counts = np.array([f.counts for f in found], np.int64).reshape(-1, 3)
    digests = [hashlib.sha256(f.groups.encode()).hexdigest() if f.groups else "" for f in found]
    links, times = [], []
    for f in found:
        pairs, at = np.unique(np.frombuffer(f.links, np.int64), return_inverse=True)
        links.append(pairs)
        times.append(np.bincount(at, np.frombuffer(f.times, np.int64), len(pairs)).astype(np.int64))
    return pa.StructArray.from_arrays(
        [*[pa.array(counts[:, i]) for i in range(3)], pa.array(digests, pa.string()), _lists([x >> 32 for x in links], pa.int32()),
         _lists([x & 0xFFFFFFFF for x in links], pa.int32()), _lists(times, pa.int32())],
        [c.split()[0] for c in _RESULT.split(", ")])


def _fragment_rows(rows: list[tuple[int, int, Fragment]]) -> pa.RecordBatch:
    names = [c.split()[0] for c in _FRAGMENT.split(", ")]
    ints = pa.list_(pa.int32())
    kinds = [pa.int64(), pa.int64(), ints, ints, ints, ints, pa.bool_(), pa.bool_(), pa.list_(pa.int64()), pa.string(), pa.binary(), pa.binary()]
    flat = [(row, part, *f.head, *f.tail, *f[2:]) for row, part, f in rows]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in flat], kind) for i, kind in enumerate(kinds)], names)


def _read_fragment(row: dict) -> Fragment:
    return Fragment((row["head_a"], row["head_b"]), (row["tail_a"], row["tail_b"]), row["cut"], row["sound"],
                    tuple(row["counts"]), row["groups"], row["links"], row["times"])


def _long_texts(docs: DataFrame, tokenizers: TokenPair, size: int) -> DataFrame:
    """``row`` and the result columns of the texts in ``docs``, a task for every few ranges."""
    shared = share(docs.sparkSession, tokenizers)

    @F.arrow_udf("array<struct<text: string, start: long, stop: long>>")
    def cut(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("text", "start", "stop"), r)) for r in _ranges(t.as_py(), size)] for t in texts],
                        pa.list_(pa.struct([("text", pa.string()), ("start", pa.int64()), ("stop", pa.int64())])))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), NEIGHBOURS):
                yield _fragment_rows([(r["row"], r["part"], shared.value.range_fragment(r["text"], r["start"], r["stop"]))
                                      for r in batch.slice(start, NEIGHBOURS).to_pylist()])

    def joined(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["part"])
        return pa.Table.from_batches([_fragment_rows([(rows[0]["row"], rows[0]["part"] // NEIGHBOURS, reduce(join, map(_read_fragment, rows)))])])

    @F.arrow_udf(f"struct<{_RESULT}>")
    def result(row: pa.Array) -> pa.Array:
        return _results([_read_fragment(r) for r in row.to_pylist()])

    ranges = docs.select("row", F.posexplode(cut("text")).alias("part", "range")).select(
        "row", F.col("part").cast("long"), "range.*")
    fragments = ranges.repartition("row", "part").mapInArrow(read, _FRAGMENT).checkpoint()
    while fragments.where("part > 0").limit(1).count():
        fragments = fragments.groupBy("row", F.floor(F.col("part") / NEIGHBOURS)).applyInArrow(joined, _FRAGMENT).checkpoint()
    return fragments.select("row", result(F.struct(*fragments.columns)).alias("r")).select("row", "r.*")


def aligned(docs: DataFrame, tokenizers: TokenPair, key: str = "doc_id", text: str = "text", size: int = RANGE) -> DataFrame:
    """Each text's tokens, groups and links: ``key, n_a, n_b, n_groups, groups_sha256, a, b, times``.

    ``a`` and ``b`` hold the ids of linked tokens, ``times`` how often each pair is linked in the
    text.  Null and empty texts, and texts that a tokenizer can't give back byte by
    byte, have no tokens.  Repeated rows are rows of their own.
    """
    shared = share(docs.sparkSession, tokenizers)
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    long = F.octet_length("text") > size

    @F.arrow_udf(f"struct<{_RESULT}>")
    def align(texts: pa.Array) -> pa.Array:
        own, found = shared.value, [_results([])]
        for start in range(0, len(texts), 256):  # the words and groups of so many texts fit in a worker's memory
            some = [words_of(t) if t else [] for t in texts.slice(start, 256).to_pylist()]
            own.learn({w for words in some for w in words})
            found.append(_results([_sum([own.seen[w] for w in words]) for words in some]))
        return pa.concat_arrays(found)

    short = rows.where(F.coalesce(~long, F.lit(True))).select("key", align("text").alias("r")).select("key", "r.*")
    numbered = rows.where(long).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    return short.union(_long_texts(numbered, tokenizers, size).join(numbered, "row").select(short.columns)).withColumnRenamed("key", key)


def with_link_counts(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``aligned`` texts with what the whole corpus says of their links.

    A pair's count is the number of texts that link it.  ``n_links`` counts a text's links,
    ``count_sum`` adds up their counts, and ``n_best`` counts the links whose count is the highest
    of all pairs with the same first id.
    """
    spark, path = docs.sparkSession, scratch_dir(docs.sparkSession, "aligned")
    docs.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    links = stored.select("row", F.inline(F.arrays_zip("a", "b", "times")))
    counts = links.groupBy("a", "b").agg(F.count(F.lit(1)).alias("texts")).checkpoint()
    highest = counts.groupBy("a").agg(F.max("texts").alias("highest"))
    known = counts.join(highest, "a").select("a", "b", "texts", (F.col("texts") == F.col("highest")).alias("best")).checkpoint()

    # Pairs above this count are few enough to broadcast, however large the corpus.
    after = known.select("texts").orderBy(F.desc("texts")).offset(FREQUENT).limit(1).collect()
    least = after[0][0] if after else 0
    looked_up = links.join(F.broadcast(known.where(F.col("texts") > least)), ["a", "b"], "left")
    rare = looked_up.where("texts is null").select("row", "a", "b", "times").join(known.where(F.col("texts") <= least), ["a", "b"])

    def sums(found: DataFrame) -> DataFrame:
        return found.groupBy("row").agg(F.sum("times").alias("n_links"), F.sum(F.col("times") * F.col("texts")).alias("count_sum"),
                                        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"))

    both = sums(looked_up.where("texts is not null"))
    if least:
        both = both.union(sums(rare)).groupBy("row").agg(*[F.sum(c).alias(c) for c in ("n_links", "count_sum", "n_best")])
    zero = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_links", "n_best", "count_sum")]
    return stored.join(both, "row", "left").select(key, "n_a", "n_b", "n_groups", *zero, "groups_sha256")
