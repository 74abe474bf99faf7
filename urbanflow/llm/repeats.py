"""Removing byte strings that occur more than once in a corpus, by a distributed suffix sort.

A string of ``length`` bytes that occurs twice holds the same bytes around the same
landmark both times: the run of ``GRAM`` bytes with the smallest hash in it.  So
only suffixes that start at landmarks are sorted, and of these only the ones
whose landmark occurs again.

Each task sorts its suffixes into runs and sends every run front-coded: a suffix
is stored as the number of bytes it shares with the one before, and the rest.
The receiving tasks merge runs with a loser tree that keeps, for each waiting
suffix, how much it shares with the last one taken, and never compares those
bytes again.  What the merge learns about neighbours shows how far each suffix
matches another one to the right; the bytes before the landmark, which follow in
the sort key in reverse, show the same for the left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 64
#: Suffixes with one landmark are compared in blocks of about this many; every pair of blocks is one more copy of both.
BLOCK = 200_000
#: A task sends its suffixes on when it holds this many.
RUN = 50_000
_STEP = 1 << 16
_PAD = b"\xff"  # no text in UTF-8 holds this byte
_BASE = np.uint64(0x9E3779B97F4A7C15)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of every run of ``GRAM`` bytes, by doubling: a run's hash comes from those of its halves."""
    values = (data.astype(np.uint64) + np.uint64(1)) * _BASE
    size = 1
    while size < GRAM:
        values = values[:-size] * np.uint64(0xD6E8FEB86659FD93) + (values[size:] ^ (values[size:] >> np.uint64(29)))
        size *= 2
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def landmarks(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the runs that are smallest in some string of ``length`` bytes."""
    window = length - GRAM + 1
    if len(data) < length:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    hashes = gram_hashes(np.frombuffer(data, np.uint8))
    least = _sliding(hashes, window, np.minimum)
    # A run is a landmark if it is the least of some window: no window that holds it has a greater least.
    least = np.concatenate((np.zeros(window - 1, np.uint64), least, np.zeros(window - 1, np.uint64)))
    places = np.flatnonzero(_sliding(least, window, np.maximum) == hashes)
    return places, hashes[places].view(np.int64)


def _sliding(values: np.ndarray, window: int, choose: np.ufunc) -> np.ndarray:
    """The least or greatest value of every window: of a block's end and the next block's start."""
    blocks, count = -(-len(values) // window), len(values) - window + 1
    padded = np.concatenate((values, np.full(blocks * window - len(values), values[-1])))
    grid = padded.reshape(blocks, window)
    onward = choose.accumulate(grid, axis=1).ravel()
    ends = choose.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return choose(ends[:count], onward[window - 1:window - 1 + count])


def shared(a: bytes, b: bytes, known: int = 0) -> int:
    """How many first bytes two strings share, given that ``known`` of them are equal."""
    low, high = known, min(len(a), len(b))
    step = 16
    while low < high:  # look further ahead as long as all is equal, then halve
        end = min(high, low + step)
        if a[low:end] == b[low:end]:
            low, step = end, step * 4
        elif end - low == 1:
            return low
        else:
            high, step = end, max(1, (end - low) // 2)
    return low


class LoserTree:
    """Merges sorted runs of (string, bytes shared with the one before, payload)."""

    def __init__(self, runs: list[Iterator[tuple[bytes, int, tuple]]]) -> None:
        self.runs = runs
        self.size = 1 << max(0, len(runs) - 1).bit_length()
        # A leaf is (string, bytes shared with the last string taken, payload, run); None is an empty run.
        self.losers: list[tuple | None] = [None] * self.size

    def _play(self, a: tuple | None, b: tuple | None) -> tuple[tuple | None, tuple | None]:
        """Winner and loser; what each shares with the last string taken decides, if it differs."""
        if a is None or b is None:
            return (b, a) if a is None else (a, b)
        if a[1] != b[1]:
            return (a, b) if a[1] > b[1] else (b, a)
        same = shared(a[0], b[0], a[1])
        if a[0][same:same + 1] <= b[0][same:same + 1]:
            return a, (b[0], same, *b[2:])
        return b, (a[0], same, *a[2:])

    def _next(self, run: int) -> tuple | None:
        item = next(self.runs[run], None) if run < len(self.runs) else None
        return None if item is None else (*item, run)

    def __iter__(self) -> Iterator[tuple[bytes, int, tuple]]:
        def build(node: int) -> tuple | None:
            if node >= self.size:
                return self._next(node - self.size)
            winner, self.losers[node] = self._play(build(2 * node), build(2 * node + 1))
            return winner

        winner = build(1)
        while winner is not None:
            yield winner[:3]
            node = (winner[3] + self.size) // 2
            winner = self._next(winner[3])
            while node:
                winner, self.losers[node] = self._play(winner, self.losers[node])
                node //= 2


def front_coded(suffixes: list[tuple[bytes, bytes, int]]) -> dict[str, bytes]:
    """A sorted run of (string, document, place) as shared lengths, rests and payloads."""
    same = [0, *(shared(a[0], b[0]) for a, b in zip(suffixes, suffixes[1:]))]
    rests = [s[0][n:] for s, n in zip(suffixes, same)]
    return {"same": np.array(same, np.uint16).tobytes(), "sizes": np.array([len(r) for r in rests], np.uint16).tobytes(),
            "rests": zstandard.compress(b"".join(rests), 3), "docs": b"".join(s[1] for s in suffixes),
            "places": np.array([s[2] for s in suffixes], np.int64).tobytes()}


def decoded(run: dict[str, bytes]) -> Iterator[tuple[bytes, int, tuple[bytes, int]]]:
    """The suffixes of a front-coded run, one at a time."""
    at, last, rests = 0, b"", zstandard.decompress(run["rests"])
    for i, (same, size, place) in enumerate(zip(np.frombuffer(run["same"], np.uint16).tolist(),
                                                np.frombuffer(run["sizes"], np.uint16).tolist(),
                                                np.frombuffer(run["places"], np.int64).tolist())):
        last = last[:same] + rests[at:at + size]
        at += size
        yield last, same, (run["docs"][16 * i:16 * i + 16], place)


def _by_match(order: list[int], same: list[int], rank: int) -> Iterator[tuple[int, int]]:
    """Partners of the string at ``rank`` from the longest match on, with its length."""
    down, up = rank, rank + 1
    low, high = same[down], same[up]
    while low or high:
        if low >= high:
            down -= 1
            yield order[down], low
            low = min(low, same[down])
        else:
            yield order[up], high
            up += 1
            high = min(high, same[up])
    while True:
        yield -1, 0


def reaches(rights: list[bytes], lefts: list[bytes], copies: list[int], length: int) -> list[tuple[int, int] | None]:
    """How far left and right of its landmark each suffix repeats elsewhere, as parts of ``length`` bytes or more.

    ``lefts`` hold the bytes before the landmark in reverse.  A suffix may match
    one partner further to the left and another further to the right.  Partners
    are tried from the longest match on, by turns for either side, until those
    that are left can't match ``length`` bytes in all or go beyond what was found.
    """
    n = len(rights)
    found: list[tuple[int, int] | None] = [None] * n
    unsettled = []
    for i in range(n):
        if len(rights[i]) + len(lefts[i]) >= length:
            if copies[i] > 1:
                found[i] = len(lefts[i]), len(rights[i])
            elif n > 1:
                unsettled.append(i)
    if not unsettled:
        return found
    if n == 2:
        reach = shared(lefts[0], lefts[1]), shared(rights[0], rights[1])
        return [reach if i in unsettled and sum(reach) >= length else found[i] for i in (0, 1)]

    sides = []
    for strings in (lefts, rights):
        order = sorted(range(n), key=strings.__getitem__)
        rank = [0] * n
        for r, i in enumerate(order):
            rank[i] = r
        sides.append((order, [0, *(shared(strings[a], strings[b]) for a, b in zip(order, order[1:])), 0], rank))
    for i in unsettled:
        by_left, by_right = (_by_match(order, same, rank[i]) for order, same, rank in sides)
        left = right = 0
        while True:
            (a, most_left), (b, most_right) = next(by_left), next(by_right)
            if most_left + most_right < length or (left >= most_left and right >= most_right):
                break
            for j, l, r in ((a, most_left, None), (b, None, most_right)):
                if j >= 0:
                    l = shared(lefts[i], lefts[j]) if l is None else l
                    r = shared(rights[i], rights[j]) if r is None else r
                    if l + r >= length:
                        left, right = max(left, l), max(right, r)
        if right:
            found[i] = left, right
    return found


def _landmarks_of(docs: DataFrame, length: int) -> DataFrame:
    """``doc, hashes, places`` of the landmarks in every text that has any."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(doc, *landmarks(text.as_py().encode(), length)) for doc, text in zip(*batch.columns)]
            found = [f for f in found if len(f[1])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[0].as_py() for f in found], pa.binary()), pa.array([f[2] for f in found], pa.list_(pa.int64())),
                 pa.array([f[1] for f in found], pa.list_(pa.int64()))], ["doc", "hashes", "places"])

    return docs.select("doc", "text").mapInArrow(find, "doc binary, hashes array<long>, places array<long>")


def _runs(suffixes: DataFrame, length: int, targets: int) -> DataFrame:
    """Sorted, front-coded runs of the suffixes at each text's ``marks``, and the task that merges them."""
    kind = "target int, same binary, sizes binary, rests binary, docs binary, places binary"

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, bytes, bytes, int]] = []

        def runs() -> pa.RecordBatch:
            held.sort()
            rows = [{"target": t, **front_coded([s[1:] for s in run])} for t, run in groupby(held, lambda s: s[0])]
            held.clear()
            return pa.RecordBatch.from_pylist(rows, pa.schema([("target", pa.int32())] + [
                (c, pa.binary()) for c in ("same", "sizes", "rests", "docs", "places")]))

        for batch in batches:
            for doc, text, marks in zip(*(batch.column(i) for i in range(3))):
                data, doc = text.as_py().encode(), doc.as_py()
                for mark in marks.as_py():
                    place, part = mark["place"], mark["part"]
                    key = (part.to_bytes(8, "big", signed=True) + data[place:place + length].ljust(length, _PAD)
                           + data[max(0, place - length + GRAM):place][::-1])
                    held.append((part % targets, key, doc, place))
                if len(held) > RUN:
                    yield runs()
        if held:
            yield runs()

    return suffixes.select("doc", "text", "marks").mapInArrow(sort, kind)


def _repeated_parts(runs: DataFrame, length: int) -> DataFrame:
    """``doc, start, end`` of parts that repeat elsewhere, from merging all runs sent to a task."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[bytes, int, int]] = []
        keys: list[bytes] = []
        payloads: list[list[tuple[bytes, int]]] = []

        def settle() -> None:
            rights = [k[8:8 + length].rstrip(_PAD) for k in keys]
            lefts = [k[8 + length:] for k in keys]
            for reach, owners in zip(reaches(rights, lefts, [len(p) for p in payloads], length), payloads):
                if reach:
                    found.extend((doc, place - reach[0], place + reach[1]) for doc, place in owners)
            keys.clear()
            payloads.clear()

        def rows() -> pa.RecordBatch:
            columns = list(zip(*found)) or [(), (), ()]
            found.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.int64()))], ["doc", "start", "end"])

        tree = LoserTree([decoded(run) for batch in batches for run in batch.to_pylist()])
        for key, same, payload in tree:
            if keys and same == len(key) == len(keys[-1]):
                payloads[-1].append(payload)
                continue
            if keys and same < 8 + GRAM:  # another landmark
                settle()
                if len(found) > _STEP:
                    yield rows()
            keys.append(key)
            payloads.append([payload])
        if keys:
            settle()
        yield rows()

    return runs.repartition("target").mapInArrow(merge, "doc binary, start long, end long")


def _without(length: int) -> Callable[[Column, Column], Column]:
    @F.arrow_udf("struct<kept: binary, n_bytes: long, n_removed: long, n_spans: long>")
    def cut(texts: pa.Array, parts: pa.Array) -> pa.Array:
        rows = []
        for text, spans in zip(texts, parts):
            data, kept, done, removed, runs = (text.as_py() or "").encode(), [], 0, 0, 0
            for start, end in sorted((s["start"], s["end"]) for s in spans.as_py() or ()):
                if start > done or not runs:
                    kept.append(data[done:start])
                    runs, removed, done = runs + 1, removed + end - start, end
                elif end > done:
                    removed, done = removed + end - done, end
            kept.append(data[done:])
            rows.append({"kept": b"".join(kept), "n_bytes": len(data), "n_removed": removed, "n_spans": runs})
        return pa.array(rows, pa.struct([("kept", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                                         ("n_spans", pa.int64())]))

    return cut


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 400) -> DataFrame:
    """``key, kept, n_bytes, n_removed, n_spans`` for every row: its text without repeated strings.

    Texts are UTF-8 bytes; null counts as empty.  Each byte goes that lies in a
    string of ``length`` bytes which also starts at another place of any text,
    the same one included; all of its occurrences go.  ``kept`` may split a
    character.  Repeated rows are copies like any others.
    """
    if length < 2 * GRAM:
        raise ValueError(f"strings must have {2 * GRAM} bytes at least")
    spark = docs.sparkSession
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    # Rows with the same key and text share a name, which is right: they share their repeats too.
    name = F.unhex(F.md5(F.concat_ws(":", F.col(f"`{key}`").cast("string"), body).cast("binary")))
    named = docs.select(F.col(f"`{key}`").alias("key"), body.alias("text"), name.alias("doc"))

    marked = _landmarks_of(named, length).checkpoint()
    found = marked.select("doc", F.inline(F.arrays_zip(F.col("hashes").alias("hash"), F.col("places").alias("place"))))
    again = (marked.select(F.explode("hashes").alias("hash")).groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
             .withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int")))
    own = F.pmod(F.xxhash64("doc", "place"), F.col("blocks")).cast("int")
    part = F.when(F.col("blocks") == 1, F.col("hash")).otherwise(
        F.xxhash64("hash", F.least("own", "other"), F.greatest("own", "other")))
    marks = (found.join(again, "hash").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("doc", F.struct("place", part.alias("part")).alias("mark"))
             .groupBy("doc").agg(F.collect_set("mark").alias("marks")))
    targets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = (_repeated_parts(_runs(named.join(marks, "doc"), length, targets), length)
             .groupBy("doc").agg(F.collect_set(F.struct("start", "end")).alias("parts")))
    return (named.join(parts, "doc", "left").select("key", _without(length)("text", "parts").alias("cut"))
            .select(F.col("key").alias(key), "cut.*"))
