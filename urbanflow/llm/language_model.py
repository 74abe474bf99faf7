"""Scoring documents with a gated recurrent language model that is trained on the corpus itself.

The model knows every word that training texts hold often enough to learn from,
so its vocabulary grows with the corpus; rarer words share one place in it and
are told apart by how often they occur.  The next word's probability is the
probability of its class times those of the turns that lead to it in the tree of
its class.  Documents run side by side in lanes, and a
lane's state is carried from one window of words to the next until its document
ends: training cuts gradients at windows, scores are those of whole documents.

Training is spread over the cluster: in each round every task trains a copy of
the weights on its own share of documents, and what the copies changed is
averaged.  Larger vocabularies get larger shares, so that the copies together
grow no faster than the corpus.  Every training document is used once.
"""

from __future__ import annotations

import copy
import heapq
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice, repeat
from math import log10

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanflow.llm.shipping import share

END = b"\n"  # no word holds white space
HIDDEN = 16
#: The network's first choice is among about this many classes of words.
CLASSES = 64
#: The network tells apart all words that occur so often in training.
KNOWN_COUNT = 20
#: Words whose counts are broadcast, or all that the network knows if those are more; the others' counts are joined.
COMMON_WORDS = 200_000
ROUNDS = 3
WINDOW = 48
LANES = 384
#: A task holds about this many words of documents at once, four bytes each, or one longer document.
WORDS_AT_ONCE = 4_000_000
#: A task sends its counts on when it holds this many words.
COUNTS_AT_ONCE = 400_000
LEARNING_RATE = 0.01
#: The first step of a word's own weights.
ROW_RATE = 0.1
#: A task that trains a copy sees so many words for each one that the network knows.
WORDS_SEEN = 12
#: Tasks' changes are averaged in blocks of so many rows, whose numbers fit two bytes.
ROWS_AT_ONCE = 16_384


def tokens(text: str | None) -> list[bytes]:
    """Words (runs of characters other than space and the control characters 9 to 13) and an end.  A-Z are lower-cased."""
    return [*(text or "").encode().lower().split(), END]


def word_counts(docs: DataFrame, text: str) -> DataFrame:
    """``word, n`` over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(list(held.keys()), pa.binary()), pa.array(list(held.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for t in batch.column(0):
                held.update(tokens(t.as_py()))
                if len(held) > COUNTS_AT_ONCE:
                    yield rows()
                    held.clear()
        yield rows()

    return (docs.select(F.col(f"`{text}`").cast("string")).mapInArrow(count, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


@dataclass
class Vocabulary:
    """Counts of common words; the first ``known`` of them have places 1, 2, ... in the network.

    Among words about as frequent, those with like endings stand together:
    endings tell languages and parts of speech, which the network learns first.
    """

    counts: dict[bytes, int]
    known: int
    total: int       # training tokens
    distinct: int    # distinct ones
    known_total: int

    def __post_init__(self) -> None:
        words = sorted(self.counts, key=lambda w: (-self.counts[w], w))
        words[:self.known] = sorted(words[:self.known], key=lambda w: (-self.counts[w].bit_length(), w[::-1]))
        self.place = {w: i for i, w in enumerate(words, 1)}
        self.log_count = np.array([0.0, *(log10(self.counts[w] + 0.5) for w in words)])

    @property
    def frequencies(self) -> np.ndarray:
        """How often each place of the network occurs in training."""
        return np.array([self.total - self.known_total, *(self.counts[w] for w in islice(self.place, self.known))], float)

    @property
    def base_scale(self) -> float:
        return log10(self.total + 0.5 * (self.distinct + 1))

    @property
    def rest_scale(self) -> float:
        """As ``base_scale``, for the words that share place 0 in the network."""
        return log10(self.total - self.known_total + 0.5 * (self.distinct - self.known + 1))


def most_common(counts: DataFrame, most: int) -> DataFrame:
    """The commonest words, at most ``most``; words with equal counts are taken or left together."""
    levels = counts.groupBy("n").agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("n"))
    least, taken = None, 0
    for n, words in levels.toLocalIterator():
        taken += words
        if taken > most:
            break
        least = n
    return counts.where(F.lit(False) if least is None else F.col("n") >= least)


def read_vocabulary(counts: DataFrame, common: int = COMMON_WORDS, least: int = KNOWN_COUNT) -> Vocabulary:
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    known = counts.where(F.col("n") >= least)
    found = {bytes(w): n for w, n in (known if known.count() > common else most_common(counts, common)).collect()}
    first = [n for n in found.values() if n >= least]
    return Vocabulary(found, len(first), total, distinct, sum(first))


def squashed(x: np.ndarray) -> np.ndarray:
    """x / (1 + |x|), between -1 and 1 like the hyperbolic tangent, at a fraction of its cost."""
    below = np.abs(x)
    below += 1
    return np.divide(x, below, out=below)


def run_sums(rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of the runs of rows that begin at ``starts``, most of which are single rows."""
    sizes = np.diff(starts, append=len(rows))
    sums, long = rows.take(starts, axis=0), sizes > 1
    if long.any():
        inner = rows.take(np.flatnonzero(np.repeat(long, sizes)), axis=0)
        sums[long] = np.add.reduceat(inner, np.cumsum(sizes[long]) - sizes[long])
    return sums


class Network:
    """A gated recurrent unit over places 0 to ``size - 1`` with a softmax over classes and a tree in each class.

    Gates go from 0 to 1 and states from -1 to 1 by ``squashed``.  A class is a
    range of places, which is halved until one is left.  The halves from place
    ``m`` on are told from those before it by row ``m`` of ``words``, so the cost
    of a word grows with the logarithm of the vocabulary.
    """

    def __init__(self, frequencies: np.ndarray, seed: int = 1) -> None:
        self.size = size = len(frequencies)
        share_of = (frequencies + 0.5) / (frequencies + 0.5).sum()
        # Classes are about equally likely, or one common word.  Place 0, all rare words, is a class of its own.
        parts = (CLASSES * np.cumsum(share_of[1:])).astype(np.int64)
        self.class_of = np.concatenate(([0], 1 + np.unique(parts, return_inverse=True)[1])).astype(np.int32)
        self.first = np.searchsorted(self.class_of, np.arange(self.class_of[-1] + 2)).astype(np.int32)
        random = np.random.default_rng(seed)
        classes = np.add.reduceat(share_of, self.first[:-1])
        small = lambda *shape: random.normal(0, 0.1, shape).astype(np.float32)
        self.weights = {
            "inputs": small(size, HIDDEN), "turns": 2.5 * small(HIDDEN, 3 * HIDDEN), "states": small(HIDDEN, 3 * HIDDEN),
            "classes": small(HIDDEN, len(classes)), "class_bias": np.log(classes).astype(np.float32),
            "words": np.zeros((size, HIDDEN), np.float32), "word_bias": np.zeros(size, np.float32)}
        below = np.concatenate(([0], np.cumsum(share_of)))
        low, high = self.first[:-1], self.first[1:]
        while len(low):
            wide = high - low > 1
            low, high = low[wide], high[wide]
            middle = (low + high) // 2
            self.weights["word_bias"][middle] = np.log((below[high] - below[middle]) / (below[middle] - below[low]))
            low, high = np.concatenate((low, middle)), np.concatenate((middle, high))

    def __getstate__(self) -> dict:
        """Weights travel in half precision."""
        return self.__dict__ | {"weights": {name: w.astype(np.float16) for name, w in self.weights.items()}}

    def __setstate__(self, state: dict) -> None:
        self.__dict__ |= state | {"weights": {name: w.astype(np.float32) for name, w in state["weights"].items()}}

    def run(self, before: np.ndarray, state: np.ndarray, fresh: np.ndarray) -> tuple[np.ndarray, list]:
        """States after each step, with a column for each lane.

        ``before`` has the last words' places, ``fresh`` is 0 where a document starts.
        """
        w, h, steps = self.weights, HIDDEN, []
        given = (w["inputs"].take(before, axis=0) @ w["turns"]).transpose(0, 2, 1).copy()
        turned = w["states"].T.copy()
        out = np.empty((len(before), h, before.shape[1]), np.float32)
        for t in range(len(before)):
            old = state * fresh[t]
            inner = turned @ old
            gates = squashed(given[t, :2 * h] + inner[:2 * h])
            gates += 1
            gates *= 0.5
            keep, reset = gates[:h], gates[h:]
            new = squashed(given[t, 2 * h:] + reset * inner[2 * h:])
            state = out[t] = new + keep * (old - new)
            steps.append((old, inner[2 * h:], gates, new))
        return out, steps

    def predict(self, states: np.ndarray, after: np.ndarray, grads: dict | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Natural log probability of each next place, and with ``grads`` its gradient by the states."""
        w = self.weights

        def softmax(logits: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Log probabilities of the right rows, and the errors of all; words stand in columns, which sums run down faster."""
            logits -= logits.max(axis=0)
            logs = logits[right, np.arange(len(right))]
            np.exp(logits, out=logits)
            sums = logits.sum(axis=0)
            if grads is not None:
                logits /= -sums
                logits[right, np.arange(len(right))] += 1
            return logs - np.log(sums), logits

        # In the order of places, all visits to a row of the trees stand together.
        order = np.argsort(after)
        after, states = after[order], states[order]
        own, back = self.class_of[after], np.zeros_like(states)
        logs, error = softmax(w["classes"].T @ states.T + w["class_bias"][:, None], own)
        if grads is not None:
            grads["classes"], grads["class_bias"] = (error @ states).T, error.sum(axis=1)
            back = (w["classes"] @ error).T.copy()
        at, low, high, visited = np.arange(len(after)), self.first[own], self.first[own + 1], []
        while True:
            wide = np.flatnonzero(high - low > 1)
            if not len(wide):
                break
            at, low, high = at[wide], low[wide], high[wide]
            middle = (low + high) // 2
            beyond = after[at] >= middle
            inputs, rows = states.take(at, axis=0), w["words"].take(middle, axis=0)
            side = np.where(beyond, np.float32(1), np.float32(-1))
            odds = side * (np.einsum("ij,ij->i", inputs, rows) + w["word_bias"].take(middle))
            found = np.minimum(odds, 0) - np.log(1 + np.exp(-np.abs(odds)))
            logs[at] += found
            if grads is not None:
                error = side * (1 - np.exp(found))
                rows *= error[:, None]
                rows += back.take(at, axis=0)
                back[at] = rows
                starts = np.flatnonzero(np.diff(middle, prepend=-1))
                inputs *= error[:, None]
                visited.append((middle[starts], run_sums(inputs, starts), np.add.reduceat(error, starts)))
            low, high = np.where(beyond, middle, low), np.where(beyond, high, middle)
        if visited:
            rows, by_word, by_bias = map(np.concatenate, zip(*visited))
            grads["words"], grads["word_bias"] = (rows, by_word), (rows, by_bias)
        given = np.empty_like(order)
        given[order] = np.arange(len(order))
        return logs[given], back[given]

    def backward(self, before: np.ndarray, fresh: np.ndarray, steps: list, back: np.ndarray, grads: dict) -> None:
        """Gradients of the recurrent weights, cut off at the start of the window."""
        h, u = HIDDEN, self.weights["states"]
        by_input = np.empty((len(before), 3 * h, before.shape[1]), np.float32)
        by_inner, carried = np.empty_like(by_input), np.zeros_like(back[0])
        for t in range(len(before) - 1, -1, -1):
            old, inner, gates, new = steps[t]
            keep, reset = gates[:h], gates[h:]
            slopes = np.minimum(gates, 1 - gates)
            slopes *= 2 * slopes
            error = back[t] + carried
            raw = error * (1 - keep) * (1 - np.abs(new)) ** 2
            by_input[t, 2 * h:] = raw
            by_input[t, :h] = error * (old - new) * slopes[:h]
            by_input[t, h:2 * h] = raw * inner * slopes[h:]
            by_inner[t, :2 * h] = by_input[t, :2 * h]
            by_inner[t, 2 * h:] = raw * reset
            carried = (error * keep + u @ by_inner[t]) * fresh[t]
        olds = np.stack([s[0] for s in steps])
        grads["states"] = (olds @ by_inner.transpose(0, 2, 1)).sum(axis=0)
        flat, rows = before.ravel(), by_input.transpose(0, 2, 1).reshape(-1, 3 * h)
        order = np.argsort(flat)
        starts = np.flatnonzero(np.diff(flat[order], prepend=-1))
        grads["turns"] = self.weights["inputs"].take(flat, axis=0).T @ rows
        grads["inputs"] = flat[order][starts], run_sums((rows @ self.weights["turns"].T).take(order, axis=0), starts)


def in_lanes(docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places side by side, the document that each belongs to, and the lanes' lengths, longest first."""
    heap = [(0, i) for i in range(min(LANES, len(docs)))]
    lanes: list[list[int]] = [[] for _ in heap]
    for d in sorted(range(len(docs)), key=lambda d: -len(docs[d])):
        size, i = heapq.heappop(heap)
        lanes[i].append(d)
        heapq.heappush(heap, (size + len(docs[d]), i))
    heap.sort(reverse=True)
    sizes = np.array([size for size, _ in heap])
    places, owner = (np.zeros((sizes[0], len(heap)), np.int32) for _ in range(2))
    for column, (size, i) in enumerate(heap):
        places[:size, column] = np.concatenate([docs[d] for d in lanes[i]])
        owner[:size, column] = np.repeat(lanes[i], [len(docs[d]) for d in lanes[i]])
    return places, owner, sizes


def pass_over(network: Network, docs: list[np.ndarray], learn: Adam | None = None) -> np.ndarray:
    """Natural log probability of each document; with ``learn``, weights change after every window."""
    places, owner, sizes = in_lanes(docs)
    starts = np.ones(places.shape, bool)
    starts[1:] = owner[1:] != owner[:-1]
    before = np.zeros_like(places)
    before[1:] = places[:-1]
    before[starts] = 0
    fresh = (~starts).astype(np.float32)
    state, found = np.zeros((HIDDEN, len(sizes)), np.float32), np.zeros(len(docs))
    for a in range(0, len(places), WINDOW):
        width = int((sizes > a).sum())  # lanes that are over drop out
        part = slice(a, a + WINDOW), slice(width)
        live = np.flatnonzero(np.arange(a, min(a + WINDOW, len(places)))[:, None] < sizes[:width])
        after = places[part].ravel()[live]
        states, steps = network.run(before[part], state[:, :width], fresh[part])
        state = states[-1]
        grads: dict | None = {} if learn else None
        logs, back = network.predict(states.transpose(0, 2, 1).reshape(-1, HIDDEN)[live], after, grads)
        found += np.bincount(owner[part].ravel()[live], logs, len(docs))
        if learn:
            whole = np.zeros((before[part].size, HIDDEN), np.float32)
            whole[live] = back
            whole = whole.reshape(-1, width, HIDDEN).transpose(0, 2, 1).copy()
            network.backward(before[part], fresh[part], steps, whole, grads)
            learn.step(network.weights, grads, len(live))
    return found


class Adam:
    """Steps of a size that adapts to each weight.

    A gradient is an array like the weights, or the rows that it changes and
    their gradients.  Such rows have one step size each, which shrinks as they
    learn, so that rare words take larger steps than common ones.
    """

    def __init__(self, rate: float = LEARNING_RATE, row_rate: float = ROW_RATE) -> None:
        self.rate, self.row_rate, self.time, self.mean, self.square = rate, row_rate, 0, {}, {}

    def step(self, weights: dict, grads: dict, count: int) -> None:
        self.time += 1
        rate = self.rate * (1 - 0.99 ** self.time) ** 0.5 / (1 - 0.9 ** self.time)
        for name, g in grads.items():
            if isinstance(g, tuple):
                self._step_rows(name, weights[name], *g)
                continue
            if name not in self.mean:
                self.mean[name], self.square[name] = np.zeros_like(weights[name]), np.zeros_like(weights[name])
            g = g / np.float32(count)
            mean = self.mean[name] = 0.9 * self.mean[name] + 0.1 * g
            square = self.square[name] = 0.99 * self.square[name] + 0.01 * g * g
            weights[name] += np.float32(rate) * mean / (np.sqrt(square) + 1e-7)

    def _step_rows(self, name: str, weights: np.ndarray, rows: np.ndarray, g: np.ndarray) -> None:
        if name not in self.square:
            self.square[name] = np.zeros(len(weights), np.float32)
        flat = g.reshape(len(g), -1)
        square = self.square[name][rows] + np.einsum("ij,ij->i", flat, flat) / np.float32(flat.shape[1]) + np.float32(1e-12)
        self.square[name][rows] = square
        flat *= (np.float32(self.row_rate) / np.sqrt(square))[:, None]
        g += weights.take(rows, axis=0)
        weights[rows] = g


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Keys and places of documents, as many at once as lanes need to be well filled."""
    keys, docs, size, unpack = [], [], 0, zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for key, places in zip(batch.column(0).to_pylist(), batch.column(1)):
            keys.append(key)
            docs.append(np.frombuffer(unpack(places.as_buffer()), np.uint32))
            size += len(docs[-1])
            if size > WORDS_AT_ONCE:
                yield keys, docs
                keys, docs, size = [], [], 0
    if docs:
        yield keys, docs


def _encode(vocabulary: Broadcast, packed: bool = False) -> Callable[[str], Column]:
    """Places for the network, sums over common words, and the rare words of a text, with a space between any two.

    Places have four bytes each; ``packed`` compresses them.
    """
    kind = ("struct<places: binary, n_tokens: long, n_common: long, common: double, rest: double, n_rest: long, "
            "rare: string, times: array<int>>")

    @F.arrow_udf(kind)
    def encode(texts: pa.Array) -> pa.Array:
        own, rows, pack = vocabulary.value, [], zstandard.ZstdCompressor(1).compress if packed else bytes
        find = own.place.get
        for t in texts:
            words = tokens(t.as_py())
            at = np.fromiter(map(find, words, repeat(0)), np.int32, len(words))
            places = np.where(at > own.known, 0, at)
            logs, rare = own.log_count[at], Counter([words[i] for i in np.flatnonzero(at == 0).tolist()])
            rows.append((pack(places.astype(np.uint32).tobytes()), len(words), int((at > 0).sum()), float(logs.sum()),
                         float(logs[places == 0].sum()), int((places == 0).sum()),
                         b" ".join(rare) if rare else None, list(rare.values())))
        kinds = (pa.binary(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64(), pa.string(),
                 pa.list_(pa.int32()))
        return pa.StructArray.from_arrays(
            [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)],
            ["places", "n_tokens", "n_common", "common", "rest", "n_rest", "rare", "times"])

    return encode


def train(encoded: DataFrame, network: Network, total: int) -> Network:
    """Add, round by round, the average change that tasks learn on their documents (``row``, ``places``; ``total`` words)."""
    spark = encoded.sparkSession
    copies, cores = max(1, total // (ROUNDS * WORDS_SEEN * network.size)), spark.sparkContext.defaultParallelism
    copies -= copies % cores if copies > cores else 0  # no task runs alone at the end
    for turn in range(ROUNDS):
        shared = share(spark, network)

        def learn(batches: Iterator[pa.RecordBatch], shared: Broadcast = shared, turn: int = turn) -> Iterator[pa.RecordBatch]:
            own, steps, seen = None, Adam(row_rate=ROW_RATE / (turn + 1)), 0
            for _, docs in _groups(batches):
                if own is None:
                    own = copy.deepcopy(shared.value)
                pass_over(own, docs, steps)
                seen += sum(map(len, docs))
            for name, square in steps.square.items():
                rows = np.flatnonzero(square.reshape(len(square), -1).any(axis=1))
                for start in range(0, len(square), ROWS_AT_ONCE):
                    met = rows[slice(*np.searchsorted(rows, (start, start + ROWS_AT_ONCE)))]
                    if len(met):
                        change = own.weights[name][met] - shared.value.weights[name][met]
                        yield pa.RecordBatch.from_pylist([{
                            "name": name, "start": start, "rows": (met - start).astype(np.uint16).tobytes(),
                            "change": change.astype(np.float16).tobytes(), "words": seen}])

        def average(copies: pa.Table) -> pa.Table:
            """Each row's mean change in the copies that met it."""
            total, words = 0, np.zeros(ROWS_AT_ONCE)
            for c in copies.to_pylist():
                rows = np.frombuffer(c["rows"], np.uint16)
                change = np.frombuffer(c["change"], np.float16).reshape(len(rows), -1)
                if not words.any():
                    total = np.zeros((ROWS_AT_ONCE, change.shape[1]))
                total[rows] += change.astype(float) * c["words"]
                words[rows] += c["words"]
            met = np.flatnonzero(words)
            change = (total[met] / words[met, None]).astype(np.float32)
            return pa.table({"name": copies["name"][:1], "start": copies["start"][:1],
                             "rows": pa.array([met.astype(np.uint16).tobytes()], pa.binary()),
                             "change": pa.array([change.tobytes()], pa.binary())})

        mine = encoded.where(F.pmod(F.xxhash64("row"), F.lit(ROUNDS)) == turn).select("row", "places")
        changes = (mine.coalesce(copies).mapInArrow(learn, "name string, start long, rows binary, change binary, words long")
                   .groupBy("name", "start").applyInArrow(average, "name string, start long, rows binary, change binary"))
        for name, start, rows, change in changes.collect():
            weights, at = network.weights[name], start + np.frombuffer(rows, np.uint16).astype(np.int64)
            weights[at] += np.frombuffer(change, np.float32).reshape(len(at), *weights.shape[1:])
        shared.destroy()
    return network


def score(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of every text under word counts and under the network.

    Both learn only from rows where ``training`` is true.  Returns ``key``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` and ``score``.  Null and empty texts are
    a single end.  With no training rows every word is equally new to both.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"),
                        F.coalesce(training, F.lit(False)).alias("training"))
    counts = word_counts(texts.where("training"), "text").checkpoint()
    vocabulary = read_vocabulary(counts)
    encode = _encode(share(spark, vocabulary), packed=True)
    encoded = (texts.select("key", "training", encode("text").alias("t")).select("key", "training", "t.*")
               .withColumn("row", F.monotonically_increasing_id()).checkpoint())

    network = train(encoded.where("training").select("row", "places"), Network(vocabulary.frequencies), vocabulary.total)
    shared = share(spark, network)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, places in _groups(batches):
            logs = pass_over(shared.value, places) / np.log(10)
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array(logs)], ["row", "network"])

    judged = encoded.select("row", "places").mapInArrow(judge, "row long, network double")
    rare = (encoded.select("row", F.inline(F.arrays_zip(F.split("rare", " ").alias("word"), F.col("times"))))
            .withColumn("word", F.col("word").cast("binary")))
    of_rare = (rare.join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + F.lit(0.5))).alias("rare_logs"),
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("rare_known")))
    logs = F.coalesce("rare_logs", F.lit(0.0))
    return (encoded.drop("places", "rare", "times").join(judged, "row").join(of_rare, "row", "left").select(
        F.col("key").alias(key), (~F.col("training")).alias("held_out"), "n_tokens",
        (F.col("n_common") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("common") + logs - F.col("n_tokens") * F.lit(vocabulary.base_scale)).alias("base_score"),
        (F.col("network") + F.col("rest") + logs - F.col("n_rest") * F.lit(vocabulary.rest_scale)).alias("score")))
