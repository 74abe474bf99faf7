"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's fingerprint has a bit set when more than half of the hashes of
its word shingles have it set, so near copies differ in few bits.  To find all
fingerprints within a radius ``r`` of each other, every bit position gets a
non-zero vector of ``r + 1`` bits, and every non-zero vector ``v`` of that length
makes one table: the table looks only at positions whose vector has an odd
product with ``v``.  Up to ``r`` differing positions always leave some ``v`` that
is blind to all of them, so each such pair meets in at least one table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanflow.operators.components import connected_components

BITS = 64
SEED = 42
#: Fingerprints of one bucket are compared in blocks of about this many.
BLOCK = 4096


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The fingerprint of one text as an unsigned number; 0 if it has no words.

    Words are runs of characters other than space and the control characters
    9 to 13, with A-Z lower-cased.  A text of fewer words is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle, len(words))
    spans = zip(starts[:len(words) - k + 1].tolist(), ends[k - 1:].tolist())
    hash_of = xxhash.xxh64_intdigest
    hashes = np.array([hash_of(line[a:b], SEED) for a, b in spans], dtype="<u8")
    ones = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(sum(1 << i for i in np.flatnonzero(2 * ones > len(hashes)).tolist()))


def with_fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3) -> DataFrame:
    """``docs`` with the column ``fingerprint`` (64 bits in a long)."""
    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint(t.as_py(), shingle) for t in texts], dtype=np.uint64)
        return pa.array(found.view(np.int64))

    return docs.withColumn("fingerprint", prints(F.col(f"`{text}`")))


def covering_masks(radius: int) -> list[int]:
    """Bit masks of which one at least keeps none of any ``radius`` chosen positions."""
    vectors = 2 ** (radius + 1) - 1
    of_position = [1 + i % vectors for i in range(BITS)]
    return [sum(1 << i for i, m in enumerate(of_position) if (m & v).bit_count() % 2)
            for v in range(1, vectors + 1)]


def spanning_links(group: np.ndarray, prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Positions linked within the radius inside equal, adjacent ``group`` values.

    Of all such links only a spanning forest is returned: it joins what the
    links join, with fewer links than fingerprints.
    """
    root = np.arange(len(prints))
    left, lag, kept = np.arange(len(prints)), 0, []

    def find(x: int) -> int:
        while root[x] != x:
            x = int(root[x])
        return x

    while True:
        lag += 1
        left = left[left + lag < len(prints)]
        left = left[group[left] == group[left + lag]]
        if not len(left):
            return kept
        near = left[np.bitwise_count(prints[left] ^ prints[left + lag]) <= radius]
        near = near[root[near] != root[near + lag]]
        for i in near.tolist():
            a, b = find(i), find(i + lag)
            if a != b:
                root[max(a, b)] = min(a, b)
                kept.append((i, i + lag))
        if len(near):
            while (root != root[root]).any():
                root = root[root]


def near_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links ``a, b`` that connect all of the distinct longs ``fingerprint`` within ``radius`` bits.

    A bucket with many members is cut into blocks and each pair of blocks is
    compared by a task of its own, so no task holds more than two blocks of a
    bucket and no pair is left out.
    """
    signed = [m - 2 ** BITS if m >= 2 ** (BITS - 1) else m for m in covering_masks(radius)]
    value = F.col("fingerprint")
    keys = F.explode(F.array(*[F.xxhash64(F.lit(t), value.bitwiseAND(F.lit(m).cast("long")))
                               for t, m in enumerate(signed)])).alias("bucket")
    members = prints.select("fingerprint", keys)
    shared = (members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
              .withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    dealt = (members.join(shared, "bucket").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))
                     .alias("part"), "fingerprint"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = np.empty(0, np.int64), np.empty(0, np.uint64)

        def linked(p: np.ndarray, f: np.ndarray) -> pa.RecordBatch:
            pairs = np.array(spanning_links(p, f, radius), dtype=np.int64).reshape(-1, 2)
            ends = f.view(np.int64)
            return pa.RecordBatch.from_arrays(
                [pa.array(ends[pairs[:, 0]]), pa.array(ends[pairs[:, 1]])], ["a", "b"])

        for batch in batches:
            part = np.concatenate((part, batch.column(0).to_numpy()))
            held = np.concatenate((held, batch.column(1).to_numpy().view(np.uint64)))
            whole = int(np.searchsorted(part, part[-1])) if len(part) else 0  # the last part may go on
            if whole:
                yield linked(part[:whole], held[:whole])
                part, held = part[whole:], held[whole:]
        yield linked(part, held)

    return (dealt.repartition("part").sortWithinPartitions("part")
            .mapInArrow(link, "a long, b long"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle: int = 3, radius: int = 3) -> DataFrame:
    """``key, fingerprint, component_id`` for every row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the smallest key that a chain of links reaches.
    Equal fingerprints are merged before any comparison, so a text copied any
    number of times costs one comparison.  Null and empty texts have the
    fingerprint 0 and are linked like any others.  Null keys never name a
    component; one with no other key has a null name.
    """
    prints = with_fingerprints(docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text")),
                               "text", shingle).select("key", "fingerprint").checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("key").alias("first")).checkpoint()
    components = connected_components(near_links(distinct, radius))
    placed = distinct.join(components, distinct.fingerprint == components.node, "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    names = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = placed.join(names, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")
