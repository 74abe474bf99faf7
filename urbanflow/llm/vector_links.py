"""Near-duplicate embeddings: an exact range join of vectors by their cosine.

Two unit vectors with cosine ``c`` are ``sqrt(2 - 2c)`` apart, so a least cosine is
a greatest distance, the reach.  A few vectors serve as pivots, and every vector
lives in the cell of its nearest pivot.  By the triangle inequality it can have a
partner in another cell only if it is no further from that cell's pivot than the
cell's radius and the reach together; it must also lie within the reach of the plane
halfway between the two pivots.  It visits the cells that pass both tests and come
before its own, so each pair of vectors meets exactly once.  Cells join independently.

Residents of a cell with many vectors are dealt over parts of bounded size.  A task
holds one part's residents; visitors stream past them.  Copies of a vector are
merged before any comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanflow.operators.components import connected_components
from urbanflow.llm.meetings import by_part

#: Bytes of the vectors that live in one part.
PART_BYTES = 16 << 20
#: Fewest and most pivots.  More of them make cells smaller and visits more frequent.
PIVOTS = 4, 1024
#: Covers rounding in distances, so that no pair is missed; cosines decide about links.
SLACK = 1e-6


def _units(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix, scaled to length 1."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True, initial=0)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _by_length(vectors: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each length of vector with the places where it occurs and the unit vectors there."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths).tolist():
        places = np.flatnonzero(lengths == length)
        yield length, places, _units(vectors.take(pa.array(places)))


def _apart(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _homes(pivots: dict[int, np.ndarray]):
    """The nearest pivot's number and distance; vectors of a length without pivots live in cell 0."""
    @F.arrow_udf("struct<cell: int, away: double>")
    def home(vectors: pa.Array) -> pa.Array:
        cell, away = np.zeros(len(vectors), np.int32), np.full(len(vectors), 2.0)
        for length, places, units in _by_length(vectors):
            if length in pivots:
                cosines = units @ pivots[length].T
                cell[places], away[places] = cosines.argmax(axis=1), _apart(cosines.max(axis=1))
        return pa.StructArray.from_arrays([pa.array(cell), pa.array(away)], ["cell", "away"])

    return home


def _visited(pivots: dict[int, np.ndarray], radii: dict[tuple[int, int], float], reach: float):
    """Cells in which a vector may have partners: its own first, then earlier ones."""
    between = {n: _apart(p @ p.T) for n, p in pivots.items()}
    radius = {n: np.array([radii.get((n, i), -9.0) for i in range(len(p))]) for n, p in pivots.items()}

    @F.arrow_udf("array<int>")
    def cells(vectors: pa.Array) -> pa.Array:
        found = [[0]] * len(vectors)
        for length, places, units in _by_length(vectors):
            if length not in pivots:
                continue
            cosines = units @ pivots[length].T
            own = cosines.argmax(axis=1)
            inside = _apart(cosines) <= radius[length] + reach
            beyond = cosines.max(axis=1, keepdims=True) - cosines <= reach * between[length][own]
            near = inside & beyond & (np.arange(len(pivots[length])) < own[:, None])
            for place, cell, others in zip(places.tolist(), own.tolist(), near):
                found[place] = [cell, *np.flatnonzero(others).tolist()]
        return pa.array(found, pa.list_(pa.int32()))

    return cells


class _Part:
    """Residents of one part, the links found among them and with visitors, and what joins them."""

    def __init__(self, residents: pa.RecordBatch, least: float) -> None:
        self.least, self.nodes = least, residents.column("node")
        self.units, self.copies = _units(residents.column("vector")), residents.column("copies").to_numpy()
        self.links, self.root = np.zeros(len(self.nodes), np.int64), np.arange(len(self.nodes))
        self.width = max((4 << 20) // len(self.nodes), 1)

    def meet(self, others: pa.RecordBatch | None = None) -> Iterator[pa.RecordBatch]:
        """Compare visitors, or the residents themselves, with the residents."""
        units = self.units if others is None else _units(others.column("vector"))
        nodes = self.nodes if others is None else others.column("node")
        copies = self.copies if others is None else others.column("copies").to_numpy()
        for start in range(0, len(units), self.width):
            other, here = np.nonzero(units[start:start + self.width] @ self.units.T >= self.least)
            other += start
            if others is None:
                other, here = other[here < other], here[here < other]
            self.links += np.bincount(here, copies[other], len(self.links)).astype(np.int64)
            theirs = np.bincount(other, self.copies[here], len(units)).astype(np.int64)
            if others is None:
                self.links += theirs
            else:
                some = np.flatnonzero(theirs)
                yield _found(nodes.take(pa.array(some)), None, theirs[some])
            yield from self._join(nodes, other, here)

    def _join(self, nodes: pa.Array, other: np.ndarray, here: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Links from each of ``other`` to one resident of every group that it joins for the first time."""
        ends: list[tuple[int, int]] = []
        starts = np.flatnonzero(np.diff(other, prepend=-1))
        for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(other)]):
            groups, first = np.unique(self.root[here[a:b]], return_index=True)
            node = int(other[a])
            if nodes is self.nodes:
                if len(groups) == 1 and groups[0] == self.root[node]:
                    continue
                groups = np.append(groups, self.root[node])
            ends += [(node, int(here[a + i])) for i in first.tolist()]
            if len(groups) > 1:
                self.root[np.isin(self.root, groups)] = groups.min()
        if ends:
            left, right = np.array(ends).T
            yield _found(nodes.take(pa.array(left)), self.nodes.take(pa.array(right)), np.zeros(len(left), np.int64))

    def counts(self) -> pa.RecordBatch:
        some = np.flatnonzero(self.links)
        return _found(self.nodes.take(pa.array(some)), None, self.links[some])


def _found(node: pa.Array, other: pa.Array | None, links: np.ndarray) -> pa.RecordBatch:
    other = pa.nulls(len(node), pa.binary()) if other is None else other
    return pa.RecordBatch.from_arrays([node, other, pa.array(links)], ["a", "b", "links"])


def _linker(least: float):
    """Links within each part of a partition that is sorted by part, residents first."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, part = None, None
        for place, visits, rows in by_part(batches):
            if place != here:
                if part:
                    yield part.counts()
                here, part = place, None
            if not visits:
                part = _Part(rows, least)
                yield from part.meet()
            elif part:  # some parts have visitors only
                yield from part.meet(rows)
        if part:
            yield part.counts()

    return link


def _node(label: Column, vector: Column) -> Column:
    """16 bytes that tell different vectors and labels apart."""
    halves = [F.lpad(F.hex(F.xxhash64(F.lit(seed), label, vector)), 16, "0") for seed in (1, 2)]
    return F.unhex(F.concat(*halves))


def _pivots(vectors: DataFrame, rows: int, parts: int) -> dict[int, np.ndarray]:
    """Unit vectors of each length from a bounded sample of ``rows``: as many as ``parts``, within limits."""
    wanted = min(max(parts, PIVOTS[0]), PIVOTS[1])
    sample = vectors.sample(min(1.0, 4 * wanted / max(rows, 1)), seed=7).limit(wanted).toArrow()
    vectors = sample.column("vector").combine_chunks()
    return {n: np.unique(units, axis=0) for n, _, units in _by_length(vectors)} if len(vectors) else {}


def linked_vectors(table: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                   least_cosine: float = 0.98) -> DataFrame:
    """``key, n_links, component_id`` for every row of ``table``.

    Rows are linked when their labels are equal and their vectors' cosine is
    ``least_cosine`` or more.  ``n_links`` counts linked rows, ``component_id`` is the
    smallest key that a chain of links reaches.  A row without a label, or whose
    vector is null, empty, zero or holds a component that is null, NaN or infinite,
    has no links.  Vectors of different lengths aren't linked.  Repeated rows are
    rows of their own.  Null keys never name a component that has another key.
    """
    value, told = F.col(f"`{vector}`"), F.col(f"`{label}`")
    sound = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = told.isNotNull() & sound & F.exists(value, lambda x: x != 0)
    rows = table.select(F.col(f"`{key}`").alias("key"), told.alias("label"), value.alias("vector"),
                        F.when(usable, _node(told, value)).alias("node"))
    named = rows.select("key", "node", "label", F.size("vector").alias("length")).checkpoint()
    groups = named.where("node is not null").groupBy("label", "length").agg(F.count(F.lit(1)).alias("rows"))
    size = groups.agg(F.sum("rows"), F.max(F.col("rows") * F.col("length"))).first()

    vectors = rows.where("node is not null")
    pivots = _pivots(vectors.select("vector"), size[0] or 0, (size[1] or 0) * 4 // PART_BYTES)
    cells = (vectors.select("label", F.size("vector").alias("length"), _homes(pivots)("vector").alias("home"))
             .groupBy("label", "length", "home.cell").agg(F.count(F.lit(1)).alias("rows"), F.max("home.away").alias("away"))
             .checkpoint())
    radii = {(r[0], r[1]): r[2] for r in cells.where(F.col("length").isin(list(pivots)))
             .groupBy("length", "cell").agg(F.max("away")).collect()}
    filled = cells.select("label", "length", "cell", (F.col("rows") * F.col("length") * 4 / PART_BYTES).alias("filled"))
    large = filled.select("label", "length", "cell", F.ceil("filled").cast("int").alias("parts")).where("parts > 1")
    # As many tasks as parts; small ones share the tasks that the session asks for.
    tasks = filled.agg(F.count(F.lit(1)), F.sum("filled")).first()
    tasks = min(tasks[0], int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))) + int(2 * (tasks[1] or 0)) + 1

    distinct = vectors.groupBy("node").agg(F.first("label").alias("label"), F.first("vector").alias("vector"),
                                           F.count(F.lit(1)).alias("copies"))
    reach = float(np.sqrt(max(2 - 2 * least_cosine, 0))) + SLACK
    placed = distinct.withColumn("length", F.size("vector")).select(
        "*", F.posexplode(_visited(pivots, radii, reach)("vector")).alias("turn", "cell"))
    dealt = placed.join(large, ["label", "length", "cell"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.when(F.col("turn") == 0, F.pmod(F.xxhash64("node"), "parts").cast("int")).otherwise(F.col("parts"))
    met = (dealt.withColumn("own", own)
           .withColumn("at", F.explode(F.sequence(F.lit(0), F.least("own", F.col("parts") - 1))))
           .select(F.xxhash64("label", "length", "cell", "at").alias("part"), (F.col("at") != F.col("own")).alias("visits"),
                   "node", "copies", "vector"))
    links = (met.repartition(tasks, "part").sortWithinPartitions("part", "visits")
             .mapInArrow(_linker(least_cosine), "a binary, b binary, links long").checkpoint())

    counts = links.where("links > 0").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    components = connected_components(links.where("b is not null").select("a", "b"))
    nodes = named.where("node is not null").groupBy("node").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("copies"))
    placed = nodes.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    known = placed.join(names, "component").join(counts, "node", "left").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    # Rows without links get a node of their own, which spreads them over the join.
    alone = F.coalesce("node", F.unhex(F.lpad(F.hex(F.xxhash64("key")), 16, "0")))
    return named.select("key", alone.alias("node")).join(known, "node", "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("n_links").isNull(), F.col("key")).otherwise(F.col("component_id")).alias("component_id"))
