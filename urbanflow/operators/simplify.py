"""Simpler lines and rings for overview maps, in which shared borders stay shared.

Lines that run together must lose the same positions, whichever shape is looked
at.  So places where lines part or end are found over all shapes first and are
always kept.  Between two of them every line that runs there is the same run of
positions, and the choice among these doesn't depend on their direction.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanflow.functions.geojson import finite
from urbanflow.functions.wkb import decode_wkb

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers need not have the package

LINES = ("LineString", "MultiLineString")
RINGS = ("Polygon", "MultiPolygon")
SHAPE = ["row", "layer", "id"]


def _distances(places: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances from the segment between two places, equal to the last bit when these are exchanged."""
    a, b = sorted((a, b), key=tuple)
    along = b - a
    size = float(along @ along)
    share = np.clip((places - a) @ along / size, 0, 1) if size else np.zeros(len(places))
    return np.hypot(*(places - a - share[:, None] * along).T)


def kept_positions(places: np.ndarray, nodes: list[int], ring: bool, tolerance: float) -> list[int]:
    """Positions of a line or ring (without its closing one) to keep, in order; none if a ring collapses.

    As long as a position is further than ``tolerance`` from the segment between
    the kept ones around it, the furthest is kept too: of equally far ones the
    least by x, then y.
    """
    n = len(places)
    if not nodes:
        least = min(map(tuple, places))
        nodes = [i for i in range(n) if tuple(places[i]) == least]
    nodes = sorted(nodes)
    kept, open_runs = set(nodes), list(zip(nodes, nodes[1:]))
    if ring:
        open_runs.append((nodes[-1], nodes[0] + n))
    while open_runs:
        start, end = open_runs.pop()
        if end - start < 2:
            continue
        between = np.arange(start + 1, end)
        inner = places[between % n]
        away = _distances(inner, places[start % n], places[end % n])
        if away.max() > tolerance:
            furthest = np.flatnonzero(away == away.max())
            middle = int(between[min(furthest, key=lambda i: tuple(inner[i]))])
            kept.add(middle % n)
            open_runs += [(start, middle), (middle, end)]
    if ring and len({tuple(places[i]) for i in kept}) < 3:
        return []
    return sorted(kept)


def _lines(shapes: DataFrame) -> DataFrame:
    """One row per line or ring of every finite shape, with its places; rings lose their closing position."""
    decoded = shapes.select("layer", "id", decode_wkb("geometry").alias("g")).where("g.valid")
    whole = decoded.where(F.col("g.geometry_type").isin(*LINES, *RINGS)
                          & F.forall(F.flatten("g.parts"), lambda line: F.forall(line, finite)))
    members = F.flatten(F.transform("g.parts", lambda rings, m: F.transform(
        rings, lambda line, r: F.struct(m.alias("member"), r.alias("inner"), line.alias("line")))))
    lines = whole.select(F.monotonically_increasing_id().alias("row"), "layer", "id",
                         F.col("g.geometry_type").isin(*RINGS).alias("ring"), F.posexplode(members).alias("part", "m"))
    places = F.transform("m.line", lambda v: F.struct((v["x"] + 0.0).alias("x"), (v["y"] + 0.0).alias("y")))  # no -0.0
    placed = lines.select(*SHAPE, "ring", "part", "m.member", "m.inner", places.alias("places")).where(F.size("places") > 0)
    closed = F.col("ring") & (F.size("places") > 1) & (F.element_at("places", 1) == F.element_at("places", -1))
    return placed.withColumn("places", F.when(closed, F.slice("places", F.lit(1), F.size("places") - 1)).otherwise(F.col("places")))


def _nodes(lines: DataFrame) -> DataFrame:
    """The positions of every line that lie where lines end or part.

    Each place needs only the least and greatest digest of its neighbours, so a
    place that very many shapes visit is combined before the shuffle.
    """
    n, places = F.size("places"), F.col("places")

    def visit(place, i):
        before = F.when(F.col("ring"), F.get(places, F.pmod(i - 1 + n, n))).when(i > 0, F.get(places, i - 1))
        after = F.when(F.col("ring"), F.get(places, F.pmod(i + 1, n))).otherwise(F.get(places, i + 1))
        return F.struct(place["x"].alias("x"), place["y"].alias("y"), i.alias("position"),
                        F.xxhash64(F.array_sort(F.array_distinct(F.array(before, after)))).alias("around"),
                        (~F.col("ring") & ((i == 0) | (i == n - 1))).alias("is_end"))

    visits = lines.select("row", "part", F.inline(F.transform(places, visit)))
    nodes = visits.groupBy("x", "y").agg(
        (F.max("is_end") | (F.min("around") != F.max("around"))).alias("node")).where("node")
    return visits.join(nodes, ["x", "y"]).groupBy("row", "part").agg(F.collect_list("position").alias("nodes"))


def simplified(shapes: DataFrame, tolerances: dict[int, float]) -> DataFrame:
    """Lines and rings of ``shapes`` (layer, id, geometry) at each zoom level, with the positions kept there.

    ``tolerances`` gives, per zoom level, how far a left-out position may be from
    the simpler line, in the units of the shapes.  Shapes that can't be decoded,
    have no lines or hold a coordinate that is no finite number are left out.
    """
    zooms = sorted(tolerances)

    @F.arrow_udf("array<array<int>>")
    def kept(places: pa.Array, nodes: pa.Array, rings: pa.Array) -> pa.Array:
        found = []
        for line, fixed, ring in zip(places, nodes, rings):
            points = line.values
            xy = np.column_stack([points.field("x").to_numpy(), points.field("y").to_numpy()])
            found.append([kept_positions(xy, fixed.as_py() or [], ring.as_py(), tolerances[z]) for z in zooms])
        return pa.array(found, pa.list_(pa.list_(pa.int32())))

    lines = _lines(shapes).checkpoint()  # row numbers must not change between the two uses
    levels = lines.join(_nodes(lines), ["row", "part"], "left").withColumn("kept", kept("places", "nodes", "ring"))
    by_zoom = levels.select("*", F.posexplode("kept").alias("level", "positions")).where(F.size("positions") > 0)
    return by_zoom.select(
        *SHAPE, F.get(F.array(*map(F.lit, zooms)), F.col("level")).cast("int").alias("zoom"), "part", "member", "inner", "ring",
        F.transform("positions", lambda i: F.struct(i.alias("vertex"), F.get("places", i)["x"].alias("x"),
                                                    F.get("places", i)["y"].alias("y"))).alias("vertices"))


def shapes_of(lines: DataFrame) -> DataFrame:
    """Simplified lines put together again: one row per shape and zoom, as ``geometry_type`` and ``parts``.

    A polygon whose outer ring has collapsed goes with its holes.
    """
    points = F.transform("vertices", lambda v: F.struct(v["x"].alias("x"), v["y"].alias("y")))
    closed = F.when(F.col("ring"), F.concat(points, F.slice(points, 1, 1))).otherwise(points)
    members = lines.groupBy(*SHAPE, "zoom", "ring", "member").agg(
        F.array_sort(F.collect_list(F.struct("inner", closed.alias("line")))).alias("rings")).where("rings[0].inner = 0")
    whole = members.groupBy(*SHAPE, "zoom", "ring").agg(
        F.array_sort(F.collect_list(F.struct("member", F.col("rings.line").alias("lines")))).alias("members"))
    return whole.select("layer", "id", "zoom", F.when(F.col("ring"), "MultiPolygon").otherwise("MultiLineString").alias("geometry_type"),
                        F.col("members.lines").alias("parts"))
