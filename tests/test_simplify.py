"""Simplified shapes: error bound, shared borders, and positions that must stay."""

from __future__ import annotations

import json
import random

import numpy as np
from urbanflow.functions.wkb import encode_one
from urbanflow.operators import simplify
from urbanflow.plans import geometry


def polygon(*rings: list[tuple[float, float]]) -> bytes:
    return bytes(encode_one("Polygon", [[[{"x": float(x), "y": float(y)} for x, y in [*r, r[0]]] for r in rings]]))


def test_equally_far_positions_keep_the_least():
    places = np.array([(0, 0), (2, 5), (4, 5), (6, 0)], float)
    assert simplify.kept_positions(places, [0, 3], False, 4.9) == [0, 1, 3]
    assert simplify.kept_positions(places, [0, 3], False, 5.0) == [0, 3]
    assert simplify.kept_positions(places[::-1], [0, 3], False, 4.9) == [0, 2, 3]


def test_layers_are_published_per_zoom(spark, odd_dir, workdir):
    rows = geometry.simplified_map_layers(spark, odd_dir, f"{workdir}/maps")
    assert rows.columns == ["layer", "id", "zoom", "part", "vertex", "x", "y"]
    counts = {(r["layer"], r["zoom"]): r["count"] for r in rows.groupBy("layer", "zoom").count().collect()}
    assert counts["roads", 10] <= counts["roads", 12] <= counts["roads", 14]
    stored = spark.read.text(f"{workdir}/maps/geojson")
    assert {(r["layer"], r["zoom"]) for r in stored.select("layer", "zoom").distinct().collect()} == set(counts)
    feature = json.loads(stored.where("layer = 'roads'").first()["value"])
    assert feature["geometry"]["type"] == "MultiLineString" and 5 < feature["geometry"]["coordinates"][0][0][0] < 15
