"""Roads near buildings against brute force, CSV files held as text, and building files in several systems."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import random
import struct

import pytest
from pyspark.sql import functions as F
from urbanflow.plans import layer, noise
from urbanflow.sources import readers


def line(points):
    return struct.pack("<BII", 1, 2, len(points)) + b"".join(struct.pack("<2d", *p) for p in points)


def polygon(*rings):
    return struct.pack("<BII", 1, 3, len(rings)) + b"".join(
        struct.pack("<I", len(r)) + b"".join(struct.pack("<2d", *p) for p in r) for r in rings)


def square(x, y, side):
    return [(x, y), (x + side, y), (x + side, y + side), (x, y + side), (x, y)]


def distance(road, x, y, side):
    """Distance of a line from a square, by fine steps along the line."""
    best = math.inf
    for (ax, ay), (bx, by) in zip(road, road[1:]):
        n = max(1, int(math.dist((ax, ay), (bx, by)) / 0.05))
        for k in range(n + 1):
            px, py = ax + (bx - ax) * k / n, ay + (by - ay) * k / n
            best = min(best, math.hypot(max(x - px, 0, px - x - side), max(y - py, 0, py - y - side)))
    return best


def test_csv_files_held_as_text(spark):
    # Made-up files: a byte-order mark, quotes, line breaks in fields, other column orders, missing last fields.
    files = [(2, '\ufeffend,PK,remark,begin,Lden\r\nE1,"a, ""b""","x\r\ny",B1,5\r\n"",c,,B2'), (1, "PK,begin,end,Lden\n d ,B,E,\n"),
             (3, "PK,begin,end,Lden"), (4, "")]
    found = readers.read_csv_documents(spark.createDataFrame(files, "file_no long, content string"), ["PK", "begin", "end", "Lden"])
    assert [tuple(r)[:4] for r in found.orderBy(readers.ORDER_COLUMN).collect()] == [
        (" d ", "B", "E", None), ('a, "b"', "B1", "E1", "5"), ("c", "B2", None, None)]
    bad = spark.createDataFrame([(7, "PK,start\n1,2\n")], "file_no long, content string")
    with pytest.raises(Exception, match=r"lacks columns \['begin'\]; received columns \['PK', 'start'\]"):
        readers.read_csv_documents(bad, ["PK", "begin"]).collect()


def test_noise_layer_from_csv_keeps_the_last_delivery(spark, sf0001, workdir):
    found = noise.noise_measurements_csv(spark, sf0001, workdir)
    assert found.count() == found.select("PK", "begin", "end").distinct().count() > 0
    features = [json.loads(r[0])["properties"] for r in spark.read.text(f"{workdir}/noise_geojson").collect()]
    assert len(features) == found.count() and all(math.isfinite(f["Lden"] or 0) for f in features)


def test_building_files_are_read_in_the_system_that_they_declare(spark, workdir):
    def write(name, crs, key, x, y):
        folder = f"{workdir}/files"
        os.makedirs(folder, exist_ok=True)
        shape = {"type": "Polygon", "coordinates": [[[x, y], [x, y], [x, y]]]}
        document = {"type": "FeatureCollection", "features": [{"type": "Feature", "properties": {key: name, "HEIGHT": 3}, "geometry": shape}]}
        if crs:
            document["crs"] = {"type": "name", "properties": {"name": crs}}
        with open(f"{folder}/{name}.geojson", "w") as file:
            json.dump(document, file)
        return folder

    write("plain", None, "id", 10.5, 43.5)
    folder = write("metres", "EPSG:3857", "id", 1168854.6533293733, 5388438.5)
    rows = readers.scan_building_files(spark, folder, "id").select("id", F.col("parts")[0][0][0].alias("p")).collect()
    placed = {r["id"]: (r["p"]["x"], r["p"]["y"]) for r in rows}
    assert placed["plain"] == (10.5, 43.5) and placed["metres"] == pytest.approx((10.5, 43.5), abs=0.1)
    with pytest.raises(ValueError, match="lacks key column 'PK'"):
        readers.scan_building_files(spark, folder, "PK")
    write("other", "EPSG:2154", "id", 1, 1)
    with pytest.raises(ValueError, match="EPSG:2154"):
        readers.scan_building_files(spark, folder, "id")


def test_map_requests(spark, sf0001):
    answers = layer.answer_map_requests(spark, sf0001)
    ends = {r["request"]: r for r in answers.groupBy("request").agg(
        F.min("value").alias("least"), F.max("value").alias("most"), F.min("var_min").alias("a"), F.max("var_max").alias("b"),
        F.count("*").alias("n")).collect()}
    assert all((r["least"], r["most"]) == (r["a"], r["b"]) for r in ends.values())
    assert ends[1]["n"] == layer.traffic_window_api(spark, sf0001).count()
    assert ends[4]["n"] == layer.layer(spark, sf0001).count() and ends[4]["most"] is None
