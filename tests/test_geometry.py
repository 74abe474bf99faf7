"""WKB decoding and encoding, and the coordinate conversions, against independent math."""

from __future__ import annotations

import math
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

from urbanflow.functions import crs
from urbanflow.functions.wkb import decode_one, decode_wkb, encode_one, InvalidWKB


def wkb_point(x, y, order="<", z=None):
    flag = 1 if order == "<" else 0
    if z is None:
        return bytes([flag]) + struct.pack(order + "I", 1) + struct.pack(order + "dd", x, y)
    return bytes([flag]) + struct.pack(order + "I", 1001) + struct.pack(order + "ddd", x, y, z)


def wkb_polygon(rings, order="<"):
    flag = 1 if order == "<" else 0
    out = bytes([flag]) + struct.pack(order + "II", 3, len(rings))
    for ring in rings:
        out += struct.pack(order + "I", len(ring)) + b"".join(struct.pack(order + "dd", *p) for p in ring)
    return out


SQUARE = [(0, 0), (10, 0), (10, 10), (0, 10), (0, 0)]
HOLE = [(2, 2), (4, 2), (4, 4), (2, 2)]


def test_decode_point_from_hex():
    name, has_z, parts = decode_one(bytes.fromhex("0101000000000000000000F03F0000000000000040"))
    assert (name, has_z) == ("Point", False)
    assert parts[0][0].tolist() == [[1.0, 2.0]]


def test_decode_big_endian_and_z():
    name, has_z, parts = decode_one(wkb_point(3.5, -4.25, order=">", z=7.0))
    assert (name, has_z, parts[0][0].tolist()) == ("Point", True, [[3.5, -4.25]])


def test_decode_polygon_with_hole_and_multi():
    name, _, parts = decode_one(wkb_polygon([SQUARE, HOLE]))
    assert name == "Polygon" and [len(r) for r in parts[0]] == [5, 4]
    multi = bytes([1]) + struct.pack("<II", 6, 2) + wkb_polygon([SQUARE]) + wkb_polygon([SQUARE, HOLE], ">")
    name, _, parts = decode_one(multi)
    assert name == "MultiPolygon" and [len(p) for p in parts] == [1, 2]


@pytest.mark.parametrize("bad", [
    None, b"", b"\x01\x02", bytes.fromhex("0101000000000000000000F03F"),
    bytes.fromhex("0101000000000000000000F03F0000000000000040") + b"\x00",
    bytes([1]) + struct.pack("<I", 7) + b"\x00" * 16,
    bytes([2]) + struct.pack("<I", 1) + b"\x00" * 16,
    bytes([1]) + struct.pack("<II", 5, 1) + wkb_point(1, 2),
])
def test_invalid_values_raise(bad):
    with pytest.raises((InvalidWKB, struct.error)):
        decode_one(bad)


def test_encode_round_trip():
    for buf in [wkb_point(1, 2), wkb_polygon([SQUARE, HOLE]),
                bytes([1]) + struct.pack("<II", 5, 2)
                + bytes([1]) + struct.pack("<II", 2, 2) + struct.pack("<4d", 0, 0, 1, 1)
                + bytes([1]) + struct.pack("<II", 2, 2) + struct.pack("<4d", 2, 2, 3, 3)]:
        name, _, parts = decode_one(buf)
        as_dicts = [[[{"x": float(x), "y": float(y)} for x, y in ring] for ring in part] for part in parts]
        assert encode_one(name, as_dicts) == buf


def test_decode_udf_summary(spark):
    rows = [(1, wkb_point(1, 2)), (2, wkb_polygon([SQUARE, HOLE], ">")), (3, None), (4, b"\x01\x03")]
    df = spark.createDataFrame(rows, "k int, g binary").select("k", decode_wkb("g").alias("d"))
    got = {r["k"]: r["d"] for r in df.collect()}
    assert got[1]["valid"] and got[1]["geometry_type"] == "Point"
    assert got[2]["parts"][0][1][0]["x"] == 2.0
    assert not got[3]["valid"] and got[3]["parts"] is None
    assert not got[4]["valid"] and got[4]["geometry_type"] is None


# Independent forward math for the national grid: WGS 84 -> Monte Mario -> TM.
A, F_INV = 6378388.0, 297.0
E2 = (1 / F_INV) * (2 - 1 / F_INV)
EP2 = E2 / (1 - E2)
WA, WF = 6378137.0, 1 / 298.257223563
WE2 = WF * (2 - WF)


def geodetic_to_ecef(lat, lon, a, e2):
    n = a / math.sqrt(1 - e2 * math.sin(lat) ** 2)
    return np.array([n * math.cos(lat) * math.cos(lon), n * math.cos(lat) * math.sin(lon),
                     n * (1 - e2) * math.sin(lat)])


def ecef_to_geodetic(p, a, e2):
    x, y, z = p
    lon = math.atan2(y, x)
    r = math.hypot(x, y)
    lat = math.atan2(z, r * (1 - e2))
    for _ in range(10):
        n = a / math.sqrt(1 - e2 * math.sin(lat) ** 2)
        lat = math.atan2(z + e2 * n * math.sin(lat), r)
    return lat, lon


def tm_forward(lat, lon):
    k0, lon0, fe = 0.9996, math.radians(9.0), 1500000.0
    e4, e6 = E2 ** 2, E2 ** 3
    m = A * ((1 - E2 / 4 - 3 * e4 / 64 - 5 * e6 / 256) * lat
             - (3 * E2 / 8 + 3 * e4 / 32 + 45 * e6 / 1024) * math.sin(2 * lat)
             + (15 * e4 / 256 + 45 * e6 / 1024) * math.sin(4 * lat)
             - (35 * e6 / 3072) * math.sin(6 * lat))
    n = A / math.sqrt(1 - E2 * math.sin(lat) ** 2)
    t = math.tan(lat) ** 2
    c = EP2 * math.cos(lat) ** 2
    a_ = (lon - lon0) * math.cos(lat)
    x = fe + k0 * n * (a_ + (1 - t + c) * a_ ** 3 / 6
                       + (5 - 18 * t + t * t + 72 * c - 58 * EP2) * a_ ** 5 / 120)
    y = k0 * (m + n * math.tan(lat) * (a_ ** 2 / 2 + (5 - t + 9 * c + 4 * c * c) * a_ ** 4 / 24
                                       + (61 - 58 * t + t * t + 600 * c - 330 * EP2) * a_ ** 6 / 720))
    return x, y


def wgs84_to_national_grid(lon_deg, lat_deg):
    sec = math.pi / (180 * 3600)
    rx, ry, rz = 0.971 * sec, -2.917 * sec, 0.714 * sec
    rot = np.array([[1, -rz, ry], [rz, 1, -rx], [-ry, rx, 1]])
    t = np.array([-104.1, -49.1, -9.9])
    s = 1 - 11.68e-6
    w = geodetic_to_ecef(math.radians(lat_deg), math.radians(lon_deg), WA, WE2)
    local = np.linalg.solve(rot * s, w - t)
    lat, lon = ecef_to_geodetic(local, A, E2)
    return tm_forward(lat, lon)


def test_national_grid_round_trip(spark):
    points = [(10.27, 43.63), (10.4, 43.7), (9.0, 44.0), (8.3, 45.1), (10.9, 42.5)]
    grid = [wgs84_to_national_grid(lon, lat) for lon, lat in points]
    df = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(grid)], "i int, x double, y double")
    got = {r["i"]: (r["lon"], r["lat"]) for r in crs.with_lon_lat(df, "x", "y").collect()}
    for i, (lon, lat) in enumerate(points):
        assert got[i][0] == pytest.approx(lon, abs=1e-7)
        assert got[i][1] == pytest.approx(lat, abs=1e-7)


def test_nested_and_flat_reprojection_agree(spark):
    df = spark.createDataFrame([(1602075.712, 4832520.44), (1601721.821, 4830268.443)], "x double, y double")
    flat = [(r["lon"], r["lat"]) for r in crs.with_lon_lat(df, "x", "y").orderBy("x").collect()]
    nested = df.orderBy("x").agg(F.collect_list(F.struct("x", "y")).alias("v")).select(
        crs.reproject_vertices(F.col("v")).alias("v")).collect()[0]["v"]
    for (lon, lat), v in zip(flat, nested):
        assert v["x"] == pytest.approx(lon, abs=1e-12) and v["y"] == pytest.approx(lat, abs=1e-12)


def test_web_mercator(spark):
    df = spark.createDataFrame([(0.0, 0.0), (20037508.342789244, 0.0), (1145355.9, 5410465.58)],
                               "x double, y double")
    got = [(r["lon"], r["lat"]) for r in crs.with_lon_lat(df, "x", "y", source_epsg=3857).collect()]
    assert got[0] == (0.0, 0.0)
    assert got[1][0] == pytest.approx(180.0, abs=1e-9)
    r = 6378137.0
    assert got[2][0] == pytest.approx(math.degrees(1145355.9 / r))
    assert got[2][1] == pytest.approx(math.degrees(math.atan(math.sinh(5410465.58 / r))))
