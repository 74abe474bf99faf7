"""Coordinate conversions to WGS 84 longitude/latitude, as Spark expressions.

Two source systems occur in the city data:

* EPSG:3003, Monte Mario / Italy zone 1 (metres): inverse Transverse
  Mercator on the International 1924 ellipsoid, followed by the Monte Mario to
  WGS 84 datum shift through geocentric coordinates (7-parameter
  position-vector Helmert transform).
* EPSG:3857, web Mercator (metres) on a sphere of radius 6378137 m.

The national-grid conversion is written as a chain of small stages.  On flat
columns each stage becomes one projection (``withColumns``), on nested
geometry arrays each stage becomes one ``transform`` pass, so no stage's
expression tree repeats another's.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Monte Mario / Italy zone 1 (EPSG:3003): International 1924 ellipsoid and
# Transverse Mercator parameters.
INTL_A = 6378388.0
INTL_INV_F = 297.0
TM_LON0_DEG = 9.0
TM_K0 = 0.9996
TM_FALSE_EASTING = 1500000.0
TM_FALSE_NORTHING = 0.0

# Monte Mario to WGS 84 (Italy mainland), position-vector convention:
# translations in metres, rotations in arc-seconds, scale in parts per million.
HELMERT_TX, HELMERT_TY, HELMERT_TZ = -104.1, -49.1, -9.9
HELMERT_RX, HELMERT_RY, HELMERT_RZ = 0.971, -2.917, 0.714
HELMERT_PPM = -11.68

# WGS 84 ellipsoid.
WGS84_A = 6378137.0
WGS84_INV_F = 298.257223563

# Web Mercator sphere radius (EPSG:3857).
MERCATOR_R = 6378137.0

_f = 1.0 / INTL_INV_F
_E2 = _f * (2.0 - _f)
_EP2 = _E2 / (1.0 - _E2)
_E1 = (1.0 - math.sqrt(1.0 - _E2)) / (1.0 + math.sqrt(1.0 - _E2))
_MU_DEN = INTL_A * (1.0 - _E2 / 4.0 - 3.0 * _E2 ** 2 / 64.0 - 5.0 * _E2 ** 3 / 256.0)
_LON0 = math.radians(TM_LON0_DEG)

_wf = 1.0 / WGS84_INV_F
_W_E2 = _wf * (2.0 - _wf)
_W_B = WGS84_A * (1.0 - _wf)
_W_EP2 = _W_E2 / (1.0 - _W_E2)

_ARCSEC = math.pi / (180.0 * 3600.0)
_RX, _RY, _RZ = HELMERT_RX * _ARCSEC, HELMERT_RY * _ARCSEC, HELMERT_RZ * _ARCSEC
_SCALE = 1.0 + HELMERT_PPM * 1e-6

Stage = Callable[[dict[str, Column]], dict[str, Column]]


def _footpoint(v: dict[str, Column]) -> dict[str, Column]:
    """Footpoint latitude phi1 and the scaled easting D (Snyder, inverse TM)."""
    mu = (v["y"] - F.lit(TM_FALSE_NORTHING)) / F.lit(TM_K0 * _MU_DEN)
    phi1 = (mu
            + F.lit(3 * _E1 / 2 - 27 * _E1 ** 3 / 32) * F.sin(2 * mu)
            + F.lit(21 * _E1 ** 2 / 16 - 55 * _E1 ** 4 / 32) * F.sin(4 * mu)
            + F.lit(151 * _E1 ** 3 / 96) * F.sin(6 * mu)
            + F.lit(1097 * _E1 ** 4 / 512) * F.sin(8 * mu))
    return {"phi1": phi1, "dx": v["x"] - F.lit(TM_FALSE_EASTING)}


def _footpoint_terms(v: dict[str, Column]) -> dict[str, Column]:
    phi1 = v["phi1"]
    sin2 = F.pow(F.sin(phi1), 2)
    w = F.lit(1.0) - F.lit(_E2) * sin2
    n1 = F.lit(INTL_A) / F.sqrt(w)
    return {
        "phi1": phi1,
        "c1": F.lit(_EP2) * F.pow(F.cos(phi1), 2),
        "t1": F.pow(F.tan(phi1), 2),
        "n1": n1,
        "r1": F.lit(INTL_A * (1.0 - _E2)) / F.pow(w, 1.5),
        "d": v["dx"] / (n1 * F.lit(TM_K0)),
    }


def _geodetic(v: dict[str, Column]) -> dict[str, Column]:
    phi1, c1, t1, n1, r1, d = v["phi1"], v["c1"], v["t1"], v["n1"], v["r1"], v["d"]
    d2 = d * d
    phi = phi1 - (n1 * F.tan(phi1) / r1) * (
        d2 / 2
        - (5 + 3 * t1 + 10 * c1 - 4 * c1 * c1 - 9 * _EP2) * d2 * d2 / 24
        + (61 + 90 * t1 + 298 * c1 + 45 * t1 * t1 - 252 * _EP2 - 3 * c1 * c1)
        * d2 * d2 * d2 / 720)
    lam = F.lit(_LON0) + (
        d
        - (1 + 2 * t1 + c1) * d2 * d / 6
        + (5 - 2 * c1 + 28 * t1 - 3 * c1 * c1 + 8 * _EP2 + 24 * t1 * t1) * d2 * d2 * d / 120
    ) / F.cos(phi1)
    return {"phi": phi, "lam": lam}


def _geocentric(v: dict[str, Column]) -> dict[str, Column]:
    phi, lam = v["phi"], v["lam"]
    n = F.lit(INTL_A) / F.sqrt(F.lit(1.0) - F.lit(_E2) * F.pow(F.sin(phi), 2))
    return {
        "gx": n * F.cos(phi) * F.cos(lam),
        "gy": n * F.cos(phi) * F.sin(lam),
        "gz": n * F.lit(1.0 - _E2) * F.sin(phi),
    }


def _helmert(v: dict[str, Column]) -> dict[str, Column]:
    x, y, z = v["gx"], v["gy"], v["gz"]
    return {
        "wx": F.lit(HELMERT_TX) + F.lit(_SCALE) * (x - F.lit(_RZ) * y + F.lit(_RY) * z),
        "wy": F.lit(HELMERT_TY) + F.lit(_SCALE) * (F.lit(_RZ) * x + y - F.lit(_RX) * z),
        "wz": F.lit(HELMERT_TZ) + F.lit(_SCALE) * (F.lit(-_RY) * x + F.lit(_RX) * y + z),
    }


def _bowring_setup(v: dict[str, Column]) -> dict[str, Column]:
    p = F.sqrt(v["wx"] * v["wx"] + v["wy"] * v["wy"])
    return {"p": p, "theta": F.atan2(v["wz"] * F.lit(WGS84_A), p * F.lit(_W_B)),
            "wx": v["wx"], "wy": v["wy"], "wz": v["wz"]}


def _lon_lat(v: dict[str, Column]) -> dict[str, Column]:
    theta = v["theta"]
    lat = F.atan2(v["wz"] + F.lit(_W_EP2 * _W_B) * F.pow(F.sin(theta), 3),
                  v["p"] - F.lit(_W_E2 * WGS84_A) * F.pow(F.cos(theta), 3))
    return {"x": F.degrees(F.atan2(v["wy"], v["wx"])), "y": F.degrees(lat)}


NATIONAL_GRID_TO_WGS84: list[Stage] = [
    _footpoint, _footpoint_terms, _geodetic, _geocentric, _helmert, _bowring_setup, _lon_lat,
]


def _web_mercator(v: dict[str, Column]) -> dict[str, Column]:
    r = F.lit(MERCATOR_R)
    return {"x": F.degrees(v["x"] / r), "y": F.degrees(F.atan(F.sinh(v["y"] / r)))}


WEB_MERCATOR_TO_WGS84: list[Stage] = [_web_mercator]

SOURCE_STAGES = {3003: NATIONAL_GRID_TO_WGS84, 3857: WEB_MERCATOR_TO_WGS84, 4326: []}


def with_lon_lat(df: DataFrame, x: str, y: str, lon: str = "lon", lat: str = "lat",
                 source_epsg: int = 3003) -> DataFrame:
    """Add ``lon``/``lat`` columns converted from flat ``x``/``y`` columns."""
    stages = SOURCE_STAGES[source_epsg]
    names = {"x": "__crs_x", "y": "__crs_y"}
    out = df.withColumns({names["x"]: F.col(x), names["y"]: F.col(y)})
    for i, stage in enumerate(stages):
        result = stage({k: F.col(v) for k, v in names.items()})
        new_names = {k: f"__crs{i}_{k}" for k in result}
        out = out.withColumns({new_names[k]: e for k, e in result.items()})
        out = out.drop(*names.values())
        names = new_names
    return out.withColumnsRenamed({names["x"]: lon, names["y"]: lat})


def _map_vertices(arr: Column, stage: Stage, depth: int) -> Column:
    if depth == 0:
        return F.transform(arr, lambda v: _struct_of(stage, v))
    return F.transform(arr, lambda inner: _map_vertices(inner, stage, depth - 1))


# Input fields each stage reads; the first stage reads the source x and y.
_STAGE_INPUTS: dict[Stage, list[str]] = {
    _footpoint: ["x", "y"],
    _footpoint_terms: ["phi1", "dx"],
    _geodetic: ["phi1", "c1", "t1", "n1", "r1", "d"],
    _geocentric: ["phi", "lam"],
    _helmert: ["gx", "gy", "gz"],
    _bowring_setup: ["wx", "wy", "wz"],
    _lon_lat: ["p", "theta", "wx", "wy", "wz"],
    _web_mercator: ["x", "y"],
}


def _struct_of(stage: Stage, v: Column) -> Column:
    result = stage({k: v[k] for k in _STAGE_INPUTS[stage]})
    return F.struct(*[e.alias(k) for k, e in result.items()])


def reproject_parts(parts: Column, source_epsg: int = 3003) -> Column:
    """Convert every vertex of a decoded ``parts`` array (part/ring/vertex) to lon/lat.

    The result keeps the layout, with ``x`` = longitude and ``y`` = latitude.
    """
    for stage in SOURCE_STAGES[source_epsg]:
        parts = _map_vertices(parts, stage, depth=2)
    return parts


def reproject_vertices(vertices: Column, source_epsg: int = 3003) -> Column:
    """Convert a flat array of ``struct<x, y>`` vertices to lon/lat."""
    for stage in SOURCE_STAGES[source_epsg]:
        vertices = _map_vertices(vertices, stage, depth=0)
    return vertices
