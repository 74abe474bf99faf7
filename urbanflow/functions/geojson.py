"""GeoJSON text built with Spark's JSON functions (no per-row Python).

A decoded geometry (see ``urbanflow.functions.wkb``) carries its vertices as
``parts -> rings -> vertices``; GeoJSON nests coordinates to a depth that
depends on the geometry type, so the coordinates text is chosen per type.
Vertices whose coordinates are NaN or infinite are left out, so an empty point
has empty coordinates.  Properties are written with explicit nulls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_JSON_OPTIONS = {"ignoreNullFields": "false"}


def _xy(v: Column) -> Column:
    return F.array(v["x"], v["y"])


def finite(v: Column) -> Column:
    """Whether both coordinates of a vertex are numbers; NaN and infinities have no place in GeoJSON."""
    return (F.abs(v["x"]) < float("inf")) & (F.abs(v["y"]) < float("inf"))


def _ring(r: Column) -> Column:
    return F.transform(F.filter(r, finite), _xy)


def _point(v: Column) -> Column:
    return F.when(finite(v), _xy(v)).otherwise(F.array().cast("array<double>"))


def _polygon(p: Column) -> Column:
    return F.transform(p, _ring)


def coordinates_json(geometry_type: Column, parts: Column) -> Column:
    """GeoJSON ``coordinates`` text of a decoded geometry."""
    return (
        F.when(geometry_type == "Point", F.to_json(_point(parts[0][0][0])))
        .when(geometry_type == "LineString", F.to_json(_ring(parts[0][0])))
        .when(geometry_type == "Polygon", F.to_json(_polygon(parts[0])))
        .when(geometry_type == "MultiPoint",
              F.to_json(F.transform(F.filter(parts, lambda p: finite(p[0][0])), lambda p: _xy(p[0][0]))))
        .when(geometry_type == "MultiLineString",
              F.to_json(F.transform(parts, lambda p: _ring(p[0]))))
        .when(geometry_type == "MultiPolygon", F.to_json(F.transform(parts, _polygon)))
    )


def geometry_json(geometry_type: Column, parts: Column) -> Column:
    """GeoJSON geometry object text, or null when there is no geometry."""
    return F.when(
        geometry_type.isNotNull() & parts.isNotNull(),
        F.concat(F.lit('{"type":"'), geometry_type, F.lit('","coordinates":'),
                 coordinates_json(geometry_type, parts), F.lit("}")))


def feature_json(geometry: Column, properties: list[Column]) -> Column:
    """One GeoJSON Feature per row; ``geometry`` is geometry JSON text or null."""
    props = F.to_json(F.struct(*properties), _JSON_OPTIONS)
    return F.concat(F.lit('{"type":"Feature","geometry":'),
                    F.coalesce(geometry, F.lit("null")),
                    F.lit(',"properties":'), props, F.lit("}"))
