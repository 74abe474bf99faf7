"""Well-known binary (WKB) geometry codecs as Arrow-batched UDFs.

Spark has no general WKB reader, so decoding runs in Python, one Arrow batch
at a time: each value's header is read with ``struct`` and its coordinates
are viewed with ``numpy.frombuffer``; the batch result is assembled as Arrow
list arrays from offsets, never as per-row Python objects.

Decoded layout (``DECODED_GEOMETRY``)::

    struct<valid, geometry_type, has_z,
           parts: array<  -- one per member (1 for single types)
                  array<  -- rings (Polygon); a single ring otherwise
                  array<struct<x, y>>>>>

Supported: byte order 0 (big-endian) and 1 (little-endian); types 1-6 (Point,
LineString, Polygon, MultiPoint, MultiLineString, MultiPolygon) and their Z
forms 1001-1006, whose Z value is dropped.  Null input, a value that ends
early, bytes left over, or an unknown type give ``valid = false`` and nulls.
"""

from __future__ import annotations

import struct
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, DoubleType, StringType,
                               StructField, StructType)

VERTEX = StructType([StructField("x", DoubleType()), StructField("y", DoubleType())])
PARTS = ArrayType(ArrayType(ArrayType(VERTEX)))
DECODED_GEOMETRY = StructType([
    StructField("valid", BooleanType()),
    StructField("geometry_type", StringType()),
    StructField("has_z", BooleanType()),
    StructField("parts", PARTS),
])

# WKB type codes and their names (OGC simple features).
GEOMETRY_TYPES = {
    1: "Point",
    2: "LineString",
    3: "Polygon",
    4: "MultiPoint",
    5: "MultiLineString",
    6: "MultiPolygon",
}
_CODES = {name: code for code, name in GEOMETRY_TYPES.items()}

_VERTEX_TYPE = pa.struct([("x", pa.float64()), ("y", pa.float64())])


class InvalidWKB(ValueError):
    """Raised for a value that is not a complete, supported WKB geometry."""


def _points(buf: bytes, pos: int, n: int, dims: int, order: str) -> tuple[np.ndarray, int]:
    need = n * dims * 8
    if n < 0 or pos + need > len(buf):
        raise InvalidWKB("coordinates end early")
    arr = np.frombuffer(buf, dtype=np.dtype(order + "f8"), count=n * dims, offset=pos)
    return arr.reshape(n, dims)[:, :2], pos + need


def _count(buf: bytes, pos: int, order: str) -> tuple[int, int]:
    if pos + 4 > len(buf):
        raise InvalidWKB("count ends early")
    return struct.unpack_from(order + "I", buf, pos)[0], pos + 4


def _geometry(buf: bytes, pos: int, expect: int | None = None, expect_z: bool | None = None):
    """Read one geometry at ``pos``: (type code, has_z, parts, next position)."""
    if pos + 5 > len(buf):
        raise InvalidWKB("header ends early")
    flag = buf[pos]
    if flag == 0:
        order = ">"
    elif flag == 1:
        order = "<"
    else:
        raise InvalidWKB("bad byte order")
    code = struct.unpack_from(order + "I", buf, pos + 1)[0]
    pos += 5
    if 1 <= code <= 6:
        base, has_z = code, False
    elif 1001 <= code <= 1006:
        base, has_z = code - 1000, True
    else:
        raise InvalidWKB(f"unsupported type {code}")
    if expect is not None and (base != expect or has_z != expect_z):
        raise InvalidWKB("member type does not match its collection")
    dims = 3 if has_z else 2
    if base == 1:
        pts, pos = _points(buf, pos, 1, dims, order)
        parts = [[pts]]
    elif base == 2:
        n, pos = _count(buf, pos, order)
        pts, pos = _points(buf, pos, n, dims, order)
        parts = [[pts]]
    elif base == 3:
        n_rings, pos = _count(buf, pos, order)
        rings = []
        for _ in range(n_rings):
            n, pos = _count(buf, pos, order)
            pts, pos = _points(buf, pos, n, dims, order)
            rings.append(pts)
        parts = [rings]
    else:
        n_members, pos = _count(buf, pos, order)
        parts = []
        for _ in range(n_members):
            _, _, member, pos = _geometry(buf, pos, expect=base - 3, expect_z=has_z)
            parts.extend(member)
    return base, has_z, parts, pos


def decode_one(buf: bytes | None):
    """Decode one WKB value to (type name, has_z, parts); raises InvalidWKB."""
    if buf is None:
        raise InvalidWKB("null")
    code, has_z, parts, end = _geometry(bytes(buf), 0)
    if end != len(buf):
        raise InvalidWKB("bytes left over")
    return GEOMETRY_TYPES[code], has_z, parts


def decode_batch(values: pa.Array) -> pa.Array:
    """Decode a batch of WKB values to the ``DECODED_GEOMETRY`` layout."""
    n = len(values)
    valid = np.zeros(n, dtype=bool)
    type_names: list[str | None] = [None] * n
    has_z = [None] * n
    row_offsets = np.zeros(n + 1, dtype=np.int32)
    part_offsets = [0]
    ring_offsets = [0]
    coords: list[np.ndarray] = []
    n_parts = n_rings = n_vertices = 0
    for i, buf in enumerate(values.to_pylist()):
        try:
            name, z, parts = decode_one(buf)
        except (InvalidWKB, struct.error):
            row_offsets[i + 1] = n_parts
            continue
        valid[i] = True
        type_names[i] = name
        has_z[i] = z
        for rings in parts:
            for pts in rings:
                coords.append(pts)
                n_vertices += len(pts)
                ring_offsets.append(n_vertices)
            n_rings += len(rings)
            part_offsets.append(n_rings)
        n_parts += len(parts)
        row_offsets[i + 1] = n_parts
    flat = np.concatenate(coords) if coords else np.zeros((0, 2))
    vertices = pa.StructArray.from_arrays(
        [pa.array(flat[:, 0], pa.float64()), pa.array(flat[:, 1], pa.float64())],
        fields=list(_VERTEX_TYPE))
    rings_arr = pa.ListArray.from_arrays(pa.array(ring_offsets, pa.int32()), vertices)
    parts_arr = pa.ListArray.from_arrays(pa.array(part_offsets, pa.int32()), rings_arr)
    geoms = pa.ListArray.from_arrays(pa.array(row_offsets, pa.int32()), parts_arr,
                                     mask=pa.array(~valid))
    return pa.StructArray.from_arrays(
        [pa.array(valid), pa.array(type_names, pa.string()), pa.array(has_z, pa.bool_()), geoms],
        names=["valid", "geometry_type", "has_z", "parts"])


# Functions of this module run inside Spark tasks; ship them by value so the
# tasks do not need the package installed on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_decode_udf = F.arrow_udf(decode_batch, DECODED_GEOMETRY)


def decode_wkb(c: Column | str) -> Column:
    """Column of WKB bytes -> ``DECODED_GEOMETRY`` struct (never null itself)."""
    return _decode_udf(F.col(c) if isinstance(c, str) else c)


def encode_one(type_name: str, parts: list) -> bytes:
    """Little-endian 2D WKB of a geometry in the decoded ``parts`` layout."""
    code = _CODES[type_name]

    def ring_bytes(ring) -> bytes:
        xy = np.asarray([(v["x"], v["y"]) for v in ring], dtype="<f8").reshape(-1, 2)
        return struct.pack("<I", len(xy)) + xy.tobytes()

    def single(base: int, rings) -> bytes:
        head = struct.pack("<BI", 1, base)
        if base == 1:
            return head + np.asarray([rings[0][0]["x"], rings[0][0]["y"]], dtype="<f8").tobytes()
        if base == 2:
            return head + ring_bytes(rings[0])
        return head + struct.pack("<I", len(rings)) + b"".join(ring_bytes(r) for r in rings)

    if code <= 3:
        return single(code, parts[0])
    return (struct.pack("<BII", 1, code, len(parts))
            + b"".join(single(code - 3, rings) for rings in parts))


def encode_batch(type_names: pa.Array, parts: pa.Array) -> pa.Array:
    out = []
    for name, geom in zip(type_names.to_pylist(), parts.to_pylist()):
        out.append(None if name is None or geom is None else encode_one(name, geom))
    return pa.array(out, pa.binary())


_encode_udf = F.arrow_udf(encode_batch, BinaryType())


def encode_wkb(type_col: Column | str, parts_col: Column | str) -> Column:
    """(geometry_type, parts) -> little-endian WKB bytes; null when either is null."""
    t = F.col(type_col) if isinstance(type_col, str) else type_col
    p = F.col(parts_col) if isinstance(parts_col, str) else parts_col
    return _encode_udf(t, p)


def vertex_count(parts: Column) -> Column:
    """Number of positions in a ``parts`` value, closing vertices included."""
    return F.size(F.flatten(F.flatten(parts)))


def ring_count(parts: Column) -> Column:
    """Number of rings (shells and holes) over all parts."""
    return F.size(F.flatten(parts))


def all_vertices(parts: Column) -> Column:
    """All positions of a ``parts`` value as one array."""
    return F.flatten(F.flatten(parts))
