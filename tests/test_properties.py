"""Property tests: the ISO-time parser and the WKB codec against independent Python versions."""

from __future__ import annotations

import datetime as dt
import re
import struct

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from urbanflow.functions.times import parse_local_time, parse_utc_instant
from urbanflow.functions.wkb import decode_one

_GRAMMAR = re.compile(
    r"^(\d{4})-(\d{2})-(\d{2})(?:T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?$")


def python_parse(text, trim=True):
    """The documented rule, written plainly: UTC wall clock as a naive datetime, or None."""
    if text is None:
        return None
    s = text.strip(" \t\n\r\f\v") if trim else text
    s = s.replace(" ", "T")
    m = _GRAMMAR.match(s)
    if not m:
        return None
    y, mo, d, h, mi, sec, frac, zone = m.groups()
    try:
        value = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(sec or 0),
                            int((frac or ".0")[1:7].ljust(6, "0")))
    except ValueError:
        return None
    if zone and zone != "Z":
        hours, minutes = int(zone[1:3]), int(zone[4:6])
        if hours > 23 or minutes > 59:
            return None
        sign = -1 if zone[0] == "-" else 1
        value -= sign * dt.timedelta(hours=hours, minutes=minutes)
    if y == "0000":
        return None
    return value


def digits(n: int):
    return st.text("0123456789", min_size=n, max_size=n)


# Made-up timestamp texts: mostly well-formed, with wrong digits, separators,
# padding and zones mixed in.
_year = st.sampled_from(["2031", "1999", "2024", "0000", "20x1"])
_two = st.one_of(digits(2), st.sampled_from(["00", "12", "24", "31", "59", "60", "99"]))
_clock = st.tuples(_two, _two, _two).map(lambda t: ":".join(t))
_frac = st.sampled_from(["", ".5", ".000", ".123456", ".1234567"])
_zone = st.sampled_from(["", "Z", "+02:00", "-05:30", "+23:59", "+24:00", "z", "+0200"])
_sep = st.sampled_from(["T", " ", "t", "  "])
_pad = st.sampled_from(["", " ", "\t", "  "])
TEXTS = st.one_of(
    st.tuples(_pad, _year, _two, _two, _sep, _clock, _frac, _zone, _pad).map(
        lambda t: f"{t[0]}{t[1]}-{t[2]}-{t[3]}{t[4]}{t[5]}{t[6]}{t[7]}{t[8]}"),
    st.tuples(_year, _two, _two).map(lambda t: f"{t[0]}-{t[1]}-{t[2]}"),
    st.text(max_size=12),
    st.none(),
)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(TEXTS, min_size=300, max_size=300))
def test_iso_parser_matches_the_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = {r["i"]: (r["l"], r["u"]) for r in df.select(
        "i", parse_local_time("s").alias("l"), parse_utc_instant("s").alias("u")).collect()}
    for i, text in enumerate(texts):
        want = python_parse(text)
        local, instant = got[i]
        assert local == want, (text, local, want)
        assert instant == want, (text, instant, want)


def _points(draw, n, dims):
    coords = draw(st.lists(st.floats(-1e7, 1e7, allow_nan=False), min_size=n * dims,
                           max_size=n * dims))
    return [tuple(coords[i * dims:(i + 1) * dims]) for i in range(n)]


@st.composite
def geometries(draw):
    """(WKB bytes, type name, parts as lists of (x, y)) for random simple geometries."""
    order = draw(st.sampled_from(["<", ">"]))
    has_z = draw(st.booleans())
    dims = 3 if has_z else 2

    def header(code):
        return bytes([1 if order == "<" else 0]) + struct.pack(order + "I", code + (1000 if has_z else 0))

    def ring(n):
        pts = _points(draw, n, dims)
        return struct.pack(order + "I", n) + b"".join(struct.pack(order + "d" * dims, *p) for p in pts), [p[:2] for p in pts]

    def single(base):
        if base == 1:
            pts = _points(draw, 1, dims)
            return header(1) + struct.pack(order + "d" * dims, *pts[0]), [[pts[0][:2]]]
        if base == 2:
            body, pts = ring(draw(st.integers(0, 5)))
            return header(2) + body, [pts]
        rings = [ring(draw(st.integers(0, 5))) for _ in range(draw(st.integers(0, 3)))]
        return (header(3) + struct.pack(order + "I", len(rings)) + b"".join(r[0] for r in rings),
                [r[1] for r in rings])

    base = draw(st.integers(1, 6))
    names = {1: "Point", 2: "LineString", 3: "Polygon", 4: "MultiPoint",
             5: "MultiLineString", 6: "MultiPolygon"}
    if base <= 3:
        buf, rings = single(base)
        return buf, names[base], [rings]
    members = [single(base - 3) for _ in range(draw(st.integers(0, 3)))]
    buf = header(base) + struct.pack(order + "I", len(members)) + b"".join(m[0] for m in members)
    return buf, names[base], [m[1] for m in members]


@settings(max_examples=200, deadline=None)
@given(geometries(), st.integers(0, 3))
def test_wkb_decoder_matches_generated_geometries(geom, cut):
    buf, name, parts = geom
    got_name, _, got_parts = decode_one(buf)
    assert got_name == name
    assert [[[tuple(p) for p in r.tolist()] for r in part] for part in got_parts] == \
        [[[tuple(p) for p in r] for r in part] for part in parts]
    if cut:
        try:
            decode_one(buf[:-cut])
            truncated_ok = False
        except Exception:
            truncated_ok = True
        assert truncated_ok
