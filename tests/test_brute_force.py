"""Jobs without expected-result SQL, checked against straightforward Python over the same rows."""

from __future__ import annotations

import json
import math

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.test_geometry import wgs84_to_national_grid
from urbanflow.functions.wkb import InvalidWKB, decode_one
from urbanflow.operators.layer_props import scrub_props_text
from urbanflow.plans import exports, geometry, incremental, layer, noise, traffic


def table(folder, name) -> pd.DataFrame:
    return pq.read_table(f"{folder}/{name}.parquet").to_pandas()


def decode_or_none(buf):
    try:
        return decode_one(buf)
    except (InvalidWKB, Exception):
        return None


def test_decode_road_shapes(spark, sf001):
    got = sorted((r["id"], r["valid"], r["geometry_type"], r["n_parts"], r["n_vertices"])
                 for r in geometry.decode_road_shapes(spark, sf001).collect())
    want = []
    for rid, g in table(sf001, "roads")[["id", "geometry"]].itertuples(index=False):
        d = decode_or_none(g)
        if d is None:
            want.append((rid, False, None, None, None))
        else:
            want.append((rid, True, d[0], len(d[2]), sum(len(r) for p in d[2] for r in p)))
    assert got == sorted(want)


def test_decode_building_rings(spark, sf001):
    got = sorted((r["PK"], r["n_rings"], r["x0"]) for r in
                 geometry.decode_building_shapes(spark, sf001).collect() if r["valid"])
    want = []
    for pk, g in table(sf001, "buildings")[["PK", "geometry"]].itertuples(index=False):
        d = decode_or_none(g)
        if d is not None:
            want.append((pk, sum(len(p) for p in d[2]), float(d[2][0][0][0][0])))
    assert got == sorted(want)


def test_road_vertices_project_back_to_the_grid(spark, sf001):
    rows = geometry.reproject_road_vertices(spark, sf001).where("part = 0").collect()
    stored = {}
    for rid, g in table(sf001, "roads")[["id", "geometry"]].itertuples(index=False):
        d = decode_or_none(g)
        if d is not None:
            stored.setdefault(rid, [p for ring in d[2][0] for p in ring])
    checked = 0
    for r in rows[:300]:
        x, y = wgs84_to_national_grid(r["lon"], r["lat"])
        candidates = stored[r["id"]]
        if r["vertex"] < len(candidates):
            ex, ey = candidates[r["vertex"]]
            if abs(x - ex) < 0.01 and abs(y - ey) < 0.01:
                checked += 1
    assert checked >= 0.95 * min(300, len(rows))


def test_road_layer_boxes_cover_their_vertices(spark, sf001):
    boxes: dict[str, list] = {}
    for r in geometry.prepare_road_layer(spark, sf001).collect():
        boxes.setdefault(r["id"], []).append(r)
    verts = geometry.reproject_road_vertices(spark, sf001).collect()
    for v in verts:
        # A repeated id may carry several shapes: the vertex lies in one of their boxes.
        assert any(b["lon_min"] - 1e-12 <= v["lon"] <= b["lon_max"] + 1e-12
                   and b["lat_min"] - 1e-12 <= v["lat"] <= b["lat_max"] + 1e-12
                   for b in boxes[v["id"]])


def test_layer_geometry_types_and_window(spark, sf001):
    rows = layer.traffic_window_api(spark, sf001).collect()
    roads = table(sf001, "roads")
    types: dict[str, list] = {}
    for rid, g in roads[["id", "geometry"]].itertuples(index=False):
        d = decode_or_none(g)
        types.setdefault(rid, []).append(d[0] if d else None)
    rollup = {(r["id"], r["begin"]): r["vehicles"] for r in traffic.traffic_rollup(spark, sf001).collect()}
    kept = [k for k in rollup if k[0] is not None]
    lo = pd.Timestamp("2031-05-12T08:00:00")
    hi = pd.Timestamp("2031-05-12T08:05:00")
    rollup_rows = traffic.traffic_rollup(spark, sf001).collect()
    expected = []
    for r in rollup_rows:
        if r["end"] >= lo and r["begin"] <= hi:
            for t in types.get(r["id"], [None]):
                expected.append((r["id"], r["begin"], t))
    assert sorted((r["id"], r["begin"], str(r["geometry_type"])) for r in rows) == \
        sorted((i, b, str(t)) for i, b, t in expected)
    vmax = max(r["vehicles"] for r in rows)
    assert all(r["var_max"] == vmax for r in rows)
    assert kept


def test_attach_buildings_brute_force(spark, sf001):
    got = sorted(((r["seq"], r["HEIGHT"], r["POP"], r["has_geometry"])
                  for r in noise.attach_buildings(spark, sf001).collect()),
                 key=lambda t: t[0])
    blds = table(sf001, "buildings")
    best: dict[str, tuple] = {}
    for pk, h, p, g in blds[["PK", "HEIGHT", "POP", "geometry"]].itertuples(index=False):
        h = None if h is None or (isinstance(h, float) and math.isnan(h)) else h
        p = None if p is None or (isinstance(p, float) and math.isnan(p)) else p
        cand = (h, p, decode_or_none(g) is not None)
        key = str(pk)
        order = lambda c: (c[0] is not None, c[0] or 0.0, c[1] is not None, c[1] or 0.0, c[2])
        if key not in best or order(cand) > order(best[key]):
            best[key] = cand
    valid = {r["seq"] for r in noise.parse_noise_times(spark, sf001).collect()
             if r["begin"] is not None and r["end"] is not None}
    readings = table(sf001, "noise_readings")
    want = []
    for pk, seq in readings[["PK", "seq"]].itertuples(index=False):
        if seq in valid:
            b = best.get(pk) if pk is not None else None
            want.append((seq, *(b if b else (None, None, False))))
    assert got == sorted(want, key=lambda t: t[0])


def test_noise_upsert_equals_batch_layer(spark, sf001):
    batch = noise.noise_layer(spark, sf001).drop("building_found").collect()
    streamed = incremental.noise_layer_upsert(spark, sf001).collect()
    key = lambda r: (r["PK"] or "", r["begin"], r["end"])
    assert sorted(map(tuple, batch), key=str) == sorted(map(tuple, streamed), key=str)
    assert len({key(r) for r in streamed}) == len(streamed)


def positions(coords) -> int:
    """Number of positions (innermost number lists) in GeoJSON coordinates."""
    if coords and isinstance(coords[0], (int, float)):
        return 1
    return sum(positions(c) for c in coords)


def test_building_export_brute_force(spark, sf001):
    got = {r["line_no"]: r for r in noise.read_building_geojson(spark, sf001).collect()}
    lines = table(sf001, "building_geojson")
    for line_no, text in lines[["line_no", "feature"]].itertuples(index=False):
        try:
            obj = json.loads(text)
        except ValueError:
            assert line_no not in got
            continue
        if not isinstance(obj, dict) or obj.get("type") != "Feature":
            assert line_no not in got
            continue
        row = got[line_no]
        pk = (obj.get("properties") or {}).get("PK")
        want_pk = None if pk is None else (str(int(pk)) if isinstance(pk, (int, float)) and not isinstance(pk, bool) else str(pk))
        assert row["PK"] == want_pk
        geom = obj.get("geometry")
        assert row["geometry_type"] == (geom or {}).get("type")
        if geom:
            assert row["n_vertices"] == positions(geom["coordinates"])


def test_geojson_vertices_formula(spark, sf001):
    rows = noise.reproject_geojson_buildings(spark, sf001).orderBy("line_no", "part", "ring", "vertex").limit(50).collect()
    lines = dict(table(sf001, "building_geojson")[["line_no", "feature"]].itertuples(index=False))
    for r in rows:
        geom = json.loads(lines[r["line_no"]])["geometry"]
        coords = geom["coordinates"] if geom["type"] == "MultiPolygon" else [geom["coordinates"]]
        x, y = coords[r["part"]][r["ring"]][r["vertex"]]
        assert r["lon"] == pytest.approx(math.degrees(x / 6378137.0), abs=1e-12)
        assert r["lat"] == pytest.approx(math.degrees(math.atan(math.sinh(y / 6378137.0))), abs=1e-12)


def parsed_props(folder):
    out = {}
    for fid, text in table(folder, "layer_features")[["feature_id", "props"]].itertuples(index=False):
        try:
            obj = json.loads(text)
        except ValueError:
            continue
        if isinstance(obj, dict):
            out[fid] = obj
    return out


def test_variables_and_scrub_brute_force(spark, sf001):
    props = parsed_props(sf001)
    counts: dict[str, int] = {}
    for obj in props.values():
        for k, v in obj.items():
            if k not in ("id", "begin", "end", "start") and isinstance(v, (int, float)) and v is not None:
                counts[k] = counts.get(k, 0) + 1
    got = {r["variable"]: r["features"] for r in exports.traffic_variables_api(spark, sf001).collect()}
    assert got == counts
    scrubbed = {r["feature_id"]: (r["scrubbed"], json.loads(r["props_clean"]))
                for r in exports.scrub_feature_properties(spark, sf001).collect()}
    assert set(scrubbed) == set(props)
    for fid, (names, clean) in scrubbed.items():
        want_names, want_text = scrub_props_text(json.dumps(props[fid]))
        assert names == want_names and clean == json.loads(want_text)


def test_numeric_ranges_brute_force(spark, sf001):
    kept = {r["feature_id"] for r in exports.features_in_window(spark, sf001).collect()}
    props = parsed_props(sf001)
    ranges: dict[str, list] = {}
    for fid, obj in props.items():
        for k, v in obj.items():
            if k in ("id", "begin", "end", "start") or not isinstance(v, (int, float)):
                continue
            ranges.setdefault(k, [])
            if fid in kept and math.isfinite(float(v)):
                ranges[k].append(float(v))
    got = {r["variable"]: (r["min"], r["max"]) for r in exports.numeric_property_ranges(spark, sf001).collect()}
    assert got == {k: ((min(v), max(v)) if v else (None, None)) for k, v in ranges.items()}


def test_approximate_roads_within_five_percent(spark, sf001):
    t = table(sf001, "traffic_readings").dropna(subset=["begin", "end"])
    exact = t.groupby(["begin", "end"])["id"].nunique().to_dict()
    got = {(r["begin"], r["end"]): r["roads_estimate"]
           for r in traffic.approx_distinct_roads_per_interval(spark, sf001).collect()}
    assert set(got) == {(pd.Timestamp(b).to_pydatetime(), pd.Timestamp(e).to_pydatetime()) for b, e in exact}
    for (b, e), n in exact.items():
        est = got[(pd.Timestamp(b).to_pydatetime(), pd.Timestamp(e).to_pydatetime())]
        assert abs(est - n) <= 0.05 * n


def test_profile_and_inspect(spark, sf001):
    prof = {r["table"]: r for r in layer.profile_input_tables(spark, sf001).collect()}
    for name in ["traffic_readings", "noise_readings", "layer_features"]:
        meta = pq.read_metadata(f"{sf001}/{name}.parquet")
        assert prof[name]["rows"] == meta.num_rows and prof[name]["error"] is None
    assert prof["layer_features"]["time_like"] == ["begin", "start", "end", "timestamp", "time",
                                                   "datetime", "date", "day", "hour"]
    assert prof["absent_table"]["rows"] is None and prof["absent_table"]["error"]
    row = traffic.inspect_traffic_times(spark, sf001).collect()[0]
    firsts = traffic.first_traffic_intervals(spark, sf001).orderBy("rank").collect()
    assert [(f["begin"], f["end"]) for f in row["first_intervals"]] == [(f["begin"], f["end"]) for f in firsts]
    assert row["time_like"] == ["begin", "end"]


def test_wide_rollup_classes_add_up(spark, sf001):
    wide = traffic.traffic_rollup_wide(spark, sf001)
    class_cols = wide.columns[6::2]
    t = table(sf001, "traffic_readings")
    t = t[t["begin"].notna() & t["end"].notna()]
    for c in ("entered", "left"):
        t.loc[~t[c].apply(lambda v: v is not None and math.isfinite(v)), c] = float("nan")
    t["w"] = (t["entered"] + t["left"]) / 2
    nullclass = t[t["vclass"].isna()].groupby(["id", "begin", "end"])["w"].sum(min_count=1).to_dict()
    for r in wide.collect():
        classes = [r[i] for i in range(6, len(r), 2)]
        if all(v is None for v in classes):
            continue
        total = sum(v for v in classes if v is not None)
        extra = nullclass.get((r["id"], pd.Timestamp(r["begin"]), pd.Timestamp(r["end"])), 0.0)
        extra = 0.0 if extra is None or (isinstance(extra, float) and math.isnan(extra)) else extra
        assert total + extra == pytest.approx(r["vehicles"], rel=1e-9, abs=1e-9)
    assert class_cols


def test_road_traffic_coverage_brute_force(spark, sf001):
    got = {r["id"]: (r["in_traffic"], r["road_rows"], r["has_shape"], r["readings"])
           for r in geometry.road_traffic_coverage(spark, sf001).collect()}
    readings = table(sf001, "traffic_readings")["id"].value_counts().to_dict()
    roads = table(sf001, "roads")
    rows: dict[str, int] = {}
    shaped: dict[str, bool] = {}
    for rid, g in roads[["id", "geometry"]].itertuples(index=False):
        rows[rid] = rows.get(rid, 0) + 1
        shaped[rid] = shaped.get(rid, False) or decode_or_none(g) is not None
    want = {i: (i in readings, rows.get(i, 0), shaped.get(i, False), readings.get(i, 0))
            for i in set(readings) | set(rows)}
    assert got == want


def test_traffic_features_carry_the_class_columns(spark, sf001):
    wide = traffic.traffic_rollup_wide(spark, sf001)
    classes = [r["vclass"] for r in traffic.vehicle_classes(spark, sf001).orderBy("position").collect()]
    names = [n for c in classes for n in (c, f"{c}_s")]
    by_key = {(r[0], r[1], r[2]): r for r in wide.collect()}
    feats = layer.traffic_features_json(spark, sf001).collect()
    checked = 0
    for f in feats[:2000]:
        props = json.loads(f["feature"])["properties"]
        row = by_key[(f["id"], f["begin"], f["end"])]
        assert list(props)[:6] == ["id", "begin", "end", "vehicles", "speed", "speedRelative"]
        assert list(props)[6:] == names
        for i, n in enumerate(names):
            want = row[6 + i]
            assert (props[n] is None and want is None) or props[n] == pytest.approx(want, rel=1e-12)
        assert props["begin"] == f["begin"].strftime("%Y-%m-%dT%H:%M:%S")
        checked += 1
    assert checked > 0 and "Bus" in names and "bus" in names


def test_preview_input_tables(spark, sf001):
    rows = layer.preview_input_tables(spark, sf001).collect()
    by_table: dict[str, list] = {}
    for r in rows:
        by_table.setdefault(r["table"], []).append(r)
    assert set(by_table) == {"traffic_readings", "roads", "buildings", "noise_readings",
                             "building_geojson", "layer_features", "timeline_catalogs"}
    assert all(sorted(x["rank"] for x in v) == list(range(1, len(v) + 1)) for v in by_table.values())
    traffic_first = json.loads(sorted(by_table["traffic_readings"], key=lambda r: r["rank"])[0]["row"])
    want = traffic.preview_traffic_rows(spark, sf001).orderBy("rank").first()
    assert traffic_first["id"] == want["id"] and traffic_first["vclass"] == want["vclass"]
