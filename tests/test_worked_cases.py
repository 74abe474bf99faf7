"""Small hand-made inputs with results worked out by hand, odd rows included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from urbanflow.functions.style import color_ramp
from urbanflow.operators import  layer_props, noise, traffic
from urbanflow.sources.tables import TABLE_SCHEMAS

T = [dt.datetime(2025, 3, 24, 6, 0) + dt.timedelta(minutes=5 * i) for i in range(5)]


def readings(spark, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS["traffic_readings"])


@pytest.fixture
def rollup_input(spark):
    return readings(spark, [
        ("r1", T[0], T[1], "car", 4.0, 2.0, 10.0, 0.5),
        ("r1", T[0], T[1], "bus", 1.0, 1.0, None, None),
        ("r1", T[0], T[1], None, 2.0, 2.0, 6.0, 0.25),
        ("r1", T[1], T[2], "car", 0.0, 0.0, 12.0, 0.75),
        ("r2", T[0], T[1], "car", None, 3.0, 8.0, 0.5),       # unreadable "entered"
        ("r9", T[1], T[2], None, 2.0, 2.0, 5.0, 0.25),
        ("r1", None, T[1], "truck", 9.0, 9.0, 9.0, 0.5),      # interval without a begin
        ("r3", T[0], T[1], "car", float("nan"), 1.0, float("inf"), 0.5),
    ])


def by_key(rows):
    return {(r["id"], r["begin"]): r for r in rows}


def test_rollup_weights_and_speeds(rollup_input):
    got = by_key(traffic.traffic_rollup(rollup_input).collect())
    assert set(got) == {("r1", T[0]), ("r1", T[1]), ("r2", T[0]), ("r9", T[1]), ("r3", T[0])}
    r1 = got[("r1", T[0])]
    assert r1["vehicles"] == 6.0
    assert r1["speed"] == pytest.approx(7.0)
    assert r1["speedRelative"] == pytest.approx(1 / 3)
    assert got[("r1", T[1])]["vehicles"] == 0.0 and got[("r1", T[1])]["speed"] is None
    assert got[("r2", T[0])]["vehicles"] == 0.0 and got[("r2", T[0])]["speed"] is None
    assert got[("r9", T[1])]["speed"] == pytest.approx(5.0)
    # NaN entered makes the weight null: no flow, and the infinite speed never counts.
    assert got[("r3", T[0])]["vehicles"] == 0.0 and got[("r3", T[0])]["speed"] is None


def test_wide_rollup_class_columns(rollup_input):
    wide = traffic.traffic_rollup_wide(rollup_input)
    assert wide.columns == ["id", "begin", "end", "vehicles", "speed", "speedRelative",
                            "bus", "bus_s", "car", "car_s", "truck", "truck_s"]
    got = by_key(wide.collect())
    r1 = got[("r1", T[0])]
    assert (r1["bus"], r1["bus_s"], r1["car"], r1["car_s"]) == (1.0, 0.0, 3.0, 10.0)
    r1t1 = got[("r1", T[1])]
    assert (r1t1["bus"], r1t1["bus_s"], r1t1["car"], r1t1["car_s"]) == (0.0, None, 0.0, None)
    # Only null-class rows: every class column is null.
    r9 = got[("r9", T[1])]
    assert all(r9[c] is None for c in ["bus", "bus_s", "car", "car_s"])
    # A class seen only on a row without an interval is null everywhere.
    assert all(r["truck"] is None and r["truck_s"] is None for r in got.values())


def test_class_rollup_long_form(rollup_input):
    rows = traffic.traffic_class_rollup(rollup_input).collect()
    groups = {(r["id"], r["begin"]) for r in rows}
    assert groups == {("r1", T[0]), ("r1", T[1]), ("r2", T[0]), ("r3", T[0])}
    assert len(rows) == 4 * 3
    car = {(r["id"], r["begin"]): (r["vehicles"], r["speed"]) for r in rows if r["vclass"] == "car"}
    assert car[("r1", T[0])] == (3.0, 10.0)


def test_class_names_that_shadow_totals_get_a_number(spark):
    df = readings(spark, [("r1", T[0], T[1], "Speed", 1.0, 1.0, 1.0, 1.0)])
    assert traffic.traffic_rollup_wide(df).columns[6:] == ["Speed_2", "Speed_s"]


def test_classes_differing_in_case_stay_apart(spark):
    df = readings(spark, [("r1", T[0], T[1], "Bus", 1.0, 1.0, 2.0, 1.0),
                          ("r1", T[0], T[1], "bus", 3.0, 3.0, 4.0, 1.0)])
    rows = traffic.traffic_class_rollup(df).collect()
    assert {(r["vclass"], r["vehicles"]) for r in rows} == {("Bus", 1.0), ("bus", 3.0)}
    classes = [r["vclass"] for r in traffic.vehicle_classes(df).orderBy("position").collect()]
    assert classes == ["Bus", "bus"]


NOISE_SCHEMA = TABLE_SCHEMAS["noise_readings"]


def test_noise_layer_keeps_latest_delivery(spark):
    t0, t1 = "2025-03-24T06:00:00Z", "2025-03-24T07:00:00+01:00"
    noise_rows = spark.createDataFrame([
        ("2", t0, t1, 55.0, 50.0, 1),
        ("10", t0, t1, 60.0, 55.0, 2),
        ("2", " 2025-03-24 06:00:00 ", "2025-03-24T06:00:00.000Z", None, 40.0, 3),
        ("2", "24:00", t1, 70.0, 60.0, 4),
        (None, t0, t1, 61.0, float("nan"), 5),
    ], NOISE_SCHEMA)
    buildings = spark.createDataFrame([(2, 12.0, 30.0, None), (3, 9.0, 5.0, None),
                                       (2, 15.0, None, None)], TABLE_SCHEMAS["buildings"])
    layer = noise.noise_layer(noise_rows, noise.building_attributes(buildings))
    got = sorted(layer.collect(), key=lambda r: (r["PK"] is None, r["PK"] or ""))
    assert [(r["PK"], r["Lden"]) for r in got] == [("10", 60.0), ("2", None), (None, 61.0)]
    assert got[0]["HEIGHT"] is None and not got[0]["building_found"]
    assert (got[1]["HEIGHT"], got[1]["POP"]) == (15.0, None)
    assert got[1]["begin"] == dt.datetime(2025, 3, 24, 6, 0)
    assert got[2]["LAeq"] is None and got[2]["has_geometry"] is False


def test_noise_layer_fails_when_no_reading_has_bounds(spark):
    rows = spark.createDataFrame([("1", "n/a", "", 50.0, 45.0, 1)], NOISE_SCHEMA)
    buildings = spark.createDataFrame([], TABLE_SCHEMAS["buildings"])
    with pytest.raises(ValueError, match="both"):
        noise.noise_layer(rows, noise.building_attributes(buildings))


def test_missing_measure_column_is_named(spark):
    rows = spark.createDataFrame([("1", "a", "b", 1, 2.0)], "PK string, begin string, `end` string, seq long, LAeq double")
    with pytest.raises(ValueError) as err:
        noise.select_measures(rows)
    assert "Lden" in str(err.value) and "received" in str(err.value)


def test_rejected_rows_name_the_bounds(spark):
    rows = spark.createDataFrame([
        ("1", "n/a", "2025-03-24T06:00:00Z", 1.0, 1.0, 1),
        ("2", "2025-03-24T06:00:00Z", "31/12/2025 10:00", 1.0, 1.0, 2),
        ("3", None, "", 1.0, 1.0, 3),
        ("4", "2025-03-24", "2025-03-24T01:00:00-02:30", 1.0, 1.0, 4),
    ], NOISE_SCHEMA)
    got = {r["seq"]: r["reason"] for r in noise.rejected_rows(rows).collect()}
    assert got == {1: "begin", 2: "end", 3: "both"}


def test_unmatched_keys_and_cleaned_forms(spark):
    rows = spark.createDataFrame([
        (" 12", "2025-03-24T06:00:00Z", "2025-03-24T07:00:00Z", 1.0, 1.0, 1),
        ("12.0", "2025-03-24T06:00:00Z", "2025-03-24T07:00:00Z", 1.0, 1.0, 2),
        ("12", "2025-03-24T06:00:00Z", "2025-03-24T07:00:00Z", 1.0, 1.0, 3),
        ("99.0", "2025-03-24T06:00:00Z", "2025-03-24T07:00:00Z", 1.0, 1.0, 4),
        ("abc", "2025-03-24T06:00:00Z", "2025-03-24T07:00:00Z", 1.0, 1.0, 5),
    ], NOISE_SCHEMA)
    buildings = spark.createDataFrame([(12, 1.0, 1.0, None)], TABLE_SCHEMAS["buildings"])
    got = {r["PK"]: (r["readings"], r["cleaned"], r["cleaned_matches"])
           for r in noise.unmatched_keys(noise.valid_readings(rows), buildings).collect()}
    assert got == {" 12": (1, "12", True), "12.0": (1, "12", True), "99.0": (1, "99", False),
                   "abc": (1, None, False)}


LAYER_SCHEMA = "feature_id bigint, begin string, start string, `end` string, timestamp string, time string, datetime string, date string, day string, hour string, heure string, h string, props string"


def feature(fid, **fields):
    cols = ["begin", "start", "end", "timestamp", "time", "datetime", "date", "day", "hour",
            "heure", "h"]
    return (fid, *[fields.get(c) for c in cols], "{}")


def test_color_ramp_cases(spark):
    cases = [(0.0, 0.0, 10.0, (0, 255, 0, 220)), (2.5, 0.0, 10.0, (127, 255, 0, 220)),
             (5.0, 0.0, 10.0, (255, 255, 0, 220)), (12.0, 0.0, 10.0, (255, 0, 0, 220)),
             (None, 0.0, 10.0, (200, 200, 200, 120)), (5.0, 5.0, 5.0, (200, 200, 200, 120)),
             (float("nan"), 0.0, 10.0, (200, 200, 200, 120)), (1.0, None, 10.0, (200, 200, 200, 120))]
    df = spark.createDataFrame([(i, *c[:3]) for i, c in enumerate(cases)], "i int, v double, lo double, hi double")
    got = {r["i"]: tuple(r["c"]) for r in
           df.select("i", color_ramp(F.col("v"), F.col("lo"), F.col("hi")).alias("c")).collect()}
    assert got == {i: c[3] for i, c in enumerate(cases)}


def test_scrub_non_finite_at_any_depth(spark):
    from urbanflow.functions.numeric import scrub_non_finite
    df = spark.createDataFrame(
        [(1, float("nan"), [1.0, float("inf")], {"a": float("-inf"), "b": 2.0}, (3.0, float("nan")))],
        "k int, x double, xs array<double>, m map<string,double>, s struct<p: double, q: double>")
    row = scrub_non_finite(df).collect()[0]
    assert row["x"] is None and row["xs"] == [1.0, None]
    assert row["m"] == {"a": None, "b": 2.0} and tuple(row["s"]) == (3.0, None)
    assert row["k"] == 1


def test_a_property_given_twice_counts_once_and_text_after_the_object_does_not_parse(spark):
    """The props are made up for the test."""
    props = ['{"a": 1, "b": 2, "a": 3}', '{"a": 5, "a": "x"}', '{"a": 1} trailing', '{"b": NaN} \n', "", None]
    rows = spark.createDataFrame([(p,) for p in props], "props string")
    assert [tuple(r) for r in layer_props.numeric_variables(rows).collect()] == [("a", 1), ("b", 2)]
    assert sorted((r.variable, r.value) for r in layer_props.numeric_entries(rows, []).where("value > 0").collect()) == [
        ("a", 3.0), ("b", 2.0)]
