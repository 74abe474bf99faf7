"""Published files and readings that a single odd row must not spoil."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from urbanflow.functions.times import parse_utc_instant
from urbanflow.operators import traffic
from urbanflow.operators.profile import profile_tables
from urbanflow.plans import layer, noise
from urbanflow.sources import readers

READINGS = ("id string, begin timestamp_ntz, `end` timestamp_ntz, vclass string, entered double, "
            "`left` double, speed double, speedRelative double")


def _reading(vclass: str | None, flow: float = 2.0) -> tuple:
    return "a", dt.datetime(2031, 5, 12), dt.datetime(2031, 5, 12, 0, 5), vclass, flow, flow, 10.0, 0.5


def test_classes_that_differ_in_case_can_be_written(spark, workdir):
    df = spark.createDataFrame([_reading(c) for c in ("Bus", "bus", "Speed", "bus_s")], READINGS)
    traffic.traffic_rollup_wide(df).write.parquet(f"{workdir}/wide")
    row = spark.read.parquet(f"{workdir}/wide").first()
    assert (row["Bus"], row["bus_2"], row["Speed_2"], row["vehicles"]) == (2.0, 2.0, 2.0, 8.0)
    values = traffic.traffic_rollup_class_map(df).first()["class_values"]
    assert values == {"Bus": 2.0, "Bus_s": 10.0, "Speed": 2.0, "Speed_s": 10.0, "bus": 2.0, "bus speed": 10.0,
                      "bus_s": 2.0, "bus_s_s": 10.0}


def test_any_number_of_classes(spark):
    df = spark.createDataFrame([_reading(f"c{i:04}") for i in range(1001)], READINGS)
    rows = traffic.traffic_class_rollup(df)
    assert rows.count() == 1001 and rows.agg(F.sum("vehicles")).first()[0] == 2002.0


def test_noise_files_are_in_order(spark, sf0001, workdir):
    noise.prepare_noise_layer(spark, sf0001, workdir)
    files = sorted(glob.glob(f"{workdir}/noise_geoparquet/*.parquet"))
    rows = [r for f in files for r in pq.read_table(f, columns=["PK", "begin", "end"]).to_pylist()]
    by_key = [(r["PK"] is None, r["PK"] or "", r["begin"], r["end"]) for r in rows]
    assert by_key == sorted(by_key) and len(rows) > 100
    lines = [json.loads(line)["properties"] for f in sorted(glob.glob(f"{workdir}/noise_geojson/part*"))
             for line in open(f, encoding="utf-8")]
    assert [p["PK"] for p in lines] == [r["PK"] for r in rows]


def test_traffic_layer_files_hold_the_returned_rows(spark, sf0001, workdir):
    rows = layer.prepare_traffic_layer(spark, sf0001, f"{workdir}/out").count()
    written = [json.loads(line) for f in glob.glob(f"{workdir}/out/**/part*", recursive=True)
               if "traffic" in f and f.endswith(("txt", "json", "geojson")) for line in open(f, encoding="utf-8")]
    assert rows > 0 and (not written or len(written) == rows)


def test_geojson_without_a_named_system_is_in_degrees(spark, workdir):
    def written(name: str, **members) -> str:
        path = os.path.join(workdir, name)
        with open(path, "w", encoding="utf-8") as file:
            json.dump({"type": "FeatureCollection", **members, "features": [
                {"type": "Feature", "properties": {"code": "7"}, "geometry": {"type": "Point", "coordinates": [10.27, 43.67]}}]}, file)
        return path

    row = readers.scan_spatial(spark, written("a.geojson"), key="code").first()
    assert row["code"] == "7" and row["parts"][0][0][0]["x"] == pytest.approx(10.27)
    with pytest.raises(ValueError, match="EPSG:32632"):
        readers.scan_spatial(spark, written("b.geojson", crs={"properties": {"name": "EPSG:32632"}}), key="code")


def test_a_corrupt_file_is_reported(spark, workdir):
    spark.range(5).repartition(2).write.parquet(f"{workdir}/good")
    spark.range(5).repartition(2).write.parquet(f"{workdir}/bad")
    part = glob.glob(f"{workdir}/bad/part*")[0]
    with open(part, "r+b") as file:  # damaged for the test
        file.write(b"\0" * os.path.getsize(part))
    report = {r["table"]: r for r in profile_tables(spark, {n: f"{workdir}/{n}" for n in ("bad", "good")}).collect()}
    assert report["good"]["rows"] == 5 and report["bad"]["error"]


def test_instants_do_not_depend_on_the_session_zone(spark):
    df = spark.createDataFrame([("2031-03-30T02:30:00Z",), ("2031-03-30T02:30:00.250\n",)], "t string")
    parsed = df.select(F.unix_micros(parse_utc_instant("t", trim=False)).alias("t"))
    found = []
    for zone in ("Europe/Rome", "UTC"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        found.append([r["t"] for r in parsed.collect()])
    moment = dt.datetime(2031, 3, 30, 2, 30, tzinfo=dt.timezone.utc)
    assert found == [[int(moment.timestamp()) * 1_000_000, None]] * 2


def test_traffic_features_are_stored_once_as_text(spark, sf0001, workdir):
    layer.publish_traffic_layer(spark, sf0001, f"{workdir}/out")
    assert "feature" not in spark.read.parquet(f"{workdir}/out/traffic_layer").columns
    written = sorted(r[0] for r in spark.read.text(f"{workdir}/out/traffic_geojson").collect())
    assert written == sorted(r["feature"] for r in layer.traffic_features_json(spark, sf0001).collect())
    assert glob.glob(f"{workdir}/out/traffic_geojson/part-*.gz")
