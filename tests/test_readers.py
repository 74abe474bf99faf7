"""Readers: measurements by extension, GeoJSON collections, GeoParquet CRS and catalog documents."""

from __future__ import annotations

import json
import os

import pytest

from urbanflow.plans import noise as noise_jobs
from urbanflow.sources import readers
from urbanflow.sources.tables import TABLE_SCHEMAS


def test_measurements_by_extension(spark, workdir):
    rows = [("1", "2031-05-12T06:00:00Z", "2031-05-12T07:00:00Z", 50.5, 45.0, 1),
            ("2", "n/a", "", None, 40.0, 2)]
    df = spark.createDataFrame(rows, TABLE_SCHEMAS["noise_readings"])
    df.coalesce(1).write.option("header", "true").csv(f"{workdir}/noise.CSV")
    df.coalesce(1).write.parquet(f"{workdir}/noise.parquet")
    from_csv = readers.scan_measurements(spark, f"{workdir}/noise.CSV", TABLE_SCHEMAS["noise_readings"])
    from_parquet = readers.scan_measurements(spark, f"{workdir}/noise.parquet")
    for got in (from_csv, from_parquet):
        ordered = sorted(got.collect(), key=lambda r: r[readers.ORDER_COLUMN])
        assert [r["seq"] for r in ordered] == [1, 2]
        assert ordered[0]["Lden"] == 50.5
    with pytest.raises(ValueError, match="unsupported"):
        readers.scan_measurements(spark, f"{workdir}/noise.xlsx")


def test_feature_collection_and_spatial_reader(spark, workdir):
    # A made-up collection in web-Mercator metres.
    doc = {"type": "FeatureCollection", "crs": {"properties": {"name": "urn:ogc:def:crs:EPSG::3857"}}, "features": [
        {"type": "Feature", "properties": {"PK": 7, "HEIGHT": 12.5, "POP": 3},
         "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [1000, 0], [1000, 1000], [0, 0]]]}},
        {"type": "Feature", "properties": {"PK": "8"}, "geometry": None},
    ]}
    path = os.path.join(workdir, "b.geojson")
    with open(path, "w", encoding="utf-8") as fh:
        json.dump(doc, fh)
    feats = readers.read_feature_collection(spark, path).orderBy("feature_index").collect()
    assert [f["geometry_type"] for f in feats] == ["Polygon", None]
    assert feats[0]["parts"][0][0][1]["x"] == 1000.0
    spatial = readers.scan_spatial(spark, path).orderBy("PK").collect()
    assert [r["PK"] for r in spatial] == ["7", "8"]
    assert spatial[0]["HEIGHT"] == 12.5
    assert spatial[0]["parts"][0][0][1]["x"] == pytest.approx(0.0089831528, rel=1e-6)
    assert readers.read_feature_collection(spark, f"{workdir}/missing.geojson").count() == 0


def test_geoparquet_round_trip(spark, sf0001, workdir):
    noise_jobs.prepare_noise_layer(spark, sf0001, workdir)
    path = f"{workdir}/noise_geoparquet"
    assert readers.geoparquet_crs(spark, path) == 4326
    spatial = readers.scan_spatial(spark, path)
    row = spatial.where("parts IS NOT NULL").first()
    lon = row["parts"][0][0][0]["x"]
    assert 9.0 < lon < 11.5


def test_interval_document(spark, workdir):
    path = os.path.join(workdir, "intervals.json")
    with open(path, "w", encoding="utf-8") as fh:
        json.dump({"intervals": [{"begin": "2031-05-12T00:00:00", "end": "2031-05-12T00:05:00"},
                                 {"begin": "2031-05-12T00:05:00", "end": None}]}, fh)
    got = [tuple(r) for r in readers.scan_interval_document(spark, path).orderBy("position").collect()]
    assert got == [(0, "2031-05-12T00:00:00", "2031-05-12T00:05:00"), (1, "2031-05-12T00:05:00", None)]
    assert readers.scan_interval_document(spark, os.path.join(workdir, "none.json")).count() == 0


def test_noise_layer_from_delivered_files(spark, sf0001, workdir):
    noise_jobs.prepare_noise_layer(spark, sf0001, f"{workdir}/table_based")
    want = spark.read.parquet(f"{workdir}/table_based/noise_geoparquet").select(*noise_jobs.LAYER_COLUMNS)
    (spark.read.parquet(f"{sf0001}/noise_readings.parquet").coalesce(2).write
     .option("header", "true").option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(f"{workdir}/readings.csv"))
    spark.read.parquet(f"{sf0001}/buildings.parquet").write.parquet(f"{workdir}/buildings.parquet")
    report = noise_jobs.noise_layer_from_files(
        spark, f"{workdir}/readings.csv", f"{workdir}/buildings.parquet", ["Lden", "LAeq"],
        f"{workdir}/file_based", default_epsg=3003)
    got = spark.read.parquet(report["geoparquet"]).select(*noise_jobs.LAYER_COLUMNS)
    from tests.frames import assert_same_rows, rows_of_spark
    assert_same_rows(rows_of_spark(got), rows_of_spark(want))
    assert report["distinct_keys"] == want.select("PK").distinct().where("PK IS NOT NULL").count()


def test_command_line_profile(capsys, spark, sf0001):
    from urbanflow.__main__ import main
    assert main(["profile", "--tables", sf0001]) == 0
    out = json.loads(capsys.readouterr().out)
    assert {t["table"] for t in out["tables"]} >= {"traffic_readings", "absent_table"}


def test_building_export_quarantine(spark, sf001, workdir):
    rows = noise_jobs.read_building_geojson(spark, sf001, workdir).count()
    bad = spark.read.parquet(f"{workdir}/quarantine_lines")
    assert bad.columns == ["line_no", "feature"]
    total = spark.read.parquet(f"{sf001}/building_geojson.parquet").count()
    assert rows + bad.count() == total and bad.count() > 0
