"""Published files read back exactly, and streaming jobs survive stops and restarts."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pyarrow.parquet as pq

from tests.frames import assert_same_rows, rows_of_spark
from urbanflow.operators import noise, traffic
from urbanflow.plans import geometry as geometry_jobs
from urbanflow.plans import layer as layer_jobs
from urbanflow.plans import noise as noise_jobs
from urbanflow.plans import traffic as traffic_jobs
from urbanflow.sources.tables import TABLE_SCHEMAS
from urbanflow.streaming import jobs


def test_csv_export_has_bom_and_all_rows(spark, sf0001, workdir):
    out = traffic_jobs.export_traffic_csv(spark, sf0001, workdir).collect()[0]["rows"]
    total = spark.read.parquet(f"{sf0001}/traffic_readings.parquet").count()
    assert out == total
    parts = sorted(glob.glob(f"{workdir}/traffic_readings_csv/part-*.csv"))
    assert parts
    with open(parts[0], "rb") as fh:
        head = fh.read(64)
    assert head.startswith(b"\xef\xbb\xbfid,begin,end,vclass")


def test_interval_catalog_document(spark, sf0001, workdir):
    rows = traffic_jobs.write_interval_catalog(spark, sf0001, workdir).orderBy("position").collect()
    files = glob.glob(f"{workdir}/intervals_json/part-*")
    docs = [line for f in files for line in open(f, encoding="utf-8") if line.strip()]
    assert len(docs) == 1
    doc = json.loads(docs[0])
    assert [(i["begin"], i["end"]) for i in doc["intervals"]] == [
        (r["begin_text"], r["end_text"]) for r in rows]


def test_traffic_layer_parquet_rerun_replaces(spark, sf0001, workdir):
    first = traffic_jobs.write_traffic_layer_parquet(spark, sf0001, workdir).count()
    second = traffic_jobs.write_traffic_layer_parquet(spark, sf0001, workdir)
    assert second.count() == first
    assert any(os.path.basename(p).startswith("day=") for p in glob.glob(f"{workdir}/traffic_rollup/*"))


def test_noise_layer_geoparquet_and_geojson(spark, sf0001, workdir):
    layer = noise_jobs.prepare_noise_layer(spark, sf0001, workdir)
    meta = pq.read_schema(glob.glob(f"{workdir}/noise_geoparquet/*.parquet")[0]).metadata
    geo = json.loads(meta[b"geo"])
    assert geo["primary_column"] == "geometry" and geo["columns"]["geometry"]["encoding"] == "WKB"
    lines = [json.loads(line) for f in glob.glob(f"{workdir}/noise_geojson/part-*")
             for line in open(f, encoding="utf-8")]
    assert len(lines) == layer.count()
    assert all(f["type"] == "Feature" and "HEIGHT" in f["properties"] for f in lines)


def test_road_layer_geojson_and_quarantine(spark, sf0001, workdir):
    summary = geometry_jobs.prepare_road_layer(spark, sf0001, workdir)
    lines = [json.loads(line) for f in glob.glob(f"{workdir}/roads_geojson/part-*")
             for line in open(f, encoding="utf-8")]
    assert len(lines) == summary.count()
    quarantined = spark.read.parquet(f"{workdir}/roads_quarantine").count()
    total = spark.read.parquet(f"{sf0001}/roads.parquet").count()
    assert len(lines) + quarantined == total


def test_traffic_features_are_valid_json_with_nulls(spark, sf0001):
    feats = layer_jobs.traffic_features_json(spark, sf0001).limit(200).collect()
    for row in feats:
        doc = json.loads(row["feature"])
        assert doc["properties"]["id"] == row["id"]
        assert "speed" in doc["properties"]


# Synthetic deliveries made up for the streaming tests.
T0 = dt.datetime(2031, 5, 12, 6, 0)
T1 = dt.datetime(2031, 5, 12, 6, 5)
T2 = dt.datetime(2031, 5, 12, 6, 10)
BATCHES = [
    [("a", T0, T1, "car", 2.0, 2.0, 10.0, 0.5), ("b", T0, T1, "bus", 1.0, 3.0, None, None)],
    [("a", T1, T2, "car", 4.0, 4.0, 8.0, 0.4), ("a", None, T1, "car", 1.0, 1.0, 1.0, 1.0)],
    [("a", T0, T1, "bus", 6.0, 6.0, 5.0, 0.2), ("c", T0, T1, None, float("nan"), 1.0, 3.0, 0.1)],
]


def write_batch(spark, folder, i, rows):
    spark.createDataFrame(rows, TABLE_SCHEMAS["traffic_readings"]).coalesce(1).write.parquet(
        f"{folder}/delivery={i}")


def test_incremental_layer_survives_restart(spark, workdir):
    src, table, ckpt = f"{workdir}/in", f"{workdir}/table", f"{workdir}/ckpt"
    write_batch(spark, src, 0, BATCHES[0])
    jobs.traffic_layer_incremental(spark, f"{src}/*", table, ckpt)
    write_batch(spark, src, 1, BATCHES[1])
    write_batch(spark, src, 2, BATCHES[2])
    jobs.traffic_layer_incremental(spark, f"{src}/*", table, ckpt, max_files_per_trigger=1)
    result = jobs.traffic_layer_incremental(spark, f"{src}/*", table, ckpt)
    everything = spark.createDataFrame([r for b in BATCHES for r in b], TABLE_SCHEMAS["traffic_readings"])
    assert_same_rows(rows_of_spark(result.select(*traffic.ROLLUP_COLUMNS)),
                     rows_of_spark(traffic.traffic_rollup(everything)))
    flows = jobs.citywide_flow_stream(spark, f"{src}/*", f"{workdir}/t2", f"{workdir}/c2",
                                      max_files_per_trigger=1).collect()
    got = {(r["begin"], r["end"]): (r["vehicles"], r["roads"]) for r in flows}
    assert got == {(T0, T1): (2.0 + 2.0 + 6.0, 3), (T1, T2): (4.0, 1)}


def test_noise_upsert_keeps_greatest_seq_in_any_order(spark, workdir):
    schema = TABLE_SCHEMAS["noise_readings"]
    src = f"{workdir}/noise_in"
    deliveries = [
        [("7", "2031-05-12T06:00:00Z", "2031-05-12T07:00:00Z", 60.0, 55.0, 5)],
        [("7", "2031-05-12 08:00:00+02:00", "2031-05-12T07:00:00Z", 50.0, 45.0, 3),
         ("8", "bad", "2031-05-12T07:00:00Z", 40.0, 35.0, 4)],
        [("7", "2031-05-12T06:00:00Z", "2031-05-12T07:00:00Z", 60.0, 55.0, 5),
         ("8", "2031-05-12T06:00:00Z", "2031-05-12T07:00:00Z", float("nan"), 35.0, 6)],
    ]
    buildings = spark.createDataFrame([(7, 10.0, 3.0, None)], TABLE_SCHEMAS["buildings"])
    table, ckpt = f"{workdir}/noise_table", f"{workdir}/noise_ckpt"
    for i, rows in enumerate(deliveries):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{src}/d={i}")
        result = jobs.noise_layer_upsert(spark, f"{src}/*", buildings, table, ckpt)
    got = {r["PK"]: (r["Lden"], r["HEIGHT"]) for r in result.collect()}
    assert got == {"7": (60.0, 10.0), "8": (None, None)}
    batch = noise.noise_layer(spark.createDataFrame([r for d in deliveries for r in d], schema),
                              noise.building_attributes(buildings))
    assert_same_rows(rows_of_spark(result), rows_of_spark(batch.select(*noise.LAYER_COLUMNS)))
    assert jobs.read_quarantine(spark, table).count() == 1


def test_replayed_batch_is_not_counted_twice(spark, workdir):
    src, table, ckpt = f"{workdir}/in", f"{workdir}/table", f"{workdir}/ckpt"
    for i, rows in enumerate(BATCHES):
        write_batch(spark, src, i, rows)
    jobs.traffic_layer_incremental(spark, f"{src}/*", table, ckpt, max_files_per_trigger=1)
    commits = sorted(glob.glob(f"{ckpt}/traffic_layer/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    assert len(commits) == 3
    # As after a crash between writing a batch's upserts and committing it:
    # the batch is planned again from the offset log and its upserts rewritten.
    os.remove(commits[-1])
    crc = os.path.join(os.path.dirname(commits[-1]), f".{os.path.basename(commits[-1])}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    result = jobs.traffic_layer_incremental(spark, f"{src}/*", table, ckpt, max_files_per_trigger=1)
    everything = spark.createDataFrame([r for b in BATCHES for r in b], TABLE_SCHEMAS["traffic_readings"])
    assert_same_rows(rows_of_spark(result.select(*traffic.ROLLUP_COLUMNS)),
                     rows_of_spark(traffic.traffic_rollup(everything)))


def test_compaction_keeps_the_table(spark, workdir):
    src, table, ckpt = f"{workdir}/in", f"{workdir}/table", f"{workdir}/ckpt"
    write_batch(spark, src, 0, BATCHES[0])
    write_batch(spark, src, 1, BATCHES[1])
    jobs.traffic_layer_incremental(spark, f"{src}/*", table, ckpt, max_files_per_trigger=1)
    assert jobs.compact_traffic_layer(spark, table) == 1
    write_batch(spark, src, 2, BATCHES[2])
    result = jobs.traffic_layer_incremental(spark, f"{src}/*", table, ckpt)
    everything = spark.createDataFrame([r for b in BATCHES for r in b], TABLE_SCHEMAS["traffic_readings"])
    assert_same_rows(rows_of_spark(result.select(*traffic.ROLLUP_COLUMNS)),
                     rows_of_spark(traffic.traffic_rollup(everything)))
