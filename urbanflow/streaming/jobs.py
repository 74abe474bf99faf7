"""Incremental versions of the layer jobs, as Structured Streaming queries.

Readings arrive as Parquet files in a folder.  Each job keeps running sums
(or the latest reading) per key in Spark's fault-tolerant state store, with
no watermark: a reading for an interval already published, however late,
still updates it.  Changed groups are upserted through ``upsert_log``.
Restarting a job with the same checkpoint folder resumes where it stopped
without losing or double counting a file.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflow.operators import noise as noise_ops
from urbanflow.operators import traffic
from urbanflow.sources.tables import schema_of
from urbanflow.streaming import upsert_log

ROLLUP_SCHEMA = ("id STRING, begin TIMESTAMP_NTZ, `end` TIMESTAMP_NTZ, vehicles DOUBLE, "
                 "speed DOUBLE, speedRelative DOUBLE")
CITYWIDE_PARTIAL_SCHEMA = "begin TIMESTAMP_NTZ, `end` TIMESTAMP_NTZ, id STRING, vehicles DOUBLE"
NOISE_LAYER_SCHEMA = ("PK STRING, begin TIMESTAMP, `end` TIMESTAMP, Lden DOUBLE, LAeq DOUBLE, "
                      "HEIGHT DOUBLE, POP DOUBLE, has_geometry BOOLEAN, seq BIGINT")


def read_stream(spark: SparkSession, source: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a table's Parquet files with its declared schema.

    ``source`` is a folder of delivery files, or a single Parquet file (then
    its folder is watched for files of that name only).
    """
    reader = spark.readStream.schema(schema_of(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    local = source[len("file:"):] if source.startswith("file:") else source
    if "://" not in source and os.path.isfile(local):
        folder, name = os.path.split(local.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def traffic_layer_incremental(spark: SparkSession, source: str, table_dir: str,
                              checkpoint_dir: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume readings and upsert the changed (id, begin, end) rollup rows; return the table.

    The state store keeps the three running sums per group; every micro-batch
    upserts the groups it changed with their recomputed vehicles and speeds.
    """
    stream = read_stream(spark, source, "traffic_readings", max_files_per_trigger)
    sums = traffic.valid_flow(stream).groupBy(*traffic.KEYS).agg(
        F.sum("w").alias("_w"), F.sum("speed_w").alias("_sw"),
        F.sum(F.col("speedRelative") * F.col("w")).alias("_rw"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            *traffic.KEYS,
            F.coalesce(F.col("_w"), F.lit(0.0)).alias("vehicles"),
            F.when(F.col("_w") > 0, F.coalesce(F.col("_sw"), F.lit(0.0)) / F.col("_w")).alias("speed"),
            F.when(F.col("_w") > 0, F.coalesce(F.col("_rw"), F.lit(0.0)) / F.col("_w"))
            .alias("speedRelative"))
        upsert_log.write_updates(rows, table_dir, batch_id)

    upsert_log.run_available(sums.writeStream.outputMode("update").foreachBatch(upsert),
                             checkpoint_dir, "traffic_layer")
    return read_traffic_layer(spark, table_dir)


def read_traffic_layer(spark: SparkSession, table_dir: str) -> DataFrame:
    return upsert_log.read_latest(spark, table_dir, traffic.KEYS, ROLLUP_SCHEMA)


def citywide_flow_stream(spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain per-interval vehicle totals and reporting roads as readings stream in.

    The state keeps one running flow per (interval, road); each micro-batch
    upserts the pairs it changed.  The per-interval table sums the flows and
    counts the roads, so a late reading updates its own interval.
    """
    stream = read_stream(spark, source, "traffic_readings", max_files_per_trigger)
    per_road = traffic.valid_flow(stream).groupBy("begin", "end", "id").agg(
        F.sum("w").alias("vehicles"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_log.write_updates(batch, table_dir, batch_id)

    upsert_log.run_available(per_road.writeStream.outputMode("update").foreachBatch(upsert),
                             checkpoint_dir, "citywide_flow")
    return read_citywide_flow(spark, table_dir)


def read_citywide_flow(spark: SparkSession, table_dir: str) -> DataFrame:
    partials = upsert_log.read_latest(spark, table_dir, ["begin", "end", "id"],
                                      CITYWIDE_PARTIAL_SCHEMA)
    return partials.groupBy("begin", "end").agg(
        F.coalesce(F.sum("vehicles"), F.lit(0.0)).alias("vehicles"),
        F.count(F.lit(1)).alias("roads"))


def noise_layer_upsert(spark: SparkSession, source: str, buildings: DataFrame, table_dir: str,
                       checkpoint_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge noise deliveries into the noise layer, keeping the greatest ``seq`` per key.

    Readings with an unreadable bound go to ``<table_dir>/quarantine`` (a
    second query with its own checkpoint and an exactly-once file sink).
    Building attributes are attached to the changed rows of each batch.
    """
    stream = read_stream(spark, source, "noise_readings", max_files_per_trigger)
    rejected = noise_ops.rejected_rows(stream)
    upsert_log.run_available(
        rejected.writeStream.outputMode("append").format("parquet")
        .option("path", f"{table_dir.rstrip('/')}/quarantine"),
        checkpoint_dir, "noise_quarantine")

    valid = noise_ops.valid_readings(noise_ops.select_measures(stream, extra=["seq"]))
    # Readings that tie on seq are identical, so each column can follow seq on
    # its own; fixed-width state keeps the stateful aggregate hash-based.
    latest = valid.groupBy("PK", "begin", "end").agg(
        *[F.max_by(c, F.col("seq")).alias(c) for c in ("Lden", "LAeq", "seq")])
    attrs = noise_ops.building_attributes(buildings)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("PK", "begin", "end",
                            noise_ops.nan_to_null(F.col("Lden")).alias("Lden"),
                            noise_ops.nan_to_null(F.col("LAeq")).alias("LAeq"), "seq")
        attached = noise_ops.attach_buildings(rows, attrs)
        upsert_log.write_updates(
            attached.select("PK", "begin", "end", "Lden", "LAeq", "HEIGHT", "POP",
                            "has_geometry", "seq"), table_dir, batch_id)

    upsert_log.run_available(latest.writeStream.outputMode("update").foreachBatch(upsert),
                             checkpoint_dir, "noise_layer")
    return read_noise_layer(spark, table_dir)


def read_noise_layer(spark: SparkSession, table_dir: str) -> DataFrame:
    layer = upsert_log.read_latest(spark, table_dir, ["PK", "begin", "end"], NOISE_LAYER_SCHEMA)
    return layer.select(*noise_ops.LAYER_COLUMNS)


def read_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(f"{table_dir.rstrip('/')}/quarantine")



def compact_traffic_layer(spark: SparkSession, table_dir: str) -> int | None:
    """Snapshot the incremental traffic layer so later reads skip the batches it covers."""
    return upsert_log.compact(spark, table_dir, traffic.KEYS, ROLLUP_SCHEMA)


def compact_citywide_flow(spark: SparkSession, table_dir: str) -> int | None:
    return upsert_log.compact(spark, table_dir, ["begin", "end", "id"], CITYWIDE_PARTIAL_SCHEMA)


def compact_noise_layer(spark: SparkSession, table_dir: str) -> int | None:
    return upsert_log.compact(spark, table_dir, ["PK", "begin", "end"], NOISE_LAYER_SCHEMA)
