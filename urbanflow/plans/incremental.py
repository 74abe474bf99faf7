"""Streaming jobs run over a folder of tables: the stream reads the table's files.

Each run uses a fresh table and checkpoint folder below the session's shared
folder, consumes everything available and returns the maintained table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from urbanflow.session import scratch_dir
from urbanflow.sources.tables import read_table, table_path
from urbanflow.streaming import jobs


def traffic_layer_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """The rollup table kept current from a stream of traffic readings."""
    work = scratch_dir(spark, "traffic_layer_stream")
    return jobs.traffic_layer_incremental(spark, table_path(folder, "traffic_readings"),
                                          f"{work}/table", f"{work}/checkpoints")


def citywide_flow_stream(spark: SparkSession, folder: str) -> DataFrame:
    """City-wide vehicles and reporting roads per interval, kept current from a stream."""
    work = scratch_dir(spark, "citywide_flow_stream")
    return jobs.citywide_flow_stream(spark, table_path(folder, "traffic_readings"),
                                     f"{work}/table", f"{work}/checkpoints")


def noise_layer_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The noise layer with noise deliveries merged in as a stream."""
    work = scratch_dir(spark, "noise_layer_stream")
    return jobs.noise_layer_upsert(spark, table_path(folder, "noise_readings"),
                                   read_table(spark, folder, "buildings"),
                                   f"{work}/table", f"{work}/checkpoints")
