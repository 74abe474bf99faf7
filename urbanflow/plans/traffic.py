"""Traffic jobs over a folder of input tables.

Every function takes a SparkSession and the folder holding the tables and
returns a DataFrame; nothing is collected except where the result is a
report or the (small) vehicle class list.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanflow.operators import profile, series, traffic
from urbanflow.sources import readers, sinks
from urbanflow.sources.tables import read_table, schema_of
from urbanflow.functions.times import format_iso_seconds, parse_local_time
from urbanflow.session import scratch_dir


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "traffic_readings")


def traffic_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles and flow-weighted speeds per road and interval."""
    return traffic.traffic_rollup(readings(spark, folder))


def traffic_class_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class flow and flow-weighted speed per road and interval (long form)."""
    return traffic.traffic_class_rollup(readings(spark, folder))


def traffic_rollup_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Totals plus ``<class>`` and ``<class>_s`` columns per sorted class."""
    return traffic.traffic_rollup_wide(readings(spark, folder))


def vehicle_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct vehicle classes in code-point order."""
    return traffic.vehicle_classes(readings(spark, folder))


def vehicle_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading with its vehicle weight and weighted speed."""
    return traffic.vehicle_flow(readings(spark, folder))


def scrub_traffic_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading with NaN and infinite measures turned into nulls."""
    return traffic.scrub_traffic_measures(readings(spark, folder))


def road_daily_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle flow per road and calendar day."""
    return traffic.road_daily_flow(readings(spark, folder))


def busiest_road_intervals(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k road intervals with the most vehicles."""
    return traffic.busiest_road_intervals(traffic.traffic_rollup(readings(spark, folder)), k)


def congestion_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """When and for how long each road was congested."""
    return traffic.congestion_episodes(readings(spark, folder))


def class_share_by_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Each vehicle class's share of the city-wide flow per interval."""
    return traffic.class_share_by_interval(readings(spark, folder))


def approx_distinct_roads_per_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of reporting roads per interval."""
    return traffic.approx_distinct_roads_per_interval(readings(spark, folder))


def traffic_time_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest begin and latest end of the raw readings."""
    return profile.time_bounds(readings(spark, folder))


def traffic_time_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct intervals and distinct days of the raw readings."""
    return profile.time_coverage(readings(spark, folder))


def first_traffic_intervals(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The earliest distinct intervals of the raw readings."""
    return profile.first_intervals(readings(spark, folder), n)


def preview_traffic_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """A small, repeatable sample of the raw readings."""
    return profile.preview_rows(readings(spark, folder), n)


def inspect_traffic_times(spark: SparkSession, folder: str) -> DataFrame:
    """Time columns, span, days covered and first intervals of the raw readings."""
    return profile.inspect_times(readings(spark, folder))


def duplicate_traffic_report(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeated rows and keys read more than once."""
    return profile.duplicate_report(readings(spark, folder), ["id", "begin", "end", "vclass"])


def interval_catalog(readings_df: DataFrame) -> DataFrame:
    """Distinct complete (begin, end) pairs, positioned in begin-then-end order.

    The catalog is a per-interval table (it grows with the covered time span),
    so the global ordering window runs on a small input.
    """
    pairs = (readings_df.where(F.col("begin").isNotNull() & F.col("end").isNotNull())
             .select("begin", "end").distinct())
    return pairs.select(
        (F.row_number().over(Window.orderBy("begin", "end")) - 1).cast("bigint").alias("position"),
        "begin", "end",
        format_iso_seconds("begin").alias("begin_text"),
        format_iso_seconds("end").alias("end_text"))


def write_interval_catalog(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Publish the interval catalog document and return the catalog rows."""
    out = out_dir or scratch_dir(spark, "interval_catalog")
    catalog = interval_catalog(readings(spark, folder))
    catalog_path = f"{out}/catalog_table"
    catalog.write.mode("errorifexists").parquet(catalog_path)
    written = spark.read.parquet(catalog_path)
    sinks.write_json_document(sinks.interval_catalog_document(written), f"{out}/intervals_json")
    return written


def write_traffic_layer_parquet(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Store the rollup partitioned by day of begin; a rerun replaces the table."""
    out = out_dir or scratch_dir(spark, "traffic_layer_parquet")
    path = f"{out}/traffic_rollup"
    rollup = traffic.traffic_rollup(readings(spark, folder)).withColumn("day", F.to_date("begin"))
    sinks.write_partitioned_parquet(rollup, path, ["day"], replace=True)
    return (spark.read.schema(
        "id STRING, begin TIMESTAMP_NTZ, `end` TIMESTAMP_NTZ, vehicles DOUBLE, speed DOUBLE, "
        "speedRelative DOUBLE, day DATE").parquet(path))


def export_traffic_csv(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the raw readings as BOM-prefixed headed CSV and count the rows read back."""
    out = out_dir or scratch_dir(spark, "traffic_csv")
    path = f"{out}/traffic_readings_csv"
    sinks.export_csv(readings(spark, folder), path)
    back = sinks.read_csv_back(spark, path, schema_of("traffic_readings"))
    return back.agg(F.count(F.lit(1)).alias("rows"))


def read_interval_catalog(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Publish the interval catalog document, then read it back as the player would.

    Returns the document's slots in stored order with their parsed bounds, so
    the published file itself is what is checked against the traffic data.
    """
    out = out_dir or scratch_dir(spark, "interval_catalog_document")
    write_interval_catalog(spark, folder, out)
    slots = readers.scan_interval_document(spark, f"{out}/intervals_json")
    return slots.select("position", "begin_text", "end_text",
                        parse_local_time("begin_text", allow_zone=False).alias("begin"),
                        parse_local_time("end_text", allow_zone=False).alias("end"))


def fill_traffic_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Five-minute flows per road, with short gaps closed."""
    return series.filled_gaps(readings(spark, folder))


#: Requests for speeds: number and days.
SPEED_REQUESTS = [
    (1, [dt.date(2031, 5, 12)]),
    (2, [dt.date(2031, 5, 13)]),
    (3, [dt.date(2031, 5, 12), dt.date(2031, 5, 13)]),
]


def speed_percentiles_by_days(spark: SparkSession, folder: str, out_dir: str | None = None,
                              requests: list[tuple] = SPEED_REQUESTS) -> DataFrame:
    """Store a speed summary per road and day, and answer each request from those of its days."""
    path = f"{out_dir or scratch_dir(spark, 'speeds')}/speed_summaries"
    summaries = series.speed_summaries(readings(spark, folder))
    sinks.write_partitioned_parquet(summaries, path, ["day"])
    stored = spark.read.schema(summaries.schema).parquet(path)
    answers = [series.speed_percentiles(stored.where(F.col("day").isin(days)), {"p50": 0.5, "p85": 0.85}).select(
        F.lit(number).cast("int").alias("request"), "id", "vehicles", "p50", "p85") for number, days in requests]
    return reduce(DataFrame.unionByName, answers)


def forecast_road_flow(spark: SparkSession, folder: str, day: dt.date = dt.date(2031, 5, 12)) -> DataFrame:
    """The vehicles expected on each road in each hour of the day after ``day``, learned from that day."""
    return series.next_day_flow(readings(spark, folder), day)
