"""Declared schemas of the input tables and a reader for a folder of them.

Reading with a declared schema keeps the plan stable when a delivery has an
extra or reordered column, skips schema inference on large folders, and lets
Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Spark DDL of every input table, in stored column order.
TABLE_SCHEMAS: dict[str, str] = {
    "traffic_readings": (
        "id STRING, begin TIMESTAMP_NTZ, `end` TIMESTAMP_NTZ, vclass STRING, "
        "entered DOUBLE, `left` DOUBLE, speed DOUBLE, speedRelative DOUBLE"),
    "roads": "id STRING, geometry BINARY",
    "buildings": "PK BIGINT, HEIGHT DOUBLE, POP DOUBLE, geometry BINARY",
    "noise_readings": (
        "PK STRING, begin STRING, `end` STRING, Lden DOUBLE, LAeq DOUBLE, seq BIGINT"),
    "noise_csv": "file_no BIGINT, content STRING",
    "building_geojson": "line_no BIGINT, feature STRING",
    "layer_features": (
        "feature_id BIGINT, begin STRING, start STRING, `end` STRING, `timestamp` STRING, "
        "`time` STRING, `datetime` STRING, `date` STRING, `day` STRING, `hour` STRING, "
        "heure STRING, h STRING, props STRING"),
    "timeline_catalogs": "catalog STRING, intervals ARRAY<STRUCT<begin: STRING, `end`: STRING>>",
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder`` (one Parquet file or folder each)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(TABLE_SCHEMAS[name])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(folder, name))
