"""Readers for delivered measurement files, GeoJSON, GeoParquet and catalog documents."""

from __future__ import annotations

import csv
import io
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from urbanflow.functions.crs import SOURCE_STAGES, reproject_parts
from urbanflow.functions.wkb import decode_wkb
from urbanflow.operators.building_export import coordinates_parts, key_text, number_value

ORDER_COLUMN = "_delivery_order"


def scan_measurements(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read measurements from Parquet or headed CSV, chosen by the (case-insensitive) extension.

    Adds ``_delivery_order``: the file and the position in it, so "the last
    delivered row" stays defined after a distributed read.  Other extensions
    are refused.
    """
    lower = path.lower().rstrip("/")
    if lower.endswith(".parquet"):
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
        order = F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    elif lower.endswith(".csv"):
        reader = spark.read.option("header", "true")
        reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "false")
        df = reader.csv(path)
        order = F.struct(F.col("_metadata.file_path"), F.col("_metadata.file_block_start"),
                         F.monotonically_increasing_id())
    else:
        raise ValueError(f"unsupported measurement file {path!r}: expected .parquet or .csv")
    return df.withColumn(ORDER_COLUMN, order)


def read_csv_documents(files: DataFrame, columns: list[str], content: str = "content",
                       number: str = "file_no") -> DataFrame:
    """Rows of headed CSV files, each held whole as text in one row of ``files``.

    Gives ``columns`` as text, found by exact name in any order, and
    ``_delivery_order``: the file's number, then the place in the file.  Empty
    fields are null, missing ones at the end of a line too.  A file that lacks a
    column fails the job; one without any text adds nothing.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(2 ** 31 - 1)
        names = [*columns, "_file", "_place"]
        for batch in batches:
            for file, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                lines = csv.reader(io.StringIO((text.as_py() or "").removeprefix("\ufeff"), newline=""))
                header = next(lines, None)
                if header is None:
                    continue
                if missing := [c for c in columns if c not in header]:
                    raise ValueError(f"CSV file {file} lacks columns {missing}; received columns {header}")
                places = [header.index(c) for c in columns]
                found = [line for line in lines if line]
                fields = [pa.array([line[p] or None if p < len(line) else None for line in found], pa.string()) for p in places]
                yield pa.RecordBatch.from_arrays(
                    [*fields, pa.array([file] * len(found), pa.int64()), pa.array(range(len(found)), pa.int64())], names)

    schema = ", ".join([*(f"`{c}` string" for c in columns), "_file bigint", "_place bigint"])
    return files.select(number, content).mapInArrow(rows, schema).select(
        *[f"`{c}`" for c in columns], F.struct("_file", "_place").alias(ORDER_COLUMN))


def scan_building_files(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Buildings of all GeoJSON FeatureCollections below ``path``: ``key, HEIGHT, POP, geometry_type, parts``.

    Each file is read in the coordinate system that it declares (longitude and
    latitude if none); ``parts`` are in longitude and latitude.  Files without the
    key and systems that can't be converted are errors.
    """
    document = F.try_parse_json(F.col("value"))
    features = (spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
                .select(F.col("_metadata.file_path").alias("file"), document.alias("_d"))
                .select("file", F.try_variant_get("_d", "$.crs.properties.name", "string").alias("crs"),
                        F.explode(F.try_variant_get("_d", "$.features", "array<variant>")).alias("_f"))
                .select("file", "crs", F.try_variant_get("_f", "$.properties", "map<string,variant>").alias("_p"),
                        F.try_variant_get("_f", "$.geometry", "variant").alias("_g")))
    # One row per coordinate system comes back.
    has_key = F.coalesce(F.map_contains_key("_p", key), F.lit(False))
    systems = (features.groupBy("file", "crs").agg(F.max(has_key).alias("keyed"))
               .groupBy("crs").agg(F.min("keyed").alias("keyed"), F.min_by("file", "keyed").alias("file")).collect())
    shapes = [F.lit(None)]
    for system in systems:
        if not system["keyed"]:
            raise ValueError(f"building file {system['file']} lacks key column {key!r}")
        epsg = crs_code(system["crs"]) if system["crs"] else 4326
        if epsg not in SOURCE_STAGES:
            raise ValueError(f"{system['file']} is in EPSG:{epsg}; only {', '.join(map(str, SOURCE_STAGES))} can be converted")
        shapes.append(F.when(F.col("crs").eqNullSafe(F.lit(system["crs"])), reproject_parts(F.col("_parts"), epsg)))
    return features.select(
        "crs", key_text(F.col("_p")[key]).alias(key), number_value(F.col("_p")["HEIGHT"]).alias("HEIGHT"),
        number_value(F.col("_p")["POP"]).alias("POP"),
        F.try_variant_get("_g", "$.type", "string").alias("geometry_type"), coordinates_parts(F.col("_g")).alias("_parts"),
    ).select(f"`{key}`", "HEIGHT", "POP", "geometry_type", F.coalesce(*shapes).alias("parts"))


def read_feature_collection(spark: SparkSession, path: str) -> DataFrame:
    """A GeoJSON FeatureCollection document as one row per feature (empty if the file is missing).

    Columns: ``feature_index``, ``geometry_type``, ``parts`` (source CRS) and
    ``properties`` (``map<string, variant>``).  A FeatureCollection is one JSON
    document, which a single task must parse; line-delimited features scale
    across tasks and are the preferred exchange format.
    """
    try:
        doc = spark.read.text(path, wholetext=True)
        _ = doc.schema
    except AnalysisException:
        return spark.createDataFrame(
            [], "feature_index INT, geometry_type STRING, parts ARRAY<ARRAY<ARRAY<STRUCT<x: DOUBLE, y: DOUBLE>>>>, properties MAP<STRING, VARIANT>")
    v = F.try_parse_json(F.col("value"))
    features = doc.select(F.posexplode(F.try_variant_get(v, "$.features", "array<variant>"))
                          .alias("feature_index", "_f"))
    geometry = F.try_variant_get(F.col("_f"), "$.geometry", "variant")
    return features.select(
        F.col("feature_index").cast("int").alias("feature_index"),
        F.try_variant_get(geometry, "$.type", "string").alias("geometry_type"),
        coordinates_parts(geometry).alias("parts"),
        F.try_variant_get(F.col("_f"), "$.properties", "map<string,variant>").alias("properties"))


def geoparquet_crs(spark: SparkSession, path: str, geometry_col: str = "geometry") -> int | None:
    """EPSG code of a GeoParquet column from the file's ``geo`` footer entry, if it names one.

    Only the footer of one file is read, on the driver.
    """
    import pyarrow.parquet as pq

    from urbanflow.sources.sinks import _filesystem

    fs, root = _filesystem(path)
    info = fs.get_file_info(root)
    target = root
    if info.type.name == "Directory":
        from pyarrow.fs import FileSelector

        files = [f.path for f in fs.get_file_info(FileSelector(root))
                 if f.path.endswith(".parquet")]
        if not files:
            return None
        target = sorted(files)[0]
    with fs.open_input_file(target) as fh:
        meta = pq.ParquetFile(fh).schema_arrow.metadata or {}
    geo = meta.get(b"geo")
    if geo is None:
        return None
    column = json.loads(geo).get("columns", {}).get(geometry_col, {})
    if "crs" not in column:
        return 4326
    crs = column["crs"]
    if crs is None:
        return None
    ident = crs.get("id", {}) if isinstance(crs, dict) else {}
    return crs_code(f"{ident.get('authority')}:{ident.get('code')}")


def crs_code(name: str) -> int:
    """The EPSG code of a CRS name such as ``EPSG:3003`` or ``urn:ogc:def:crs:OGC:1.3:CRS84``."""
    if name.upper().endswith("CRS84"):
        return 4326
    if m := re.search(r"EPSG\W.*?(\d+)$", name, re.IGNORECASE):
        return int(m[1])
    raise ValueError(f"can't read the coordinate system {name!r}")


def geojson_crs(spark: SparkSession, path: str) -> int:
    """EPSG code that a FeatureCollection names in ``crs``; longitude and latitude if it names none."""
    document = F.try_parse_json(F.col("value"))
    row = spark.read.text(path, wholetext=True).select(
        F.try_variant_get(document, "$.crs.properties.name", "string")).first()
    return crs_code(row[0]) if row and row[0] else 4326


def scan_spatial(spark: SparkSession, path: str, key: str = "PK", default_epsg: int = 3857,
                 geometry_col: str = "geometry", epsg: int | None = None) -> DataFrame:
    """Read a GeoParquet file or a GeoJSON FeatureCollection as rows with WGS 84 ``parts``.

    The key column must exist.  ``epsg`` sets the CRS; else it comes from the
    GeoParquet footer (``default_epsg`` without one) or the GeoJSON ``crs``
    member (longitude and latitude without one).  Columns: the attributes,
    then ``geometry_type`` and ``parts`` (lon/lat).
    """
    if path.lower().endswith((".geojson", ".json")):
        feats = read_feature_collection(spark, path)
        keyed = F.count(F.when(F.array_contains(F.map_keys("properties"), key), 1))
        features, with_key = feats.agg(F.count(F.lit(1)), keyed).first()
        if features and not with_key:
            raise ValueError(f"no feature of {path} has the key property {key!r}")
        attrs = [F.try_variant_get(F.col("properties")[n], "$", "string" if n == key else "double")
                 .alias(n) for n in dict.fromkeys([key, "HEIGHT", "POP"])]
        epsg = epsg or geojson_crs(spark, path)
        shaped = feats.select(*attrs, "geometry_type", "parts")
    else:
        df = spark.read.parquet(path)
        if key not in df.columns:
            raise ValueError(f"spatial input lacks key column {key!r}; received {df.columns}")
        epsg = epsg or geoparquet_crs(spark, path, geometry_col) or default_epsg
        decoded = decode_wkb(geometry_col)
        others = [c for c in df.columns if c != geometry_col]
        shaped = df.select(*others, decoded["geometry_type"].alias("geometry_type"),
                           decoded["parts"].alias("parts"))
    if epsg not in SOURCE_STAGES:
        raise ValueError(f"{path} is in EPSG:{epsg}; only {', '.join(map(str, SOURCE_STAGES))} can be converted")
    return shaped.withColumn("parts", reproject_parts(F.col("parts"), epsg))


def scan_interval_document(spark: SparkSession, path: str) -> DataFrame:
    """A ``{"intervals": [{"begin", "end"}, ...]}`` document as positioned rows.

    A missing file or an empty list gives no rows.
    """
    schema = "intervals ARRAY<STRUCT<begin: STRING, `end`: STRING>>"
    try:
        doc = spark.read.schema(schema).option("multiLine", "true").json(path)
        _ = doc.schema
    except AnalysisException:
        return spark.createDataFrame([], "position INT, begin_text STRING, end_text STRING")
    return doc.select(F.posexplode("intervals").alias("position", "_i")).select(
        F.col("position").cast("int").alias("position"),
        F.col("_i.begin").alias("begin_text"), F.col("_i.end").alias("end_text"))
