"""Noise jobs over a folder of input tables: cleaning, the noise layer and its reports."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflow.functions.crs import reproject_parts
from urbanflow.functions.geojson import feature_json, geometry_json
from urbanflow.functions.numeric import finite_or_null, to_double
from urbanflow.functions.times import format_iso_seconds
from urbanflow.functions.wkb import all_vertices, encode_wkb
from urbanflow.operators import building_export, nearby, noise as noise_ops, series
from urbanflow.operators import geometry as geometry_ops
from urbanflow.operators.ordering import ranked
from urbanflow.operators.parallel import spread
from urbanflow.session import scratch_dir
from urbanflow.sources import readers, sinks
from urbanflow.sources.tables import read_table

LOG = logging.getLogger("urbanflow")
LAYER_COLUMNS = noise_ops.LAYER_COLUMNS


def noise_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The noise readings, spread over the cluster: every row's text is parsed."""
    return spread(read_table(spark, folder, "noise_readings"))


def buildings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "buildings")


def select_noise_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Key, interval text and the Lden/LAeq measures, checked and in order."""
    return noise_ops.select_measures(noise_readings(spark, folder))


def parse_noise_times(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading's begin and end as UTC instants (null when unreadable)."""
    parsed = noise_ops.parse_times(noise_readings(spark, folder))
    return parsed.select("seq", "PK", "begin", "end")


def noise_rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine: readings dropped because a bound is missing or unreadable."""
    return noise_ops.rejected_rows(noise_readings(spark, folder))


def attach_buildings(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid reading (before dedupe) with its building's height, population and shape flag."""
    readings = noise_ops.valid_readings(noise_readings(spark, folder))
    attrs = noise_ops.building_attributes(buildings(spark, folder))
    out = noise_ops.attach_buildings(readings, attrs)
    return out.select("seq", "PK", "begin", "end", "Lden", "LAeq", "HEIGHT", "POP", "has_geometry")


def dedupe_noise_keep_last(spark: SparkSession, folder: str) -> DataFrame:
    """The latest delivered reading per building and interval."""
    readings = noise_ops.valid_readings(noise_readings(spark, folder))
    latest = noise_ops.dedupe_keep_last(readings, ["PK", "begin", "end"], "seq")
    return latest.select("PK", "begin", "end", "Lden", "LAeq", "seq")


def noise_layer(spark: SparkSession, folder: str, carry: list[str] | None = None) -> DataFrame:
    """The noise layer (lazy): latest reading per key and interval with building attributes."""
    attrs = noise_ops.building_attributes(buildings(spark, folder))
    return noise_ops.noise_layer(noise_readings(spark, folder), attrs, carry=carry)


def sort_noise_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Global rank of the noise layer by key text, begin, end (null keys last)."""
    layer = noise_layer(spark, folder).select("PK", "begin", "end")
    order = [F.col("PK").asc_nulls_last(), F.col("begin").asc(), F.col("end").asc()]
    return ranked(layer, order).select("rank", "PK", "begin", "end")


def noise_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct keys and time span of the noise layer."""
    return noise_ops.noise_summary(noise_layer(spark, folder))


def noise_population_exposure(spark: SparkSession, folder: str, threshold: float = 55.0) -> DataFrame:
    """Per hour: measured buildings, those at or above the threshold and their residents."""
    return noise_ops.population_exposure(noise_layer(spark, folder), threshold)


def unmatched_noise_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Reading keys that match no building, and whether a cleaned key would."""
    readings = noise_ops.valid_readings(noise_readings(spark, folder))
    return noise_ops.unmatched_keys(readings, buildings(spark, folder))


def format_layer_times(spark: SparkSession, folder: str) -> DataFrame:
    """Noise layer bounds as zone-free whole-second UTC ISO text."""
    layer = noise_ops.with_iso_text(noise_layer(spark, folder))
    return layer.select("PK", "begin", "end", "begin_text", "end_text")


def _with_published_shape(attrs: DataFrame, source_epsg: int) -> DataFrame:
    """Reproject each building's shape to WGS 84 once, as WKB and as GeoJSON geometry text."""
    parts = reproject_parts(F.col("parts"), source_epsg)
    shaped = attrs.withColumn("parts", F.when(F.col("has_geometry"), parts))
    return shaped.withColumns({
        "geometry": encode_wkb(F.col("geometry_type"), F.col("parts")),
        "geometry_json": geometry_json(F.col("geometry_type"), F.col("parts")),
    })


def publish_noise_layer(layer: DataFrame, out_dir: str, measures: list[str] | None = None, key: str = "PK",
                        extra: tuple[str, ...] = ()) -> dict:
    """Write the layer, sorted, as GeoParquet (EPSG:4326) and line-delimited GeoJSON; report it.

    ``layer`` must carry ``geometry`` (WKB) and ``geometry_json``.  The layer
    is written once and both the GeoJSON and the report read the written table.
    ``extra`` columns go into the GeoParquet only.
    """
    measures = list(noise_ops.NOISE_MEASURES if measures is None else measures)
    columns = [key, "begin", "end", *measures, "HEIGHT", "POP", "has_geometry", *extra]
    order = [F.col(f"`{key}`").asc_nulls_last(), F.col("begin"), F.col("end")]
    table = layer.select(*[F.col(f"`{c}`") for c in columns], "geometry", "geometry_json")
    staging = f"{out_dir}/_layer"
    table.write.mode("errorifexists").parquet(staging)
    written = layer.sparkSession.read.parquet(staging)
    geoparquet_path = f"{out_dir}/noise_geoparquet"
    props = [F.col(f"`{key}`"), format_iso_seconds("begin", utc_instant=True).alias("begin"),
             format_iso_seconds("end", utc_instant=True).alias("end"),
             *[finite_or_null(F.col(f"`{c}`")).alias(c) for c in (*measures, "HEIGHT", "POP")]]
    written = written.orderBy(*order)
    features = written.select(feature_json(F.col("geometry_json"), props).alias("feature"))
    # The three outputs read the staged table independently: run them as concurrent jobs.
    with ThreadPoolExecutor(max_workers=3) as pool:
        rows = pool.submit(sinks.write_geoparquet, written.drop("geometry_json"), geoparquet_path,
                           "geometry", ["Polygon", "MultiPolygon"])
        lines = pool.submit(sinks.write_lines, features, "feature", f"{out_dir}/noise_geojson")
        summary = pool.submit(lambda: noise_ops.noise_summary(written, key).collect()[0])
        lines.result()
        rows, summary = rows.result(), summary.result()
    report = {"rows": rows, "distinct_keys": summary["distinct_keys"],
              "min_begin": summary["min_begin"], "max_end": summary["max_end"],
              "geoparquet": geoparquet_path, "geojson": f"{out_dir}/noise_geojson"}
    LOG.info("noise layer published: %s", report)
    return report


def prepare_noise_layer(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Build and publish the noise layer from the footprint table; return the published rows."""
    out = out_dir or scratch_dir(spark, "noise_layer")
    attrs = _with_published_shape(
        noise_ops.building_attributes(buildings(spark, folder), with_shape=True), 3003)
    layer = noise_ops.noise_layer(noise_readings(spark, folder), attrs,
                                  carry=["geometry", "geometry_json"])
    report = publish_noise_layer(layer, out)
    return spark.read.parquet(report["geoparquet"]).select(*LAYER_COLUMNS)


def noise_measurements_csv(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Build and publish the noise layer from headed CSV files; of repeated readings the last delivered counts."""
    out = out_dir or scratch_dir(spark, "noise_layer_csv")
    measures = noise_ops.NOISE_MEASURES
    readings = readers.read_csv_documents(spread(read_table(spark, folder, "noise_csv")), ["PK", "begin", "end", *measures])
    attrs = _with_published_shape(noise_ops.building_attributes(buildings(spark, folder), with_shape=True), 3003)
    layer = noise_ops.noise_layer(readings.withColumns({m: to_double(m) for m in measures}), attrs,
                                  order_col=readers.ORDER_COLUMN, carry=["geometry", "geometry_json"])
    report = publish_noise_layer(layer, out)
    return spark.read.parquet(report["geoparquet"]).select(*LAYER_COLUMNS)


BOUNDS = ("lon_min", "lat_min", "lon_max", "lat_max")


def noise_layer_of_building_files(readings: DataFrame, buildings_path: str, key: str, out_dir: str) -> DataFrame:
    """Build and publish the noise layer with buildings from GeoJSON files, each in its own coordinate system.

    ``readings`` name buildings in ``key``, as the features' properties do.  Of
    several features with one key the one with the greatest height counts, then
    residents, then bounds.  Returns the published rows with the bounds of their shapes.
    """
    shapes = readers.scan_building_files(readings.sparkSession, buildings_path, key)
    vertices = all_vertices(F.col("parts"))
    xs, ys = F.transform(vertices, lambda v: v["x"]), F.transform(vertices, lambda v: v["y"])
    ends = dict(zip(BOUNDS, (F.array_min(xs), F.array_min(ys), F.array_max(xs), F.array_max(ys))))
    chosen = F.struct("HEIGHT", "POP", *[c.alias(name) for name, c in ends.items()],
                      F.col("parts").isNotNull().alias("has_geometry"), "geometry_type", "parts")
    attrs = (shapes.select(F.col(f"`{key}`").alias("_key"), chosen.alias("_b")).where("_key is not null")
             .groupBy("_key").agg(F.max("_b").alias("_b")).select("_key", "_b.*"))
    layer = noise_ops.noise_layer(readings, _with_published_shape(attrs, 4326), key=key,
                                  carry=[*BOUNDS, "geometry", "geometry_json"])
    report = publish_noise_layer(layer, out_dir, key=key, extra=BOUNDS)
    return readings.sparkSession.read.parquet(report["geoparquet"]).select(
        f"`{key}`", "begin", "end", *noise_ops.NOISE_MEASURES, "HEIGHT", "POP", *BOUNDS)


def noise_with_nearby_traffic(spark: SparkSession, folder: str, metres: float = 50.0) -> DataFrame:
    """Every noise reading of a building with a shape, the roads near it and the vehicles on them in that time."""
    layer = noise_layer(spark, folder).select("PK", "begin", "end", "Lden")
    roads = read_table(spark, folder, "roads")
    return nearby.with_traffic_around(layer, spread(buildings(spark, folder)), spread(roads),
                                      read_table(spark, folder, "traffic_readings"), metres)


def noise_level_changes(spark: SparkSession, folder: str) -> DataFrame:
    """When a building's noise level changed suddenly and stayed changed."""
    return series.level_changes(noise_layer(spark, folder).select("PK", "begin", "end", "Lden"))


def noise_map_all_buildings(spark: SparkSession, folder: str) -> DataFrame:
    """Every building's noise level in every hour: measured, or estimated from measured neighbours."""
    return nearby.completed_levels(noise_layer(spark, folder).select("PK", "begin", "end", "Lden"), buildings(spark, folder))


def building_geojson(spark: SparkSession, folder: str) -> DataFrame:
    """The building export lines, spread over the cluster: every line is parsed as JSON."""
    return spread(read_table(spark, folder, "building_geojson"))


def read_building_geojson(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Typed rows of the line-delimited GeoJSON building export.

    Lines that are not JSON Feature objects are written, with their line
    number and text, to ``<out_dir>/quarantine_lines``.
    """
    out = out_dir or scratch_dir(spark, "building_export")
    lines = building_geojson(spark, folder)
    building_export.quarantined_lines(lines).write.mode("errorifexists").parquet(
        f"{out}/quarantine_lines")
    features = building_export.read_features(lines)
    return features.select("line_no", "PK", "HEIGHT", "POP", "name", "geometry_type", "n_vertices")


def reproject_geojson_buildings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vertex of the web-Mercator export as longitude and latitude."""
    features = building_export.read_features(building_geojson(spark, folder))
    return building_export.feature_vertices(features, ["line_no"])


def noise_layer_from_export(spark: SparkSession, folder: str, carry: list[str] | None = None) -> DataFrame:
    features = building_export.read_features(building_geojson(spark, folder))
    attrs = building_export.export_building_attributes(features)
    if carry:
        attrs = _with_published_shape(attrs, 3857)
    return noise_ops.noise_layer(noise_readings(spark, folder), attrs, carry=carry)


def prepare_noise_layer_geojson(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The noise layer built with buildings from the GeoJSON export; quarantines bad lines."""
    out = out_dir or scratch_dir(spark, "noise_layer_export")
    bad = building_export.quarantined_lines(building_geojson(spark, folder))
    bad.write.mode("errorifexists").parquet(f"{out}/quarantine_lines")
    layer = noise_layer_from_export(spark, folder, carry=["geometry", "geometry_json"])
    report = publish_noise_layer(layer, out)
    return spark.read.parquet(report["geoparquet"]).select(*LAYER_COLUMNS)


def prepare_export_building_layer(spark: SparkSession, folder: str,
                                  out_dir: str | None = None) -> DataFrame:
    """Publish the GeoJSON building export as a WGS 84 building layer, quarantining bad lines.

    Web-Mercator shapes are converted to longitude/latitude; every feature
    with a geometry becomes one GeoJSON line with its key, height and
    population.  Returns one summary row per published feature.
    """
    out = out_dir or scratch_dir(spark, "export_building_layer")
    lines = building_geojson(spark, folder)
    building_export.quarantined_lines(lines).write.mode("errorifexists").parquet(
        f"{out}/quarantine_lines")
    features = building_export.read_features(lines)
    published = geometry_ops.parts_layer(features, ["line_no"], ["PK", "HEIGHT", "POP"],
                                         source_epsg=3857)
    table = f"{out}/building_layer_table"
    published.drop("parts").write.mode("errorifexists").parquet(table)
    written = spark.read.parquet(table)
    sinks.write_lines(written, "feature", f"{out}/building_layer_geojson")
    return written.select("line_no", "PK", "HEIGHT", "POP", "geometry_type", "n_vertices",
                          "lon_min", "lat_min", "lon_max", "lat_max")


def noise_layer_from_files(spark: SparkSession, noise_path: str, buildings_path: str,
                           measures: list[str], out_dir: str, key: str = "PK",
                           begin: str = "begin", end: str = "end",
                           default_epsg: int = 3857) -> dict:
    """Build and publish a noise layer from delivered files rather than a table folder.

    Readings may be Parquet or headed CSV (chosen by extension); measures
    delivered as text are read as numbers.  Buildings may be GeoParquet (CRS
    from its footer, ``default_epsg`` if none) or a GeoJSON FeatureCollection.
    Re-deliveries keep the reading with the greatest ``seq`` when that column
    exists, else the one delivered last (by file and position).
    """
    readings = spread(readers.scan_measurements(spark, noise_path))
    order_col = "seq" if "seq" in readings.columns else readers.ORDER_COLUMN
    if order_col == "seq" and dict(readings.dtypes)["seq"] == "string":
        readings = readings.withColumn("seq", F.col("seq").try_cast("long"))
    readings = readings.withColumns({m: to_double(F.col(f"`{m}`")) for m in measures
                                     if m in readings.columns})
    if key in readings.columns:
        readings = readings.withColumn(key, F.col(f"`{key}`").cast("string"))
    shapes = readers.scan_spatial(spark, buildings_path, key=key, default_epsg=default_epsg)
    attrs = (shapes.select(F.col(f"`{key}`").cast("string").alias("_key"),
                           F.struct(noise_ops.nan_to_null("HEIGHT").alias("HEIGHT"),
                                    noise_ops.nan_to_null("POP").alias("POP"),
                                    F.col("parts").isNotNull().alias("has_geometry"),
                                    "geometry_type", "parts").alias("_b"))
             .where(F.col("_key").isNotNull()).groupBy("_key").agg(F.max("_b").alias("_b"))
             .select("_key", "_b.*"))
    attrs = _with_published_shape(attrs, 4326)
    layer = noise_ops.noise_layer(readings, attrs, key=key, begin=begin, end=end,
                                  measures=measures, order_col=order_col,
                                  carry=["geometry", "geometry_json"])
    renamed = layer.withColumnsRenamed({key: "PK", begin: "begin", end: "end"})
    return publish_noise_layer(renamed, out_dir, measures)
