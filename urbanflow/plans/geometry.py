"""Road and building shape jobs: decoding, reprojection, published layers and key checks."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflow.functions.crs import reproject_parts
from urbanflow.functions.geojson import feature_json, geometry_json
from urbanflow.functions.wkb import decode_wkb
from urbanflow.operators import boxes, nearby, simplify
from urbanflow.operators import geometry as geo
from urbanflow.operators import traffic
from urbanflow.session import scratch_dir
from urbanflow.sources import sinks
from urbanflow.sources.tables import read_table

BOUNDS = ["lon_min", "lat_min", "lon_max", "lat_max"]
LAYER_BOX = ["geometry_type", "n_vertices", *BOUNDS]


def roads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "roads")


def buildings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "buildings")


def decode_road_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Type, Z flag, part and vertex counts and first position of every road shape."""
    return geo.decode_summary(roads(spark, folder), ["id"])


def decode_building_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Type, part, ring and vertex counts and first position of every building footprint."""
    return geo.decode_summary(buildings(spark, folder), ["PK"], rings=True, z_flag=False)


def reproject_road_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Every road vertex converted from the national grid to WGS 84."""
    return geo.shape_vertices(roads(spark, folder), ["id"])


def publish_shape_layer(df: DataFrame, keys: list[str], props: list[str], out_dir: str,
                        name: str, source_epsg: int = 3003) -> DataFrame:
    """Write a shape layer as GeoJSON lines plus a quarantine of undecodable shapes.

    The reprojected layer is materialised once as Parquet; the GeoJSON text
    and the returned summary both read that table.
    """
    layer = geo.shape_layer(df, keys, props, source_epsg=source_epsg)
    table_path = f"{out_dir}/{name}_table"
    layer.drop("parts").write.mode("errorifexists").parquet(table_path)
    written = df.sparkSession.read.parquet(table_path)
    quarantine = geo.invalid_shapes(df, keys).write.mode("errorifexists")
    # GeoJSON text and quarantine are independent: run them as concurrent jobs.
    with ThreadPoolExecutor(max_workers=2) as pool:
        jobs = [pool.submit(sinks.write_lines, written, "feature", f"{out_dir}/{name}_geojson"),
                pool.submit(quarantine.parquet, f"{out_dir}/{name}_quarantine")]
        for job in jobs:
            job.result()
    return written.select(*dict.fromkeys([*keys, *props]), *LAYER_BOX)


def prepare_road_layer(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Publish the road layer (WGS 84 GeoJSON) and return one summary row per road shape."""
    out = out_dir or scratch_dir(spark, "road_layer")
    return publish_shape_layer(roads(spark, folder), ["id"], [], out, "roads")


def prepare_building_layer(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Publish the building layer with height and population; one summary row per footprint."""
    out = out_dir or scratch_dir(spark, "building_layer")
    return publish_shape_layer(buildings(spark, folder), ["PK"], ["HEIGHT", "POP"], out,
                               "buildings")


def repeated_road_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Road ids stored more than once, telling exact copies from conflicting shapes."""
    rep = geo.repeated_keys(roads(spark, folder), "id", ["geometry"])
    return rep.select("id", "rows", F.col("_distinct").alias("distinct_shapes"),
                      (F.col("_distinct") > 1).alias("conflicting"))


def repeated_building_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Building keys stored more than once and whether the copies agree."""
    rep = geo.repeated_keys(buildings(spark, folder), "PK", ["HEIGHT", "POP", "geometry"])
    return rep.select("PK", "rows", (F.col("_distinct") == 1).alias("identical"))


def building_extrusion(spark: SparkSession, folder: str) -> DataFrame:
    """The extrusion height the 3D map draws for each building row."""
    return buildings(spark, folder).select("PK", geo.extrusion_height().alias("elevation"))


def attach_road_geometry(spark: SparkSession, folder: str) -> DataFrame:
    """The rollup with each matching road row's stored shape; unmatched groups keep a null shape."""
    rollup = traffic.traffic_rollup(read_table(spark, folder, "traffic_readings"))
    shapes = roads(spark, folder).select("id", "geometry")
    return rollup.join(shapes, "id", "left").select(*traffic.ROLLUP_COLUMNS, "geometry")


def road_geometry_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How many rows the geometry join produced and how many found a shape."""
    joined = attach_road_geometry(spark, folder)
    return joined.agg(F.count(F.lit(1)).alias("rows"), F.count("geometry").alias("with_geometry"))


def road_traffic_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per id in readings or roads: in traffic, road rows, any decodable shape, readings."""
    readings = (read_table(spark, folder, "traffic_readings").groupBy("id")
                .agg(F.count(F.lit(1)).alias("readings")))
    shapes = (roads(spark, folder)
              .select("id", decode_wkb("geometry")["valid"].alias("_valid"))
              .groupBy("id")
              .agg(F.count(F.lit(1)).alias("road_rows"), F.max("_valid").alias("has_shape")))
    both = readings.join(shapes, "id", "full")
    return both.select(
        "id", F.col("readings").isNotNull().alias("in_traffic"),
        F.coalesce(F.col("road_rows"), F.lit(0)).alias("road_rows"),
        F.coalesce(F.col("has_shape"), F.lit(False)).alias("has_shape"),
        F.coalesce(F.col("readings"), F.lit(0)).alias("readings"))


#: Map views: number, west, south, east, north in degrees, and zoom level.
MAP_VIEWS = [
    (1, 10.26, 43.625, 10.27, 43.635, 15),
    (2, 10.2, 43.6, 10.8, 44.0, 9),
    (3, 10.3, 43.66, 10.5, 43.77, 12),
]
#: Roads are shown from this zoom level on.
ROAD_ZOOM = 10


def answer_map_views(spark: SparkSession, folder: str, out_dir: str | None = None, views: list[tuple] = MAP_VIEWS) -> DataFrame:
    """Store roads and buildings once, neighbours together, and answer each view from the files it touches."""
    out = out_dir or scratch_dir(spark, "map_features")
    no_value = F.lit(None).cast("double")
    layers = {
        "roads": geo.shape_layer(roads(spark, folder), ["id"], []).withColumns({"HEIGHT": no_value, "POP": no_value}),
        "buildings": geo.shape_layer(buildings(spark, folder), ["PK"], ["HEIGHT", "POP"]).withColumn("id", F.col("PK").cast("string"))}
    stored = {}
    for name, features in layers.items():
        rows = features.select("id", "HEIGHT", "POP", "geometry_type", *BOUNDS, "feature")
        stored[name] = boxes.store_by_place(rows, f"{out}/{name}"), rows.schema
    answers = [
        boxes.stored_view(spark, files, (west, south, east, north), schema).select(
            F.lit(number).cast("int").alias("view"), F.lit(name).alias("layer"), "id", "geometry_type", "HEIGHT", "POP", *BOUNDS)
        for number, west, south, east, north, zoom in views
        for name, (files, schema) in stored.items() if name != "roads" or zoom >= ROAD_ZOOM]
    return reduce(DataFrame.unionByName, answers)


#: How far simplified lines may be from the stored ones, in metres, per zoom level.
ZOOM_TOLERANCES = {10: 55.0, 12: 14.0, 14: 3.5}


def simplified_map_layers(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Publish roads and buildings in simpler form per zoom level (WGS 84 GeoJSON); one row per position kept."""
    out = out_dir or scratch_dir(spark, "simplified_layers")
    shapes = roads(spark, folder).select(F.lit("roads").alias("layer"), "id", "geometry").unionByName(
        buildings(spark, folder).select(F.lit("buildings").alias("layer"), F.col("PK").cast("string").alias("id"), "geometry"))
    lines = simplify.simplified(shapes, ZOOM_TOLERANCES)
    lines.write.mode("errorifexists").parquet(f"{out}/lines")
    lines = spark.read.schema(lines.schema).parquet(f"{out}/lines")
    outlines = simplify.shapes_of(lines).withColumn("parts", reproject_parts(F.col("parts"), 3003))
    features = outlines.select("layer", "zoom", feature_json(geometry_json(F.col("geometry_type"), F.col("parts")), [F.col("id")]).alias("value"))
    features.write.mode("errorifexists").partitionBy("layer", "zoom").text(f"{out}/geojson")
    return lines.select("layer", "id", "zoom", "part", F.inline("vertices"))


def nearest_roads(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The roads nearest to every building, however far away."""
    return nearby.nearest_roads(buildings(spark, folder), roads(spark, folder), k)


def road_network_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The part of the road network that each road belongs to, joined where road ends meet."""
    return nearby.network_pieces(roads(spark, folder))


def congestion_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic jams: where each began, how many roads it spread to and how long it lasted."""
    episodes = traffic.congestion_episodes(read_table(spark, folder, "traffic_readings"))
    return nearby.jams_on_roads(episodes, roads(spark, folder))
