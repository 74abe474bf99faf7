"""The traffic map layer and the questions the map asks of it.

The layer is the road x interval rollup joined to each road's shape in WGS 84.
Shapes are decoded and reprojected once per road row, before the join, not
once per layer row.  The map's requests -- rows in a time window with the
variable's range, a colour bar range, every player frame -- are answered as
whole-table Spark jobs over that layer.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanflow.functions.crs import reproject_parts
from urbanflow.functions.geojson import feature_json, geometry_json
from urbanflow.functions.numeric import finite_or_null
from urbanflow.functions.style import color_ramp
from urbanflow.functions.times import format_iso_seconds
from urbanflow.functions.wkb import decode_wkb
from urbanflow.operators import intervals, profile, series, traffic
from urbanflow.plans import geometry as geometry_jobs
from urbanflow.plans import traffic as traffic_jobs
from urbanflow.session import scratch_dir
from urbanflow.sources import sinks
from urbanflow.sources.tables import read_table

LOG = logging.getLogger("urbanflow")
LAYER_COLUMNS = ["id", "begin", "end", "vehicles", "speed", "speedRelative", "geometry_type"]
LAYER_VARIABLES = ["vehicles", "speed", "speedRelative"]


def road_shapes(roads: DataFrame) -> DataFrame:
    """Per road row: id, decoded type (null when undecodable) and GeoJSON geometry in WGS 84."""
    d = roads.select("id", decode_wkb("geometry").alias("_g"))
    valid = F.col("_g.valid")
    parts = F.when(valid, reproject_parts(F.col("_g.parts"), 3003))
    shaped = d.select("id", F.when(valid, F.col("_g.geometry_type")).alias("geometry_type"),
                      parts.alias("_parts"))
    return shaped.select("id", "geometry_type",
                         geometry_json(F.col("geometry_type"), F.col("_parts")).alias("geometry_json"))


def traffic_layer(readings: DataFrame, roads: DataFrame, classes: bool = False,
                  with_geometry: bool = False) -> DataFrame:
    """Rollup rows joined to every road row with the same id (no match keeps one row).

    ``classes`` adds the per-class values as the ordered map ``class_values``;
    ``with_geometry`` adds ``geometry_json``.
    """
    rollup = (traffic.traffic_rollup_class_map(readings) if classes
              else traffic.traffic_rollup(readings))
    shapes = road_shapes(roads)
    if not with_geometry:
        shapes = shapes.drop("geometry_json")
    return rollup.join(shapes, "id", "left")


def layer(spark: SparkSession, folder: str) -> DataFrame:
    """The traffic layer's published columns (lazy)."""
    return traffic_layer(read_table(spark, folder, "traffic_readings"),
                         read_table(spark, folder, "roads")).select(*LAYER_COLUMNS)


def _feature_column(mapped: DataFrame) -> DataFrame:
    """Add ``feature``: GeoJSON text with ISO times, explicit nulls and the class properties."""
    props = [F.col("id"), format_iso_seconds("begin").alias("begin"),
             format_iso_seconds("end").alias("end"),
             *[finite_or_null(F.col(v)).alias(v) for v in LAYER_VARIABLES]]
    staged = mapped.withColumns({
        "_base": feature_json(F.col("geometry_json"), props),
        "_classes": F.to_json(F.col("class_values")),
    })
    # The feature text ends with the properties object and the feature's own
    # brace ("}}"); the class map's members are spliced in before them.
    spliced = F.concat(F.expr("substring(_base, 1, length(_base) - 2)"), F.lit(","),
                       F.expr("substring(_classes, 2)"), F.lit("}"))
    feature = F.when(F.size("class_values") > 0, spliced).otherwise(F.col("_base"))
    return staged.withColumn("feature", feature).drop("_base", "_classes")


def traffic_features(readings: DataFrame, roads: DataFrame) -> DataFrame:
    """Layer rows with their GeoJSON Feature text (per-class properties in sorted class order)."""
    return _feature_column(traffic_layer(readings, roads, classes=True, with_geometry=True))


def traffic_features_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each traffic layer row as one GeoJSON Feature text."""
    feats = traffic_features(read_table(spark, folder, "traffic_readings"),
                             read_table(spark, folder, "roads"))
    return feats.select("id", "begin", "end", "feature")


def publish_traffic_layer(spark: SparkSession, folder: str, out_dir: str) -> dict:
    """Write the traffic layer (Parquet by day, GeoJSON lines), road and building layers and
    the interval catalog; return the preparation report.

    The layer is computed once and written as Parquet; the GeoJSON text is made
    from that table while it is written, so it is neither stored twice nor shuffled.
    Each row repeats its road's shape and the property names, so the text is written as gzip.  The report reads the same table.  The road
    layer, building layer, catalog and raw-input report do not depend on the
    traffic layer, so they are submitted as concurrent Spark jobs and share
    the cluster with it.
    """
    readings = read_table(spark, folder, "traffic_readings")
    roads = read_table(spark, folder, "roads")
    layer_path = f"{out_dir}/traffic_layer"

    def traffic_part():
        rows = traffic_layer(readings, roads, classes=True, with_geometry=True)
        out = rows.select(*LAYER_COLUMNS, "class_values", "geometry_json", F.to_date("begin").alias("day"))
        sinks.write_partitioned_parquet(out, layer_path, ["day"])
        written = spark.read.schema(out.schema).parquet(layer_path)
        sinks.write_lines(_feature_column(written), "feature", f"{out_dir}/traffic_geojson", compression="gzip")
        return written.agg(F.count(F.lit(1)).alias("rows"),
                           F.count("geometry_type").alias("with_shape")).collect()[0]

    def raw_report():
        return readings.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct("begin", "end")).alias("distinct_intervals"),
            F.min("begin").alias("min_begin"), F.max("end").alias("max_end")).collect()[0]

    with ThreadPoolExecutor(max_workers=5) as pool:
        shaped = pool.submit(traffic_part)
        raw = pool.submit(raw_report)
        side = [pool.submit(geometry_jobs.prepare_road_layer, spark, folder, f"{out_dir}/roads"),
                pool.submit(geometry_jobs.prepare_building_layer, spark, folder,
                            f"{out_dir}/buildings"),
                pool.submit(traffic_jobs.write_interval_catalog, spark, folder,
                            f"{out_dir}/intervals")]
        for job in side:
            job.result()
        shaped, raw = shaped.result(), raw.result()
    report = {"raw_rows": raw["rows"], "distinct_intervals": raw["distinct_intervals"],
              "min_begin": raw["min_begin"], "max_end": raw["max_end"],
              "layer_rows": shaped["rows"], "rows_with_shape": shaped["with_shape"],
              "layer_path": layer_path}
    LOG.info("traffic layer published: %s", report)
    return report


def prepare_traffic_layer(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Publish the traffic layer and its companions; return the written layer rows."""
    out = out_dir or scratch_dir(spark, "traffic_layer")
    report = publish_traffic_layer(spark, folder, out)
    return spark.read.parquet(report["layer_path"]).select(*LAYER_COLUMNS)


def _scoped(all_rows: DataFrame, kept: DataFrame, scope: str) -> DataFrame:
    if scope not in ("filtered", "global"):
        raise ValueError(f"scope must be 'filtered' or 'global', not {scope!r}")
    return kept if scope == "filtered" else all_rows


def _range_row(rows: DataFrame, var: str) -> DataFrame:
    """One row with the min and max of ``var`` (nulls, NaN and infinities skipped)."""
    if var not in LAYER_VARIABLES:
        return rows.sparkSession.createDataFrame([(None, None)], "var_min DOUBLE, var_max DOUBLE")
    v = finite_or_null(F.col(var))
    return rows.agg(F.min(v).alias("var_min"), F.max(v).alias("var_max"))


def traffic_window(layer_df: DataFrame, start: str | None, stop: str | None,
                   var: str = "vehicles", scope: str = "filtered") -> DataFrame:
    """Layer rows touching the window, each with the min and max of ``var``.

    ``scope="filtered"`` takes the range over the kept rows; ``"global"`` over
    the whole layer, for a colour scale that stays fixed across frames.  The
    range is a scalar subquery: computed once, then a constant on every row.
    """
    kept = intervals.window_filter(layer_df, start, stop)
    rng = _range_row(_scoped(layer_df, kept, scope), var)
    scalar = rng.select(F.struct("var_min", "var_max")).scalar()
    return kept.withColumn("_rng", scalar).select(*kept.columns, "_rng.var_min", "_rng.var_max")


def traffic_window_api(spark: SparkSession, folder: str, start: str | None = "2031-05-12T08:00:00",
                       stop: str | None = "2031-05-12T08:05:00", var: str = "vehicles",
                       scope: str = "filtered") -> DataFrame:
    """The map's traffic request: rows touching the window plus the variable's range."""
    return traffic_window(layer(spark, folder), start, stop, var, scope).select(
        *LAYER_COLUMNS, "var_min", "var_max")


#: Requests as the map sends them: number, start, end and variable.  Some bounds and names are wrong on purpose.
MAP_REQUESTS = [
    (1, "2031-05-12T08:00", "2031-05-12T08:05", "vehicles"),
    (2, "2031-05-13", None, "bus"),
    (3, "soon", "2031-05-12 00:30:00", "truck_s"),
    (4, None, "soon", "nonsense"),
]


def store_traffic_layer(readings: DataFrame, roads: DataFrame, path: str) -> DataFrame:
    """Write the layer with shapes and class values, partitioned by the days of its intervals, and read it.

    ``day`` is the day an interval begins on, ``last_day`` the one it ends on: with
    both, a window reads no day that it can't touch.
    """
    rows = traffic.traffic_rollup_classes(readings).join(road_shapes(roads), "id", "left").withColumns(
        {"day": F.to_date("begin"), "last_day": F.to_date("end")})
    sinks.write_partitioned_parquet(rows, path, ["day", "last_day"])
    return readings.sparkSession.read.schema(rows.schema).parquet(path)


def stored_window(stored: DataFrame, start: str | None, stop: str | None) -> DataFrame:
    """Rows of the stored layer that touch the window, from the days that it touches."""
    first, last = intervals.parse_bound(start), intervals.parse_bound(stop)
    if first is not None:
        stored = stored.where(F.col("last_day") >= F.lit(first.date()))
    if last is not None:
        stored = stored.where(F.col("day") <= F.lit(last.date()))
    return intervals.window_filter(stored, start, stop)


def requested_value(var: str) -> Column:
    """A total, else the flow of the class named ``var``, else the speed of the class before ``_s``, else null."""
    if var in LAYER_VARIABLES:
        return F.col(var)

    def of_class(name: str) -> Column:
        return F.get(F.filter("classes", lambda c: c["vclass"] == F.lit(name)), F.lit(0))

    flow = of_class(var)
    speed = of_class(var[:-2])["speed"] if var.endswith("_s") else F.lit(None).cast("double")
    return F.when(flow.isNotNull(), flow["vehicles"]).otherwise(speed)


def answer_map_requests(spark: SparkSession, folder: str, out_dir: str | None = None,
                        requests: list[tuple] = MAP_REQUESTS) -> DataFrame:
    """Store the layer once and answer every request from it: its rows, the variable and its range."""
    stored = store_traffic_layer(read_table(spark, folder, "traffic_readings"), read_table(spark, folder, "roads"),
                                 f"{out_dir or scratch_dir(spark, 'stored_layer')}/traffic_layer")

    def answer(number: int, start: str | None, stop: str | None, var: str) -> DataFrame:
        kept = stored_window(stored, start, stop).select(
            F.lit(number).cast("int").alias("request"), "id", "begin", "end", "geometry_type",
            requested_value(var).alias("value"))
        ends = kept.agg(F.struct(F.min("value").alias("var_min"), F.max("value").alias("var_max"))).scalar()
        return kept.withColumn("_ends", ends).select(*kept.columns, "_ends.var_min", "_ends.var_max")

    return reduce(DataFrame.unionByName, [answer(*r) for r in requests])


def traffic_minmax_api(spark: SparkSession, folder: str, start: str | None = "2031-05-12T17:00:00",
                       stop: str | None = "2031-05-12T18:00:00", var: str = "speed",
                       scope: str = "filtered") -> DataFrame:
    """Min and max of one variable within a window (or the whole layer), for the colour bar."""
    rows = layer(spark, folder)
    kept = intervals.window_filter(rows, start, stop)
    return _range_row(_scoped(rows, kept, scope), var).select(F.col("var_min").alias("min"), F.col("var_max").alias("max"))


def traffic_range_global(spark: SparkSession, folder: str) -> DataFrame:
    """Min and max of each layer variable over the whole layer, one row per variable."""
    rows = layer(spark, folder)
    aggs = []
    for v in LAYER_VARIABLES:
        c = finite_or_null(F.col(v))
        aggs += [F.min(c).alias(f"{v}_min"), F.max(c).alias(f"{v}_max")]
    wide = rows.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(v).alias("variable"), F.col(f"{v}_min").alias("min"),
                                 F.col(f"{v}_max").alias("max")) for v in LAYER_VARIABLES])
    return wide.select(F.inline(entries))


def color_scale_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Every rollup row coloured by vehicles on one global scale (a scalar subquery)."""
    rollup = traffic.traffic_rollup(read_table(spark, folder, "traffic_readings"))
    rng = rollup.select(F.struct(F.min("vehicles").alias("lo"), F.max("vehicles").alias("hi"))).scalar()
    ranged = rollup.withColumn("_rng", rng).select("*", "_rng.lo", "_rng.hi")
    color = color_ramp(F.col("vehicles"), F.col("lo"), F.col("hi"))
    return ranged.select("id", "begin", "end", "vehicles", color["r"].alias("r"),
                         color["g"].alias("g"), color["b"].alias("b"), color["a"].alias("a"))


def catalogs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "timeline_catalogs")


def timeline_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every slot of every player timeline with its neighbours and the default slot."""
    return intervals.timeline_index(catalogs(spark, folder))


def _frames(spark: SparkSession, folder: str, catalog: str | None) -> DataFrame:
    slots = intervals.timeline_index(catalogs(spark, folder))
    if catalog is not None:
        slots = slots.where(F.col("catalog") == catalog)
    return slots.select("catalog", "position", F.col("begin").alias("frame_begin"),
                        F.col("end").alias("frame_end"))


def _kept_small(spark: SparkSession, pairs: DataFrame, name: str) -> DataFrame:
    """Pairs of frames and distinct intervals, written so that Spark knows how few they are.

    Layer rows then find their frames by ``begin`` and ``end``, without a copy of each row per time bin.
    """
    path = scratch_dir(spark, name)
    pairs.write.parquet(path)
    return spark.read.schema(pairs.schema).parquet(path)


def timeline_frames(spark: SparkSession, folder: str, catalog: str = "first_day_5min") -> DataFrame:
    """Every frame of one player timeline with the layer rows it shows."""
    seen = read_table(spark, folder, "traffic_readings").select("begin", "end").distinct()
    shown = _kept_small(spark, intervals.frame_join(_frames(spark, folder, catalog), seen), "frame_intervals")
    rows = layer(spark, folder).select("id", "begin", "end", "vehicles")
    return rows.join(shown, ["begin", "end"]).select("position", "frame_begin", "frame_end", "id", "begin", "end", "vehicles")


def styled_frames(spark: SparkSession, folder: str, catalog: str = "first_day_5min") -> DataFrame:
    """Every road of every frame coloured by vehicles on that frame's own range.

    A frame's range comes from the minimum and maximum of each interval that it touches.
    """
    rows = layer(spark, folder).select("id", "begin", "end", "vehicles").checkpoint()
    touched = intervals.frame_join(_frames(spark, folder, catalog), intervals.interval_ranges(rows, "vehicles"))
    frame = Window.partitionBy("position")
    ranges = touched.select("position", "begin", "end", F.min("min_value").over(frame).alias("lo"),
                            F.max("max_value").over(frame).alias("hi"))
    ranged = rows.join(_kept_small(spark, ranges, "frame_ranges"), ["begin", "end"])
    color = color_ramp(F.col("vehicles"), F.col("lo"), F.col("hi"))
    return ranged.select("position", "id", "begin", "end", "vehicles", color["r"].alias("r"),
                         color["g"].alias("g"), color["b"].alias("b"), color["a"].alias("a"))


def frame_variable_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Per frame of every timeline: rows shown and their vehicle range (empty frames included)."""
    frames = _frames(spark, folder, None)
    summaries = intervals.interval_ranges(layer(spark, folder), "vehicles")
    ranges = intervals.frame_join(frames, summaries).groupBy("catalog", "position").agg(
        F.sum("rows").alias("rows"), F.min("min_value").alias("min_vehicles"), F.max("max_value").alias("max_vehicles"))
    return (frames.select("catalog", "position").join(ranges, ["catalog", "position"], "left")
            .select("catalog", "position", F.coalesce("rows", F.lit(0)).alias("rows"), "min_vehicles", "max_vehicles"))


def colour_range_any_stretch(spark: SparkSession, folder: str, catalog: str = "first_day_5min", out_dir: str | None = None) -> DataFrame:
    """Store each interval's ranges once, and derive from them the colour range of every stretch of a timeline."""
    path = f"{out_dir or scratch_dir(spark, 'interval_ranges')}/interval_ranges"
    summaries = series.range_summaries(traffic.traffic_rollup(read_table(spark, folder, "traffic_readings")), LAYER_VARIABLES)
    summaries.write.parquet(path)
    slots = intervals.timeline_index(catalogs(spark, folder)).where(F.col("catalog") == catalog).select("position", "begin", "end")
    return series.stretch_ranges(spark.read.schema(summaries.schema).parquet(path), slots, LAYER_VARIABLES)


def uncovered_timeline_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Timeline slots that no traffic interval matches exactly."""
    slots = intervals.timeline_index(catalogs(spark, folder))
    seen = (read_table(spark, folder, "traffic_readings")
            .where(F.col("begin").isNotNull() & F.col("end").isNotNull())
            .select(F.col("begin").alias("_b"), F.col("end").alias("_e")).distinct())
    missing = slots.join(seen, (slots["begin"] == seen["_b"]) & (slots["end"] == seen["_e"]),
                         "left_anti")
    return missing.select("catalog", "position", "begin_text", "end_text")


def profile_input_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts, columns and time-like columns of every input table, plus a missing one."""
    names = ["traffic_readings", "roads", "buildings", "noise_readings", "building_geojson",
             "layer_features", "timeline_catalogs", "absent_table"]
    return profile.profile_tables(spark, {n: f"{folder.rstrip('/')}/{n}.parquet" for n in names})


def preview_input_tables(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """A small repeatable sample (first rows under a full order) of every input table."""
    names = ["traffic_readings", "roads", "buildings", "noise_readings", "building_geojson",
             "layer_features", "timeline_catalogs"]
    return profile.preview_tables(spark, {t: f"{folder.rstrip('/')}/{t}.parquet" for t in names}, n)
