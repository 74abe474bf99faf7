"""Jobs over an exported traffic map layer whose features carry time in many field forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflow.operators import intervals, layer_props
from urbanflow.operators.parallel import spread
from urbanflow.sources.tables import read_table

WINDOW_START = "2031-05-12T08:00:00"
WINDOW_END = "2031-05-12T09:00:00"


def layer_features(spark: SparkSession, folder: str) -> DataFrame:
    """The exported features, spread over the cluster: their times and properties are parsed."""
    return spread(read_table(spark, folder, "layer_features"))


def resolve_feature_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """One (begin, end) per feature from whichever time fields it carries, with the rule used."""
    resolved = intervals.resolve_intervals(layer_features(spark, folder))
    return resolved.select("feature_id", "rule", F.col("begin_ts").alias("begin"),
                           F.col("end_ts").alias("end"))


def exported_layer_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest resolved begin and latest resolved end over all features."""
    resolved = intervals.resolve_intervals(layer_features(spark, folder))
    return resolved.agg(F.min("begin_ts").alias("min_begin"), F.max("end_ts").alias("max_end"))


def features_in_window(spark: SparkSession, folder: str, start: str | None = WINDOW_START,
                       stop: str | None = WINDOW_END) -> DataFrame:
    """Features whose time touches the window, by the map's rule."""
    return intervals.features_in_window(layer_features(spark, folder), start, stop).select(
        "feature_id")


def traffic_variables_api(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric properties the map can colour by, with the number of features holding each."""
    return layer_props.numeric_variables(layer_features(spark, folder))


def numeric_property_ranges(spark: SparkSession, folder: str, start: str | None = WINDOW_START,
                            stop: str | None = WINDOW_END) -> DataFrame:
    """Min and max of every numeric property among the features in the window."""
    feats = layer_features(spark, folder)
    kept = intervals.features_in_window(feats, start, stop)
    return layer_props.property_ranges(feats, kept)


def scrub_feature_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Feature properties with NaN and infinite numbers replaced by null."""
    return layer_props.scrub_properties(layer_features(spark, folder), ["feature_id"])
