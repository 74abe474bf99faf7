"""Every job that has expected-result SQL returns the same rows as DuckDB on the sf0.01 tables."""

from __future__ import annotations

import pytest

from tests.frames import assert_same_rows, duckdb_views, rows_of_duckdb, rows_of_spark
from urbanflow.plans import exports, geometry, incremental, layer, noise, traffic
from urbanflow.plans.expected_sql import expected_sql

JOBS = {
    "traffic_rollup": traffic.traffic_rollup,
    "traffic_class_rollup": traffic.traffic_class_rollup,
    "vehicle_classes": traffic.vehicle_classes,
    "vehicle_flow": traffic.vehicle_flow,
    "scrub_traffic_measures": traffic.scrub_traffic_measures,
    "road_daily_flow": traffic.road_daily_flow,
    "busiest_road_intervals": traffic.busiest_road_intervals,
    "congestion_episodes": traffic.congestion_episodes,
    "class_share_by_interval": traffic.class_share_by_interval,
    "traffic_time_bounds": traffic.traffic_time_bounds,
    "traffic_time_coverage": traffic.traffic_time_coverage,
    "first_traffic_intervals": traffic.first_traffic_intervals,
    "preview_traffic_rows": traffic.preview_traffic_rows,
    "duplicate_traffic_report": traffic.duplicate_traffic_report,
    "write_interval_catalog": traffic.write_interval_catalog,
    "read_interval_catalog": traffic.read_interval_catalog,
    "write_traffic_layer_parquet": traffic.write_traffic_layer_parquet,
    "export_traffic_csv": traffic.export_traffic_csv,
    "select_noise_measures": noise.select_noise_measures,
    "parse_noise_times": noise.parse_noise_times,
    "noise_rejected_rows": noise.noise_rejected_rows,
    "dedupe_noise_keep_last": noise.dedupe_noise_keep_last,
    "sort_noise_readings": noise.sort_noise_readings,
    "noise_summary": noise.noise_summary,
    "noise_population_exposure": noise.noise_population_exposure,
    "unmatched_noise_keys": noise.unmatched_noise_keys,
    "format_layer_times": noise.format_layer_times,
    "repeated_road_ids": geometry.repeated_road_ids,
    "repeated_building_keys": geometry.repeated_building_keys,
    "building_extrusion": geometry.building_extrusion,
    "attach_road_geometry": geometry.attach_road_geometry,
    "road_geometry_coverage": geometry.road_geometry_coverage,
    "traffic_layer_incremental": incremental.traffic_layer_incremental,
    "citywide_flow_stream": incremental.citywide_flow_stream,
    "traffic_minmax_api": layer.traffic_minmax_api,
    "traffic_range_global": layer.traffic_range_global,
    "color_scale_vehicles": layer.color_scale_vehicles,
    "timeline_index": layer.timeline_index,
    "timeline_frames": layer.timeline_frames,
    "styled_frames": layer.styled_frames,
    "frame_variable_ranges": layer.frame_variable_ranges,
    "uncovered_timeline_slots": layer.uncovered_timeline_slots,
    "resolve_feature_intervals": exports.resolve_feature_intervals,
    "exported_layer_bounds": exports.exported_layer_bounds,
    "features_in_window": exports.features_in_window,
}

SQL = expected_sql()
ORDERED = {"busiest_road_intervals", "first_traffic_intervals", "preview_traffic_rows"}


def test_every_sql_file_has_a_job():
    assert set(SQL) <= set(JOBS), sorted(set(SQL) - set(JOBS))


@pytest.mark.parametrize("name", sorted(n for n in JOBS if n in SQL))
def test_job_matches_expected_sql(spark, sf001, name):
    con = duckdb_views(sf001)
    got = rows_of_spark(JOBS[name](spark, sf001))
    want = rows_of_duckdb(con, SQL[name])
    assert_same_rows(got, want, rel=1e-9)
