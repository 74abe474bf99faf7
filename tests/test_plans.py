"""Physical plans have the shape the jobs are designed for."""

from __future__ import annotations

import re

from urbanflow.plans import layer, noise, traffic
from urbanflow.sources.tables import read_table


def plan_text(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_rollup_is_one_shuffle_without_python(spark, sf0001, capsys):
    plan = plan_text(traffic.traffic_rollup(spark, sf0001), capsys)
    assert len(re.findall(r"Exchange \(\d+\)", plan)) == 1
    assert "Python" not in plan
    assert "PushedFilters: [IsNotNull(begin), IsNotNull(end)]" in plan


def test_class_rollup_shuffles_sums_only(spark, sf0001, capsys):
    plan = plan_text(traffic.traffic_class_rollup(spark, sf0001), capsys)
    main = plan.split("Subqueries")[0]  # the list of classes is a query of its own
    # Sums per class, then their rows per interval: readings themselves are never shuffled.
    assert len(re.findall(r"^\(\d+\) Exchange", main, re.MULTILINE)) == 2
    assert "partial_sum(w" in main
    assert "Generate" in plan and "Pivot" not in plan and "Join" not in plan


def test_window_bounds_reach_the_scan(spark, sf0001, capsys):
    plan = plan_text(layer.traffic_window_api(spark, sf0001), capsys)
    scan = [line for line in plan.splitlines() if line.startswith("PushedFilters") and "begin" in line]
    assert any("GreaterThanOrEqual(end,2031-05-12T08:00" in s and "LessThanOrEqual(begin,2031-05-12T08:05" in s
               for s in scan), scan


def test_noise_dedupe_combines_map_side(spark, sf0001, capsys):
    plan = plan_text(noise.dedupe_noise_keep_last(spark, sf0001), capsys)
    assert "Window" not in plan
    assert "partial_max_by" in plan


def test_frames_use_a_hash_join_on_intervals(spark, sf0001, capsys):
    plan = plan_text(layer.timeline_frames(spark, sf0001), capsys)
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan
    assert "Generate" not in plan  # rows aren't copied into time bins: frames meet distinct intervals


def test_styled_frames_do_not_gather_frames(spark, sf0001, capsys):
    plan = plan_text(layer.styled_frames(spark, sf0001), capsys)
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning(position" not in plan


def test_map_requests_read_only_days_they_touch(spark, sf0001, workdir, capsys):
    stored = layer.store_traffic_layer(read_table(spark, sf0001, "traffic_readings"), read_table(spark, sf0001, "roads"),
                                       f"{workdir}/layer")
    plan = plan_text(layer.stored_window(stored, "2031-05-13", "2031-05-13T08"), capsys)
    days = next(line for line in plan.splitlines() if line.startswith("PartitionFilters"))
    assert "last_day" in days and "(day" in days
