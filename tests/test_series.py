"""Gaps, level changes, speeds, ranges of stretches and stored map views against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from urbanflow.operators import series, traffic
from urbanflow.plans import layer as layer_jobs
from urbanflow.plans import traffic as traffic_jobs
from urbanflow.sources.tables import TABLE_SCHEMAS, read_table

DAY = dt.datetime(2031, 5, 12)
SLOT = dt.timedelta(minutes=5)


def readings_of(spark, folder) -> list:
    return traffic.vehicle_flow(read_table(spark, folder, "traffic_readings")).collect()


def test_gaps_are_closed_on_a_straight_line(spark, odd_dir):
    known = defaultdict(dict)
    for r in readings_of(spark, odd_dir):
        b = r["begin"]
        if r["w"] is not None and b and r["end"] == b + SLOT and b.minute % 5 == b.second == b.microsecond == 0:
            known[r["id"]][b] = known[r["id"]].get(b, 0) + r["w"]
    want = {}
    for name, slots in known.items():
        times = sorted(slots)
        want |= {(name, t): (slots[t], False) for t in times}
        for a, b in zip(times, times[1:]):
            n = (b - a) // SLOT
            if 2 <= n <= 13:
                want |= {(name, a + k * SLOT): (slots[a] + (slots[b] - slots[a]) * k / n, True) for k in range(1, n)}
    found = traffic_jobs.fill_traffic_gaps(spark, odd_dir).collect()
    assert len(found) == len(want) and any(r["filled"] for r in found)
    for r in found:
        value, filled = want[r["id"], r["begin"]]
        assert r["vehicles"] == pytest.approx(value) and r["filled"] == filled and r["end"] == r["begin"] + SLOT


def test_level_changes_are_the_largest_steps_around(spark):
    rng = random.Random(5)
    rows = []
    for key in range(160):
        level = 50.0
        for hour in range(rng.choice([5, 11, 12, 48])):
            level += rng.choice([0] * 12 + [12, -12])
            lden = rng.choice([None, float("nan")]) if rng.random() < 0.05 else level + rng.choice([0, 0, 1, -1])
            rows.append((str(key) if key else None, DAY + dt.timedelta(hours=hour), DAY + dt.timedelta(hours=hour + 1), lden))
    want = set()
    for key in {r[0] for r in rows} - {None}:
        own = sorted(r for r in rows if r[0] == key and r[3] is not None and math.isfinite(r[3]))
        mean = lambda part: sum(r[3] for r in part) / 6
        step = {i: round(mean(own[i:i + 6]) - mean(own[i - 6:i]), 6) for i in range(6, len(own) - 5)}
        for i, s in step.items():
            around = [(j, abs(t)) for j, t in step.items() if j != i and abs(j - i) <= 5]
            if abs(s) >= 6 and all(t < abs(s) or (t == abs(s) and j > i) for j, t in around):
                want.add((key, own[i][1], s))
    table = spark.createDataFrame(rows, "PK string, begin timestamp_ntz, end timestamp_ntz, Lden double")
    found = {(r["PK"], r["begin"], r["step"]) for r in series.level_changes(table).collect()}
    assert found == want and len(want) > 20


def test_percentiles_are_within_one_percent_of_the_vehicles(spark, odd_dir):
    told = defaultdict(list)
    for r in readings_of(spark, odd_dir):
        if r["w"] and r["w"] > 0 and r["speed"] is not None and r["begin"] and r["end"]:
            told[r["id"], r["begin"].date()].append((r["speed"], r["w"]))
    rng = random.Random(1)
    busy = [("busy", DAY, DAY + SLOT, None, w, w, rng.choice([rng.gauss(12, 3), 10.0]), None) for w in rng.choices([0.5, 1.0, 7.0, 300.0], k=4000)]
    told["busy", DAY.date()] = [(r[6], r[4]) for r in busy]
    table = read_table(spark, odd_dir, "traffic_readings").union(spark.createDataFrame(busy, TABLE_SCHEMAS["traffic_readings"]))
    stored = series.speed_summaries(table, points=400).checkpoint()
    assert stored.agg(F.max(F.size("speeds"))).first()[0] <= 801
    days = sorted({d for _, d in told})
    for some in ([days[0]], days):
        found = series.speed_percentiles(stored.where(F.col("day").isin(some)), {"p50": 0.5, "p85": 0.85}).collect()
        assert {r["id"] for r in found} == {i for i, d in told if d in some}
        for r in found:
            own = [x for d in some for x in told.get((r["id"], d), [])]
            total = sum(w for _, w in own)
            assert r["vehicles"] == pytest.approx(total, rel=1e-9) and r["p50"] <= r["p85"]
            for p, speed in ((0.5, r["p50"]), (0.85, r["p85"])):
                assert sum(w for s, w in own if s < speed) <= (p + 0.01) * total
                assert sum(w for s, w in own if s <= speed) >= (p - 0.01) * total
                assert min(own)[0] <= speed <= max(own)[0]


def test_ranges_of_stretches_equal_a_scan_of_the_layer(spark):
    rng = random.Random(6)
    at = lambda: DAY + dt.timedelta(minutes=rng.randint(0, 120))
    layer = [(at(), at(), rng.choice([None, rng.random()])) for _ in range(60)]  # some end before they begin
    slots = [(i, rng.choice([None, at(), at(), at()]), rng.choice([None, at(), at(), at()])) for i in range(14)]
    found = series.stretch_ranges(
        series.range_summaries(spark.createDataFrame(layer, "begin timestamp_ntz, end timestamp_ntz, v double"), ["v"]),
        spark.createDataFrame(slots, "position int, begin timestamp_ntz, end timestamp_ntz"), ["v"]).collect()
    want = {}
    for i, start, _ in slots:
        for j, _, stop in slots[i:]:
            values = [v for b, e, v in layer if v is not None and (start is None or e >= start) and (stop is None or b <= stop)]
            want[i, j] = (min(values, default=None), max(values, default=None))
    assert {(r["first_slot"], r["last_slot"]): (r["min"], r["max"]) for r in found} == want and len(found) == len(want)


def test_colour_ranges_equal_those_of_the_map_request(spark, odd_dir):
    found = {(r["first_slot"], r["last_slot"]): (r["min"], r["max"])
             for r in layer_jobs.colour_range_any_stretch(spark, odd_dir).where("variable = 'speed'").collect()}
    slots = {r["position"]: r for r in layer_jobs.timeline_index(spark, odd_dir).where("catalog = 'first_day_5min'").collect()}
    rollup = traffic.traffic_rollup(read_table(spark, odd_dir, "traffic_readings")).collect()
    assert len(found) == len(slots) * (len(slots) + 1) // 2
    for first, last in random.Random(2).sample(sorted(found), 40):
        start, stop = slots[first]["begin"], slots[last]["end"]
        speeds = [r["speed"] for r in rollup if r["speed"] is not None and r["end"] >= start and r["begin"] <= stop]
        assert found[first, last] == (min(speeds, default=None), max(speeds, default=None))


@pytest.mark.parametrize("table", ["sf0001", "sf001"])
def test_forecast_beats_repeating_the_day_before(spark, request, table):
    folder = request.getfixturevalue(table)
    flow = defaultdict(float)
    for r in readings_of(spark, folder):
        if r["begin"] and r["end"] and r["w"] is not None:
            flow[r["id"], r["begin"].replace(minute=0, second=0, microsecond=0)] += r["w"]
    found = traffic_jobs.forecast_road_flow(spark, folder).collect()
    assert len(found) == 24 * len({r["id"] for r in found}) and all(r["vehicles"] >= 0 for r in found)
    error = sum((r["vehicles"] - flow[r["id"], r["hour"]]) ** 2 for r in found)
    plain = sum((flow[r["id"], r["hour"] - dt.timedelta(days=1)] - flow[r["id"], r["hour"]]) ** 2 for r in found)
    assert error <= 0.8 * plain
    first_day = read_table(spark, folder, "traffic_readings").where("begin < timestamp_ntz'2031-05-13'")
    again = {(r["id"], r["hour"]): r["vehicles"] for r in series.next_day_flow(first_day, DAY.date()).collect()}
    assert len(again) == len(found) and all(again[r["id"], r["hour"]] == pytest.approx(r["vehicles"]) for r in found)
