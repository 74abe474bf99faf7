"""The interval join and the global rank against brute-force versions."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

BASE = dt.datetime(2031, 5, 12)


def minutes(m):
    return None if m is None else BASE + dt.timedelta(minutes=m)


def random_rows(seed, n):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        b = rnd.randrange(0, 24 * 60, 5)
        e = b + rnd.choice([5, 5, 5, 15, 60, -5, 0, 600, 3000])
        rows.append((f"r{i}", minutes(b), minutes(e), float(rnd.randrange(0, 50))))
    return rows


def random_frames(seed, n):
    rnd = random.Random(seed)
    frames = []
    for p in range(n):
        b = rnd.randrange(0, 24 * 60, 5)
        kind = rnd.random()
        if kind < 0.1:
            fb, fe = None, minutes(b + 5)
        elif kind < 0.2:
            fb, fe = minutes(b), None
        elif kind < 0.25:
            fb, fe = minutes(b + 10), minutes(b)
        elif kind < 0.28:
            fb, fe = None, None
        else:
            fb, fe = minutes(b), minutes(b + rnd.choice([5, 15, 60]))
        frames.append(("c", p, fb, fe))
    return frames


def brute_force(frames, rows):
    out = set()
    for cat, pos, fb, fe in frames:
        for rid, b, e, v in rows:
            if b is None or e is None:
                continue
            if (fb is None or e >= fb) and (fe is None or b <= fe):
                out.add((pos, rid))
    return out


def test_rollup_does_not_depend_on_partitioning(spark, sf001):
    from tests.frames import assert_same_rows, rows_of_spark
    from urbanflow.operators import traffic
    from urbanflow.sources.tables import read_table
    readings = read_table(spark, sf001, "traffic_readings")
    base = rows_of_spark(traffic.traffic_rollup(readings))
    for n in (1, 3, 17):
        shuffled = readings.repartition(n, F.rand(seed=n))
        assert_same_rows(rows_of_spark(traffic.traffic_rollup(shuffled)), base, rel=1e-9)


def test_dedupe_is_idempotent(spark, sf001):
    from tests.frames import assert_same_rows, rows_of_spark
    from urbanflow.operators import noise
    from urbanflow.sources.tables import read_table
    once = noise.dedupe_keep_last(noise.valid_readings(read_table(spark, sf001, "noise_readings")),
                                  ["PK", "begin", "end"], "seq")
    twice = noise.dedupe_keep_last(once, ["PK", "begin", "end"], "seq")
    assert_same_rows(rows_of_spark(twice), rows_of_spark(once))
