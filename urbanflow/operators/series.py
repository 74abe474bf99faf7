"""Series per road and building: gaps filled, sudden changes found, speeds and ranges answered from stored summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanflow.operators.traffic import valid_flow, vehicle_flow

SLOT = "interval '5' minute"
#: Parts that a road's speeds are dealt into before they are summarised, so that a busy road isn't one task's work.
SPEED_PARTS = 16


def filled_gaps(readings: DataFrame, longest: int = 12) -> DataFrame:
    """``id, begin, end, vehicles, filled``: five-minute flows, with gaps of up to ``longest`` slots closed.

    Known slots last five minutes, begin on a multiple of five minutes and have a reading with
    vehicle counts.  A missing slot lies on the straight line between its known neighbours.  Longer
    gaps stay open, and known values never change.
    """
    begin = F.col("begin")
    aligned = (F.minute(begin) % 5 == 0) & (begin == F.date_trunc("minute", begin).cast("timestamp_ntz"))
    known = (valid_flow(readings).where(F.col("w").isNotNull() & aligned & (F.col("end") == begin + F.expr(SLOT)))
             .groupBy("id", "begin").agg(F.sum("w").alias("vehicles")))
    # A road has one row per slot here, however many readings it has.
    in_time = Window.partitionBy("id").orderBy("begin")
    staged = known.select("id", "begin", "vehicles", F.lag("begin").over(in_time).alias("before"), F.lag("vehicles").over(in_time).alias("from"))
    minutes = F.timestamp_diff("MINUTE", F.col("before"), begin)
    missing = F.coalesce(F.floor(minutes / 5).cast("int") - 1, F.lit(0))
    steps = F.when(missing.between(1, longest), F.sequence(F.lit(0), missing)).otherwise(F.array(F.lit(0)))
    each = staged.withColumn("missing", missing).withColumn("back", F.explode(steps))
    at = begin - F.make_dt_interval(mins=F.col("back") * 5)
    share = F.col("back") / (F.col("missing") + 1)
    value = F.when(F.col("back") == 0, F.col("vehicles")).otherwise(F.col("vehicles") + (F.col("from") - F.col("vehicles")) * share)
    return each.select("id", at.alias("begin"), (at + F.expr(SLOT)).alias("end"), value.alias("vehicles"), (F.col("back") > 0).alias("filled"))


def level_changes(levels: DataFrame, key: str = "PK", level: str = "Lden", rows: int = 6, least: float = 6.0) -> DataFrame:
    """``key, begin, end, before, after, step``: rows at which a series' mean level jumps and stays.

    The step at a row is the mean of ``rows`` levels from there on less the mean of as many before
    it, rounded to 6 decimals.  It is a change if it is ``least`` or more in size, no larger step lies
    within ``rows`` - 1 places, and no equal one within as many places before.
    """
    value = F.col(level)
    sound = levels.where(F.col(key).isNotNull() & (F.abs(value) < float("inf")))
    series = Window.partitionBy(key).orderBy("begin", "end")
    later, earlier = series.rowsBetween(0, rows - 1), series.rowsBetween(-rows, -1)
    means = sound.select(key, "begin", "end", F.avg(value).over(earlier).alias("before"), F.avg(value).over(later).alias("after"),
                         (F.count(value).over(earlier) + F.count(value).over(later)).alias("n"))
    steps = means.withColumn("step", F.when(F.col("n") == 2 * rows, F.round(F.col("after") - F.col("before"), 6)))
    size = F.abs("step")
    peaks = steps.withColumns({"past": F.max(size).over(series.rowsBetween(1 - rows, -1)), "next": F.max(size).over(series.rowsBetween(1, rows - 1))})
    zero = lambda c: F.coalesce(c, F.lit(0.0))
    return peaks.where((size >= least) & (size > zero("past")) & (size >= zero("next"))).select(key, "begin", "end", "before", "after", "step")


def _thinned(speeds: DataFrame, keys: list[str], points: int) -> DataFrame:
    """``keys, speed, w`` with about ``points`` speeds a key: each stands for the vehicles since the one before.

    A speed that is left out is slower than the next one kept, and less than one in ``points``
    vehicles lies between two that are kept.
    """
    order = Window.partitionBy(*keys).orderBy("speed")
    share = speeds.select(*keys, "speed", "w", F.sum("w").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("upto"),
                          F.sum("w").over(Window.partitionBy(*keys)).alias("all"))
    marked = share.withColumn("bucket", F.ceil(F.col("upto") / F.col("all") * points))
    last = marked.withColumn("last", ~F.col("bucket").eqNullSafe(F.lead("bucket").over(order)))
    kept = last.where(F.col("last") | (F.col("w") * points > F.col("all")))
    return kept.select(*keys, "speed", (F.col("upto") - F.coalesce(F.lag("upto").over(order), F.lit(0.0))).alias("w"))


def speed_summaries(readings: DataFrame, points: int = 400) -> DataFrame:
    """``day, id, vehicles, speeds``: for each road and day, vehicles by speed in at most some 800 steps."""
    told = vehicle_flow(readings).where((F.col("w") > 0) & F.col("speed").isNotNull() & F.col("begin").isNotNull() & F.col("end").isNotNull())
    keys = ["id", "day"]
    speeds = told.groupBy("id", F.to_date("begin").alias("day"), "speed").agg(F.sum("w").alias("w"))
    parted = speeds.withColumn("part", F.pmod(F.xxhash64("speed"), F.lit(SPEED_PARTS)))
    merged = _thinned(_thinned(parted, [*keys, "part"], points).drop("part"), keys, points)
    return merged.groupBy("day", "id").agg(F.sum("w").alias("vehicles"), F.sort_array(F.collect_list(F.struct("speed", "w"))).alias("speeds"))


def speed_percentiles(summaries: DataFrame, shares: dict[str, float]) -> DataFrame:
    """``id, vehicles`` and a speed for each of ``shares``, over all the days in ``summaries``."""
    each = summaries.select("id", F.inline("speeds"))
    upto = F.sum("w").over(Window.partitionBy("id").orderBy("speed").rowsBetween(Window.unboundedPreceding, 0))
    placed = each.withColumns({"upto": upto, "all": F.sum("w").over(Window.partitionBy("id"))})
    reached = lambda p: F.min(F.when(F.col("upto") >= F.col("all") * (p - 1e-9), F.col("speed")))
    return placed.groupBy("id").agg(F.max("all").alias("vehicles"), *[reached(p).alias(name) for name, p in shares.items()])


def range_summaries(layer: DataFrame, variables: list[str]) -> DataFrame:
    """The least and greatest value of each variable in every distinct interval of a layer."""
    ends = [f(v).alias(f"{v}_{name}") for v in variables for name, f in (("min", F.min), ("max", F.max))]
    return layer.where("begin is not null and end is not null").groupBy("begin", "end").agg(*ends)


def stretch_ranges(summaries: DataFrame, slots: DataFrame, variables: list[str]) -> DataFrame:
    """``first_slot, last_slot, variable, min, max`` for every stretch from a slot to the same or a later one.

    ``slots`` has ``position, begin, end``.  An interval touches a stretch when it ends no earlier than
    the stretch begins and begins no later than it ends.  So each interval is counted at the latest slot begin
    and the earliest slot end that it still touches, and running ranges over both give every stretch.
    A missing bound drops its own test.  The work grows with the number of stretches, not with the layer.
    """
    def times(bound: str) -> Column:
        return slots.agg(F.sort_array(F.collect_set(bound))).scalar()

    def before(moments: Column, moment: Column, equal: bool) -> Column:
        return F.size(F.filter(moments, lambda m: (m <= moment) if equal else (m < moment)))

    bounds = slots.withColumns({"begins": times("begin"), "ends": times("end")})
    # Begins are numbered from 1, with 0 for a missing one; ends from 0, with one more than the last for a missing one.
    numbered = bounds.select("position", F.when(F.col("begin").isNull(), 0).otherwise(before(F.col("begins"), F.col("begin"), True)).alias("from"),
                             F.when(F.col("end").isNull(), F.size("ends")).otherwise(before(F.col("ends"), F.col("end"), False)).alias("to"))
    columns = [f"{v}_{end}" for v in variables for end in ("min", "max")]
    ranges = lambda: [(F.min if c.endswith("min") else F.max)(c) for c in columns]
    placed = summaries.withColumns({"begins": times("begin"), "ends": times("end")}).select(
        before(F.col("begins"), F.col("end"), True).alias("from"), before(F.col("ends"), F.col("begin"), False).alias("to"), *columns)
    cells = placed.groupBy("from", "to").agg(*[r.alias(c) for r, c in zip(ranges(), columns)])

    grid = bounds.select("begins", "ends").limit(1).select(
        F.explode(F.sequence(F.lit(0), F.size("begins"))).alias("from"), "ends").select(
        "from", F.explode(F.sequence(F.lit(0), F.size("ends"))).alias("to"))
    found = grid.join(cells, ["from", "to"], "left")
    for same, order in (("to", F.desc("from")), ("from", F.asc("to"))):
        running = Window.partitionBy(same).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
        found = found.select("from", "to", *[r.over(running).alias(c) for r, c in zip(ranges(), columns)])

    last = numbered.select(F.col("position").alias("last_slot"), "to")
    starts = numbered.select(F.col("position").alias("first_slot"), "from")
    by_start = starts.join(found, "from")
    each = F.array(*[F.struct(F.lit(v).alias("variable"), F.col(f"{v}_min").alias("min"), F.col(f"{v}_max").alias("max")) for v in variables])
    return by_start.join(last, "to").where("last_slot >= first_slot").select("first_slot", "last_slot", F.inline(each))


def next_day_flow(readings: DataFrame, day: dt.date) -> DataFrame:
    """``id, hour, vehicles``: the flow expected on each road in each hour of the day after ``day``.

    Two guesses are mixed: the road's own flow in that hour of ``day``, and its daily flow spread
    like the whole city's.  The own flow counts as much as it is more than chance: that shows in
    how far the two halves of an hour, every other five minutes, depart from the city's rhythm together.
    """
    begin = F.col("begin")
    history = valid_flow(readings).where(F.to_date(begin) == F.lit(day))
    odd = F.floor(F.minute(begin) / 5) % 2 == 1
    hourly = history.groupBy("id", F.hour(begin).alias("h")).agg(
        F.coalesce(F.sum("w"), F.lit(0.0)).alias("own"), F.coalesce(F.sum(F.when(odd, F.col("w"))), F.lit(0.0)).alias("half"))
    daily = hourly.groupBy("id").agg(F.sum("own").alias("daily"))
    city = hourly.groupBy("h").agg(F.sum("own").alias("city"))
    rhythm = F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.struct(h.alias("h")))
    grid = (daily.select("id", "daily", F.inline(rhythm)).join(hourly, ["id", "h"], "left").join(F.broadcast(city), "h", "left")
            .withColumn("all", city.agg(F.sum("city")).scalar()).fillna(0.0, ["own", "half", "city"]))
    shared = grid.withColumn("usual", F.coalesce(F.try_divide(F.col("daily") * F.col("city"), "all"), F.lit(0.0))).checkpoint()
    first, second = F.col("half") - F.col("usual") / 2, F.col("own") - F.col("half") - F.col("usual") / 2
    trust = shared.agg(F.coalesce(F.try_divide(F.sum(4 * first * second), F.sum((first + second) ** 2)), F.lit(0.0))).scalar()
    mixed = shared.withColumn("trust", F.least(F.greatest(trust, F.lit(0.0)), F.lit(1.0)))
    start = F.lit(dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1)).cast("timestamp_ntz")
    return mixed.select("id", (start + F.make_dt_interval(hours=F.col("h"))).alias("hour"), F.greatest(
        F.col("trust") * F.col("own") + (1 - F.col("trust")) * F.col("usual"), F.lit(0.0)).alias("vehicles"))
