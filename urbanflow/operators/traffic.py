"""Traffic readings: vehicle weights, the road x interval rollup and its class breakdown.

A reading is one (road id, interval, vehicle class) row.  Its vehicle weight
is ``w = (entered + left) / 2``; every flow aggregate sums ``w`` and every
speed aggregate is flow-weighted, ``sum(speed * w) / sum(w)``.

All rollups are one ``groupBy().agg()``: Spark computes partial sums before
the shuffle (map-side combine), so a road that carries a large share of all
readings costs no more than its number of distinct intervals after the
partial aggregate.  Per-class columns are conditional sums inside the same
aggregate rather than a pivot, which would add a second shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanflow.functions.numeric import finite_or_null

KEYS = ["id", "begin", "end"]
MEASURES = ["entered", "left", "speed", "speedRelative"]
ROLLUP_COLUMNS = ["id", "begin", "end", "vehicles", "speed", "speedRelative"]


def scrub_traffic_measures(readings: DataFrame) -> DataFrame:
    """NaN, +Infinity and -Infinity measures become null; everything else is unchanged."""
    return readings.withColumns({c: finite_or_null(F.col(c)) for c in MEASURES})


def vehicle_flow(readings: DataFrame) -> DataFrame:
    """Scrubbed readings plus ``w`` (vehicle weight) and ``speed_w`` (speed x weight)."""
    scrubbed = scrub_traffic_measures(readings)
    w = (F.col("entered") + F.col("left")) / F.lit(2.0)
    return scrubbed.withColumn("w", w).withColumn("speed_w", F.col("speed") * F.col("w"))


def valid_flow(readings: DataFrame) -> DataFrame:
    """Weighted readings whose interval has both bounds (others never form a group)."""
    return vehicle_flow(readings).where(F.col("begin").isNotNull() & F.col("end").isNotNull())


def _weighted_mean(num: Column, den: Column) -> Column:
    """``num / den`` when ``den > 0``; an empty numerator counts as 0."""
    return F.when(den > 0, F.coalesce(num, F.lit(0.0)) / den)


def traffic_rollup(readings: DataFrame) -> DataFrame:
    """One row per (id, begin, end): vehicles and flow-weighted speed and relative speed.

    A null speed with a weight adds nothing to the numerator but keeps its weight
    in the denominator, so it counts as 0; groups without weight get null speeds.
    """
    flow = valid_flow(readings)
    sums = flow.groupBy(*KEYS).agg(
        F.sum("w").alias("_w"),
        F.sum("speed_w").alias("_sw"),
        F.sum(F.col("speedRelative") * F.col("w")).alias("_rw"),
    )
    return sums.select(
        *KEYS,
        F.coalesce(F.col("_w"), F.lit(0.0)).alias("vehicles"),
        _weighted_mean(F.col("_sw"), F.col("_w")).alias("speed"),
        _weighted_mean(F.col("_rw"), F.col("_w")).alias("speedRelative"),
    )


def vehicle_classes(readings: DataFrame) -> DataFrame:
    """Distinct non-null classes over all rows, with their 0-based code-point position."""
    classes = readings.select("vclass").where(F.col("vclass").isNotNull()).distinct()
    # One row per distinct class, so one ordered partition is fine.
    return classes.select(
        (F.row_number().over(Window.orderBy("vclass")) - 1).cast("int").alias("position"),
        "vclass")


def _all_classes(readings: DataFrame) -> Column:
    """Sorted ``(vclass, timed)`` of all rows as one array; ``timed``: seen with both interval bounds."""
    timed = F.max(F.col("begin").isNotNull() & F.col("end").isNotNull())
    classes = readings.where(F.col("vclass").isNotNull()).groupBy("vclass").agg(timed.alias("timed"))
    return classes.agg(F.sort_array(F.collect_list(F.struct("vclass", "timed")))).scalar()


def _class_flows(readings: DataFrame) -> DataFrame:
    """Rollup totals and ``classes``: every class's flow and speed, null where no row of the group has a class.

    Sums are taken per key and class first, so the work doesn't depend on how
    many classes there are; classes absent from a group are filled in after.
    """
    per_class = valid_flow(readings).groupBy(*KEYS, "vclass").agg(
        F.sum("w").alias("w"), F.sum("speed_w").alias("sw"),
        F.sum(F.col("speedRelative") * F.col("w")).alias("rw"))
    own = F.when(F.col("vclass").isNotNull(), F.struct("vclass", F.struct("w", "sw").alias("sums")))
    groups = per_class.groupBy(*KEYS).agg(
        F.sum("w").alias("_w"), F.sum("sw").alias("_sw"), F.sum("rw").alias("_rw"),
        F.map_from_entries(F.collect_list(own)).alias("_own")).withColumn("_all", _all_classes(readings))

    def filled(c: Column) -> Column:
        sums = F.col("_own")[c["vclass"]]
        flow = F.when(c["timed"], F.coalesce(sums["w"], F.lit(0.0)))
        speed = F.when(flow != 0, F.coalesce(sums["sw"], F.lit(0.0)) / flow)
        return F.struct(c["vclass"].alias("vclass"), flow.alias("vehicles"), speed.alias("speed"))

    classes = F.when(F.size("_own") > 0, F.transform("_all", filled))
    return groups.select(*_totals(), classes.alias("classes"), "_all")


def _totals() -> list[Column]:
    return [
        *[F.col(k) for k in KEYS],
        F.coalesce(F.col("_w"), F.lit(0.0)).alias("vehicles"),
        _weighted_mean(F.col("_sw"), F.col("_w")).alias("speed"),
        _weighted_mean(F.col("_rw"), F.col("_w")).alias("speedRelative"),
    ]


def traffic_rollup_wide(readings: DataFrame) -> DataFrame:
    """The layer's wide shape: totals, then ``<class>`` and ``<class>_s`` per sorted class.

    Classes come from all rows, bad times included; a class seen only on rows
    without an interval gets all-null columns, and a group whose rows all lack
    a class gets null in every class column.  Spark tells columns apart without
    case, so a name that is taken gets a number: ``Bus``, then ``bus_2``.
    """
    names = [r[0] for r in vehicle_classes(readings).orderBy("position").select("vclass").collect()]
    taken, columns = {c.lower() for c in ROLLUP_COLUMNS}, []

    def free(name: str) -> str:
        n, found = 2, name
        while found.lower() in taken:
            found, n = f"{name}_{n}", n + 1
        taken.add(found.lower())
        return found

    for i, name in enumerate(names):
        own = F.get(F.col("classes"), F.lit(i))
        columns += [own["vehicles"].alias(free(name)), own["speed"].alias(free(f"{name}_s"))]
    return _class_flows(readings).select(*ROLLUP_COLUMNS, *columns)


def traffic_rollup_classes(readings: DataFrame) -> DataFrame:
    """The rollup with ``classes``: an array of ``vclass, vehicles, speed`` with every class."""
    return _class_flows(readings).select(*ROLLUP_COLUMNS, "classes")


def traffic_rollup_class_map(readings: DataFrame) -> DataFrame:
    """The rollup with the class columns as one ordered map ``class_values``.

    Keys are ``<class>`` and ``<class>_s`` in sorted class order, as exact text.
    A class that has the name of a total is called ``<class>_class``.  Where
    another class has the name of a class's speed, the speed is called
    ``<class> speed``.
    """
    names = F.transform("_all", lambda c: c["vclass"])

    def entries(c: Column, i: Column) -> Column:
        name, own = c["vclass"], F.get(F.col("classes"), i)
        shown = F.when(name.isin(*ROLLUP_COLUMNS), F.concat(name, F.lit("_class"))).otherwise(name)
        speed = F.concat(name, F.lit("_s"))
        speed = F.when(F.array_contains(names, speed), F.concat(name, F.lit(" speed"))).otherwise(speed)
        return F.array(F.struct(shown.alias("key"), own["vehicles"].alias("value")),
                       F.struct(speed.alias("key"), own["speed"].alias("value")))

    values = F.map_from_entries(F.flatten(F.transform("_all", entries)))
    return _class_flows(readings).select(*ROLLUP_COLUMNS, values.alias("class_values"))


def traffic_class_rollup(readings: DataFrame) -> DataFrame:
    """Long form of the class columns: one row per group that has a classed row, per class."""
    # The outer form keeps Spark from testing the array, and so computing it, once more before.
    return _class_flows(readings).select(*KEYS, F.inline_outer("classes")).where("vclass is not null")


def road_daily_flow(readings: DataFrame) -> DataFrame:
    """Vehicles and number of readings per road and calendar day of ``begin``."""
    flow = valid_flow(readings)
    return (flow.groupBy("id", F.to_date("begin").alias("day"))
            .agg(F.coalesce(F.sum("w"), F.lit(0.0)).alias("vehicles"),
                 F.count(F.lit(1)).alias("readings")))


def class_share_by_interval(readings: DataFrame) -> DataFrame:
    """Each class's flow and share of the city-wide flow of each interval (null class included)."""
    per_class = (valid_flow(readings).groupBy("begin", "end", "vclass")
                 .agg(F.coalesce(F.sum("w"), F.lit(0.0)).alias("vehicles")))
    # After the aggregate an interval holds one row per class, so this window is small.
    total = F.sum("vehicles").over(Window.partitionBy("begin", "end"))
    return per_class.select("begin", "end", "vclass", "vehicles",
                            F.when(total != 0, F.col("vehicles") / total).alias("share"))


def approx_distinct_roads_per_interval(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct road ids reporting in each interval."""
    return (readings.where(F.col("begin").isNotNull() & F.col("end").isNotNull())
            .groupBy("begin", "end")
            .agg(F.approx_count_distinct("id", rsd).cast("double").alias("roads_estimate")))


def busiest_road_intervals(rollup: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` road intervals with the most vehicles (a top-k, planned as TakeOrderedAndProject)."""
    order = [F.col("vehicles").desc(), F.col("id").asc(), F.col("begin").asc(), F.col("end").asc()]
    top = rollup.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "id", "begin", "end", "vehicles", "speed")


def congestion_episodes(readings: DataFrame, slow: float = 0.5) -> DataFrame:
    """Unbroken runs of slow intervals per road: ``id, begin, end, intervals, lowest``.

    An interval is slow when the flow-weighted mean of its relative speeds is
    below ``slow``; a mean within 1e-9 of it isn't, so that rounding decides
    nothing.  Slow intervals that overlap or touch are one episode.  Readings
    without vehicles, relative speed or a positive length say nothing.
    """
    told = vehicle_flow(readings).where((F.col("w") > 0) & F.col("speedRelative").isNotNull() & (F.col("begin") < F.col("end")))
    means = told.groupBy(*KEYS).agg((F.sum(F.col("speedRelative") * F.col("w")) / F.sum("w")).alias("mean"))
    slow_ones = means.where(F.col("mean") < slow - 1e-9)
    # A road has one row per distinct interval here, however many readings it has.
    in_time = Window.partitionBy("id").orderBy("begin", "end")
    reached = F.max("end").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    starts = slow_ones.withColumn("starts", F.coalesce(F.col("begin") > reached, F.lit(True)).cast("int"))
    numbered = starts.withColumn("episode", F.sum("starts").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("id", "episode").agg(
        F.min("begin").alias("begin"), F.max("end").alias("end"), F.count(F.lit(1)).alias("intervals"),
        F.min("mean").alias("lowest")).drop("episode")
