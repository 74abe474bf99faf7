"""Hourly building noise readings: validation, time parsing, dedupe and building attributes.

Readings arrive as text from several loggers.  Each interval bound is parsed
on its own as ISO-8601 and converted to UTC; rows lacking a bound are
quarantined.  Re-deliveries of a (building, interval) keep the reading with
the greatest delivery number ``seq``.  Readings are matched to buildings by
exact key text, so ``"12.0"`` and ``" 12"`` are not building 12.

The dedupe is a ``groupBy().agg(max_by(...))``, which combines map-side, so a
building or interval with many re-deliveries never gathers its rows into
one task.  Null keys skip the building join altogether: a join would send
them all to one partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanflow.functions.times import format_iso_seconds, parse_utc_instant
from urbanflow.functions.wkb import decode_wkb
from urbanflow.operators.ordering import latest_by
from urbanflow.operators.parallel import keep_where

NOISE_MEASURES = ["Lden", "LAeq"]
LAYER_COLUMNS = ["PK", "begin", "end", "Lden", "LAeq", "HEIGHT", "POP", "has_geometry"]


def nan_to_null(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def select_measures(df: DataFrame, key: str = "PK", begin: str = "begin", end: str = "end",
                    measures: list[str] | None = None, extra: list[str] | None = None) -> DataFrame:
    """Project key, begin, end and the measures in that order; fail naming absent columns.

    Names are matched exactly (case-sensitive).  ``extra`` columns, such as the
    delivery order, are kept after the measures.
    """
    measures = list(NOISE_MEASURES if measures is None else measures)
    wanted = [key, begin, end, *measures, *(extra or [])]
    present = set(df.columns)
    missing = [c for c in dict.fromkeys(wanted) if c not in present]
    if missing:
        raise ValueError(f"noise source lacks columns {missing}; received columns {df.columns}")
    return df.select(*[F.col(f"`{c}`") for c in wanted])


def parse_times(df: DataFrame, begin: str = "begin", end: str = "end") -> DataFrame:
    """Replace the begin/end text with UTC instants (null when unreadable)."""
    return df.withColumns({begin: parse_utc_instant(begin), end: parse_utc_instant(end)})


def rejected_rows(df: DataFrame, key: str = "PK", begin: str = "begin", end: str = "end",
                  order_col: str = "seq") -> DataFrame:
    """Readings whose parsed begin or end is null, with the stored text and the reason."""
    b, e = parse_utc_instant(begin), parse_utc_instant(end)
    flagged = df.select(
        F.col(order_col), F.col(key),
        F.col(begin).alias("begin_text"), F.col(end).alias("end_text"),
        b.isNull().alias("_nb"), e.isNull().alias("_ne"))
    reason = (F.when(F.col("_nb") & F.col("_ne"), F.lit("both"))
              .when(F.col("_nb"), F.lit("begin")).otherwise(F.lit("end")))
    return (flagged.where(F.col("_nb") | F.col("_ne"))
            .select(order_col, key, "begin_text", "end_text", reason.alias("reason")))


def valid_readings(df: DataFrame, begin: str = "begin", end: str = "end") -> DataFrame:
    """Parsed readings that have both bounds (repeats kept)."""
    parsed = parse_times(df, begin, end)
    return keep_where(parsed, lambda r: r[begin].isNotNull() & r[end].isNotNull())


def dedupe_keep_last(df: DataFrame, keys: list[str], order_col: str = "seq") -> DataFrame:
    """One row per key: the whole row with the greatest ``order_col`` (its nulls kept)."""
    return latest_by(df, keys, order_col)


def building_attributes(buildings: DataFrame, key: str = "PK", with_shape: bool = False) -> DataFrame:
    """One row per building key text: HEIGHT, POP (NaN as null) and whether its shape decodes.

    Among copies of a key the one with the greatest HEIGHT, then POP, wins
    (nulls lowest); the shape flag breaks remaining ties.  With ``with_shape``
    the chosen copy's decoded shape (``geometry_type``, ``parts`` in the
    source CRS) is carried for writers that publish shapes; otherwise the
    polygons are left out of the aggregate, which then moves and compares
    only three small fields per building.
    """
    decoded = decode_wkb("geometry")
    fields = [nan_to_null("HEIGHT").alias("HEIGHT"), nan_to_null("POP").alias("POP"),
              decoded["valid"].alias("has_geometry")]
    if with_shape:
        fields += [decoded["geometry_type"].alias("geometry_type"), decoded["parts"].alias("parts")]
    rows = buildings.select(F.col(key).cast("string").alias("_key"), F.struct(*fields).alias("_b"))
    return (rows.where(F.col("_key").isNotNull()).groupBy("_key").agg(F.max("_b").alias("_b"))
            .select("_key", "_b.*"))


def attach_buildings(readings: DataFrame, attributes: DataFrame, key: str = "PK",
                     carry: list[str] | None = None) -> DataFrame:
    """Every reading with its building's HEIGHT, POP and shape flag; unknown buildings give nulls.

    ``attributes`` has one row per key text (``building_attributes``).  Adds
    ``building_found``, true when the key matched a building, and any
    ``carry`` columns of the attributes (null without a building).
    """
    carry = list(carry or [])
    attrs = attributes.select(
        F.col("_key"), "HEIGHT", "POP", *carry,
        F.col("has_geometry").alias("_has_geometry"), F.lit(True).alias("building_found"))
    keyed = readings.where(F.col(key).isNotNull())
    matched = keyed.join(attrs, keyed[key] == attrs["_key"], "left").drop("_key")
    fields = {f.name: f.dataType for f in attributes.schema.fields}
    unkeyed = readings.where(F.col(key).isNull()).withColumns({
        "HEIGHT": F.lit(None).cast("double"), "POP": F.lit(None).cast("double"),
        **{c: F.lit(None).cast(fields[c]) for c in carry},
        "_has_geometry": F.lit(None).cast("boolean"),
        "building_found": F.lit(None).cast("boolean")})
    both = matched.unionByName(unkeyed)
    return both.withColumns({
        "has_geometry": F.coalesce(F.col("_has_geometry"), F.lit(False)),
        "building_found": F.coalesce(F.col("building_found"), F.lit(False)),
    }).drop("_has_geometry")


def noise_layer(noise: DataFrame, attributes: DataFrame, key: str = "PK", begin: str = "begin",
                end: str = "end", measures: list[str] | None = None,
                order_col: str = "seq", check_nonempty: bool = True,
                carry: list[str] | None = None) -> DataFrame:
    """The published noise layer: one row per (key, begin, end) with building attributes.

    Steps: check and project the columns, parse both bounds to UTC, drop rows
    lacking one (failing if none remain), keep the latest delivery per key and
    interval, turn NaN measures into nulls and attach the buildings.  The
    result also carries ``building_found`` for jobs that need matched rows only.
    """
    measures = list(NOISE_MEASURES if measures is None else measures)
    selected = select_measures(noise, key, begin, end, measures, extra=[order_col])
    kept = valid_readings(selected, begin, end)
    if check_nonempty and kept.isEmpty():
        raise ValueError("no noise reading has both a readable begin and end")
    latest = dedupe_keep_last(kept, [key, begin, end], order_col)
    cleaned = latest.withColumns({m: nan_to_null(F.col(f"`{m}`")) for m in measures})
    attached = attach_buildings(cleaned, attributes, key, carry)
    return attached.select(key, begin, end, *measures, "HEIGHT", "POP", "has_geometry",
                           "building_found", *(carry or []))


def noise_summary(layer: DataFrame, key: str = "PK", begin: str = "begin", end: str = "end") -> DataFrame:
    """Distinct keys (unmatched ones too) and the time span of a noise layer."""
    return layer.agg(F.count_distinct(key).alias("distinct_keys"),
                     F.min(begin).alias("min_begin"), F.max(end).alias("max_end"))


def population_exposure(layer: DataFrame, threshold: float = 55.0) -> DataFrame:
    """Per interval: matched readings, buildings at or above ``threshold`` and their residents."""
    rows = layer.where(F.col("building_found") & F.col("Lden").isNotNull())
    loud = F.col("Lden") >= F.lit(threshold)
    return rows.groupBy("begin", "end").agg(
        F.count(F.lit(1)).alias("measured"),
        F.count(F.when(loud, F.lit(1))).alias("exposed_buildings"),
        F.coalesce(F.sum(F.when(loud, F.coalesce(F.col("POP"), F.lit(0.0)))), F.lit(0.0))
        .alias("exposed_population"))


def unmatched_keys(readings: DataFrame, buildings: DataFrame, key: str = "PK") -> DataFrame:
    """Reading keys that match no building as text, with a cleaned form and whether it matches."""
    building_keys = buildings.select(F.col("PK").cast("string").alias("_bk")).distinct()
    counts = (readings.where(F.col(key).isNotNull()).groupBy(key)
              .agg(F.count(F.lit(1)).alias("readings")))
    unmatched = counts.join(building_keys, counts[key] == building_keys["_bk"], "left_anti")
    trimmed = F.regexp_replace(F.col(key), r"^\s+|\s+$", "")
    stripped = F.regexp_replace(trimmed, r"\.0$", "")
    cleaned = F.when(stripped.rlike(r"^[0-9]+$"), stripped)
    with_clean = unmatched.withColumn("cleaned", cleaned)
    hits = building_keys.withColumnRenamed("_bk", "_hit")
    joined = with_clean.join(hits, with_clean["cleaned"] == hits["_hit"], "left")
    return joined.select(key, "readings", "cleaned",
                         F.col("_hit").isNotNull().alias("cleaned_matches"))


def with_iso_text(layer: DataFrame, begin: str = "begin", end: str = "end") -> DataFrame:
    """Add whole-second UTC ISO text of the bounds (``begin_text``, ``end_text``)."""
    return layer.withColumns({
        "begin_text": format_iso_seconds(begin, utc_instant=True),
        "end_text": format_iso_seconds(end, utc_instant=True),
    })
