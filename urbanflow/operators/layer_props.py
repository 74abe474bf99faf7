"""Property bags of exported map features (a JSON object per feature).

Properties are parsed with ``from_json`` into ``map<string, variant>``, which
keeps each value's JSON type (number, boolean, text, null, list, object) and
reads the non-standard tokens NaN and Infinity as numbers.  Lines whose
properties do not parse are skipped.
"""

from __future__ import annotations

import json
import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from urbanflow.functions.numeric import finite_or_null

# Property names that describe the feature rather than a map variable.
NON_VARIABLES = ("id", "begin", "end", "start")
_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "BOOLEAN")


def parsed_props(df: DataFrame, props: str = "props") -> DataFrame:
    """Add ``_props`` (``map<string, variant>``), null when the text does not parse."""
    return df.withColumn("_props", F.from_json(F.col(props), "map<string,variant>",
                                               {"allowNonNumericNumbers": "true"}))


def _is_numeric(v: Column) -> Column:
    t = F.schema_of_variant(v)
    return t.isin(*_NUMERIC_TYPES) | t.startswith("DECIMAL")


def numeric_entries(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per (feature, numeric or boolean property): keys, ``variable``, ``value`` (double).

    ``value`` is null for NaN and infinities; booleans are 1 and 0.  Text that
    goes on after the object's last brace does not parse.  Of a name given twice in
    one feature the last value counts.
    """
    names, entries = F.map_keys("_props"), F.map_entries("_props")
    last_of_each = F.filter(entries, lambda e, i: ~F.array_contains(
        F.slice(names, i + 2, F.size(names)), e["key"]))
    exploded = (parsed_props(df.where(F.col("props").rlike(r"\}\s*\z"))).where(F.col("_props").isNotNull())
                .select(*keys, F.explode(F.when(F.size(F.array_distinct(names)) < F.size(names), last_of_each)
                                         .otherwise(entries)).alias("_e"))
                .select(*keys, F.col("_e.key").alias("variable"), F.col("_e.value").alias("_v")))
    numeric = exploded.where(~F.col("variable").isin(*NON_VARIABLES) & _is_numeric(F.col("_v")))
    is_bool = F.schema_of_variant(F.col("_v")) == "BOOLEAN"
    value = F.when(is_bool, F.try_variant_get("_v", "$", "boolean").cast("double")).otherwise(
        F.try_variant_get("_v", "$", "double"))
    return numeric.select(*keys, "variable", finite_or_null(value).alias("value"))


def numeric_variables(df: DataFrame) -> DataFrame:
    """Numeric (or boolean) property names and how many features hold one, ordered by name."""
    entries = numeric_entries(df, [])
    return (entries.groupBy("variable").agg(F.count(F.lit(1)).alias("features"))
            .orderBy("variable"))


def property_ranges(all_features: DataFrame, kept_features: DataFrame) -> DataFrame:
    """Min and max of every numeric variable over ``kept_features`` (null when none)."""
    variables = numeric_entries(all_features, []).select("variable").distinct()
    ranges = (numeric_entries(kept_features, []).groupBy("variable")
              .agg(F.min("value").alias("min"), F.max("value").alias("max")))
    return variables.join(ranges, "variable", "left").select("variable", "min", "max")


def _scrub(value):
    """(cleaned value, whether a NaN or infinity was replaced) for one parsed JSON value."""
    if isinstance(value, float) and (math.isnan(value) or math.isinf(value)):
        return None, True
    if isinstance(value, list):
        out, hit = [], False
        for item in value:
            clean, h = _scrub(item)
            out.append(clean)
            hit = hit or h
        return out, hit
    if isinstance(value, dict):
        out, hit = {}, False
        for k, item in value.items():
            clean, h = _scrub(item)
            out[k] = clean
            hit = hit or h
        return out, hit
    return value, False


def scrub_props_text(text: str | None):
    """(property names holding NaN/infinity at any depth, cleaned JSON text) or None."""
    if text is None:
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    clean, scrubbed = {}, []
    for k, v in obj.items():
        c, hit = _scrub(v)
        clean[k] = c
        if hit:
            scrubbed.append(k)
    cleaned = json.dumps(clean, ensure_ascii=False, allow_nan=False)
    try:
        cleaned.encode()
        return sorted(set(scrubbed)), cleaned
    except UnicodeEncodeError:  # half of a surrogate pair can only be written as an escape
        names = {k.encode("utf-8", "replace").decode() for k in scrubbed}
        return sorted(names), json.dumps(clean, allow_nan=False)


# Functions of this module run inside Spark tasks; ship them by value so the
# tasks do not need the package installed on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SCRUBBED = StructType([StructField("scrubbed", ArrayType(StringType())),
                        StructField("props_clean", StringType())])


@F.pandas_udf(_SCRUBBED)
def _scrub_udf(texts: pd.Series) -> pd.DataFrame:
    rows = [scrub_props_text(t) for t in texts]
    return pd.DataFrame({"scrubbed": [r[0] if r else None for r in rows],
                         "props_clean": [r[1] if r else None for r in rows]})


def scrub_properties(df: DataFrame, keys: list[str], props: str = "props") -> DataFrame:
    """Per feature whose props parse: scrubbed property names and props without NaN/infinity.

    The walk over arbitrarily nested JSON runs in an Arrow-batched Python
    function; it is per-row work with no shuffle.
    """
    out = df.select(*keys, _scrub_udf(F.col(props)).alias("_s"))
    return (out.where(F.col("_s.props_clean").isNotNull())
            .select(*keys, F.col("_s.scrubbed").alias("scrubbed"),
                    F.col("_s.props_clean").alias("props_clean")))
