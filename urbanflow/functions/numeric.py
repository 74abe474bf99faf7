"""Measure cleaning: NaN and infinities never reach a sum, a range or a JSON file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, MapType, StructType

_INF = float("inf")
NUMBER_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def finite_or_null(c: Column | str) -> Column:
    """``c`` when it is a finite number, else null.

    Spark orders NaN above every number, so ``abs(c) < inf`` is false for NaN
    and for both infinities, and null for null.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.abs(c) < F.lit(_INF), c)


def is_finite(c: Column | str) -> Column:
    """True only for a non-null finite number."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.abs(c) < F.lit(_INF), F.lit(False))


def to_double(c: Column | str) -> Column:
    """Read text or numbers as a finite double; unparseable values become null."""
    c = F.col(c) if isinstance(c, str) else c
    # Spark's cast also takes a number with a type letter, such as 55d.
    return finite_or_null(F.when(c.cast("string").rlike(NUMBER_TEXT), c.try_cast("double")))


def _scrub_value(c: Column, dtype) -> Column:
    if isinstance(dtype, (DoubleType, FloatType)):
        return finite_or_null(c)
    if isinstance(dtype, StructType):
        if not _has_floats(dtype):
            return c
        return F.when(c.isNotNull(), F.struct(*[
            _scrub_value(c[f.name], f.dataType).alias(f.name) for f in dtype.fields]))
    if isinstance(dtype, ArrayType) and _has_floats(dtype.elementType):
        return F.transform(c, lambda x: _scrub_value(x, dtype.elementType))
    if isinstance(dtype, MapType) and _has_floats(dtype.valueType):
        return F.transform_values(c, lambda _, v: _scrub_value(v, dtype.valueType))
    return c


def _has_floats(dtype) -> bool:
    if isinstance(dtype, (DoubleType, FloatType)):
        return True
    if isinstance(dtype, StructType):
        return any(_has_floats(f.dataType) for f in dtype.fields)
    if isinstance(dtype, ArrayType):
        return _has_floats(dtype.elementType)
    if isinstance(dtype, MapType):
        return _has_floats(dtype.valueType)
    return False


def scrub_non_finite(df: DataFrame) -> DataFrame:
    """Every NaN and infinity in ``df`` becomes null, at any depth (structs, arrays, map values).

    Driven by the schema, so it is one projection of built-in expressions;
    columns without floating-point values pass through untouched.
    """
    return df.select(*[
        _scrub_value(F.col(f"`{f.name}`"), f.dataType).alias(f.name) if _has_floats(f.dataType)
        else F.col(f"`{f.name}`") for f in df.schema.fields])
