"""Map styling as column expressions: the green-yellow-red ramp the traffic map draws."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from urbanflow.functions.numeric import is_finite

# Colour of a value that cannot be placed on the scale (RGBA).
NO_DATA_RGBA = (200, 200, 200, 120)
# Opacity of every placed value.
RAMP_ALPHA = 220
# Added to the scale width so the top of the range stays just below 1.
RAMP_EPSILON = 1e-9


def _round_half_up(x: Column) -> Column:
    return F.floor(x + F.lit(0.5)).cast("int")


def color_ramp(v: Column, lo: Column, hi: Column) -> Column:
    """``struct<r, g, b, a>`` for ``v`` min-max scaled over [lo, hi].

    Grey when v, lo or hi is null or not finite, or hi <= lo.  Otherwise
    t = clamp((v - lo) / (hi - lo + 1e-9), 0, 1); below 0.5 red rises
    (2t x 255) with green at 255, from 0.5 green falls ((1 - 2(t - 0.5)) x 255)
    with red at 255; r and g are rounded half up.
    """
    bad = ~is_finite(v) | ~is_finite(lo) | ~is_finite(hi) | (hi <= lo)
    t = (v - lo) / (hi - lo + F.lit(RAMP_EPSILON))
    t = F.when(t < 0, F.lit(0.0)).when(t > 1, F.lit(1.0)).otherwise(t)
    low_half = t < 0.5
    red = F.when(low_half, F.lit(2.0) * t * F.lit(255.0)).otherwise(F.lit(255.0))
    green = F.when(low_half, F.lit(255.0)).otherwise(
        (F.lit(1.0) - F.lit(2.0) * (t - F.lit(0.5))) * F.lit(255.0))
    grey_r, grey_g, grey_b, grey_a = NO_DATA_RGBA
    return F.struct(
        F.when(bad, F.lit(grey_r)).otherwise(_round_half_up(red)).cast("int").alias("r"),
        F.when(bad, F.lit(grey_g)).otherwise(_round_half_up(green)).cast("int").alias("g"),
        F.when(bad, F.lit(grey_b)).otherwise(F.lit(0)).cast("int").alias("b"),
        F.when(bad, F.lit(grey_a)).otherwise(F.lit(RAMP_ALPHA)).cast("int").alias("a"))
