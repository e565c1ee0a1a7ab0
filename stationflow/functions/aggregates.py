"""Aggregate expressions shared by the interval, horizon and snapshot jobs.

All are Spark built-ins that aggregate partially on the map side, so a hot
station costs one partial buffer per task, not one task for all its rows.

Means are taken from an exact sum: floating-point sums depend on the order
rows arrive in, which can flip a 2-decimal rounding tie or a Beaufort limit
between runs. Measures rarely carry more than six decimals, so each value is scaled to
a whole number of micro-units and summed as a BIGINT, in long arithmetic inside
generated code. What further decimals leave over is summed as a double; it is
exactly 0 for values without them. Sums up to 9.2e12 units fit; a larger one
raises rather than wrapping (ANSI mode).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE = 1_000_000

# Mean resultant length below which opposite bearings cancel and the mean
# bearing is undefined.
MIN_RESULTANT = 1e-9


def finite(x: Column) -> Column:
    """``x`` as a double; NULL for NaN and infinities, which measure nothing."""
    x = x.cast("double")
    return F.when(F.abs(x) < F.lit(float("inf")), x)


def scaled(x: Column) -> Column:
    """``x`` in whole micro-units, as a BIGINT."""
    return F.rint(finite(x) * F.lit(float(SCALE))).cast("long")


def exact_sum(x: Column) -> Column:
    """Sum of a double column, as a double (NULL when no values); see above for its exactness."""
    units = scaled(x)
    left_over = finite(x) - units.cast("double") / F.lit(float(SCALE))
    return F.sum(units).cast("double") / F.lit(float(SCALE)) + F.sum(left_over)


def exact_mean(x: Column) -> Column:
    """Order-independent mean of non-NULL values (NULL when none)."""
    return exact_sum(x) / F.count(finite(x))


def bearing_vector_sums(deg: Column) -> tuple[Column, Column, Column]:
    """Partial sums (sum sin, sum cos, count) of the unit vectors of bearings."""
    rad = F.radians(deg.cast("double"))
    return F.sum(F.sin(rad)), F.sum(F.cos(rad)), F.count(deg)


def circular_mean_from_sums(sy: Column, sx: Column, n: Column) -> Column:
    """Direction in [0, 360) of the vector sum; NULL if the mean length < 1e-9."""
    length = F.sqrt(sy * sy + sx * sx) / n
    angle = F.degrees(F.atan2(sy, sx))
    return F.when((n > 0) & (length >= F.lit(MIN_RESULTANT)), F.pmod(angle, F.lit(360.0)))


def circular_mean(deg: Column) -> Column:
    """Mean bearing of non-NULL values, averaged on the circle."""
    sy, sx, n = bearing_vector_sums(deg)
    return circular_mean_from_sums(sy, sx, n)


def any_true(flag: Column) -> Column:
    """True if any value is true, false if all non-NULL values are false, else NULL."""
    return F.bool_or(flag)


def most_frequent(x: Column) -> Column:
    """Most frequent non-NULL value, ties to the smallest value."""
    return F.mode(x, deterministic=True)
