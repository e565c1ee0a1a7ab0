"""Unit conversions used by the archive and the weather-network payloads.

All are plain column arithmetic on doubles, NULL in, NULL out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Conversion factors the published payloads are defined with:
# metres per second to miles per hour, to kilometres per hour and to knots,
# millimetres to inches, metres to feet.
MS_TO_MPH = 2.2369362920544025
MS_TO_KMH = 3.6
MS_TO_KNOTS = 1.943844
MM_TO_INCH = 0.0393700787
M_TO_FEET = 3.281
KELVIN_OFFSET = 273.15


def _d(x: Column | float) -> Column:
    return (x if isinstance(x, Column) else F.lit(x)).cast("double")


def celsius_to_fahrenheit(t: Column) -> Column:
    return F.lit(9.0) / F.lit(5.0) * _d(t) + F.lit(32.0)


def fahrenheit_to_celsius(tf: Column) -> Column:
    return (_d(tf) - F.lit(32.0)) * F.lit(5.0) / F.lit(9.0)


def celsius_to_kelvin(t: Column) -> Column:
    return _d(t) + F.lit(KELVIN_OFFSET)


def ms_to_mph(v: Column) -> Column:
    return _d(v) * F.lit(MS_TO_MPH)


def ms_to_kmh(v: Column) -> Column:
    return _d(v) * F.lit(MS_TO_KMH)


def ms_to_knots(v: Column) -> Column:
    return _d(v) * F.lit(MS_TO_KNOTS)


def mm_to_inch(mm: Column) -> Column:
    return _d(mm) * F.lit(MM_TO_INCH)


def metres_to_feet(m: Column) -> Column:
    return _d(m) * F.lit(M_TO_FEET)
