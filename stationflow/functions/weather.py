"""Derived weather metrics as Spark column expressions.

Every function maps columns to a column with no UDF, so whole tables and
streams are enriched inside whole-stage codegen. Inputs are Celsius, percent
relative humidity and metres per second. NULL input, or input outside a
formula's domain, gives NULL rather than an error (ANSI mode stays on).

``compat=True`` reproduces the arithmetic of the station software whose
historic archive these jobs must be comparable with; the default is the
intended formula.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationflow.functions.units import celsius_to_fahrenheit, fahrenheit_to_celsius


# Magnus coefficients: a, and b in degrees Celsius. The compat b is the
# historic software's 237/7 (evidently meant as 237.7).
MAGNUS_A = 17.27
MAGNUS_B = 237.7
MAGNUS_B_COMPAT = 237 / 7

# Station height in metres added to the cloud base, and metres of cloud base
# per degree of spread between temperature and dew point.
DEFAULT_STATION_HEIGHT_M = 4.0
CLOUD_BASE_M_PER_DEGREE = 126.0

# Beaufort scale: lower limits in m/s of forces 1 to 12.
BEAUFORT_LIMITS = (0.5, 1.5, 3.3, 5.5, 7.9, 10.7, 13.8, 17.1, 20.7, 24.4, 28.4, 32.6)

# Sixteen compass points, clockwise from north.
COMPASS_POINTS = (
    "N", "NNE", "NE", "ENE", "E", "ESE", "SE", "SSE",
    "S", "SSW", "SW", "WSW", "W", "WNW", "NW", "NNW",
)

# Rothfusz regression for the heat index in Fahrenheit: c1 .. c9 for the terms
# 1, Tf, RH, Tf*RH, Tf^2, RH^2, Tf^2*RH, Tf*RH^2, Tf^2*RH^2.
ROTHFUSZ = (
    -42.379, 2.04901523, 10.14333127, -0.22475541, -6.83783e-3,
    -5.481717e-2, 1.22874e-3, 8.5282e-4, -1.99e-6,
)


def _null() -> Column:
    return F.lit(None).cast("double")


def _d(x: Column | float) -> Column:
    return (x if isinstance(x, Column) else F.lit(float(x))).cast("double")


def dew_point(t: Column, rh: Column, compat: bool = False) -> Column:
    """Magnus dew point in Celsius.

    g = a*T/(b + T) + ln(RH/100); dew point = b*g/(a - g). NULL when RH <= 0,
    T = -b or g = a. With ``compat`` b is 237/7.
    """
    a = F.lit(MAGNUS_A)
    b = F.lit(MAGNUS_B_COMPAT if compat else MAGNUS_B)
    t, rh = _d(t), _d(rh)
    g = F.try_divide(a * t, b + t) + F.ln(F.when(rh > 0, rh / F.lit(100.0)))
    dp = F.try_divide(b * g, a - g)
    return F.when((rh > 0) & (t != -b) & (g != a), dp).otherwise(_null())


def cloud_base(t: Column, dp: Column, height_m: Column | float = DEFAULT_STATION_HEIGHT_M) -> Column:
    """Cloud base in metres above sea level: (T - dew point)*126 + station height."""
    return (_d(t) - _d(dp)) * F.lit(CLOUD_BASE_M_PER_DEGREE) + _d(height_m)


def wind_chill(v: Column, t: Column, compat: bool = False) -> Column:
    """Wind chill in Celsius from mean wind in m/s, with no validity range.

    k = v*3.6 km/h (``compat``: v/3.6); 13.12 + 0.6215*T - 11.37*k^0.16 +
    0.3965*T*k^0.16. NULL for negative speeds.
    """
    v, t = _d(v), _d(t)
    k = v / F.lit(3.6) if compat else v * F.lit(3.6)
    kp = F.pow(F.when(v >= 0, k), F.lit(0.16))
    wc = F.lit(13.12) + F.lit(0.6215) * t - F.lit(11.37) * kp + F.lit(0.3965) * t * kp
    return F.when(v >= 0, wc).otherwise(_null())


def heat_index_f(tf: Column, rh: Column) -> Column:
    """Heat index in Fahrenheit from Fahrenheit temperature and humidity."""
    tf, rh = _d(tf), _d(rh)
    simple = F.lit(0.5) * (tf + F.lit(61.0) + (tf - F.lit(68.0)) * F.lit(1.2) + rh * F.lit(0.094))
    c = [F.lit(x) for x in ROTHFUSZ]
    tf2, rh2 = tf * tf, rh * rh
    regression = (
        c[0] + c[1] * tf + c[2] * rh + c[3] * tf * rh + c[4] * tf2 + c[5] * rh2
        + c[6] * tf2 * rh + c[7] * tf * rh2 + c[8] * tf2 * rh2
    )
    return F.when(simple >= F.lit(80.0), regression).otherwise(simple)


def heat_index(t: Column, rh: Column) -> Column:
    """Heat index in Celsius: the simple formula, or Rothfusz when it reaches 80 F."""
    return fahrenheit_to_celsius(heat_index_f(celsius_to_fahrenheit(t), rh))


def feels_like(t: Column, rh: Column, v: Column, compat: bool = False) -> Column:
    """Felt temperature in Celsius.

    Wind chill when Tf <= 50 and v > 3, the heat index when Tf >= 80, else T.
    ``compat`` converts the cold and hot results from Fahrenheit to Celsius a
    second time, as the historic software did. NULL if any input is.
    """
    known = t.isNotNull() & rh.isNotNull() & v.isNotNull()
    t, v = _d(t), _d(v)
    tf = celsius_to_fahrenheit(t)
    cold = (tf <= F.lit(50.0)) & (v > F.lit(3.0))
    hot = tf >= F.lit(80.0)
    wc = wind_chill(v, t, compat=compat)
    hi = heat_index(t, rh)
    if compat:
        wc, hi = fahrenheit_to_celsius(wc), fahrenheit_to_celsius(hi)
    return F.when(known, F.when(cold, wc).when(hot, hi).otherwise(t))


def beaufort(v: Column) -> Column:
    """Beaufort force 0-12: the number of scale limits at or below ``v`` (m/s)."""
    v = _d(v)
    force = sum((F.when(v >= F.lit(limit), 1).otherwise(0) for limit in BEAUFORT_LIMITS), F.lit(0))
    return F.when(v.isNull() | F.isnan(v), F.lit(None).cast("int")).otherwise(force.cast("int"))


def cardinal(deg: Column) -> Column:
    """16-point compass name of a bearing: index floor((d + 11.25)/22.5) mod 16.

    The bearing is first rounded to 6 decimals, so a mean of compass steps that
    lands on a sector boundary (11.25, 33.75, ...) stays on it instead of
    falling a few ulps short.
    """
    d = _d(deg)
    snapped = F.round(d, 6)
    idx = F.pmod(F.floor((snapped + F.lit(11.25)) / F.lit(22.5)), F.lit(16)).cast("int")
    points = F.array(*[F.lit(p) for p in COMPASS_POINTS])
    return F.when(d.isNull() | F.isnan(d), F.lit(None).cast("string")).otherwise(
        F.element_at(points, idx + F.lit(1))
    )
