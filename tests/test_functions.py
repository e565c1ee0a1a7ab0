"""Golden values of the formulas, unit conversions, lookups and rounding."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from stationflow.functions import units as U
from stationflow.functions import weather as W
from stationflow.functions.rounding import r0, r2, r4, round_measure
from stationflow.functions.timefmt import iso_time_micros, log_time, parse_event_time, text_time, tick_seconds

# (T, RH, v): dew point compat/default, wind chill compat/default, heat index,
# feels like compat/default, cloud base compat/default (station height 4 m).
GOLDEN = [
    (20, 50, 2, 16.77, 9.25, 22.42, 20.83, 19.36, 20.00, 20.00, 411.25, 1357.96),
    (0, 80, 5, -0.43, -3.03, 1.14, -4.94, -1.86, -17.15, -4.94, 58.42, 386.05),
    (-10, 60, 10, -10.49, -16.27, -11.15, -20.30, -13.38, -23.97, -20.30, 65.37, 794.52),
    (10, 100, 3, 10.00, 10.00, 12.14, 8.50, 9.67, 10.00, 10.00, 4.00, 4.00),
    (30, 70, 1, 27.61, 23.91, 32.19, 32.41, 35.04, 1.69, 35.04, 305.66, 770.71),
    (35, 40, 0, 28.29, 19.35, 34.87, 34.87, 37.22, 2.90, 37.22, 849.00, 1975.47),
]


def one(spark, expr, schema="x double", value=None):
    df = spark.createDataFrame([(value,)], schema)
    return df.select(expr.alias("r")).first()["r"]


@pytest.fixture(scope="module")
def golden(spark):
    df = spark.createDataFrame([tuple(float(x) for x in g[:3]) for g in GOLDEN], "t double, rh double, v double")
    t, rh, v = F.col("t"), F.col("rh"), F.col("v")
    dp_c = W.dew_point(t, rh, compat=True)
    out = df.select(
        r2(dp_c).alias("dp_c"), r2(W.dew_point(t, rh)).alias("dp"),
        r2(W.wind_chill(v, t, compat=True)).alias("wc_c"), r2(W.wind_chill(v, t)).alias("wc"),
        r2(W.heat_index(t, rh)).alias("hi"),
        r2(W.feels_like(t, rh, v, compat=True)).alias("fl_c"), r2(W.feels_like(t, rh, v)).alias("fl"),
        r2(W.cloud_base(r0(t), dp_c)).alias("cb_c"), r2(W.cloud_base(t, W.dew_point(t, rh))).alias("cb"),
    )
    return out.collect()


@pytest.mark.parametrize("i", range(len(GOLDEN)))
def test_golden_formulas(golden, i):
    expected = GOLDEN[i][3:]
    got = golden[i]
    assert tuple(got) == pytest.approx(expected, abs=0.005001)


def test_heat_index_unrounded_matches_regression(spark):
    tf, rh = 86.0, 70.0
    c = W.ROTHFUSZ
    terms = [c[0], c[1] * tf, c[2] * rh, c[3] * tf * rh, c[4] * tf**2, c[5] * rh**2,
             c[6] * tf**2 * rh, c[7] * tf * rh**2, c[8] * tf**2 * rh**2]
    expected = (math.fsum(terms) - 32) * 5 / 9
    got = one(spark, W.heat_index(F.lit(30.0), F.lit(70.0)))
    assert got == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize("v,force", [(0.49, 0), (0.5, 1), (1.5, 2), (3.3, 3), (32.59, 11), (32.6, 12), (None, None)])
def test_beaufort_limits(spark, v, force):
    assert one(spark, W.beaufort(F.col("x")), value=v) == force


@pytest.mark.parametrize("deg,point", [
    (11.24, "N"), (11.25, "NNE"), (180.0, "S"), (348.74, "NNW"), (348.75, "N"), (360.0, "N"), (None, None),
])
def test_compass_points(spark, deg, point):
    assert one(spark, W.cardinal(F.col("x")), value=deg) == point


@pytest.mark.parametrize("x,n,expected", [
    (2.675, 2, 2.67), (0.125, 2, 0.12), (0.375, 2, 0.38), (-0.001, 2, 0.0), (2.5, 0, 2.0), (3.5, 0, 4.0),
    (1.00005, 4, round(1.00005, 4)), (float("nan"), 2, None), (float("inf"), 2, None), (None, 2, None),
])
def test_rounding_of_exact_binary_value(spark, x, n, expected):
    got = one(spark, {0: r0, 2: r2, 4: r4}[n](F.col("x")), value=x)
    assert got == expected
    if got == 0.0:
        assert math.copysign(1.0, got) == 1.0


def test_rounding_agrees_with_python_on_many_values(spark):
    import random

    rnd = random.Random(7)
    values = [round(rnd.uniform(-500, 500), 3) for _ in range(5000)] + [rnd.uniform(-1e5, 1e5) for _ in range(5000)]
    rows = spark.createDataFrame([(v,) for v in values], "x double").select("x", r2(F.col("x")).alias("r")).collect()
    assert all(row.r == round(row.x, 2) + 0.0 for row in rows)


def test_domain_edges_give_null(spark):
    assert one(spark, W.dew_point(F.lit(20.0), F.col("x")), value=0.0) is None
    assert one(spark, W.dew_point(F.lit(20.0), F.col("x")), value=-5.0) is None
    assert one(spark, W.dew_point(F.col("x"), F.lit(50.0)), value=-237.7) is None
    assert one(spark, W.wind_chill(F.col("x"), F.lit(5.0)), value=-1.0) is None
    assert one(spark, W.wind_chill(F.col("x"), F.lit(5.0)), value=0.0) == pytest.approx(13.12 + 0.6215 * 5)
    assert one(spark, W.heat_index(F.col("x"), F.lit(50.0)), value=None) is None


def test_dew_point_at_saturation_is_temperature(spark):
    assert one(spark, W.dew_point(F.col("x"), F.lit(100.0)), value=12.3) == pytest.approx(12.3, abs=1e-9)


def test_measures_round_like_everything_else(spark):
    values = [n / 64 for n in range(-300, 300)] + [n / 1000 for n in range(-3000, 3000, 5)] + [float("nan"), float("inf"), -0.0, 1e15 / 7, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for n, slow in ((2, r2), (4, r4)):
        assert df.where(~round_measure(F.col("x"), n).eqNullSafe(slow(F.col("x")))).count() == 0


def test_unit_conversions_round_trip(spark):
    assert one(spark, U.fahrenheit_to_celsius(U.celsius_to_fahrenheit(F.col("x"))), value=21.7) == pytest.approx(21.7)
    assert one(spark, U.celsius_to_kelvin(F.col("x")), value=0.0) == pytest.approx(273.15)
    assert one(spark, U.ms_to_mph(F.col("x")), value=1.0) == pytest.approx(2.2369362920544025)
    assert one(spark, U.mm_to_inch(F.col("x")), value=25.4) == pytest.approx(25.4 * 0.0393700787)


@pytest.mark.parametrize("text,expected", [
    ("2025-09-24T00:07:42", "2025-09-24 00:07:42"),
    ("2025-09-24T00:07:42Z", "2025-09-24 00:07:42"),
    ("2025-09-24T02:07:42+02:00", "2025-09-24 00:07:42"),
    ("2025-09-24T00:07:42.999", "2025-09-24 00:07:42"),
    ("2025-09-24", None),
    ("yesterday", None),
    (None, None),
])
def test_event_time_parsing(spark, text, expected):
    got = one(spark, F.date_format(parse_event_time(F.col("x")), "yyyy-MM-dd HH:mm:ss"), "x string", text)
    assert got == expected


def test_ticks_close_their_interval(spark):
    df = spark.createDataFrame([(900,), (901,), (1799,), (1800,), (0,)], "s long")
    got = [r[0] for r in df.select(tick_seconds(F.col("s"), 900)).collect()]
    assert got == [900, 1800, 1800, 1800, 0]


def test_time_formats(spark):
    df = spark.createDataFrame([("2025-09-24 00:15:00",), ("2025-09-24 00:15:00.123400",)], "x string")
    rows = df.select(
        text_time(F.to_timestamp("x")).alias("a"), iso_time_micros(F.to_timestamp("x")).alias("b"),
        log_time(F.to_timestamp("x")).alias("c"),
    ).collect()
    assert rows[0] == ("2025-09-24 00:15:00", "2025-09-24T00:15:00.000000", "2025-09-24 00:15:00")
    assert rows[1].c == "2025-09-24 00:15:00.123400"


def test_sums_keep_decimals_beyond_the_sixth(spark):
    from stationflow.functions.aggregates import exact_mean, exact_sum

    rows = spark.createDataFrame([(0.1234567,), (0.0000004,), (None,), (float("nan"),)], "x double")
    total, mean = rows.agg(exact_sum(F.col("x")), exact_mean(F.col("x"))).first()
    assert abs(total - 0.1234571) < 1e-15 and abs(mean - 0.06172855) < 1e-15
