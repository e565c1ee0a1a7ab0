"""Per-reading enrichment: unit conversions and derived weather metrics.

Each job adds columns to every reading with one projection of built-in
expressions: no shuffle, no UDF, one pass inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions import units as U
from stationflow.functions import weather as W
from stationflow.functions.rounding import r0, r2, r4


def _t() -> Column:
    return F.col("temperature_c")


def _rh() -> Column:
    return F.col("humidity")


def _avg() -> Column:
    return F.col("wind_speed_avg_ms")


def _gust() -> Column:
    return F.col("wind_speed_max_ms")


def convert_temperature(readings: DataFrame) -> DataFrame:
    return readings.select(
        "reading_id",
        U.celsius_to_fahrenheit(_t()).alias("temperature_f"),
        U.celsius_to_kelvin(_t()).alias("temperature_k"),
    )


def convert_wind_speed(readings: DataFrame) -> DataFrame:
    return readings.select(
        "reading_id",
        U.ms_to_mph(_avg()).alias("avg_mph"), U.ms_to_kmh(_avg()).alias("avg_kmh"), U.ms_to_knots(_avg()).alias("avg_knots"),
        U.ms_to_mph(_gust()).alias("max_mph"), U.ms_to_kmh(_gust()).alias("max_kmh"), U.ms_to_knots(_gust()).alias("max_knots"),
    )


def convert_length(readings: DataFrame) -> DataFrame:
    return readings.select(
        "reading_id",
        U.mm_to_inch(F.col("rainfall_mm")).alias("rainfall_inch"),
        U.mm_to_inch(F.col("rainfall_mm_accumulated_since_boot")).alias("rainfall_inch_accumulated_since_boot"),
    )


def beaufort(readings: DataFrame) -> DataFrame:
    return readings.select("reading_id", W.beaufort(_avg()).alias("avg_bft"), W.beaufort(_gust()).alias("max_bft"))


def cardinal_direction(readings: DataFrame) -> DataFrame:
    return readings.select("reading_id", W.cardinal(F.col("wind_direction_degrees")).alias("wind_direction_cardinal"))


def dew_point(readings: DataFrame, compat: bool = False) -> DataFrame:
    return readings.select("reading_id", W.dew_point(_t(), _rh(), compat=compat).alias("dew_point_c"))


def cloud_base(readings: DataFrame, compat: bool = False, height_m: float = W.DEFAULT_STATION_HEIGHT_M) -> DataFrame:
    """Cloud base in metres and feet.

    ``compat`` starts from the whole-degree temperature and the compat dew point
    of the unrounded temperature, and rounds the feet to a whole number.
    """
    if compat:
        metres = W.cloud_base(r0(_t()), W.dew_point(_t(), _rh(), compat=True), W.DEFAULT_STATION_HEIGHT_M)
        feet = r0(U.metres_to_feet(metres))
    else:
        metres = W.cloud_base(_t(), W.dew_point(_t(), _rh()), height_m)
        feet = U.metres_to_feet(metres)
    return readings.select("reading_id", metres.alias("cloud_base_m"), feet.alias("cloud_base_ft"))


def wind_chill(readings: DataFrame, compat: bool = False) -> DataFrame:
    return readings.select("reading_id", W.wind_chill(_avg(), _t(), compat=compat).alias("wind_chill"))


def heat_index(readings: DataFrame) -> DataFrame:
    return readings.select("reading_id", W.heat_index(_t(), _rh()).alias("heat_index"))


def feels_like(readings: DataFrame, compat: bool = False) -> DataFrame:
    return readings.select("reading_id", W.feels_like(_t(), _rh(), _avg(), compat=compat).alias("feels_like"))


def enrich_readings(readings: DataFrame, height_m: float = W.DEFAULT_STATION_HEIGHT_M) -> DataFrame:
    """Every derived metric of every reading in one projection."""
    dp = W.dew_point(_t(), _rh())
    return readings.select(
        "reading_id",
        U.celsius_to_fahrenheit(_t()).alias("temperature_f"),
        U.celsius_to_kelvin(_t()).alias("temperature_k"),
        dp.alias("dew_point_c"),
        W.cloud_base(_t(), dp, height_m).alias("cloud_base_m"),
        W.wind_chill(_avg(), _t()).alias("wind_chill"),
        W.heat_index(_t(), _rh()).alias("heat_index"),
        W.feels_like(_t(), _rh(), _avg()).alias("feels_like"),
        W.beaufort(_avg()).alias("avg_bft"),
        W.beaufort(_gust()).alias("max_bft"),
        W.cardinal(F.col("wind_direction_degrees")).alias("wind_direction_cardinal"),
    )


def round_measures(readings: DataFrame) -> DataFrame:
    """The output rounding applied to a few measures, as a check of the rule."""
    return readings.select(
        "reading_id",
        r0(_t()).alias("temperature_c_0"),
        r2(_t()).alias("temperature_c_2"),
        r4(_avg()).alias("wind_speed_avg_ms_4"),
        r2(F.col("rainfall_mm")).alias("rainfall_mm_2"),
    )
