"""Climate of each station by calendar day, month and year in its own time zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions.aggregates import exact_sum, finite
from stationflow.operators.rain import COUNTER, rain_increments

DEFAULT_DAY_TZ = "Europe/Berlin"


def climate_summary(readings: DataFrame, day_tz: str = DEFAULT_DAY_TZ) -> DataFrame:
    """Readings, temperatures, strongest gust and rain of each station and calendar period.

    ``period`` is ``day``, ``month`` or ``year`` and ``period_start`` its first
    date in ``day_tz``; a day lasts from local midnight to the next, so 23 or 25
    hours when clocks change. Rain is the sum of increments worked out anew
    from the counters. NULLs count for nothing; a period without values of a
    measure gives NULL.

    Readings are reduced to days first; months and years are sums of days, so
    only one row per station and day is shuffled for them.
    """
    rows = rain_increments(readings.select("reading_id", "device_id", "timestamp", COUNTER, "temperature_c", "wind_speed_max_ms"))
    day = F.to_date(F.from_utc_timestamp("timestamp", day_tz))
    temperature = finite(F.col("temperature_c"))
    days = rows.groupBy("device_id", day.alias("_day")).agg(
        F.count("*").alias("readings"),
        F.min(temperature).alias("temperature_min_c"),
        exact_sum(F.col("temperature_c")).alias("_sum"),
        F.count(temperature).alias("_count"),
        F.max(temperature).alias("temperature_max_c"),
        F.max(finite(F.col("wind_speed_max_ms"))).alias("wind_speed_max_ms"),
        exact_sum(F.col("rainfall_mm")).alias("_rain"),
    )
    periods = [F.struct(F.lit(p).alias("period"), F.trunc("_day", p).alias("period_start")) for p in ("month", "year")]
    periods.insert(0, F.struct(F.lit("day").alias("period"), F.col("_day").alias("period_start")))
    placed = days.select("*", F.inline(F.array(*periods)))
    return placed.groupBy("device_id", "period", "period_start").agg(
        F.sum("readings").alias("readings"),
        F.min("temperature_min_c").alias("temperature_min_c"),
        (exact_sum(F.col("_sum")) / F.nullif(F.sum("_count"), F.lit(0))).alias("temperature_mean_c"),
        F.max("temperature_max_c").alias("temperature_max_c"),
        F.max("wind_speed_max_ms").alias("wind_speed_max_ms"),
        exact_sum(F.col("_rain")).alias("rainfall_mm"),
    )
