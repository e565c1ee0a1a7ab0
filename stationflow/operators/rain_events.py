"""Rain events: from the first to the last rain of a wet spell.

All windows are over a station's hour and the hour before it, so no task holds
a station's whole history. Only seconds with rain, one row each, meet per
station when they are joined into events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.aggregates import SCALE, exact_sum, scaled
from stationflow.functions.rounding import r2
from stationflow.operators.horizons import HOUR
from stationflow.operators.rain import COUNTER, increment


def _with_hour_before(rows: DataFrame) -> DataFrame:
    """Each row in its own hour, and a copy (``_copy``) in the next one."""
    rows = rows.withColumn("_copy", F.explode(F.array(F.lit(False), F.lit(True))))
    return rows.withColumn("_hour", F.floor(F.col("_secs") / F.lit(HOUR)) + F.col("_copy").cast("int"))


def wet_readings(readings: DataFrame) -> DataFrame:
    """Readings whose counter rose, or fell back to above 0, since one read at most an hour before.

    Rain from a longer silence can't be dated and is left out.
    """
    rows = readings.where(F.col(COUNTER).isNotNull()).select(
        "reading_id", "device_id", F.unix_seconds("timestamp").alias("_secs"), COUNTER
    )
    order = Window.partitionBy("device_id", "_hour").orderBy("_secs", "reading_id")
    before = F.lag(F.struct("_secs", COUNTER)).over(order)
    rows = _with_hour_before(rows).withColumn("_before", before).where(~F.col("_copy"))
    rain = increment(F.col(COUNTER), F.col("_before").getField(COUNTER))
    recent = F.col("_secs") - F.col("_before._secs") <= F.lit(HOUR)
    return rows.where(recent).select("device_id", "_secs", rain.alias("rainfall_mm")).where("rainfall_mm > 0")


def rain_events(readings: DataFrame, gap_hours: int = 6) -> DataFrame:
    """Every station's rain events, with their total and heaviest hour.

    Rain less than ``gap_hours`` (one at least) after the last belongs to the
    same event. The heaviest hour ends at ``heaviest_hour_at``, the earliest if
    several are equal. Sums have 2 decimals.
    """
    if gap_hours < 1:
        raise ValueError("gap_hours must be at least 1, as an event holds its heaviest hour")
    wet = wet_readings(readings).groupBy("device_id", "_secs").agg(
        F.count("*").alias("_readings"), exact_sum(F.col("rainfall_mm")).alias("_rain")
    )
    last_hour = Window.partitionBy("device_id", "_hour").orderBy("_secs").rangeBetween(1 - HOUR, 0)
    wet = _with_hour_before(wet).withColumn("_last_hour", r2(F.sum(scaled(F.col("_rain"))).over(last_hour) / F.lit(SCALE)))
    wet = wet.where(~F.col("_copy")).withColumn("timestamp", F.timestamp_seconds("_secs"))
    heaviest = F.max(F.struct("_last_hour", (-F.col("_secs")).alias("_earliest")))
    # A session also takes in what starts just when its gap ends; times are whole seconds.
    spell = F.session_window("timestamp", f"{gap_hours * HOUR - 1} seconds")
    events = wet.groupBy("device_id", spell).agg(
        F.min("timestamp").alias("started_at"), F.max("timestamp").alias("ended_at"),
        F.sum("_readings").alias("wet_readings"), r2(exact_sum(F.col("_rain"))).alias("rainfall_mm"),
        heaviest.alias("_heaviest"),
    )
    return events.select(
        "device_id", "started_at", "ended_at", "wet_readings", "rainfall_mm",
        F.col("_heaviest._last_hour").alias("heaviest_hour_mm"),
        F.timestamp_seconds(-F.col("_heaviest._earliest")).alias("heaviest_hour_at"),
    )
