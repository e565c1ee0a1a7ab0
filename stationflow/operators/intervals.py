"""Report ticks and per-interval summaries of stored readings.

Every summary groups by ``(device_id, tick)``. The aggregate is partial on
the map side (one buffer per station and tick per task), so a station that
sends a large share of messages adds buffers, not a straggler task, and the
shuffle carries one row per station, tick and task instead of raw readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions.aggregates import (
    any_true,
    bearing_vector_sums,
    circular_mean_from_sums,
    exact_mean,
    exact_sum,
    most_frequent,
)
from stationflow.functions.timefmt import epoch_seconds, from_epoch, tick_seconds

DEFAULT_INTERVAL_MIN = 15

MEAN_MEASURES = (
    "temperature_c", "humidity", "wind_speed_avg_ms", "device_noise", "device_rssi",
    "device_snr", "device_frequency_1", "device_frequency_2",
)


def assign_ticks(readings: DataFrame, interval_min: int = DEFAULT_INTERVAL_MIN, compat: bool = False) -> DataFrame:
    """Add ``tick``: the smallest multiple of the interval at or after the reading time.

    A reading exactly on a multiple belongs to that tick, so tick t covers
    (t - I, t]. With ``compat`` a reading exactly on a multiple also belongs
    to the next tick (intervals [t - I, t]); that copy has ``_next_copy``
    true. ``_secs`` is the reading's epoch second.
    """
    i = interval_min * 60
    secs = epoch_seconds(F.col("timestamp"))
    t = tick_seconds(secs, i)
    rows = readings.withColumns({"_secs": secs, "_tick_s": t})
    if not compat:
        return rows.withColumns({"tick": from_epoch(F.col("_tick_s")), "_next_copy": F.lit(False)})
    on_boundary = F.col("_secs") == F.col("_tick_s")
    copies = F.when(on_boundary, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    rows = rows.withColumn("_next_copy", F.explode(copies))
    tick_s = F.col("_tick_s") + F.when(F.col("_next_copy"), F.lit(i)).otherwise(F.lit(0))
    return rows.withColumn("_tick_s", tick_s).withColumn("tick", from_epoch(F.col("_tick_s")))


def summary_aggregates() -> list[Column]:
    """Aggregates of one interval, unrounded.

    Besides the published measures it keeps the bearing vector sums
    (``_dir_sy``, ``_dir_sx``, ``_dir_n``) and the arithmetic mean bearing
    ``_dir_arith`` so either mean can be derived without a second pass.
    """
    sy, sx, n = bearing_vector_sums(F.col("wind_direction_degrees"))
    aggs = [F.count(F.lit(1)).alias("readings")]
    aggs += [exact_mean(F.col(m)).alias(m) for m in MEAN_MEASURES]
    aggs += [
        sy.alias("_dir_sy"), sx.alias("_dir_sx"), n.alias("_dir_n"),
        exact_mean(F.col("wind_direction_degrees")).alias("_dir_arith"),
        exact_sum(F.col("rainfall_mm")).alias("rainfall_mm"),
        F.max("rainfall_mm_accumulated_since_boot").alias("rainfall_mm_accumulated_since_boot"),
        F.max("wind_speed_max_ms").alias("wind_speed_max_ms"),
        any_true(F.col("device_battery_status")).alias("device_battery_status"),
        most_frequent(F.col("device_modulation")).alias("device_modulation"),
    ]
    return aggs


def summarise(
    ticked: DataFrame, extra: list[Column] | None = None, keys: Sequence[str] = ("device_id", "tick")
) -> DataFrame:
    """Group ticked readings by ``keys``, station and tick, with ``summary_aggregates``.

    Adds ``wind_direction_degrees`` (circular mean) from the vector sums.
    """
    out = ticked.groupBy(*keys).agg(*summary_aggregates(), *(extra or []))
    return out.withColumn(
        "wind_direction_degrees",
        circular_mean_from_sums(F.col("_dir_sy"), F.col("_dir_sx"), F.col("_dir_n")),
    )


SUMMARY_COLUMNS = (
    "device_id", "tick", "readings", "temperature_c", "humidity", "wind_speed_avg_ms",
    "device_noise", "device_rssi", "device_snr", "device_frequency_1", "device_frequency_2",
    "wind_direction_degrees", "rainfall_mm", "rainfall_mm_accumulated_since_boot",
    "wind_speed_max_ms", "device_battery_status", "device_modulation",
)


def interval_summary(readings: DataFrame, interval_min: int = DEFAULT_INTERVAL_MIN) -> DataFrame:
    """Means, sums, maxima, battery and modulation per station and interval."""
    return summarise(assign_ticks(readings, interval_min)).select(*SUMMARY_COLUMNS)


def current_conditions(readings: DataFrame, interval_min: int = DEFAULT_INTERVAL_MIN) -> DataFrame:
    """The interval means the weather networks publish, plus the rain sum."""
    return summarise(assign_ticks(readings, interval_min)).select(
        "device_id", "tick", "temperature_c", "humidity", "wind_speed_avg_ms",
        "wind_direction_degrees", "rainfall_mm",
    )


def battery_status(readings: DataFrame, interval_min: int = DEFAULT_INTERVAL_MIN) -> DataFrame:
    """Whether a station reported a good battery at least once in each interval."""
    ticked = assign_ticks(readings, interval_min)
    return ticked.groupBy("device_id", "tick").agg(any_true(F.col("device_battery_status")).alias("battery_ok"))


def modulation_mode(readings: DataFrame, interval_min: int = DEFAULT_INTERVAL_MIN) -> DataFrame:
    """Most frequent modulation per station and interval, ties to the smallest text."""
    ticked = assign_ticks(readings, interval_min)
    return ticked.groupBy("device_id", "tick").agg(most_frequent(F.col("device_modulation")).alias("modulation"))


def wind_direction_mean(
    readings: DataFrame, interval_min: int = DEFAULT_INTERVAL_MIN, compat: bool = False
) -> DataFrame:
    """Mean bearing per station and interval: circular, or arithmetic with ``compat``.

    ``compat`` changes only the averaging; ticks stay (t - I, t].
    """
    ticked = assign_ticks(readings, interval_min)
    d = F.col("wind_direction_degrees")
    if compat:
        return ticked.groupBy("device_id", "tick").agg(exact_mean(d).alias("wind_direction_degrees"))
    sy, sx, n = bearing_vector_sums(d)
    return ticked.groupBy("device_id", "tick").agg(
        circular_mean_from_sums(sy, sx, n).alias("wind_direction_degrees")
    )
