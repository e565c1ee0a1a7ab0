"""Report aggregates at any instants, not only at whole intervals.

``horizons.report_base`` covers every tick of a history in one running sum. A
few reports of chosen times are cheaper to work out alone, and their times
need not be multiples of the interval. Readings meet instants in a join on
station and a short span of time, so no station's history is paired with all
its instants, and readings far from any instant are never sorted. Rain over
long horizons is the difference of two totals, each put together from the
station's earlier days, the earlier hours of the day and the readings of the
last hour.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.aggregates import (
    SCALE,
    bearing_vector_sums,
    circular_mean_from_sums,
    exact_mean,
    scaled,
)
from stationflow.functions.timefmt import epoch_seconds, report_day_start
from stationflow.operators.horizons import DAY, HOUR, TWO_MINUTES
from stationflow.operators.intervals import DEFAULT_INTERVAL_MIN, summarise

#: Seconds of the spans in which readings meet instants.
SPAN = 900


def rain_since(readings: DataFrame, instants: DataFrame, starts: dict[str, Column]) -> DataFrame:
    """Rain in mm over (start, tick] of each (device_id, tick), one column for each of ``starts``.

    Starts are epoch seconds worked out from ``tick``. Readings without an
    increment count as 0.
    """
    hour, day = F.floor(F.col("_secs") / F.lit(HOUR)), F.floor(F.col("_hour") / F.lit(DAY // HOUR))
    bounds = {"_end": epoch_seconds(F.col("tick")), **starts}
    marks = [F.struct(F.lit(name).alias("_bound"), at.cast("long").alias("_secs")) for name, at in bounds.items()]
    marks = instants.select("device_id", "tick", F.inline(F.array(*marks)))
    marks = marks.withColumn("_hour", hour).withColumn("_day", day).withColumnsRenamed({"_secs": "_until", "_hour": "_last"})
    rain = readings.select(
        "device_id", epoch_seconds(F.col("timestamp")).alias("_secs"), scaled(F.col("rainfall_mm")).alias("_rain")
    ).withColumn("_hour", hour)

    hours = rain.groupBy("device_id", "_hour").agg(F.sum("_rain").alias("_rain")).withColumn("_day", day)
    # Days without readings may hold bounds too.
    days = hours.select("device_id", "_day", "_rain").unionByName(marks.select("device_id", "_day", F.lit(0).cast("long").alias("_rain")))
    earlier = Window.partitionBy("device_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.groupBy("device_id", "_day").agg(F.sum("_rain").alias("_rain")).withColumn("_rain", F.sum("_rain").over(earlier))

    in_day = marks.hint("shuffle_hash")
    in_hour = marks.withColumn("_hour", F.col("_last")).hint("shuffle_hash")
    parts = [
        days.join(in_day, ["device_id", "_day"]),
        hours.join(in_day, ["device_id", "_day"]).where(F.col("_hour") < F.col("_last")),
        rain.join(in_hour, ["device_id", "_hour"]).where(F.col("_secs") <= F.col("_until")),
    ]
    parts = [part.select("device_id", "tick", "_bound", "_rain") for part in parts]
    until = lambda name: F.coalesce(F.sum(F.when(F.col("_bound") == F.lit(name), F.col("_rain"))), F.lit(0))
    return functools.reduce(DataFrame.unionByName, parts).groupBy("device_id", "tick").agg(
        *[((until("_end") - until(name)).cast("double") / F.lit(float(SCALE))).alias(name) for name in starts]
    )


def report_base_at(
    readings: DataFrame,
    instants: DataFrame,
    interval_min: int = DEFAULT_INTERVAL_MIN,
    horizons: dict[str, int] | None = None,
    rain_today: bool = False,
    two_minute: bool = False,
) -> DataFrame:
    """The columns of ``horizons.report_base`` for the given (device_id, tick), ticks being any times.

    One row for each instant with a reading in (tick - I, tick]; the others
    have nothing to report.
    """
    instants = instants.select("device_id", "tick", F.lit(interval_min).alias("interval_min"))
    return report_bases_at(readings, instants, horizons, rain_today, two_minute).drop("interval_min")


def report_bases_at(
    readings: DataFrame,
    instants: DataFrame,
    horizons: dict[str, int] | None = None,
    rain_today: bool = False,
    two_minute: bool = False,
) -> DataFrame:
    """``report_base_at`` for instants that each have their own interval, in ``interval_min``.

    One row for each (device_id, tick, interval_min), so reports of several
    intervals share one pass over the readings.
    """
    instants = instants.select("device_id", "tick", "interval_min").distinct()
    readings = readings.join(F.broadcast(instants.select("device_id").distinct()), "device_id", "left_semi")
    at, length = epoch_seconds(F.col("tick")), F.col("interval_min") * F.lit(60)
    span = lambda seconds: F.floor(seconds / F.lit(SPAN))
    spans = instants.withColumns({"_t": at, "_span": F.explode(F.sequence(span(at - length + F.lit(1)), span(at)))})
    secs = epoch_seconds(F.col("timestamp"))
    near = readings.withColumns({"_secs": secs, "_span": span(secs)}).join(spans.hint("shuffle_hash"), ["device_id", "_span"])
    age = F.col("_t") - F.col("_secs")
    within = near.where((age >= 0) & (age < length))
    extra = []
    if two_minute:
        recent = age < F.lit(TWO_MINUTES)
        sy, sx, n = bearing_vector_sums(F.when(recent, F.col("wind_direction_degrees")))
        wind = exact_mean(F.when(recent, F.col("wind_speed_avg_ms")))
        extra = [wind.alias("wind_2m"), circular_mean_from_sums(sy, sx, n).alias("dir_2m")]
    base = summarise(within, extra, ["device_id", "tick", "interval_min"])
    starts = {f"rain_{label}": at - F.lit(seconds) for label, seconds in (horizons or {}).items()}
    if rain_today:
        starts["rain_today"] = epoch_seconds(report_day_start(F.col("tick")))
    if not starts:
        return base
    return base.join(rain_since(readings, instants.select("device_id", "tick").distinct(), starts), ["device_id", "tick"])
