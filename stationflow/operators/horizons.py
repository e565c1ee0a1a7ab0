"""Trailing horizons: rain over the last hour to the last year, two-minute wind.

Snapshot (one instant): one conditional aggregate per station over the
readings of the longest horizon, with the time filter pushed to the scan.

Backfill (every report tick): a sliding ``rangeBetween`` window re-aggregates
its whole frame for every row, which is quadratic for year-long horizons.
Instead the readings are first reduced to one row per station and tick (the
interval's rain, and the rain exactly on the tick), and one running sum per
station is taken over those tick rows together with *probe* rows placed at
each horizon start t - H. The rain over (t - H, t] is the running sum at t
minus the running sum at the probe. The running sum is over BIGINT
micro-millimetres, so the difference is exact. This window is partitioned by
station over tick rows, whose count is bounded by the time span divided by
the interval, not by how many messages a station sends.

A horizon must be a whole number of intervals (1 h, 6 h, 24 h, 2,628,000 s
and 365 days all are for 5, 10 and 15 minutes), and so must a day for the
since-midnight total, so every horizon is a union of whole tick intervals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.aggregates import (
    SCALE,
    bearing_vector_sums,
    circular_mean_from_sums,
    exact_mean,
    exact_sum,
    scaled,
)
from stationflow.functions.timefmt import epoch_seconds, report_day_start
from stationflow.operators.intervals import DEFAULT_INTERVAL_MIN, assign_ticks, summarise

HOUR = 3600
DAY = 86400
MONTH = 2_628_000
YEAR = 365 * DAY
TWO_MINUTES = 120

# Label to length in seconds of the trailing rain horizons.
STANDARD_HORIZONS = {"1h": HOUR, "6h": 6 * HOUR, "24h": DAY, "month": MONTH, "year": YEAR}


def _in_window(secs: Column, t: Column, length: int, inclusive_start: bool) -> Column:
    lower = secs >= t - F.lit(length) if inclusive_start else secs > t - F.lit(length)
    return lower & (secs <= t)


def rain_trailing(readings: DataFrame, as_of: str, horizons: dict[str, int] | None = None,
                  inclusive_start: bool = False) -> DataFrame:
    """Rain totals per station over trailing horizons ending at ``as_of``.

    One row per station with a reading inside the longest horizon; each total
    is the sum of stored increments with time in (t - H, t] (``[t - H, t]``
    with ``inclusive_start``), 0 when there are none.
    """
    horizons = horizons or STANDARD_HORIZONS
    longest = max(horizons.values())
    t = F.unix_seconds(F.to_timestamp(F.lit(as_of)))
    ts = F.col("timestamp")
    lo = F.to_timestamp(F.lit(as_of)) - F.expr(f"INTERVAL {longest} SECONDS")
    scope = readings.where(((ts >= lo) if inclusive_start else (ts > lo)) & (ts <= F.to_timestamp(F.lit(as_of))))
    secs = epoch_seconds(ts)
    aggs = [
        F.coalesce(exact_sum(F.when(_in_window(secs, t, h, inclusive_start), F.col("rainfall_mm"))), F.lit(0.0))
        .alias(f"rain_{label}")
        for label, h in horizons.items()
    ]
    return scope.groupBy("device_id").agg(*aggs)


def _check_whole_intervals(interval_s: int, lengths: list[int]) -> None:
    for h in lengths:
        if h % interval_s:
            raise ValueError(f"horizon of {h} s is not a whole number of {interval_s} s intervals")


def report_base(
    readings: DataFrame,
    interval_min: int = DEFAULT_INTERVAL_MIN,
    horizons: dict[str, int] | None = None,
    rain_today: bool = False,
    two_minute: bool = False,
    compat: bool = False,
) -> DataFrame:
    """Interval summaries per (device_id, tick) plus trailing rain and two-minute wind.

    One row per station and tick with a reading in the interval ((t - I, t],
    or [t - I, t] with ``compat``). Adds ``rain_<label>`` for each horizon
    (over (t - H, t], or [t - H, t] with ``compat``), ``rain_today`` (since UTC
    midnight; by default the midnight tick closes the previous day, with
    ``compat`` it opens the new one and the window includes midnight) and
    ``wind_2m`` / ``dir_2m`` / ``readings_2m`` over (t - 120 s, t]
    ([t - 120 s, t] with ``compat``). ``on_tick`` tells whether a reading falls
    exactly on the tick. All values are unrounded.
    """
    horizons = dict(horizons or {})
    i = interval_min * 60
    _check_whole_intervals(i, list(horizons.values()) + ([DAY] if rain_today else []))
    ticked = assign_ticks(readings, interval_min, compat=compat)
    secs, tick_s = F.col("_secs"), F.col("_tick_s")
    own = ~F.col("_next_copy")
    rain = scaled(F.col("rainfall_mm"))
    extra = [
        F.sum(F.when(own, rain)).alias("_s"),
        F.sum(F.when(own & (secs == tick_s), rain)).alias("_b"),
        F.bool_or(own & (secs == tick_s)).alias("on_tick"),
    ]
    if two_minute:
        near = (tick_s - secs <= F.lit(TWO_MINUTES)) if compat else (tick_s - secs < F.lit(TWO_MINUTES))
        in2 = own & near
        sy, sx, n = bearing_vector_sums(F.when(in2, F.col("wind_direction_degrees")))
        extra += [
            exact_mean(F.when(in2, F.col("wind_speed_avg_ms"))).alias("wind_2m"),
            sy.alias("_sy2"), sx.alias("_sx2"), n.alias("_n2"),
            exact_mean(F.when(in2, F.col("wind_direction_degrees"))).alias("_dir2_arith"),
            F.count(F.when(in2, F.lit(1))).alias("readings_2m"),
        ]
    summary = summarise(ticked, extra).withColumn("_t", epoch_seconds(F.col("tick")))
    if two_minute:
        summary = summary.withColumn("dir_2m", circular_mean_from_sums(F.col("_sy2"), F.col("_sx2"), F.col("_n2")))
    if not horizons and not rain_today:
        return summary

    # Positions of the lower bounds. A probe sorted after the tick row at the
    # same instant sees the whole interval ending there (exclusive start); one
    # sorted between the interval's interior and its boundary reading sees the
    # interior only (inclusive start).
    probe_order = 1 if compat else 3
    probes = [(label, F.col("_t") - F.lit(h), probe_order) for label, h in horizons.items()]
    if rain_today:
        day_start = epoch_seconds(report_day_start(F.col("tick"), midnight_closes_previous_day=not compat))
        probes.append(("today", day_start, probe_order))
    probes.append(("self", F.col("_t"), 3))

    # One explode per summary row emits every row the running sum needs: the
    # interval's interior rain, its boundary rain, one probe per lower bound and
    # the tick itself, which alone carries the summary. One aggregate and one
    # window per station, no self-joins. The summary stays in columns of its own,
    # so that measures nobody reads are never worked out.
    carried = [c for c in summary.columns if c != "device_id"]

    def entry(pos, order, v, target, label):
        return F.struct(
            pos.cast("long").alias("pos"), F.lit(order).alias("ord"), v.cast("long").alias("v"),
            target.cast("long").alias("target"), F.lit(label).cast("string").alias("label"),
        )

    no_target = F.lit(None).cast("long")
    entries = [
        entry(F.col("_t"), 0, F.col("_s") - F.coalesce(F.col("_b"), F.lit(0)), no_target, None),
        entry(F.col("_t"), 2, F.col("_b"), no_target, None),
    ]
    entries += [entry(pos, order, F.lit(0), F.col("_t"), label) for label, pos, order in probes]
    of_tick = F.col("e.label") == F.lit("self")
    rows = summary.select("*", F.explode(F.array(*entries)).alias("e"))
    rows = rows.select("device_id", "e.*", *[F.when(of_tick, F.col(c)).alias(c) for c in carried])
    running = Window.partitionBy("device_id").orderBy("pos", "ord").rowsBetween(Window.unboundedPreceding, 0)
    sums = rows.withColumn("_cum", F.sum("v").over(running)).where(F.col("target").isNotNull())
    labels = [label for label, _, _ in probes]
    at = sums.groupBy("device_id", "target").agg(
        *[F.max(c).alias(c) for c in carried],
        *[F.max(F.when(F.col("label") == F.lit(label), F.col("_cum"))).alias(f"_c_{label}") for label in labels],
    )
    totals = [
        ((F.col("_c_self") - F.col(f"_c_{label}")).cast("double") / F.lit(float(SCALE))).alias(
            "rain_today" if label == "today" else f"rain_{label}"
        )
        for label in labels if label != "self"
    ]
    return at.select(*summary.columns, *totals)


def rain_today(readings: DataFrame, interval_min: int = DEFAULT_INTERVAL_MIN) -> DataFrame:
    """Rain since UTC midnight for every station and report tick."""
    base = report_base(readings, interval_min, rain_today=True)
    return base.select("device_id", "tick", "rain_today")


def wind_2min(readings: DataFrame, interval_min: int = DEFAULT_INTERVAL_MIN) -> DataFrame:
    """Mean wind speed and direction over the two minutes before each report tick."""
    base = report_base(readings, interval_min, two_minute=True)
    return base.select(
        "device_id", "tick", F.col("wind_2m").alias("wind_speed_avg_2m"), F.col("dir_2m").alias("wind_direction_2m")
    )


def join_horizons(readings: DataFrame, interval_min: int = DEFAULT_INTERVAL_MIN) -> DataFrame:
    """Interval, hour, day and two-minute aggregates in one row per station and tick.

    Stations silent in the short horizons keep their row: missing rain is 0,
    a missing two-minute mean is NULL.
    """
    base = report_base(readings, interval_min, horizons={"1h": HOUR, "24h": DAY}, two_minute=True)
    return base.select(
        "device_id", "tick",
        F.col("temperature_c").alias("i_temperature_c"),
        F.col("rainfall_mm").alias("i_rainfall_mm"),
        F.col("rain_1h").alias("h1_rainfall_mm"),
        F.col("rain_24h").alias("d1_rainfall_mm"),
        F.col("wind_2m").alias("m2_wind_speed_avg_ms"),
    )
