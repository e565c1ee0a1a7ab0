"""Reading-level operators: time slices, retention, newest reading, outages,
lateness and coverage.

Per-station sequences (outages) use the same two-level layout as the rain
increments: a window inside one station's UTC day, plus a per-day carry table
for the step across midnight, so no task ever holds a station's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.timefmt import epoch_seconds, report_day_start
from stationflow.operators.intervals import DEFAULT_INTERVAL_MIN, assign_ticks

# Line ids per block when a running maximum follows arrival order; ids are
# unique, so a block is bounded whatever the data.
ARRIVAL_BLOCK = 1_000_000


def _instant(as_of: str):
    return F.to_timestamp(F.lit(as_of))


def trailing_slice(readings: DataFrame, as_of: str, horizon_s: int) -> DataFrame:
    """Readings with time in (as_of - H, as_of]; the range reaches the Parquet scan."""
    t = _instant(as_of)
    ts = F.col("timestamp")
    rows = readings.where((ts > t - F.expr(f"INTERVAL {int(horizon_s)} SECONDS")) & (ts <= t))
    return rows.select("reading_id", "device_id", "timestamp")


def calendar_day_slice(readings: DataFrame, as_of: str) -> DataFrame:
    """Readings of the UTC day up to as_of: (D, as_of], D = midnight, or as_of - 24 h at midnight."""
    t = _instant(as_of)
    ts = F.col("timestamp")
    rows = readings.where((ts > report_day_start(t)) & (ts <= t))
    return rows.select("reading_id", "device_id", "timestamp")


def expire_readings(readings: DataFrame, as_of: str, policy: str | int = "day") -> DataFrame:
    """Readings kept by the retention policy at ``as_of``.

    ``"day"`` keeps readings at or after UTC midnight of as_of's date; a
    duration in seconds keeps readings after as_of minus it. Later readings
    are always kept.
    """
    t = _instant(as_of)
    ts = F.col("timestamp")
    if policy == "day":
        keep = ts >= F.date_trunc("day", t)
    else:
        keep = ts > t - F.expr(f"INTERVAL {int(policy)} SECONDS")
    return readings.where(keep).select("reading_id", "device_id", "timestamp")


def latest_reading(readings: DataFrame) -> DataFrame:
    """Newest reading of each station (greatest time, then greatest reading_id)."""
    newest = F.max(F.struct("timestamp", "reading_id", "rainfall_mm_accumulated_since_boot")).alias("n")
    return readings.groupBy("device_id").agg(newest).select(
        "device_id", "n.reading_id", "n.timestamp", "n.rainfall_mm_accumulated_since_boot"
    )


def silent_devices(readings: DataFrame, gap_s: int = 15 * 60, key: str = "device_id") -> DataFrame:
    """Outages: consecutive distinct reading times of a station at least ``gap_s`` apart.

    Returns device_id, silent_from, silent_until, seconds.
    """
    times = readings.select(key, epoch_seconds(F.col("timestamp")).alias("_s")).distinct()
    times = times.withColumn("_day", F.floor(F.col("_s") / F.lit(86400)))
    in_day = Window.partitionBy(key, "_day").orderBy("_s")
    within = times.withColumn("_next", F.lead("_s").over(in_day)).where(F.col("_next").isNotNull())
    days = times.groupBy(key, "_day").agg(F.min("_s").alias("_first"), F.max("_s").alias("_last"))
    earlier = Window.partitionBy(key).orderBy("_day")
    across = days.withColumn("_prev_last", F.lag("_last").over(earlier)).where(F.col("_prev_last").isNotNull())
    pairs = within.select(key, F.col("_s").alias("_a"), F.col("_next").alias("_b")).unionByName(
        across.select(key, F.col("_prev_last").alias("_a"), F.col("_first").alias("_b"))
    )
    gaps = pairs.where(F.col("_b") - F.col("_a") >= F.lit(gap_s))
    return gaps.select(
        F.col(key).alias("device_id"),
        F.timestamp_seconds("_a").alias("silent_from"),
        F.timestamp_seconds("_b").alias("silent_until"),
        (F.col("_b") - F.col("_a")).cast("long").alias("seconds"),
    )


def running_max_before(df: DataFrame, order: str, value: str, out: str, block: int = ARRIVAL_BLOCK) -> DataFrame:
    """Add ``out``: the maximum of ``value`` over all rows with a smaller ``order``.

    ``order`` must be unique. Rows are cut into blocks of ``block`` ids; a
    window inside each block and a running maximum over the per-block maxima
    (one row per block) combine to the global prefix maximum without a
    single-partition window over the rows.
    """
    rows = df.withColumn("_blk", F.floor(F.col(order) / F.lit(block)))
    inner = Window.partitionBy("_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_inner", F.max(value).over(inner))
    blocks = rows.groupBy("_blk").agg(F.max(value).alias("_bmax"))
    before = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.select("_blk", F.max("_bmax").over(before).alias("_carry"))
    out_col = F.greatest(F.col("_inner"), F.col("_carry"))
    return rows.join(carry, "_blk", "left").withColumn(out, out_col).drop("_blk", "_inner", "_carry")


def late_readings(messages: DataFrame) -> DataFrame:
    """Accepted messages older than the newest message that arrived before them.

    ``messages`` has line_id, model_id, timestamp, received_at. lag_seconds is
    that newest time minus the message time; arrival_delay_seconds is arrival
    minus message time, rounded down.
    """
    ranked = running_max_before(messages, "line_id", "timestamp", "_newest")
    late = ranked.where(F.col("timestamp") < F.col("_newest"))
    delay = F.floor((F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("timestamp"))) / F.lit(1_000_000))
    return late.select(
        "line_id", "model_id", "timestamp",
        (F.unix_seconds(F.col("_newest")) - F.unix_seconds(F.col("timestamp"))).cast("long").alias("lag_seconds"),
        delay.cast("long").alias("arrival_delay_seconds"),
    )


def coverage_check(readings: DataFrame, devices: DataFrame, interval_min: int = DEFAULT_INTERVAL_MIN,
                   min_readings: int = 20) -> DataFrame:
    """Readings per station and interval with a status, plus registered stations with none."""
    counted = assign_ticks(readings, interval_min).groupBy("device_id", "tick").agg(
        F.count(F.lit(1)).alias("readings")
    )
    flagged = counted.select(
        "device_id", "tick", "readings",
        F.when(F.col("readings") >= F.lit(min_readings), F.lit("ok")).otherwise(F.lit("insufficient")).alias("status"),
    )
    seen = readings.select("device_id").distinct()
    silent = devices.select("device_id").distinct().join(seen, "device_id", "left_anti").select(
        "device_id", F.lit(None).cast("timestamp").alias("tick"), F.lit(0).cast("long").alias("readings"),
        F.lit("empty").alias("status"),
    )
    return flagged.unionByName(silent)
