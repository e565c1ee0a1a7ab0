"""Rain increments from a station's cumulative rain counter.

Stations report a counter in mm that grows with rain, falls back at resets
and wraps. Reports need the increment since the previous reading.

A window partitioned by station alone would put a station's whole history
in one task, and one station may send a large share of all messages. Both
operators therefore work in two levels: a window inside a bounded bucket of
one station (a UTC day of readings, or a block of storage ids), plus a
carry table with one row per station and bucket that supplies the last
counter of the station's previous buckets. The carry table is tiny (days per
station), so its own per-station window is cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.rounding import r2

COUNTER = "rainfall_mm_accumulated_since_boot"

# Storage ids per block in the storage-order variant; ids are unique, so a
# block never holds more rows than this whatever the station.
STORAGE_BLOCK = 1_000_000


def increment(counter: Column, previous: Column) -> Column:
    """Counter minus previous, or the counter itself after a reset; 0 with no previous."""
    return (
        F.when(counter.isNull(), F.lit(None).cast("double"))
        .when(previous.isNull(), F.lit(0.0))
        .when(counter >= previous, r2(counter - previous))
        .otherwise(r2(counter))
    )


def rain_increments(
    df: DataFrame,
    key: str = "device_id",
    ts: str = "timestamp",
    seq: str = "reading_id",
    counter: str = COUNTER,
    out: str = "rainfall_mm",
    day: Column | None = None,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Add ``out``: each row's increment in (``ts``, ``seq``) order within ``key``.

    Rows with a NULL counter are skipped (their increment is NULL); the first
    reading of a station gives 0; a counter that fell counts as a reset, so
    the increment is the new counter. 2 decimals.

    Where ``df`` holds some days of a station only, ``earlier`` tells the last
    counters of the others (``last_counters``), cut into the same days.
    """
    c = F.col(counter)
    day = F.to_date(F.col(ts)) if day is None else day
    # Rows without a station key cannot be ordered per station; they keep a
    # NULL increment. Filtering them first also keeps both uses of ``rows``
    # identical, so Spark reuses one shuffle for the window and the carry.
    keyless = df.where(F.col(key).isNull()).withColumn(out, F.lit(None).cast("double"))
    rows = df.where(F.col(key).isNotNull()).withColumn("_day", day)
    in_day = Window.partitionBy(key, "_day").orderBy(ts, seq).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_prev", F.last(c, ignorenulls=True).over(in_day))

    last_of_day = last_counters(rows, key, ts, seq, counter)
    if earlier is not None:
        others = earlier.join(last_of_day, [key, "_day"], "left_anti")
        last_of_day = last_of_day.unionByName(others.select(*last_of_day.columns))
    earlier_days = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carry = last_of_day.select(
        key, "_day", F.last("_last", ignorenulls=True).over(earlier_days).alias("_carry")
    )
    joined = rows.join(carry, [key, "_day"], "left")
    previous = F.coalesce(F.col("_prev"), F.col("_carry"))
    keyed = joined.withColumn(out, increment(c, previous)).drop("_day", "_prev", "_carry")
    return keyed.unionByName(keyless.select(*keyed.columns))


def last_counters(rows: DataFrame, key: str, ts: str, seq: str, counter: str = COUNTER) -> DataFrame:
    """The last counter (``_last``) of each station and ``_day``; NULL if the day has none."""
    c = F.col(counter)
    newest = F.max(F.when(c.isNotNull(), F.struct(F.col(ts), F.col(seq), c))).getField(counter)
    return rows.groupBy(key, "_day").agg(newest.alias("_last"))


def rain_delta(readings: DataFrame) -> DataFrame:
    """Recomputed increments of stored readings: reading_id, device_id, timestamp, rainfall_mm."""
    base = readings.select("reading_id", "device_id", "timestamp", COUNTER)
    return rain_increments(base).select("reading_id", "device_id", "timestamp", "rainfall_mm")


def rain_delta_storage_order(readings: DataFrame) -> DataFrame:
    """Increments as the historic software stored them.

    The previous counter of a row is that of the newest earlier-stored row of
    its station (smaller ``reading_id``, greatest time, ties by greatest id),
    so late rows are measured against newer counters and resets go negative.
    Returns reading_id, device_id, rainfall_mm.
    """
    c = F.col(COUNTER)
    ts = F.unix_seconds(F.col("timestamp"))
    rows = readings.select("reading_id", "device_id", "timestamp", COUNTER).withColumns(
        {
            "_block": F.floor(F.col("reading_id") / F.lit(STORAGE_BLOCK)),
            "_key": F.when(c.isNotNull(), F.struct(ts.alias("t"), F.col("reading_id").alias("i"), c.alias("c"))),
        }
    )
    in_block = (
        Window.partitionBy("device_id", "_block").orderBy("reading_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rows = rows.withColumn("_prev", F.max("_key").over(in_block))
    block_max = rows.groupBy("device_id", "_block").agg(F.max("_key").alias("_bmax"))
    earlier = Window.partitionBy("device_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = block_max.select("device_id", "_block", F.max("_bmax").over(earlier).alias("_carry"))
    joined = rows.join(carry, ["device_id", "_block"], "left")
    previous = F.greatest(F.col("_prev"), F.col("_carry")).getField("c")
    value = (
        F.when(c.isNull(), F.lit(None).cast("double"))
        .when(previous.isNull(), F.lit(0.0))
        .otherwise(r2(c - previous))
    )
    return joined.select("reading_id", "device_id", value.alias("rainfall_mm"))
