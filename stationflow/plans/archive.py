"""The weather archive: one enriched row per station and report tick.

Plan: ticked readings -> one partial + final aggregate per (device_id, tick)
-> one projection computing every unit conversion and derived metric from the
unrounded aggregates -> rounding. Formulas run on aggregated values (the dew
point of the mean temperature and mean humidity), never per reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions import units as U
from stationflow.functions import weather as W
from stationflow.functions.rounding import r0, r2
from stationflow.operators.intervals import DEFAULT_INTERVAL_MIN, assign_ticks, summarise

ARCHIVE_COLUMNS = (
    "device_id", "timestamp",
    "temperature_c", "temperature_f", "temperature_k", "humidity",
    "rainfall_mm", "rainfall_inch",
    "rainfall_mm_accumulated_since_boot", "rainfall_inch_accumulated_since_boot",
    "dew_point_c", "dew_point_f", "dew_point_k", "cloud_base_m", "cloud_base_f",
    "wind_speed_max_ms", "wind_speed_max_mph", "wind_speed_max_kmh",
    "wind_speed_max_knots", "wind_speed_max_bft",
    "wind_speed_avg_ms", "wind_speed_avg_mph", "wind_speed_avg_kmh",
    "wind_speed_avg_knots", "wind_speed_avg_bft",
    "wind_chill", "heat_index", "wind_direction_degrees", "wind_direction_cardinal",
    "device_battery_status", "device_noise", "device_rssi", "device_snr",
    "device_modulation", "device_frequency_1", "device_frequency_2",
)

#: What the archive keeps of the readings; its other columns follow from these.
STORED_MEASURES = (
    "temperature_c", "humidity", "rainfall_mm", "rainfall_mm_accumulated_since_boot", "wind_speed_max_ms",
    "wind_speed_avg_ms", "wind_direction_degrees", "device_battery_status", "device_noise", "device_rssi",
    "device_snr", "device_modulation", "device_frequency_1", "device_frequency_2",
)


def direction_2dp(deg: Column) -> Column:
    """Bearing to 2 decimals, with 360.00 folded back to 0."""
    d = r2(deg)
    return F.when(d >= F.lit(360.0), d - F.lit(360.0)).otherwise(d)


def archive_columns(summary: DataFrame, compat: bool = False, station_height_m: float = 4.0, stored: bool = False) -> DataFrame:
    """Project interval aggregates to the 36 archive columns.

    Doubles are rounded to 2 decimals from unrounded values, except humidity
    and the heat index (unrounded) and the cloud base in feet (whole). With
    ``compat`` the dew point uses b = 237/7, wind chill divides by 3.6, the
    cloud base starts from the whole-degree temperature, and the bearing is the
    arithmetic mean. With ``stored`` the measures come from an archive and are
    passed on as they are.
    """
    t = F.col("temperature_c")
    rh = F.col("humidity")
    gust = F.col("wind_speed_max_ms")
    wind = F.col("wind_speed_avg_ms")
    rain = F.col("rainfall_mm")
    counter = F.col("rainfall_mm_accumulated_since_boot")
    direction = F.col("_dir_arith") if compat else F.col("wind_direction_degrees")
    # Derived metrics first, as columns, so each is computed once per row and
    # the rounding projection below references them instead of re-expanding them.
    derived = summary.withColumns({
        "_dp": W.dew_point(t, rh, compat=compat),
        "_wc": W.wind_chill(wind, t, compat=compat),
        "_hi": W.heat_index(t, rh),
        "_dir": direction,
    })
    derived = derived.withColumn(
        "_cloud", W.cloud_base(r0(t) if compat else t, F.col("_dp"), station_height_m)
    )
    dp, cloud_m, direction = F.col("_dp"), F.col("_cloud"), F.col("_dir")
    cols = {
        "device_id": F.col("device_id"),
        "timestamp": F.col("tick"),
        "temperature_c": r2(t),
        "temperature_f": r2(U.celsius_to_fahrenheit(t)),
        "temperature_k": r2(U.celsius_to_kelvin(t)),
        "humidity": rh,
        "rainfall_mm": r2(rain),
        "rainfall_inch": r2(U.mm_to_inch(rain)),
        "rainfall_mm_accumulated_since_boot": r2(counter),
        "rainfall_inch_accumulated_since_boot": r2(U.mm_to_inch(counter)),
        "dew_point_c": r2(dp),
        "dew_point_f": r2(U.celsius_to_fahrenheit(dp)),
        "dew_point_k": r2(U.celsius_to_kelvin(dp)),
        "cloud_base_m": r2(cloud_m),
        "cloud_base_f": r0(U.metres_to_feet(cloud_m)),
        "wind_speed_max_ms": r2(gust),
        "wind_speed_max_mph": r2(U.ms_to_mph(gust)),
        "wind_speed_max_kmh": r2(U.ms_to_kmh(gust)),
        "wind_speed_max_knots": r2(U.ms_to_knots(gust)),
        "wind_speed_max_bft": W.beaufort(gust),
        "wind_speed_avg_ms": r2(wind),
        "wind_speed_avg_mph": r2(U.ms_to_mph(wind)),
        "wind_speed_avg_kmh": r2(U.ms_to_kmh(wind)),
        "wind_speed_avg_knots": r2(U.ms_to_knots(wind)),
        "wind_speed_avg_bft": W.beaufort(wind),
        "wind_chill": r2(F.col("_wc")),
        "heat_index": F.col("_hi"),
        "wind_direction_degrees": direction_2dp(direction),
        "wind_direction_cardinal": W.cardinal(direction),
        "device_battery_status": F.col("device_battery_status"),
        "device_noise": r2(F.col("device_noise")),
        "device_rssi": r2(F.col("device_rssi")),
        "device_snr": r2(F.col("device_snr")),
        "device_modulation": F.col("device_modulation"),
        "device_frequency_1": r2(F.col("device_frequency_1")),
        "device_frequency_2": r2(F.col("device_frequency_2")),
    }
    if stored:
        cols |= {name: F.col(name) for name in STORED_MEASURES}
    return derived.select(*[cols[c].alias(c) for c in ARCHIVE_COLUMNS])


def archive_report(readings: DataFrame, interval_min: int = DEFAULT_INTERVAL_MIN, compat: bool = False) -> DataFrame:
    """Archive rows for every (device_id, tick) with a reading."""
    return archive_columns(summarise(assign_ticks(readings, interval_min, compat=compat)), compat=compat)


def archive_snapshot(readings: DataFrame, as_of: str, interval_min: int = DEFAULT_INTERVAL_MIN) -> DataFrame:
    """Archive rows for one report instant ``as_of``, as the live job fires it.

    Covers readings in (as_of - I, as_of]; the filter reaches the Parquet scan.
    """
    t = F.to_timestamp(F.lit(as_of))
    window = readings.where(
        (F.col("timestamp") > t - F.expr(f"INTERVAL {int(interval_min)} MINUTES")) & (F.col("timestamp") <= t)
    )
    return archive_columns(summarise(window.withColumn("tick", t)))


def every_nth(rows: DataFrame, every: int, time: str = "timestamp") -> DataFrame:
    """Every ``every``-th row in (``time``, device_id) order, with its ``ordinal``.

    Ordinals come from per-tick counts: a running count of earlier ticks
    (one row per tick, bounded by the time span, not by the data volume) plus
    the row's rank inside its tick, so no window spans all rows.
    """
    per_tick = rows.groupBy(time).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(time).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_tick.select(time, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    in_tick = Window.partitionBy(time).orderBy("device_id")
    ranked = rows.withColumn("_rank", F.row_number().over(in_tick)).join(offsets, time)
    ordinal = (F.col("_offset") + F.col("_rank")).cast("long")
    return ranked.withColumn("ordinal", ordinal).where(F.col("ordinal") % F.lit(every) == 0).drop("_rank", "_offset")


def report_notifications(archive: DataFrame, every: int) -> DataFrame:
    """Every ``every``-th archive row in (timestamp, device_id) order, as a notice."""
    return every_nth(archive, every).select(
        "ordinal", "device_id", "timestamp", "temperature_c", "humidity", "rainfall_mm"
    )


def notify_every(destinations: DataFrame, name: str = "archive", default: int = 4) -> int:
    """The notice period N of a destination, from the configuration table."""
    row = destinations.where(F.col("destination") == F.lit(name)).select("notify_every").first()
    return int(row[0]) if row is not None and row[0] is not None else default


def repair_late_ticks(
    readings: DataFrame, cutoff: str, interval_min: int = DEFAULT_INTERVAL_MIN
) -> DataFrame:
    """Archive rows, over all readings, of ticks that got readings after ``cutoff``.

    ``readings`` carries ``received_at`` (arrival of its line). A tick at or
    before the cutoff is affected when one of its readings arrived after it;
    its row is recomputed from every reading of the tick. Readings of other
    ticks are left out before anything is summarised.
    """
    c = F.to_timestamp(F.lit(cutoff))
    ticked = assign_ticks(readings, interval_min)
    late = ticked.where((F.col("tick") <= c) & (F.col("received_at") > c)).select("device_id", "tick").distinct()
    told = ticked.join(late, ["device_id", "tick"], "left_semi")
    return archive_report(told.select(*readings.columns), interval_min)


def compact_versions(versions: DataFrame) -> DataFrame:
    """The newest row of each device and report time, whole and unchanged.

    ``write_id`` rises with every row written, so the greatest one names the
    row to keep; its NULLs stay. Only keys and write ids are aggregated.
    """
    newest = versions.groupBy("device_id", "timestamp").agg(F.max("write_id").alias("write_id"))
    return versions.join(newest.select("write_id"), "write_id", "left_semi").select(*ARCHIVE_COLUMNS)


def migrate_archive(archive: DataFrame, station_height_m: float = 4.0) -> DataFrame:
    """Archive rows with every derived column worked out anew from the stored measures.

    For archives that older formulas filled and whose readings are gone. The
    measures stay as they are, so migrating again changes nothing.
    """
    return archive_columns(archive.withColumnRenamed("timestamp", "tick"), station_height_m=station_height_m, stored=True)
