"""Readers for the station tables.

Each table is one Parquet dataset named ``<name>.parquet`` under a base folder
given by the caller. Readers only declare scans: Catalyst prunes columns and
pushes time and key filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions.timefmt import from_epoch

READING_MEASURES = (
    "temperature_c", "humidity", "rainfall_mm", "rainfall_mm_accumulated_since_boot",
    "wind_speed_max_ms", "wind_speed_avg_ms", "wind_direction_degrees",
    "device_battery_status", "device_noise", "device_rssi", "device_snr",
    "device_modulation", "device_frequency_1", "device_frequency_2",
)


def table_path(base: str, name: str) -> str:
    if "://" in base:
        return base.rstrip("/") + f"/{name}.parquet"
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def readings_table(spark: SparkSession, base: str) -> DataFrame:
    """The stored readings as they are (``timestamp_unix`` in epoch seconds)."""
    return read_table(spark, base, "readings")


def scan_readings(raw: DataFrame) -> DataFrame:
    """Stored readings with ``timestamp`` (UTC) in place of epoch seconds, plus ``date``.

    Operators downstream work on this shape: ``reading_id``, ``device_id``,
    ``timestamp``, the 14 measures and the UTC ``date``.
    """
    ts = from_epoch(F.col("timestamp_unix"))
    return raw.select(
        "reading_id", "device_id", ts.alias("timestamp"), *READING_MEASURES,
        F.to_date(ts).alias("date"),
    )


def load_readings(spark: SparkSession, base: str, since_s: int | None = None, until_s: int | None = None,
                  include_since: bool = False) -> DataFrame:
    """``scan_readings`` over the readings table under ``base``.

    Optional bounds in epoch seconds, (since, until] or [since, until] with
    ``include_since``, filter the raw ``timestamp_unix`` column, so they reach
    the Parquet reader as pushed filters (row-group statistics skip data).
    """
    raw = readings_table(spark, base)
    t = F.col("timestamp_unix")
    if since_s is not None:
        raw = raw.where(t >= F.lit(int(since_s)) if include_since else t > F.lit(int(since_s)))
    if until_s is not None:
        raw = raw.where(t <= F.lit(int(until_s)))
    return scan_readings(raw)


def decoder_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "decoder_lines")


def devices(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "devices")


def destinations(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "destinations")


def provider_stations(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "provider_stations")


def delivery_responses(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "delivery_responses")


def delivery_targets(spark: SparkSession, base: str) -> DataFrame:
    """The station id that each delivery attempt was addressed to."""
    return read_table(spark, base, "delivery_targets")


def log_events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "log_events")
