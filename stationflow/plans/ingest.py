"""Batch ingest: raw decoder lines to device-resolved readings.

Plan: spread scan -> one VARIANT parse per line -> quarantine / accepted split
-> registration of unseen stations (anti join of one row per station against
the registry) -> device join -> per-field rounding -> rain increments (a
window per station and UTC day plus a per-day carry) -> date-partitioned
append. Nothing is collected to the driver except the registry's maximum id.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow import session
from stationflow.functions.rounding import round_measure
from stationflow.operators.devices import new_registrations, resolve_device
from stationflow.operators.rain import rain_increments
from stationflow.sinks import store
from stationflow.sources.lines import accepted_messages, parse_lines, quarantine_lines, spread_scan

REGISTRY_COLUMNS = ("device_id", "model", "model_id", "lon", "lat", "location")

READING_COLUMNS = (
    "line_id", "device_id", "timestamp", "temperature_c", "humidity", "rainfall_mm",
    "rainfall_mm_accumulated_since_boot", "wind_speed_max_ms", "wind_speed_avg_ms",
    "wind_direction_degrees", "device_battery_status", "device_noise", "device_rssi",
    "device_snr", "device_modulation", "device_frequency_1", "device_frequency_2",
)

STORED_COLUMNS = tuple(c for c in READING_COLUMNS if c != "rainfall_mm")


def normalize(messages: DataFrame) -> DataFrame:
    """Accepted messages in the reading shape, with the fixed per-field rounding.

    Temperatures, bearing, radio figures and the rain counter get 2 decimals,
    wind speeds 4; humidity and modulation pass through; the battery flag is
    true when ``battery_ok`` is non-zero.
    """
    return messages.select(
        "line_id", "model", "model_id", "receiver_id", "received_at", "timestamp",
        round_measure(F.col("temperature_C"), 2).alias("temperature_c"),
        F.col("humidity"),
        round_measure(F.col("rain_mm"), 2).alias("rainfall_mm_accumulated_since_boot"),
        round_measure(F.col("wind_max_m_s"), 4).alias("wind_speed_max_ms"),
        round_measure(F.col("wind_avg_m_s"), 4).alias("wind_speed_avg_ms"),
        round_measure(F.col("wind_dir_deg"), 2).alias("wind_direction_degrees"),
        (F.col("battery_ok") != F.lit(0.0)).alias("device_battery_status"),
        round_measure(F.col("noise"), 2).alias("device_noise"),
        round_measure(F.col("rssi"), 2).alias("device_rssi"),
        round_measure(F.col("snr"), 2).alias("device_snr"),
        F.col("mod").alias("device_modulation"),
        round_measure(F.col("freq1"), 2).alias("device_frequency_1"),
        round_measure(F.col("freq2"), 2).alias("device_frequency_2"),
    )


def normalize_readings(lines: DataFrame, devices: DataFrame) -> DataFrame:
    """Accepted lines as readings without increments; unregistered stations get NULL ids."""
    messages = normalize(accepted_messages(parse_lines(spread_scan(lines))))
    resolved = resolve_device(messages, devices)
    return resolved.select(*STORED_COLUMNS)


@dataclass
class IngestResult:
    readings: DataFrame
    quarantine: DataFrame
    registry: DataFrame
    new_devices: DataFrame
    arrivals: DataFrame


def ingest(lines: DataFrame, devices: DataFrame) -> IngestResult:
    """Readings, quarantine and the registry after registration, as DataFrames.

    The new registry rows (one per unseen station) are checkpointed once, so
    the ids they receive are computed once for every branch that uses them.
    """
    return ingest_parsed(parse_lines(spread_scan(lines)), devices)


def ingest_parsed(parsed: DataFrame, devices: DataFrame) -> IngestResult:
    """``ingest`` for lines parsed already, such as those of ``stage_lines``."""
    messages = normalize(accepted_messages(parsed))
    added = session.cut_lineage(new_registrations(messages, devices))
    registry = devices.select(*REGISTRY_COLUMNS).unionByName(added.select(*REGISTRY_COLUMNS))
    readings = with_increments(resolve_device(messages, registry))
    return IngestResult(
        readings.select(*READING_COLUMNS), quarantine_lines(parsed), registry, added,
        readings.select(*READING_COLUMNS, "received_at"),
    )


def with_increments(readings: DataFrame) -> DataFrame:
    """Add ``rainfall_mm``: per station in (timestamp, line_id) order, from the rain counters."""
    return rain_increments(readings, key="device_id", ts="timestamp", seq="line_id")


STAGED_COLUMNS = (
    "line_id", "receiver_id", "received_at", "has_time", "reason", "well_formed", "accepted", "model", "model_id",
    "time_text", "battery_ok", "temperature_C", "humidity", "wind_max_m_s", "wind_avg_m_s",
    "wind_dir_deg", "rain_mm", "mod", "freq1", "freq2", "rssi", "snr", "noise",
)


def stage_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Parse every line once and write the parse to ``folder``; return it read back.

    Quarantine, registration and readings all start from this table, so a
    retried or lost task never re-parses the raw text, and the raw line is
    kept only for lines that go to quarantine.
    """
    parsed = parse_lines(spread_scan(lines))
    keep_value = F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
    parsed.select(*STAGED_COLUMNS, keep_value).write.mode("errorifexists").parquet(folder)
    return lines.sparkSession.read.parquet(folder)


def ingest_into(lines: DataFrame, devices: DataFrame, root: str, batch_id: str) -> DataFrame:
    """Run the ingest and store its outputs under ``root``; return the stored readings.

    Steps: stage the parse; append quarantined lines; register unseen
    stations in the registry additions (the registry used is the given one
    plus earlier additions); append readings to the date-partitioned reading
    store. Each append is idempotent by key and batch, so a rerun of the same
    batch or the same lines stores nothing twice.

    The store keeps rain counters; increments are worked out from all stored
    counters when the readings are read. So lines give the same increments in
    one batch or in many, and a late reading also corrects the one after it.
    """
    spark = lines.sparkSession
    table = store.ingested_readings_table(spark, root)
    if not table.has_batch(batch_id):
        staging = f"{root.rstrip('/')}/_staging/{batch_id}-{uuid.uuid4().hex[:8]}"
        staged = stage_lines(lines, staging)
        store.quarantine_table(spark, root).append(quarantine_lines(staged), batch_id=batch_id)
        messages = normalize(accepted_messages(staged))
        additions = store.registry_additions(spark, root)
        earlier = additions.read()
        base = devices.select(*REGISTRY_COLUMNS)
        registry = base if earlier is None else base.unionByName(earlier.select(*REGISTRY_COLUMNS))
        additions.append(new_registrations(messages, registry), batch_id=batch_id)
        registry = base.unionByName(additions.read().select(*REGISTRY_COLUMNS))
        readings = resolve_device(messages, registry).select(*STORED_COLUMNS)
        table.append(readings.withColumn("date", F.to_date("timestamp")), batch_id=batch_id)
        store.remove_own_folder(spark, staging)
    stored = table.read()
    if stored is None:
        return ingest(lines, devices).readings.limit(0)
    return with_increments(stored.select(*STORED_COLUMNS)).select(*READING_COLUMNS)
