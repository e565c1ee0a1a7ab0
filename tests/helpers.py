"""Small readings tables built inside the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

READING_SCHEMA = (
    "reading_id bigint, device_id bigint, timestamp timestamp, temperature_c double, humidity double, "
    "rainfall_mm double, rainfall_mm_accumulated_since_boot double, wind_speed_max_ms double, "
    "wind_speed_avg_ms double, wind_direction_degrees double, device_battery_status boolean, "
    "device_noise double, device_rssi double, device_snr double, device_modulation string, "
    "device_frequency_1 double, device_frequency_2 double, date date"
)

DEFAULTS = dict(
    temperature_c=20.0, humidity=50.0, rainfall_mm=0.0, rainfall_mm_accumulated_since_boot=0.0,
    wind_speed_max_ms=3.0, wind_speed_avg_ms=2.0, wind_direction_degrees=0.0, device_battery_status=True,
    device_noise=-20.0, device_rssi=-5.0, device_snr=20.0, device_modulation="FSK",
    device_frequency_1=868.3, device_frequency_2=868.2,
)

ORDER = [
    "temperature_c", "humidity", "rainfall_mm", "rainfall_mm_accumulated_since_boot", "wind_speed_max_ms",
    "wind_speed_avg_ms", "wind_direction_degrees", "device_battery_status", "device_noise", "device_rssi",
    "device_snr", "device_modulation", "device_frequency_1", "device_frequency_2",
]


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def readings(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Readings in the scanned shape; each row gives reading_id, device_id, time and overrides."""
    out = []
    for r in rows:
        values = {**DEFAULTS, **r}
        t = ts(values["time"])
        out.append((values["reading_id"], values.get("device_id", 1), t, *[values[c] for c in ORDER], t.date()))
    return spark.createDataFrame(out, READING_SCHEMA)
