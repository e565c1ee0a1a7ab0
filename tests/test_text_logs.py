"""Plain text logs as a batch and as a stream, with local times."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from stationflow import jobs
from stationflow.functions.timefmt import parse_event_time
from stationflow.plans.archive import ARCHIVE_COLUMNS
from stationflow.sources import tables as T

from .compare import assert_frames_match


@pytest.mark.parametrize("text, utc", [
    ("2025-07-01T12:00:00", "2025-07-01 10:00:00"),
    ("2025-10-26T02:30:00", "2025-10-26 00:30:00"),  # occurs twice: the first
    ("2025-10-26T03:00:00", "2025-10-26 02:00:00"),
    ("2025-03-30T02:30:00", "2025-03-30 01:30:00"),  # skipped: the offset before the change
    ("2025-07-01T12:00:00.9Z", "2025-07-01 12:00:00"),
    ("2025-07-01T12:00:00+05:30", "2025-07-01 06:30:00"),
    ("yesterday", None),
])
def test_local_times_through_clock_changes(spark, text, utc):
    time = parse_event_time(F.lit(text), "Europe/Berlin")
    assert spark.range(1).select(F.date_format(time, "yyyy-MM-dd HH:mm:ss")).first()[0] == utc


@pytest.fixture(scope="module")
def logs(spark, data_dir, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("logs") / "text")
    lines = T.decoder_lines(spark, os.path.join(data_dir, "sf0.001"))
    lines.repartition(5, "line_id").select("value").write.text(folder)
    return folder


def test_logs_in_utc_equal_the_table_of_lines(spark, data_dir, logs):
    base = os.path.join(data_dir, "sf0.001")
    registry = jobs.register_devices(spark, base)
    got = jobs.text_logs_to_archive(spark, logs, registry).toPandas()
    assert_frames_match(got, jobs.lines_to_archive(spark, base).toPandas(), ["device_id", "timestamp"])


def test_stream_equals_batch(spark, data_dir, logs):
    devices = T.devices(spark, os.path.join(data_dir, "sf0.001"))
    batch, stream = (jobs.text_logs_to_archive(spark, logs, devices, "Europe/Berlin", s) for s in (False, True))
    assert batch.columns == list(ARCHIVE_COLUMNS) and batch.count() > 0
    assert_frames_match(stream.toPandas(), batch.toPandas(), ["device_id", "timestamp"])


def test_unregistered_stations_are_numbered_by_time(spark, tmp_path):
    def message(station, time, counter):  # made up for the test
        numbers = dict.fromkeys(["battery_ok", "temperature_C", "humidity", "wind_max_m_s", "wind_avg_m_s", "wind_dir_deg",
                                 "freq1", "freq2", "rssi", "snr", "noise"], 1)
        return json.dumps({"time": time, "model": "Bresser-5in1", "id": station, "mod": "FSK", "rain_mm": counter, **numbers})

    text = [message(9, "2025-01-01T10:10:00", 7.5), message(5, "2025-01-01T10:05:00", 1.0), "time: broken", "",
            message(10, "2025-01-01T10:05:00", 1.0), message(9, "2025-01-01T10:10:00", 7.0), message(3, "2025-01-01T09:00:00Z", 0)]
    (tmp_path / "a.log").write_text("\r\n".join(text[:3]))
    (tmp_path / "b.log").write_text("\r".join(text[3:]))
    devices = spark.createDataFrame([(40, "Bresser-5in1", "3", 0.0, 0.0, "x")],
                                    "device_id long, model string, model_id string, lon double, lat double, location string")
    rows = jobs.text_logs_to_archive(spark, str(tmp_path), devices, "Europe/Berlin").collect()
    got = {r.device_id: (r.timestamp.strftime("%H:%M"), r.rainfall_mm) for r in rows}
    assert got == {40: ("09:00", 0.0), 41: ("09:15", 0.0), 42: ("09:15", 0.0), 43: ("09:15", 0.5)}
