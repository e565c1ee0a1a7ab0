"""The rolling archive, against the batch ingest, over late lines, expiry, repeats and interruptions."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from stationflow.plans.rolling import RollingArchive, roll
from stationflow.sinks import store

LINES = "line_id long, receiver_id string, received_at timestamp, value string"


def line(i, received, time, rain, station=1):
    """A made-up station message for the tests."""
    value = json.dumps({
        "time": time, "model": "Bresser-5in1", "id": station, "battery_ok": 1, "temperature_C": 10.0, "humidity": 80, "wind_max_m_s": 2.0,
        "wind_avg_m_s": 1.0, "wind_dir_deg": 90.0, "rain_mm": rain, "mod": "FSK", "freq1": 868.3, "freq2": 868.2, "rssi": -3.0, "snr": 20.0, "noise": -25.0,
    })
    return i, "rx-test", dt.datetime.fromisoformat(received), value


def rain(archive):
    rows = archive.archive.read().select("model_id", F.date_format("timestamp", "dd HH:mm").alias("at"), "rainfall_mm").collect()
    return {(r.model_id, r.at): r.rainfall_mm for r in rows}


def test_expired_readings_leave_the_disk_and_change_nothing(spark, tmp_path):
    lines = spark.createDataFrame([
        line(1, "2024-01-01 10:00", "2024-01-01T10:00:00", 5.0),
        line(2, "2024-01-01 11:00", "2024-01-01T11:00:00", 6.0),
        line(3, "2024-01-03 09:00", "2024-01-03T09:00:00", 9.0),
        line(4, "2024-01-03 09:10", "2024-01-02T12:00:00", 7.5),  # late: changes the increment after it
        line(5, "2024-01-06 00:30", "2024-01-06T00:30:00", 10.0),
        line(6, "2024-01-06 00:31", "2024-01-03T08:00:00", 8.0),  # too late with two days of storage
        line(7, "2024-01-09 01:00", "2024-01-09T01:00:00", 12.0),
    ], LINES)
    archive = RollingArchive(spark, str(tmp_path), keep_days=2)
    roll(lines.where("line_id < 5"), archive)
    expected = {("1", "01 10:00"): 0.0, ("1", "01 11:00"): 1.0, ("1", "02 12:00"): 1.5, ("1", "03 09:00"): 1.5}
    assert rain(archive) == expected
    roll(lines.where("line_id >= 5"), archive)
    expected |= {("1", "06 00:30"): 1.0, ("1", "09 01:00"): 2.0}
    assert rain(archive) == expected
    days = [name for name in os.listdir(tmp_path / "readings") if name.startswith("day=")]
    assert days == ["day=2024-01-09"]
    roll(lines.where("line_id >= 7"), archive)  # the last batch again
    assert rain(archive) == expected


def test_an_interrupted_batch_is_made_good(spark, tmp_path, monkeypatch):
    lines = spark.createDataFrame([line(i, f"2024-01-0{i} 10:00", f"2024-01-0{i}T10:00:00", 2.0 * i) for i in (1, 2)], LINES)
    archive = RollingArchive(spark, str(tmp_path))
    archive.take(lines.where("line_id = 1"), dt.date(2024, 1, 1))
    with monkeypatch.context() as broken:
        broken.setattr(archive, "_report", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            archive.take(lines.where("line_id = 2"), dt.date(2024, 1, 2))
    archive.take(lines.where("line_id = 2"), dt.date(2024, 1, 2))
    assert rain(archive) == {("1", "01 10:00"): 0.0, ("1", "02 10:00"): 2.0}
    assert archive.readings.read().count() == 2


def test_versions_follow_the_order_of_writes(spark, tmp_path):
    """The newest write wins whatever the clock says; incomplete writes don't count; compaction keeps the rows."""
    table = store.VersionedTable(spark, str(tmp_path / "t"), ["id"], day="at")
    rows = lambda value, n: spark.range(n).select("id", F.lit(value).alias("value"), F.lit(dt.datetime(2024, 1, 1)).alias("at"))
    assert table.read() is None
    table.upsert(rows("a", 3))
    table.upsert(rows("b", 2))
    broken = table.upsert(rows("c", 1))
    os.remove(tmp_path / "t" / f"write={broken}" / "_SUCCESS")
    now = lambda: sorted((r.id, r.value) for r in table.read().collect())
    assert now() == [(0, "b"), (1, "b"), (2, "a")]
    table.compact()
    assert now() == [(0, "b"), (1, "b"), (2, "a")]
    assert [name for name in os.listdir(tmp_path / "t") if name.startswith("write=")] == ["write=4"]
    table.upsert(rows("d", 1))
    assert now() == [(0, "d"), (1, "b"), (2, "a")]
