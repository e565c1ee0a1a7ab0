"""Decoder lines: classification, parsing, quarantine and the batch ingest."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from stationflow.plans import ingest as IG
from stationflow.sources import lines as L


def message(**overrides) -> str:
    """A made-up station message for the tests."""
    msg = {
        "time": "2024-01-01T00:05:00", "model": "Bresser-5in1", "id": 182, "battery_ok": 1,
        "temperature_C": 19.0, "humidity": 48, "wind_max_m_s": 3.0, "wind_avg_m_s": 1.0,
        "wind_dir_deg": 337.5, "rain_mm": 10.0, "mod": "FSK", "freq1": 868.31, "freq2": 868.19,
        "rssi": -1.25, "snr": 22.5, "noise": -23.75,
    }
    msg.update(overrides)
    return json.dumps({k: v for k, v in msg.items() if v is not ...})


def lines_df(spark, values):
    rows = [(i + 1, "rx-test", f"2024-01-01 00:{i % 60:02d}:00", v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "line_id long, receiver_id string, received_at string, value string")
    return df.withColumn("received_at", F.to_timestamp("received_at"))


CASES = [
    # value, kind, quarantine reason (None: not quarantined), accepted
    ("Found Example tuner", "notice", None, False),
    ("Tuned to 868.000MHz.", "other", None, False),
    ("", "other", None, False),
    ("read timeout at 2024-01-01T00:00:00", "malformed", "not_json", False),
    (message()[:40], "malformed", "not_json", False),
    (message(rain_mm=...), "message", "missing_field", False),
    (message(humidity="wet"), "message", "bad_type", False),
    (message(time=5), "message", "bad_type", False),
    (message(model="Other-Sensor"), "message", None, False),
    (message(model="bresser-5in1"), "message", None, False),
    (message(extra={"a": 1}), "message", None, True),
    (message(id="b0"), "message", None, True),
    (message(), "message", None, True),
]


@pytest.fixture(scope="module")
def parsed(spark):
    return L.parse_lines(lines_df(spark, [c[0] for c in CASES])).orderBy("line_id").collect()


@pytest.mark.parametrize("i", range(len(CASES)))
def test_each_line_is_labelled(parsed, i):
    value, kind, reason, accepted = CASES[i]
    row = parsed[i]
    assert row.kind == kind
    assert (row.reason if row.has_time else None) == reason
    assert row.accepted is accepted


def test_numeric_id_becomes_text_without_decimals(spark):
    rows = L.parse_lines(lines_df(spark, [message(id=1002), message(id=12.0), message(id="0a")])).collect()
    assert sorted(r.model_id for r in rows) == ["0a", "1002", "12"]


def test_quarantine_keeps_raw_line_and_reason(spark):
    df = L.quarantine_lines(L.parse_lines(lines_df(spark, [c[0] for c in CASES])))
    got = {r.line_id: r.reason for r in df.collect()}
    expected = {i + 1: c[2] for i, c in enumerate(CASES) if c[2] is not None}
    assert got == expected


def test_receiver_notice_text(spark):
    row = L.receiver_notices(lines_df(spark, ["Found   Example tuner  "])).first()
    assert row.device_text == "Example tuner"


def test_ingest_assigns_devices_and_increments(spark):
    """Two interleaved stations, one unregistered, a reset and a repeated message."""
    values = [
        message(id=1, time="2024-01-01T00:05:00", rain_mm=10.0),
        message(id=2, time="2024-01-01T00:06:00", rain_mm=50.0),
        message(id=1, time="2024-01-01T00:10:00", rain_mm=10.8),
        message(id=2, time="2024-01-01T00:11:00", rain_mm=50.5),
        message(id=1, time="2024-01-01T00:15:00", rain_mm=0.4),
        message(id=1, time="2024-01-01T00:15:00", rain_mm=0.4),
    ]
    devices = spark.createDataFrame(
        [(5, "Bresser-5in1", "1", 1.0, 2.0, "Roof"), (9, "Bresser-5in1", "1", 0.0, 0.0, "Unknown")],
        "device_id long, model string, model_id string, lon double, lat double, location string",
    )
    result = IG.ingest(lines_df(spark, values), devices)
    rows = {r.line_id: (r.device_id, r.rainfall_mm) for r in result.readings.collect()}
    assert rows == {1: (5, 0.0), 2: (10, 0.0), 3: (5, 0.8), 4: (10, 0.5), 5: (5, 0.4), 6: (5, 0.0)}
    registry = {r.device_id for r in result.registry.collect()}
    assert registry == {5, 9, 10}


def test_ingest_is_idempotent_when_stored(spark, tmp_path):
    values = [message(id=1, time="2024-01-01T00:05:00"), message(id=7, time="2024-01-01T00:06:00"), "read timeout"]
    devices = spark.createDataFrame(
        [(5, "Bresser-5in1", "1", 1.0, 2.0, "Roof")],
        "device_id long, model string, model_id string, lon double, lat double, location string",
    )
    root = str(tmp_path / "store")
    first = IG.ingest_into(lines_df(spark, values), devices, root, "b1")
    again = IG.ingest_into(lines_df(spark, values), devices, root, "b2")
    assert sorted(r.line_id for r in first.collect()) == [1, 2]
    assert sorted((r.line_id, r.device_id) for r in again.collect()) == [(1, 5), (2, 6)]
    assert spark.read.parquet(root + "/device_additions").count() == 1
    assert spark.read.parquet(root + "/quarantine").count() == 1


def test_each_key_is_checked_once_for_all_labels(spark):
    """Filters and columns that read the labels don't repeat the checks behind them."""
    messages = L.accepted_messages(L.parse_lines(lines_df(spark, [message()])))
    spark.conf.set("spark.sql.debug.maxToStringFields", 1000)
    plan = messages._jdf.queryExecution().optimizedPlan().toString()
    spark.conf.unset("spark.sql.debug.maxToStringFields")
    assert plan.count("substring_index") == len(L.REQUIRED_KEYS)
