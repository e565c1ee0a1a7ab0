"""Device registry, stores and delivery acknowledgements."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from stationflow.operators import devices as D
from stationflow.plans import archive as A
from stationflow.sinks import store

from .helpers import readings

DEVICE_SCHEMA = "device_id long, model string, model_id string, lon double, lat double, location string"


def test_lookup_uses_lowest_id_per_station(spark):
    devices = spark.createDataFrame(
        [(7, "M", "77", 1.0, 2.0, "Roof"), (3, "M", "77", 0.0, 0.0, "Unknown"), (4, "M", " 77", 0.0, 0.0, None)],
        DEVICE_SCHEMA,
    )
    got = {(r.model_id, r.device_id, r.registrations, r.location) for r in D.load_devices(devices).collect()}
    assert got == {("77", 3, 2, "Unknown"), (" 77", 4, 1, None)}


def test_registration_is_ordered_and_idempotent(spark):
    devices = spark.createDataFrame([(10, "M", "1", 0.0, 0.0, "x")], DEVICE_SCHEMA)
    messages = spark.createDataFrame(
        [(5, "M", "9"), (2, "M", "8"), (3, "M", "1"), (2, "N", "8"), (7, "M", "9")],
        "line_id long, model string, model_id string",
    )
    registry = D.register_devices(messages, devices)
    got = sorted((r.device_id, r.model, r.model_id, r.location) for r in registry.collect())
    assert got == [(10, "M", "1", "x"), (11, "M", "8", "Unknown"), (12, "N", "8", "Unknown"), (13, "M", "9", "Unknown")]
    assert D.register_devices(messages, registry).count() == registry.count()


def test_append_is_idempotent_by_batch_and_key(spark, tmp_path):
    rows = readings(spark, [dict(reading_id=1, time="2024-01-01 00:00:00"), dict(reading_id=2, time="2024-01-02 00:00:00")])
    table = store.readings_table(spark, str(tmp_path))
    assert table.append(rows, batch_id="a")
    assert not table.append(rows, batch_id="a")
    table.append(rows, batch_id="b")
    assert sorted(r.reading_id for r in table.read().collect()) == [1, 2]
    kept = store.expire(table, "2024-01-02 06:00:00", "day")
    assert [r.reading_id for r in kept.collect()] == [2]


def test_archive_upsert_replaces_rows(spark, tmp_path):
    rows = readings(spark, [dict(reading_id=1, time="2024-01-01 00:05:00", temperature_c=10.0)])
    table = store.archive_table(spark, str(tmp_path))
    first = A.archive_report(rows)
    table.upsert(first)
    table.upsert(first.withColumn("temperature_c", F.lit(11.0)))
    got = table.read().collect()
    assert len(got) == 1 and got[0].temperature_c == 11.0


RESPONSES = [
    # made-up delivery attempts for the tests
    (1, "windy", 1, "2024-01-01 00:15:00", "2024-01-01 00:15:01", 200, "SUCCESS", None, True),
    (2, "windy", 1, "2024-01-01 00:30:00", "2024-01-01 00:30:01", 200, "success", None, False),
    (3, "windy", 1, "2024-01-01 00:45:00", "2024-01-01 00:45:01", 500, "oops", None, False),
    (4, "wunderground", 1, "2024-01-01 00:15:00", "2024-01-01 00:15:01", 200, "success", None, False),
    (5, "wunderground", 1, "2024-01-01 00:15:00", "2024-01-01 00:16:01", 200, "success\n", None, True),
    (6, "openweathermap", 2, "2024-01-01 00:15:00", "2024-01-01 00:15:01", 204, None, None, True),
    (7, "metoffice", 2, "2024-01-01 00:15:00", "2024-01-01 00:15:01", None, None, "timeout", False),
    (8, "pwsweather", 2, "2024-01-01 00:15:00", "2024-01-01 00:15:01", 200, '{"error":null,"success":true}\n', None, True),
    (9, "elsewhere", 2, "2024-01-01 00:15:00", "2024-01-01 00:15:01", 200, "", None, False),
]


@pytest.fixture(scope="module")
def responses(spark):
    df = spark.createDataFrame(
        [r[:8] for r in RESPONSES],
        "response_id long, destination string, device_id long, tick string, sent_at string, status int, body string, error string",
    )
    return df.withColumns({"tick": F.to_timestamp("tick"), "sent_at": F.to_timestamp("sent_at")})


def test_numbering_does_not_depend_on_the_block_size(spark, monkeypatch):
    messages = spark.createDataFrame(
        [(i, "M", str(100 - i)) for i in range(1, 40)], "line_id long, model string, model_id string"
    )
    devices = spark.createDataFrame([(10, "M", "x", 0.0, 0.0, "x")], DEVICE_SCHEMA)
    one_block = sorted((r.device_id, r.model_id) for r in D.new_registrations(messages, devices).collect())
    monkeypatch.setattr(D, "NUMBERING_BLOCK", 7)
    many_blocks = sorted((r.device_id, r.model_id) for r in D.new_registrations(messages, devices).collect())
    assert one_block == many_blocks and one_block[0] == (11, "99") and len(one_block) == 39


def test_days_get_few_files_without_adaptive_execution(spark, tmp_path):
    """Micro-batches of stateful streams run without it."""
    rows = spark.range(0, 4000, 1, 8).selectExpr("id AS line_id", "date_add(DATE'2025-01-01', int(id % 20)) AS date")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        store.AppendTable(spark, f"{tmp_path}/readings", ["line_id"], partition="date").append(rows)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(list(tmp_path.glob("readings/date=*/*.parquet"))) <= 20 + 8
    assert spark.read.parquet(f"{tmp_path}/readings").count() == 4000


def test_staged_batches_are_worked_out_once(spark, tmp_path):
    """However often its rows are read; the copy is gone afterwards."""
    worked = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            worked.add(batch.num_rows)
            yield batch

    with store.staged(spark.range(100).mapInArrow(count, "id long"), spark, str(tmp_path)) as rows:
        assert [rows.count(), rows.where("id < 10").count()] == [100, 10]
    assert worked.value == 100
    assert list((tmp_path / "_staging").iterdir()) == []


def test_appends_find_stored_keys_between_other_ones(spark, tmp_path):
    """Rising, repeated and mixed keys over two dates: each row is stored once."""
    table = store.AppendTable(spark, str(tmp_path / "t"), ["id"], partition="date")
    rows = lambda *ids: spark.createDataFrame([(i, f"2024-01-0{1 + i % 2}") for i in ids], "id long, date string").withColumn("date", F.to_date("date"))
    for ids in ((1, 2, 3), (4, 5), (2, 5, 9), (6,)):
        table.append(rows(*ids))
    assert sorted(r.id for r in table.read().collect()) == [1, 2, 3, 4, 5, 6, 9]
