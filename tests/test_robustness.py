"""Odd lines, odd measures and tables stored as folders, with hand-worked results."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stationflow import jobs
from stationflow.functions.aggregates import exact_mean
from stationflow.functions.weather import feels_like
from stationflow.operators.devices import serial_numbers
from stationflow.sources.lines import accepted_messages, merge_receivers, parse_lines, receiver_notices

# Made up for the test: one well-formed station message.
MESSAGE = (
    '{"time":"2025-09-24T10:00:00","model":"Bresser-5in1","id":7,"battery_ok":1,"temperature_C":12.5,"humidity":70,'
    '"wind_max_m_s":3.0,"wind_avg_m_s":2.0,"wind_dir_deg":90,"rain_mm":1.5,"mic":"CHECKSUM","mod":"FSK","freq1":868.3,'
    '"freq2":868.2,"rssi":-10.0,"snr":20.0,"noise":-30.0}'
)
WHEN = dt.datetime(2025, 9, 24, 10, 0, 5)


def _lines(spark, *values):
    rows = [(i, "rx", WHEN, value) for i, value in enumerate(values)]
    return spark.createDataFrame(rows, "line_id long, receiver_id string, received_at timestamp, value string")


def test_a_line_is_exactly_one_object(spark):
    values = [MESSAGE, MESSAGE + "\r", "\t" + MESSAGE, MESSAGE + " " + MESSAGE, MESSAGE + " }", MESSAGE + "," + MESSAGE, '["time"]', None]
    rows = parse_lines(_lines(spark, *values)).orderBy("line_id").select("accepted", "kind").collect()
    assert [r.accepted for r in rows] == [True, True, True, False, False, False, False, False]
    assert [r.kind for r in rows] == ["message"] * 3 + ["malformed"] * 4 + ["other"]


def test_notices_lose_all_white_space_at_both_ends(spark):
    assert receiver_notices(_lines(spark, "Found\t Rafael tuner \r\n")).first().device_text == "Rafael tuner"


def test_means_ignore_what_is_not_finite(spark):
    rows = spark.createDataFrame([(1.0,), (2.0,), (float("nan"),), (float("inf"),), (None,)], "x double")
    assert rows.agg(exact_mean(F.col("x"))).first()[0] == 1.5


@pytest.mark.parametrize("t, rh, v", [(0.0, None, 5.0), (20.0, 50.0, None), (None, 50.0, 1.0), (30.0, None, 1.0)])
def test_felt_temperature_needs_all_inputs(spark, t, rh, v):
    row = spark.createDataFrame([(t, rh, v)], "t double, rh double, v double")
    assert row.select(feels_like(F.col("t"), F.col("rh"), F.col("v"))).first()[0] is None


def test_serial_numbers_run_on_across_blocks(spark):
    rows = spark.createDataFrame([(5_000_000,), (3,), (1_000_001,), (2,)], "first_line_id long")
    found = serial_numbers(rows, ["first_line_id"], 10, "n").orderBy("n").collect()
    assert [tuple(r) for r in found] == [(2, 10), (3, 11), (1_000_001, 12), (5_000_000, 13)]


def test_streams_read_tables_stored_as_folders(spark, data_dir, tmp_path):
    source = f"{data_dir}/sf0.001"
    spark.read.parquet(f"{source}/decoder_lines.parquet").repartition(3).write.parquet(f"{tmp_path}/decoder_lines.parquet")
    spark.read.parquet(f"{source}/devices.parquet").write.parquet(f"{tmp_path}/devices.parquet")
    streamed, batch = jobs.stream_ingest(spark, str(tmp_path)), jobs.ingest_decoder_lines(spark, source)
    assert streamed.count() == batch.count() > 0


def test_receivers_of_one_message_are_merged(spark):
    better, colder = MESSAGE.replace('"snr":20.0', '"snr":25.5'), MESSAGE.replace("12.5", "12.4")
    lines = _lines(spark, MESSAGE, better, better, colder).withColumn("receiver_id", F.when(F.col("line_id") == 0, "a").otherwise("b"))
    found = merge_receivers(accepted_messages(parse_lines(lines))).orderBy("line_id").collect()
    assert [(r.line_id, r.model_id, r.receiver_id, r.snr, r.heard, r.receivers) for r in found] == [
        (1, "7", "b", 25.5, 3, 2), (3, "7", "b", 20.0, 1, 1),
    ]
