"""Reports at any instant, and what is sent again to which station."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from stationflow.operators import horizons as H
from stationflow.operators.instants import report_base_at, report_bases_at
from stationflow.plans import redelivery as RE
from stationflow.sources import tables as T

from .compare import assert_frames_match
from .helpers import readings

WANTED = dict(horizons={"1h": H.HOUR, "24h": H.DAY, "year": H.YEAR}, rain_today=True, two_minute=True)
SHOWN = ["device_id", "tick", "temperature_c", "humidity", "wind_speed_avg_ms", "wind_direction_degrees", "rainfall_mm",
         "rain_1h", "rain_24h", "rain_year", "rain_today", "wind_2m", "dir_2m"]


def test_whole_ticks_equal_the_reports_of_all_ticks(spark, data_dir):
    rows = T.load_readings(spark, os.path.join(data_dir, "odd"))
    every = H.report_base(rows, 15, **WANTED).select(*SHOWN)
    assert every.count() > 0
    some = report_base_at(rows, every, 15, **WANTED).select(*SHOWN)
    assert_frames_match(some.toPandas(), every.toPandas(), ["device_id", "tick"])


def test_odd_instants_equal_brute_force(spark, data_dir):
    rows = T.load_readings(spark, os.path.join(data_dir, "sf0.001"))
    seconds = (F.crc32(F.col("reading_id").cast("string")) % 900).cast("int")
    instants = rows.select("device_id", F.timestamp_seconds(F.unix_seconds("timestamp") + seconds).alias("tick")).distinct()
    got = report_base_at(rows, instants, 10, **WANTED).toPandas().set_index(["device_id", "tick"])
    known = rows.toPandas()
    found = 0
    for device, tick in instants.toPandas().itertuples(index=False):
        own = known[(known.device_id == device) & (known.timestamp <= tick)]
        after = lambda length: own[own.timestamp > tick - pd.Timedelta(seconds=length)]
        if after(600).empty:
            assert (device, tick) not in got.index
            continue
        found += 1
        row = got.loc[(device, tick)]
        day = tick.normalize() if tick != tick.normalize() else tick - pd.Timedelta(days=1)
        wanted = [after(600).temperature_c.mean(), after(3600).rainfall_mm.sum(), after(86400).rainfall_mm.sum(),
                  own[own.timestamp > day].rainfall_mm.sum(), after(120).wind_speed_avg_ms.mean()]
        shown = row[["temperature_c", "rain_1h", "rain_24h", "rain_today", "wind_2m"]].astype(float)
        assert np.allclose(shown, wanted, atol=1e-6, equal_nan=True), (device, tick)
    assert found == len(got) > 100


def test_instants_keep_their_own_intervals(spark, data_dir):
    rows = T.load_readings(spark, os.path.join(data_dir, "sf0.001"))
    instants = rows.select("device_id", F.timestamp_seconds(F.unix_seconds("timestamp") + 240).alias("tick")).distinct()
    lengths = [5, 10, 90]
    mixed = instants.withColumn("interval_min", F.explode(F.array(*map(F.lit, lengths))))
    got = report_bases_at(rows, mixed, **WANTED)
    for length in lengths:
        alone = report_base_at(rows, instants, length, **WANTED).select(*SHOWN).toPandas()
        assert len(alone) > 0
        assert_frames_match(got.where(F.col("interval_min") == length).select(*SHOWN).toPandas(), alone, ["device_id", "tick"])


def test_more_networks_do_not_read_the_readings_again(spark):
    rows = readings(spark, [dict(reading_id=1, time="2024-01-01 00:05:00", rainfall_mm=0.2)])
    names = ["windy", "openweathermap", "wunderground", "metoffice"]
    waiting = spark.createDataFrame([(name, 1, "2024-01-01 00:07:00", "a", 1) for name in names],
                                    "destination string, device_id long, tick string, station_id string, attempts long")
    waiting = waiting.withColumns({"tick": F.to_timestamp("tick"), "last_sent_at": F.to_timestamp("tick")})

    def rows_read(networks):
        read = spark.sparkContext.accumulator(0)

        def counted(batches):
            for batch in batches:
                read.add(batch.num_rows)
                yield batch

        settings = spark.createDataFrame([(name, True, 15, None, None) for name in networks],
                                         "destination string, enabled boolean, send_interval_minutes int, notify_every int, software_type string")
        sent = RE.redeliver_reports(rows.mapInArrow(counted, rows.schema), waiting, settings).where("sent_again")
        assert sent.count() == len(networks)
        return read.value

    assert 0 < rows_read(names) <= rows_read(names[:1])


# Made-up attempts: report minute, station id addressed, response body.
ATTEMPTS = [(7, "a", "busy"), (7, "a", "busy"), (7, "b", "SUCCESS"), (20, "a", "busy"), (20, "a", "SUCCESS"),
            (31, "gone", "busy"), (44, None, "busy"), (59, "b", "busy")]


def test_upload_coverage_counts_each_due_report_once(spark):
    report = "destination string, device_id long, tick string, station_id string"
    at = lambda df: df.withColumn("tick", F.to_timestamp("tick"))
    due = at(spark.createDataFrame([("windy", 1, f"2024-01-01 0{hour}:00:00", "a") for hour in range(4)]
                                   + [("windy", 1, "2024-01-02 00:00:00", "a")], report))
    # Made-up attempts: two acknowledged reports, a refused one, and strays.
    tried = [(0, "a", True, 3), (1, "a", True, 1), (2, "a", False, 2), (0, "gone", False, 4), (7, "a", True, 5)]
    attempts = at(spark.createDataFrame([("windy", 1, f"2024-01-01 0{hour}:00:00", *rest) for hour, *rest in tried],
                                        report + ", ok boolean, attempts long"))
    got = {(r.station_id, r.day.day): tuple(r)[4:] for r in RE.upload_coverage(due, attempts).collect()}
    assert got == {("a", 1): (4, 2, 1, 1, 5), ("a", 2): (1, 0, 0, 1, 0), ("gone", 1): (0, 0, 0, 0, 4)}
