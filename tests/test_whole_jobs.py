"""Jobs over the given tables whose results follow from those of other jobs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from stationflow import jobs, session
from stationflow.plans import ingest as IG
from stationflow.sources import tables as T


def test_lines_store_the_same_readings_in_one_batch_or_five(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "odd")
    session.configure(spark)
    lines, devices = T.decoder_lines(spark, base), T.devices(spark, base)
    columns = ["line_id", "timestamp", "rainfall_mm", "rainfall_mm_accumulated_since_boot"]
    whole = IG.ingest_into(lines, devices, str(tmp_path / "whole"), "all").select(*columns)
    newest = lines.agg(F.max("line_id")).first()[0] + 1
    for k in range(5):
        part = lines.where(F.floor(F.col("line_id") * 5 / newest) == k)
        parts = IG.ingest_into(part, devices, str(tmp_path / "parts"), f"part-{k}")
    parts = parts.select(*columns)
    assert whole.where("rainfall_mm > 0").count() > 0
    assert whole.exceptAll(parts).count() == 0 and parts.exceptAll(whole).count() == 0


def test_streamed_quarantine_equals_batch(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    streamed, batch = jobs.stream_quarantine(spark, base), jobs.quarantine_lines(spark, base)
    assert streamed.columns == batch.columns and batch.count() > 0
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_historic_requests_share_one_station_per_network(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    sent = jobs.provider_requests_compat(spark, base).cache()
    per_network = sent.groupBy("destination").agg(F.countDistinct("station_id").alias("ids")).collect()
    assert per_network and all(r.ids == 1 for r in per_network)
    windy = jobs.windy_report_compat(spark, base).count()
    assert sent.where("destination = 'windy'").count() == windy
    assert sent.groupBy("destination", "device_id", "tick").count().where("count > 1").count() == 0
