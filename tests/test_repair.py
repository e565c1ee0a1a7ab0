"""Archive rows recomputed for ticks that got late readings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stationflow import jobs

from .test_streaming import message


def test_repair_parses_each_line_once(spark, tmp_path, monkeypatch):
    """Of two ticks, only the one with a late line is repaired, from all of its readings."""
    cutoff = dt.datetime.fromisoformat(jobs.REPAIR_CUTOFF)
    start = (cutoff - dt.timedelta(days=2)).replace(hour=0, minute=0, second=0, microsecond=0)
    lines = []
    for i, (minute, late) in enumerate([(1, False), (2, False), (3, True), (20, False)]):
        at = start + dt.timedelta(minutes=minute)
        arrived = cutoff + dt.timedelta(hours=1) if late else at
        lines.append((i, "rx-test", arrived, message(i, at.isoformat(), float(i))))
    devices = [(7, "Bresser-5in1", "1", 0.0, 0.0, "Hill")]
    schema = "line_id long, receiver_id string, received_at timestamp, value string"
    spark.createDataFrame(lines, schema).write.parquet(str(tmp_path / "decoder_lines.parquet"))
    schema = "device_id long, model string, model_id string, lon double, lat double, location string"
    spark.createDataFrame(devices, schema).write.parquet(str(tmp_path / "devices.parquet"))

    read, seen = jobs.T.decoder_lines, spark.sparkContext.accumulator(0)

    def count(value):
        seen.add(1)
        return value

    counted = F.udf(count, "string").asNondeterministic()
    monkeypatch.setattr(jobs.T, "decoder_lines", lambda *args: read(*args).withColumn("value", counted("value")))
    rows = jobs.repair_late_ticks(spark, str(tmp_path)).collect()
    assert [(r.device_id, r.timestamp, r.rainfall_mm) for r in rows] == [(7, start + dt.timedelta(minutes=15), 2.0)]
    assert seen.value == len(lines)
