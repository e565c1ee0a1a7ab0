"""Streaming state and summaries, against the batch rules."""

from __future__ import annotations

import json
import os
import random

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stationflow.plans import ingest as IG
from stationflow.sources import lines as L
from stationflow.sources import tables as T
from stationflow.streaming import ingest as S
from stationflow.streaming import reports as SR
from stationflow.streaming.log import OrderedLog


def message(i, time, rain, station=1):
    """A made-up station message for the tests."""
    return json.dumps({
        "time": time, "model": "Bresser-5in1", "id": station, "battery_ok": 1, "temperature_C": 10.0,
        "humidity": 80, "wind_max_m_s": 2.0, "wind_avg_m_s": 1.0, "wind_dir_deg": 90.0, "rain_mm": rain,
        "mod": "FSK", "freq1": 868.3, "freq2": 868.2, "rssi": -3.0, "snr": 20.0, "noise": -25.0,
    })


def write_lines(folder, name, rows):
    table = pa.table({
        "line_id": pa.array([r[0] for r in rows], pa.int64()),
        "receiver_id": ["rx-test"] * len(rows),
        "received_at": pa.array([pd.Timestamp("2024-01-01", tz="UTC")] * len(rows), pa.timestamp("us", tz="UTC")),
        "value": [r[1] for r in rows],
    })
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, os.path.join(folder, name))


def increments_query(spark, folder, out, checkpoint):
    lines = S.line_stream(spark.read.parquet(folder), f"{out}-lines", rows_per_file=100, files_per_trigger=2)
    parsed = L.parse_lines(lines)
    rows = S.stream_rain_increments(IG.normalize(L.accepted_messages(parsed))).select("line_id", "rainfall_mm")
    q = (rows.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start(out))
    q.awaitTermination()


def test_late_counter_leaves_state_alone_across_batches_and_restart(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "lines"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    write_lines(src, "a.parquet", [(1, message(1, "2024-01-01T00:00:00", 10.0)), (2, message(2, "2024-01-01T00:05:00", 10.8))])
    write_lines(src, "b.parquet", [(3, message(3, "2024-01-01T00:02:00", 10.4))])
    increments_query(spark, src, out, ckpt)
    write_lines(src, "c.parquet", [(4, message(4, "2024-01-01T00:10:00", 11.2))])
    increments_query(spark, src, out, ckpt)
    got = {r.line_id: r.rainfall_mm for r in spark.read.parquet(out).collect()}
    assert got == {1: 0.0, 2: 0.8, 3: 0.0, 4: 0.4}


def stream_rule(pdf):
    """Batch form of the streaming increment rule, in line order per station."""
    out = {}
    state = {}
    for row in pdf.sort_values("line_id").itertuples():
        key = (row.model, row.model_id)
        ts, c = row.ts, row.counter
        if key not in state:
            out[row.line_id] = 0.0
            state[key] = (ts, c)
        elif ts < state[key][0]:
            out[row.line_id] = 0.0
        else:
            prev = state[key][1]
            out[row.line_id] = round(c - prev if c >= prev else c, 2) + 0.0
            state[key] = (ts, c)
    return out


def test_lines_stream_in_order_however_files_were_written(spark, tmp_path):
    """Twelve files written last to first: the same increments over several micro-batches, with a restart in between."""
    src, out, ckpt = str(tmp_path / "lines"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    lines = [(i, message(i, f"2024-01-01T{i // 60:02d}:{i % 60:02d}:00", float(i), station=1 + i % 2)) for i in range(1, 1201)]
    for half in (lines[:600], lines[600:]):
        for at in range(500, -1, -100):
            write_lines(src, f"part-{half[at][0]:05d}.parquet", half[at : at + 100])
        increments_query(spark, src, out, ckpt)
    increments_query(spark, src, out, ckpt)  # nothing new
    got = {r.line_id: r.rainfall_mm for r in spark.read.parquet(out).collect()}
    assert got == {i: 0.0 if i < 3 else 2.0 for i in range(1, 1201)}
    assert len(os.listdir(os.path.join(ckpt, "commits"))) > 6  # several micro-batches


def test_log_segments_are_added_once_and_in_order(spark, tmp_path):
    log = OrderedLog(spark, str(tmp_path / "log"), "id", rows_per_file=10)
    rows = spark.range(95, -1, -1)
    assert log.last() is None and log.append(rows, 7, 95) and not log.append(rows, 7, 95)
    assert log.last() == 7
    with pytest.raises(ValueError):
        log.append(rows, 3, 95)
    files = sorted((tmp_path / "log" / f"segment-{7:019d}").glob("part-*"), key=lambda path: path.stat().st_mtime_ns)
    ids = [i for path in files for i in pq.read_table(path)["id"].to_pylist()]
    assert len(files) > 5 and ids == sorted(ids) and len(ids) == 96


def test_stream_increments_equal_batch_rule(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "sf0.001")
    lines = T.decoder_lines(spark, base).toPandas()
    src = str(tmp_path / "lines")
    for i, chunk in enumerate([lines.iloc[k:k + 400] for k in range(0, len(lines), 400)]):
        write_lines(src, f"part-{i:03d}.parquet", list(zip(chunk.line_id, chunk.value)))
    increments_query(spark, src, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    got = {r.line_id: r.rainfall_mm for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    msgs = IG.normalize(L.accepted_messages(L.parse_lines(T.decoder_lines(spark, base)))).select(
        "line_id", "model", "model_id", F.unix_seconds("timestamp").alias("ts"),
        F.col("rainfall_mm_accumulated_since_boot").alias("counter"),
    ).toPandas()
    assert got == stream_rule(msgs)


def test_window_ticks_close_their_interval(spark, tmp_path):
    """Readings at 00:15:00 and 00:15:01 fall in the ticks 00:15 and 00:30."""
    from .helpers import readings

    rows = readings(spark, [dict(reading_id=1, time="2024-01-01 00:15:00"), dict(reading_id=2, time="2024-01-01 00:15:01"),
                            dict(reading_id=3, time="2024-01-01 03:00:00")]).withColumnRenamed("reading_id", "line_id")
    folder = str(tmp_path / "readings")
    rows.write.parquet(folder)
    q = SR.start_interval_summary(SR.reading_stream(spark, folder), str(tmp_path / "out"), str(tmp_path / "ck"))
    q.awaitTermination()
    got = sorted(r.tick.isoformat(sep=" ") for r in spark.read.parquet(str(tmp_path / "out")).collect())
    assert got[:2] == ["2024-01-01 00:15:00", "2024-01-01 00:30:00"]


def test_outage_stream_over_several_batches_drops_late_readings(spark, tmp_path):
    """Random times in line order, against the batch rule over those that are not late; the state stays small."""
    from stationflow.operators.readings import silent_devices
    from stationflow.streaming import outages as SO

    draw = random.Random(4)
    minutes = [max(0, i // 3 + draw.choice([0, 0, 1, -2, -25, -40, -90])) for i in range(1200)]
    rows = [(i, draw.choice([1, 2, 2, 3, 3, 3]) if i < 900 else 3, 1_700_000_000 + m * 60) for i, m in enumerate(minutes)]
    log, out, kept, newest = SO.times_log(spark, str(tmp_path)), str(tmp_path / "outages"), [], 0
    for line, device, s in rows:
        if s >= newest - 1800:
            kept.append((device, s))
        newest = max(newest, s)
    for epoch in range(6):
        part = spark.createDataFrame(rows[epoch * 200 : epoch * 200 + 200], "line_id long, device_id long, s long")
        readings = part.select("line_id", "device_id", F.timestamp_seconds("s").alias("timestamp"))
        for _ in range(2):  # a repeated micro-batch adds nothing
            SO.log_times(readings, epoch, log)
        SO.start_outages(log.stream(SO.TIMES), out, gap_s=240, lateness_s=1800).awaitTermination()
    frame = spark.createDataFrame(kept, "device_id long, s long").select("device_id", F.timestamp_seconds("s").alias("timestamp"))
    expected = sorted(map(tuple, silent_devices(frame, 240).collect()))
    assert 10 < len(expected) and len(kept) < len(rows)
    assert sorted(map(tuple, SO.all_outages(spark, out, 240).collect())) == expected
    state = spark.read.format("statestore").load(f"{out}/_checkpoint")
    assert max(r.n for r in state.select(F.size("value.groupState.waiting").alias("n")).collect()) < 100


def test_outages_without_readings(spark, tmp_path):
    from stationflow.streaming import outages as SO

    SO.start_outages(SO.times_log(spark, str(tmp_path)).stream(SO.TIMES), str(tmp_path / "out")).awaitTermination()
    assert SO.all_outages(spark, str(tmp_path / "out")).collect() == []


def test_many_stations_share_few_states(spark, tmp_path):
    """600 stations, several micro-batches: right increments, from no more states than there are groups."""
    src, out, ckpt = str(tmp_path / "lines"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    lines = [(i, message(i, f"2024-01-01T00:00:{i // 600:02d}", float(i), station=i % 600)) for i in range(1800)]
    write_lines(src, "a.parquet", lines)
    increments_query(spark, src, out, ckpt)
    assert {r.line_id: r.rainfall_mm for r in spark.read.parquet(out).collect()} == {i: 0.0 if i < 600 else 600.0 for i in range(1800)}
    assert spark.read.format("statestore").load(ckpt).count() <= S.STATION_GROUPS < 600


def test_outages_of_many_stations_share_few_states(spark, tmp_path):
    from stationflow.streaming import outages as SO

    times = spark.range(1800).selectExpr("id AS line_id", "id % 600 AS device_id", "timestamp_seconds(1700000000 + id DIV 600 * 1000) AS timestamp")
    log, out = SO.times_log(spark, str(tmp_path)), str(tmp_path / "outages")
    SO.log_times(times, 0, log)
    SO.start_outages(log.stream(SO.TIMES), out).awaitTermination()
    found = SO.all_outages(spark, out)
    assert found.where("seconds = 1000").count() == found.distinct().count() == 1200
    assert spark.read.format("statestore").load(f"{out}/_checkpoint").count() <= SO.STATION_GROUPS < 600
