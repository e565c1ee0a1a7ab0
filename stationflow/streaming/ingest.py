"""Continuous ingest of decoder lines with Structured Streaming.

Two streaming queries read the same log of lines, in ``line_id`` order:

* quarantine: lines that cannot be ingested go to a Parquet file sink, which
  commits each micro-batch exactly once through its own log;
* readings: accepted messages pass a keyed state (``applyInPandasWithState``,
  keyed by station so it works before registration) that turns the rain
  counter into increments, then a ``foreachBatch`` sink registers unseen
  stations and appends readings partitioned by UTC date. Both appends are
  idempotent by key and by epoch, so a batch replayed after a failure or a
  restart stores nothing twice; the state lives in the checkpoint.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from stationflow.operators.devices import new_registrations, resolve_device
from stationflow.plans.ingest import READING_COLUMNS, REGISTRY_COLUMNS, normalize
from stationflow.sinks import store
from stationflow.sources.lines import accepted_messages, parse_lines, quarantine_lines
from stationflow.streaming.outages import log_times, times_log
from stationflow.streaming.log import ROWS_PER_FILE, OrderedLog, admit_lines

LINE_SCHEMA = "line_id bigint, receiver_id string, received_at timestamp, value string"


#: Files of the line log that one micro-batch reads. There are enough of them to keep all cores
#: busy, and together they bound a station's rows in memory.
FILES_PER_TRIGGER = 32


def line_stream(lines: DataFrame, folder: str, rows_per_file: int = ROWS_PER_FILE, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """A table of decoder lines as a stream in ``line_id`` order, however its files were written.

    Lines not yet in the log under ``folder`` are admitted first; call this again
    as the table grows.
    """
    log = OrderedLog(lines.sparkSession, folder, "line_id", rows_per_file)
    admit_lines(lines.select("line_id", "receiver_id", "received_at", "value"), log)
    return log.stream(LINE_SCHEMA, files_per_trigger)


def _state_output_schema(messages: DataFrame) -> StructType:
    fields = [f for f in messages.schema.fields if f.name not in ("timestamp", "receiver_id", "received_at")]
    return StructType([*fields, StructField("_ts_s", LongType()), StructField("rainfall_mm", DoubleType())])


#: Stations share keyed state in so many groups, by a hash of their key. The number is part of a
#: checkpoint. A call of the state function has a fixed price, which a call for each station
#: would pay again in every micro-batch.
STATION_GROUPS = 256

RAIN_STATE = "models array<string>, model_ids array<string>, times array<bigint>, counters array<double>"


def _increments(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Rain increments of new messages of one group of stations, in arrival (line_id) order.

    The state holds each station's newest accepted time and its counter. The
    first message gives 0; one older than the remembered time is late and gives
    0, leaving the state alone; otherwise the increment is the counter minus
    the remembered one, or the counter itself after a reset.
    """
    pdf = pd.concat(list(chunks), ignore_index=True).sort_values("line_id", kind="stable")
    newest = {(model, model_id): last for model, model_id, *last in zip(*state.get)} if state.exists else {}
    times, counters = pdf["_ts_s"], pdf["rainfall_mm_accumulated_since_boot"]
    known = times.notna() & counters.notna()
    out = []
    for model, model_id, ts, c, comparable in zip(*(column.tolist() for column in (pdf["model"], pdf["model_id"], times, counters, known))):
        inc = 0.0  # also for a time that can't be read, or no counter: nothing to compare
        if comparable:
            last_ts, last_c = newest.get((model, model_id), (None, None))
            if last_ts is None or ts >= last_ts:
                newest[model, model_id] = ts, c
                if last_ts is not None:
                    inc = round(c - last_c if c >= last_c else c, 2) + 0.0
        out.append(inc)
    state.update((
        [model for model, _ in newest], [model_id for _, model_id in newest],
        [int(ts) for ts, _ in newest.values()], [float(c) for _, c in newest.values()],
    ))
    yield pdf.drop(columns="_group").assign(rainfall_mm=out)


def stream_rain_increments(messages: DataFrame) -> DataFrame:
    """Keyed streaming state: each accepted message with its rain increment.

    ``messages`` are normalised accepted messages (``normalize``), of which
    ``line_id``, the station key, the time and the rain counter are needed. The
    output keeps their columns, with ``timestamp`` rebuilt from epoch seconds.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    rows = messages.withColumn("_ts_s", F.unix_seconds("timestamp")).drop("timestamp", "receiver_id", "received_at")
    group = F.pmod(F.xxhash64("model", "model_id"), F.lit(STATION_GROUPS)).alias("_group")
    out = rows.select("*", group).groupBy("_group").applyInPandasWithState(
        _increments, _state_output_schema(messages), RAIN_STATE, "append", GroupStateTimeout.NoTimeout
    )
    return out.withColumn("timestamp", F.timestamp_seconds("_ts_s")).drop("_ts_s")


def _store_readings(devices: DataFrame, root: str):
    spark, base = devices.sparkSession, devices.select(*REGISTRY_COLUMNS)

    def store_batch(batch: DataFrame, epoch: int) -> None:
        batch_id = f"epoch-{epoch}"
        additions = store.registry_additions(spark, root)
        earlier = additions.read()
        registry = base if earlier is None else base.unionByName(earlier.select(*REGISTRY_COLUMNS))
        additions.append(new_registrations(batch, registry), batch_id=batch_id)
        stored = additions.read()
        registry = base if stored is None else base.unionByName(stored.select(*REGISTRY_COLUMNS))
        readings = resolve_device(batch, registry).select(*READING_COLUMNS)
        store.ingested_readings_table(spark, root).append(
            readings.withColumn("date", F.to_date("timestamp")), batch_id=batch_id
        )
        log_times(readings, epoch, times_log(spark, root))

    def write(batch: DataFrame, epoch: int) -> None:
        with store.staged(batch, spark, root) as rows:
            store_batch(rows, epoch)

    return write


def start_quarantine(lines: DataFrame, root: str, available_now: bool = True):
    """Start the query that writes lines which cannot be ingested to ``<root>/quarantine_stream``.

    The file sink's log commits each micro-batch once, also when a restart
    repeats a batch that was written but not yet marked as done.
    """
    writer = quarantine_lines(parse_lines(lines)).writeStream.format("parquet")
    writer = writer.option("checkpointLocation", f"{root}/_checkpoints/quarantine")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(f"{root}/quarantine_stream")


def start_ingest(lines: DataFrame, devices: DataFrame, root: str, available_now: bool = True):
    """Start the quarantine and readings queries; return both handles.

    Checkpoints live under ``root`` next to the tables, so restarting with the
    same ``root`` resumes where the previous run stopped.
    """
    readings = (
        stream_rain_increments(normalize(accepted_messages(parse_lines(lines)))).writeStream
        .foreachBatch(_store_readings(devices, root))
        .option("checkpointLocation", f"{root}/_checkpoints/readings")
    )
    readings = readings.trigger(availableNow=True) if available_now else readings
    return start_quarantine(lines, root, available_now), readings.start()


def run_ingest(lines: DataFrame, devices: DataFrame, root: str) -> DataFrame:
    """Process all available lines (a bounded replay) and return the stored readings."""
    for q in start_ingest(lines, devices, root):
        q.awaitTermination()
    table = store.ingested_readings_table(lines.sparkSession, root).read()
    if table is None:
        return lines.sparkSession.createDataFrame([], _empty_readings_schema())
    return table.select(*READING_COLUMNS)


def _empty_readings_schema() -> str:
    return (
        "line_id bigint, device_id bigint, timestamp timestamp, temperature_c double, humidity double, "
        "rainfall_mm double, rainfall_mm_accumulated_since_boot double, wind_speed_max_ms double, "
        "wind_speed_avg_ms double, wind_direction_degrees double, device_battery_status boolean, "
        "device_noise double, device_rssi double, device_snr double, device_modulation string, "
        "device_frequency_1 double, device_frequency_2 double"
    )
