"""Streaming interval summaries and archive over stored readings.

Readings arrive as a file stream (the reading store written by the ingest
stream). An event-time watermark of W (default one hour) bounds lateness:
a tumbling interval is emitted once, in append mode, after the watermark
passes its end, and a reading behind the watermark may be dropped; the batch
archive repair recomputes such ticks.

Ticks are (t - I, t]: Spark windows are [start, end), so windows start one
second after each multiple of I and the tick is the window end minus one
second, which is exact for whole-second times.

When a bounded input has been fully consumed, ``open_readings`` gives the
readings of the intervals still open, which the end of the input closes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationflow.functions.aggregates import circular_mean_from_sums
from stationflow.operators.horizons import DAY
from stationflow.operators.intervals import DEFAULT_INTERVAL_MIN, SUMMARY_COLUMNS, assign_ticks, summary_aggregates
from stationflow.plans.archive import archive_columns
from stationflow.plans.delivery import Transport, deliver_requests, dry_run_transport, enabled_destinations, encode_requests
from stationflow.plans.providers import PROVIDERS
from stationflow.sinks import store

READINGS_SCHEMA = (
    "line_id bigint, device_id bigint, timestamp timestamp, temperature_c double, humidity double, "
    "rainfall_mm double, rainfall_mm_accumulated_since_boot double, wind_speed_max_ms double, "
    "wind_speed_avg_ms double, wind_direction_degrees double, device_battery_status boolean, "
    "device_noise double, device_rssi double, device_snr double, device_modulation string, "
    "device_frequency_1 double, device_frequency_2 double, date date"
)

DEFAULT_LATENESS = "1 hour"


def reading_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """The reading store under ``folder`` as a stream of new files."""
    reader = spark.readStream.schema(READINGS_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def _interval(interval_min: int) -> Column:
    return F.window("timestamp", f"{interval_min} minutes", startTime="1 second").alias("w")


def _tick() -> Column:
    return F.col("w.end") - F.expr("INTERVAL 1 SECOND")


def windowed_summary(readings: DataFrame, interval_min: int = DEFAULT_INTERVAL_MIN,
                     lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Per station and tumbling interval, the interval summary aggregates (unrounded)."""
    grouped = readings.withWatermark("timestamp", lateness).groupBy("device_id", _interval(interval_min))
    out = grouped.agg(*summary_aggregates())
    return out.withColumns({
        "tick": _tick(),
        "wind_direction_degrees": circular_mean_from_sums(F.col("_dir_sy"), F.col("_dir_sx"), F.col("_dir_n")),
    }).drop("w")


def start_interval_summary(readings: DataFrame, out_folder: str, checkpoint: str,
                           interval_min: int = DEFAULT_INTERVAL_MIN, lateness: str = DEFAULT_LATENESS,
                           available_now: bool = True):
    """Closed interval summaries to a Parquet file sink (exactly once per interval)."""
    rows = windowed_summary(readings, interval_min, lateness).select(*SUMMARY_COLUMNS)
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(out_folder)


def start_archive(readings: DataFrame, root: str, interval_min: int = DEFAULT_INTERVAL_MIN,
                  lateness: str = DEFAULT_LATENESS, available_now: bool = True):
    """Closed intervals as archive rows, upserted into the archive on (device_id, timestamp)."""
    rows = archive_columns(windowed_summary(readings, interval_min, lateness))
    spark = readings.sparkSession
    archive = store.archive_table(spark, root)

    def upsert(batch: DataFrame, epoch: int) -> None:
        with store.staged(batch, spark, root) as closed:
            archive.upsert(closed)

    writer = rows.writeStream.foreachBatch(upsert).outputMode("append").option(
        "checkpointLocation", f"{root}/_checkpoints/archive"
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def final_watermark(*runs: StreamingQuery) -> int | None:
    """The event-time watermark that finished runs of one query ended with, in epoch seconds.

    None if no interval was closed. A restart that finds no new input may report none of its own.
    """
    marks = [((run.lastProgress or {}).get("eventTime") or {}).get("watermark") for run in runs]
    seconds = [int(dt.datetime.fromisoformat(mark).timestamp()) for mark in marks if mark]
    return max(seconds, default=0) or None


def open_readings(stored: DataFrame, watermark: int | None, interval_min: int = DEFAULT_INTERVAL_MIN) -> DataFrame:
    """Readings of the intervals that a finished stream left open, shaped for the batch summaries.

    Intervals that the watermark has closed are never touched here.
    """
    rows = stored.withColumnRenamed("line_id", "reading_id")
    if watermark is None:
        return rows
    first_open = -(-watermark // (interval_min * 60)) * interval_min * 60
    return rows.where(F.col("timestamp") > F.timestamp_seconds(F.lit(first_open - interval_min * 60)))


def closed_ticks(readings: DataFrame, interval_min: int, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """(device_id, tick) of each interval with readings, once it is closed."""
    grouped = readings.withWatermark("timestamp", lateness).groupBy("device_id", _interval(interval_min)).count()
    return grouped.select("device_id", _tick().alias("tick"))


def reach(name: str) -> int:
    """Seconds before a tick from which on a network's payload needs readings."""
    spec = PROVIDERS[name]
    return max([*spec.horizons.values(), DAY if spec.rain_today else 0], default=0)


def send_closed_ticks(stored: str, root: str, stations: DataFrame, destinations: DataFrame,
                      transport: Transport = dry_run_transport, end_of_input: bool = True) -> DataFrame | None:
    """Send every closed tick of each enabled network once; return all stored responses.

    Payloads are built from the readings in ``stored`` for the closed ticks'
    stations only, back to the longest horizon of the payloads. Networks with the
    same report interval share its ticks and summaries. What has a response is
    left out before sending. ``end_of_input`` also closes the intervals still open.
    """
    spark = stations.sparkSession
    responses = store.AppendTable(spark, f"{root}/responses", ["destination", "device_id", "tick", "station_id"])
    networks: dict[int, list[str]] = {}
    for name, interval, _ in enabled_destinations(destinations):
        networks.setdefault(interval, []).append(name)

    def send(interval: int, ticks: DataFrame, batch_id: str) -> None:
        first, last = ticks.agg(F.min("tick"), F.max("tick")).first()
        if first is None:
            return
        names = networks[interval]
        longest = max(interval * 60, *[reach(name) for name in names])
        since = F.lit(first) - F.expr(f"INTERVAL {longest} SECONDS")
        history = spark.read.parquet(stored).where((F.col("timestamp") > since) & (F.col("timestamp") <= F.lit(last)))
        if "date" in history.columns:  # spares the files of other days
            history = history.where(F.col("date").between(F.to_date(since), F.to_date(F.lit(last))))
        history = history.join(ticks.select("device_id").distinct(), "device_id", "left_semi")
        requests = encode_requests(history.withColumnRenamed("line_id", "reading_id"), stations,
                                   destinations.where(F.col("destination").isin(names)))
        requests = requests.join(ticks, ["device_id", "tick"], "left_semi")
        earlier = responses.read()
        if earlier is not None:
            requests = requests.join(earlier.select(*responses.key), responses.key, "left_anti")
        responses.append(deliver_requests(requests, transport), batch_id=batch_id)

    for interval, names in networks.items():
        group = "-".join(names)  # another set of networks starts anew, so that a new one gets its earlier ticks too

        def send_batch(ticks: DataFrame, epoch: int) -> None:
            with store.staged(ticks, spark, root) as closed:
                send(interval, closed, f"{group}-{epoch}")

        writer = closed_ticks(reading_stream(spark, stored), interval).writeStream.foreachBatch(send_batch)
        run = writer.option("checkpointLocation", f"{root}/_checkpoints/{group}").trigger(availableNow=True).start()
        run.awaitTermination()
        if end_of_input:
            still_open = open_readings(spark.read.parquet(stored), final_watermark(run), interval)
            ticks = assign_ticks(still_open, interval).select("device_id", "tick").distinct()
            send(interval, ticks, f"{group}-end")
    return responses.read()
