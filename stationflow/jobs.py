"""Runnable jobs: each takes a session and the folder holding the tables.

Every job reads ``<base>/<table>.parquet`` and returns a DataFrame; jobs that
store results write them under a fresh folder below the session's checkpoint
folder (see ``stationflow.session``) and return what they stored, read back.
Parameters a deployment would set (report interval, evaluation instant,
retention policy) have defaults here and are arguments of the operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow import session
from stationflow.operators import climate
from stationflow.operators import climate_map as CM
from stationflow.operators import devices as D
from stationflow.operators import enrich as E
from stationflow.operators import horizons as H
from stationflow.operators import intervals as I
from stationflow.operators import neighbours as N
from stationflow.operators import rain as R
from stationflow.operators import rain_events as REV
from stationflow.operators import readings as RD
from stationflow.plans import alerts as AL
from stationflow.plans import archive as A
from stationflow.plans import delivery as DL
from stationflow.plans import ingest as IG
from stationflow.plans import providers as P
from stationflow.plans import redelivery as RE
from stationflow.plans import rolling as RO
from stationflow.plans import text_logs as TL
from stationflow.sinks import store
from stationflow.sources import lines as L
from stationflow.sources import tables as T
from stationflow.sources import text_logs
from stationflow.streaming import ingest as S
from stationflow.streaming import outages as SO
from stationflow.streaming import reports as SR

# Horizon of the trailing slice.
SLICE_HORIZON_S = 6 * 3600
# Arrival instant separating first reports from late-data repairs.
REPAIR_CUTOFF = "2025-11-01 00:00:00"


def _readings(spark: SparkSession, base: str) -> DataFrame:
    session.configure(spark)
    return T.load_readings(spark, base)


def _epoch(instant: str) -> int:
    import datetime as dt

    return int(dt.datetime.fromisoformat(instant).replace(tzinfo=dt.timezone.utc).timestamp())


def _recent_readings(spark: SparkSession, base: str, horizon_s: int, include_start: bool = False):
    """The evaluation instant and the readings of the horizon before it, bounds pushed to the scan."""
    session.configure(spark)
    instant = latest_instant(T.readings_table(spark, base).select(F.timestamp_seconds("timestamp_unix").alias("timestamp")))
    end = _epoch(instant)
    return instant, T.load_readings(spark, base, since_s=end - horizon_s, until_s=end, include_since=include_start)


def _stored(table, like: DataFrame, columns) -> DataFrame:
    """A stored table read back, or an empty frame shaped like ``like`` when nothing was stored."""
    out = table.read()
    return (out if out is not None else like.limit(0)).select(*columns)


def latest_instant(readings: DataFrame) -> str:
    """The newest reading time, as the instant a live job evaluates at.

    One aggregate over a single column (answered largely from Parquet
    statistics); it returns one value to the driver.
    """
    newest = readings.agg(F.date_format(F.max("timestamp"), "yyyy-MM-dd HH:mm:ss")).first()[0]
    return newest if newest is not None else "1970-01-01 00:00:00"


def _parsed(spark: SparkSession, base: str) -> DataFrame:
    session.configure(spark)
    return L.parse_lines(L.spread_scan(T.decoder_lines(spark, base)))


# --- readings: scans, slices, retention, stores ------------------------------------

def scan_readings(spark: SparkSession, base: str) -> DataFrame:
    return _readings(spark, base)


def assign_ticks(spark: SparkSession, base: str) -> DataFrame:
    return I.assign_ticks(_readings(spark, base)).select("reading_id", "device_id", "tick")


def trailing_slice(spark: SparkSession, base: str) -> DataFrame:
    instant, readings = _recent_readings(spark, base, SLICE_HORIZON_S)
    return RD.trailing_slice(readings, instant, SLICE_HORIZON_S)


def calendar_day_slice(spark: SparkSession, base: str) -> DataFrame:
    instant, readings = _recent_readings(spark, base, 2 * 86400)
    return RD.calendar_day_slice(readings, instant)


def expire_readings(spark: SparkSession, base: str) -> DataFrame:
    """Copies the readings into a store, applies the daily retention, returns what is kept."""
    readings = _readings(spark, base)
    root = session.new_run_folder(spark, "expire")
    table = store.readings_table(spark, root)
    table.append(readings, batch_id="initial")
    kept = store.expire(table, latest_instant(readings), "day")
    return (kept if kept is not None else readings.limit(0)).select("reading_id", "device_id", "timestamp")


def append_readings(spark: SparkSession, base: str) -> DataFrame:
    """Appends the readings as one batch twice (a rerun) and reads the store back."""
    readings = _readings(spark, base)
    table = store.readings_table(spark, session.new_run_folder(spark, "readings"))
    table.append(readings, batch_id="readings-1")
    table.append(readings, batch_id="readings-1")
    return _stored(table, readings, readings.columns)


def latest_reading(spark: SparkSession, base: str) -> DataFrame:
    return RD.latest_reading(_readings(spark, base))


def silent_devices(spark: SparkSession, base: str) -> DataFrame:
    return RD.silent_devices(_readings(spark, base))


def coverage_check(spark: SparkSession, base: str) -> DataFrame:
    return RD.coverage_check(_readings(spark, base), T.devices(spark, base))


def rain_delta(spark: SparkSession, base: str) -> DataFrame:
    return R.rain_delta(_readings(spark, base))


def rain_delta_compat(spark: SparkSession, base: str) -> DataFrame:
    return R.rain_delta_storage_order(_readings(spark, base))


def rain_events(spark: SparkSession, base: str) -> DataFrame:
    """Rain events of each station, with their total and heaviest hour."""
    return REV.rain_events(_readings(spark, base))


def climate_summary(spark: SparkSession, base: str) -> DataFrame:
    """Climate of each station by local calendar day, month and year."""
    return climate.climate_summary(_readings(spark, base))


def climate_map(spark: SparkSession, base: str) -> DataFrame:
    """Monthly temperature, humidity and rain on a quarter-degree grid."""
    return CM.climate_map(_readings(spark, base), T.devices(spark, base))


def neighbour_check(spark: SparkSession, base: str) -> DataFrame:
    """Daily temperature of each placed station beside its nearest neighbours'."""
    return N.neighbour_check(_readings(spark, base), T.devices(spark, base))


# --- interval summaries ---------------------------------------------------------------

def interval_summary(spark: SparkSession, base: str) -> DataFrame:
    return I.interval_summary(_readings(spark, base))


def current_conditions(spark: SparkSession, base: str) -> DataFrame:
    return I.current_conditions(_readings(spark, base))


def battery_status(spark: SparkSession, base: str) -> DataFrame:
    return I.battery_status(_readings(spark, base))


def modulation_mode(spark: SparkSession, base: str) -> DataFrame:
    return I.modulation_mode(_readings(spark, base))


def wind_direction_mean(spark: SparkSession, base: str) -> DataFrame:
    return I.wind_direction_mean(_readings(spark, base))


def wind_direction_mean_compat(spark: SparkSession, base: str) -> DataFrame:
    return I.wind_direction_mean(_readings(spark, base), compat=True)


def format_report_time(spark: SparkSession, base: str) -> DataFrame:
    from stationflow.functions.timefmt import epoch_seconds, iso_time_micros, text_time

    ticks = I.assign_ticks(_readings(spark, base)).select("tick").distinct()
    return ticks.select(
        "tick", text_time(F.col("tick")).alias("text_time"), iso_time_micros(F.col("tick")).alias("iso_time"),
        epoch_seconds(F.col("tick")).alias("epoch_seconds"),
    )


# --- horizons -------------------------------------------------------------------------

def rain_trailing(spark: SparkSession, base: str) -> DataFrame:
    instant, readings = _recent_readings(spark, base, H.YEAR)
    return H.rain_trailing(readings, instant)


def rain_trailing_compat(spark: SparkSession, base: str) -> DataFrame:
    instant, readings = _recent_readings(spark, base, H.YEAR, include_start=True)
    return H.rain_trailing(readings, instant, inclusive_start=True)


def rain_today(spark: SparkSession, base: str) -> DataFrame:
    return H.rain_today(_readings(spark, base))


def wind_2min(spark: SparkSession, base: str) -> DataFrame:
    return H.wind_2min(_readings(spark, base))


def join_horizons(spark: SparkSession, base: str) -> DataFrame:
    return H.join_horizons(_readings(spark, base))


# --- enrichment -----------------------------------------------------------------------

def convert_temperature(spark: SparkSession, base: str) -> DataFrame:
    return E.convert_temperature(_readings(spark, base))


def convert_wind_speed(spark: SparkSession, base: str) -> DataFrame:
    return E.convert_wind_speed(_readings(spark, base))


def convert_length(spark: SparkSession, base: str) -> DataFrame:
    return E.convert_length(_readings(spark, base))


def beaufort(spark: SparkSession, base: str) -> DataFrame:
    return E.beaufort(_readings(spark, base))


def cardinal_direction(spark: SparkSession, base: str) -> DataFrame:
    return E.cardinal_direction(_readings(spark, base))


def dew_point(spark: SparkSession, base: str) -> DataFrame:
    return E.dew_point(_readings(spark, base))


def dew_point_compat(spark: SparkSession, base: str) -> DataFrame:
    return E.dew_point(_readings(spark, base), compat=True)


def cloud_base(spark: SparkSession, base: str) -> DataFrame:
    return E.cloud_base(_readings(spark, base))


def cloud_base_compat(spark: SparkSession, base: str) -> DataFrame:
    return E.cloud_base(_readings(spark, base), compat=True)


def wind_chill(spark: SparkSession, base: str) -> DataFrame:
    return E.wind_chill(_readings(spark, base))


def wind_chill_compat(spark: SparkSession, base: str) -> DataFrame:
    return E.wind_chill(_readings(spark, base), compat=True)


def heat_index(spark: SparkSession, base: str) -> DataFrame:
    return E.heat_index(_readings(spark, base))


def feels_like(spark: SparkSession, base: str) -> DataFrame:
    return E.feels_like(_readings(spark, base))


def feels_like_compat(spark: SparkSession, base: str) -> DataFrame:
    return E.feels_like(_readings(spark, base), compat=True)


def enrich_readings(spark: SparkSession, base: str) -> DataFrame:
    return E.enrich_readings(_readings(spark, base))


def round_measures(spark: SparkSession, base: str) -> DataFrame:
    return E.round_measures(_readings(spark, base))


# --- archive --------------------------------------------------------------------------

def archive_report(spark: SparkSession, base: str) -> DataFrame:
    """The archive of all readings, written to the archive table and read back."""
    rows = A.archive_report(_readings(spark, base))
    table = store.archive_table(spark, session.new_run_folder(spark, "archive-report"))
    table.upsert(rows)
    return _stored(table, rows, A.ARCHIVE_COLUMNS)


def archive_report_compat(spark: SparkSession, base: str) -> DataFrame:
    return A.archive_report(_readings(spark, base), compat=True)


def archive_snapshot(spark: SparkSession, base: str) -> DataFrame:
    instant, readings = _recent_readings(spark, base, 15 * 60)
    return A.archive_snapshot(readings, instant)


def write_archive(spark: SparkSession, base: str) -> DataFrame:
    """Writes the archive as a backfill in two time ranges, reruns it whole, reads it back."""
    rows = A.archive_report(_readings(spark, base))
    table = store.archive_table(spark, session.new_run_folder(spark, "archive"))
    split = F.to_timestamp(F.lit("2025-06-01 00:00:00"))
    table.upsert(rows.where(F.col("timestamp") < split))
    table.upsert(rows.where(F.col("timestamp") >= split))
    table.upsert(rows)
    return _stored(table, rows, A.ARCHIVE_COLUMNS)


def report_notifications(spark: SparkSession, base: str) -> DataFrame:
    every = A.notify_every(T.destinations(spark, base), "archive")
    return A.report_notifications(A.archive_report(_readings(spark, base)), every)


# --- decoder lines: parsing, registry, ingest ------------------------------------------

def classify_lines(spark: SparkSession, base: str) -> DataFrame:
    return _parsed(spark, base).select("line_id", "receiver_id", "kind")


def receiver_notices(spark: SparkSession, base: str) -> DataFrame:
    session.configure(spark)
    return L.receiver_notices(T.decoder_lines(spark, base))


def ingest_json_lines(spark: SparkSession, base: str) -> DataFrame:
    """Typed fields of message lines; lines that can't be read go to a quarantine table with the reason."""
    session.configure(spark)
    root = session.new_run_folder(spark, "json-lines")
    parsed = IG.stage_lines(T.decoder_lines(spark, base), f"{root}/parsed")
    unread = parsed.where(F.col("has_time") & ~F.col("well_formed")).select("line_id", "value", "reason")
    store.quarantine_table(spark, root).append(unread, batch_id="lines")
    return L.json_messages(parsed)


def quarantine_lines(spark: SparkSession, base: str) -> DataFrame:
    return L.quarantine_lines(_parsed(spark, base))


def merge_receivers(spark: SparkSession, base: str) -> DataFrame:
    """One row per radio message, however many receivers heard it."""
    return L.merge_receivers(L.accepted_messages(_parsed(spark, base)))


def filter_model(spark: SparkSession, base: str) -> DataFrame:
    return L.model_messages(_parsed(spark, base))


def event_time(spark: SparkSession, base: str) -> DataFrame:
    return L.event_times(_parsed(spark, base))


def _accepted(spark: SparkSession, base: str) -> DataFrame:
    return L.accepted_messages(_parsed(spark, base))


def unknown_devices(spark: SparkSession, base: str) -> DataFrame:
    return D.unknown_devices(_accepted(spark, base), T.devices(spark, base))


def register_devices(spark: SparkSession, base: str) -> DataFrame:
    """Registers unseen stations, writing the new rows to the registry additions."""
    devices = T.devices(spark, base)
    messages = _accepted(spark, base)
    additions = store.registry_additions(spark, session.new_run_folder(spark, "registry"))
    additions.append(D.new_registrations(messages, devices), batch_id="registration")
    added = additions.read()
    return devices.unionByName(added.select(*devices.columns)) if added is not None else devices


def resolve_device(spark: SparkSession, base: str) -> DataFrame:
    messages = _accepted(spark, base).select("line_id", "model", "model_id")
    return D.resolve_device(messages, T.devices(spark, base)).select("line_id", "model", "model_id", "device_id")


def load_devices(spark: SparkSession, base: str) -> DataFrame:
    session.configure(spark)
    return D.load_devices(T.devices(spark, base))


def normalize_readings(spark: SparkSession, base: str) -> DataFrame:
    session.configure(spark)
    return IG.normalize_readings(T.decoder_lines(spark, base), T.devices(spark, base))


def ingest_decoder_lines(spark: SparkSession, base: str) -> DataFrame:
    """Runs the batch ingest into a fresh store (twice, as a rerun) and returns the stored readings."""
    session.configure(spark)
    root = session.new_run_folder(spark, "ingest")
    lines, devices = T.decoder_lines(spark, base), T.devices(spark, base)
    IG.ingest_into(lines, devices, root, batch_id="lines-1")
    return IG.ingest_into(lines, devices, root, batch_id="lines-1")


def lines_to_archive(spark: SparkSession, base: str) -> DataFrame:
    """Decoder lines to the archive: ingest, store readings, summarise, upsert, read back."""
    session.configure(spark)
    root = session.new_run_folder(spark, "lines-archive")
    readings = IG.ingest_into(T.decoder_lines(spark, base), T.devices(spark, base), root, batch_id="lines-1")
    rows = A.archive_report(readings.withColumnRenamed("line_id", "reading_id"))
    table = store.archive_table(spark, root)
    table.upsert(rows)
    return _stored(table, rows, A.ARCHIVE_COLUMNS)


def text_logs_to_archive(spark: SparkSession, logs: str, devices: DataFrame, source_tz: str = "UTC",
                         as_stream: bool = False) -> DataFrame:
    """The archive of the plain text logs in the folder ``logs``, read at once or as a stream.

    Message times without an offset are local in ``source_tz``.
    """
    session.configure(spark)
    root = session.new_run_folder(spark, "text-logs")
    if as_stream:
        TL.stage_stream(text_logs.stream_logs(spark, logs), f"{root}/parsed", f"{root}/_checkpoint").awaitTermination()
        staged = spark.read.parquet(f"{root}/parsed")
    else:
        staged = IG.stage_lines(text_logs.read_logs(spark, logs), f"{root}/parsed")
    stored = TL.archive_logs(staged, devices, root, source_tz)
    return stored.select(*A.ARCHIVE_COLUMNS)


def rolling_archive(spark: SparkSession, base: str) -> DataFrame:
    """The archive kept up batch by batch, with a week of raw readings in store; four weeks of lines at a time."""
    session.configure(spark)
    rolling = RO.RollingArchive(spark, session.new_run_folder(spark, "rolling"))
    RO.roll(T.decoder_lines(spark, base), rolling, days_at_once=28)
    columns = ["model_id" if c == "device_id" else c for c in A.ARCHIVE_COLUMNS]
    stored = rolling.archive.read()
    if stored is None:
        stored = A.archive_report(_readings(spark, base)).limit(0).withColumn("model_id", F.lit(None).cast("string"))
    return stored.select(*columns)


def repair_late_ticks(spark: SparkSession, base: str) -> DataFrame:
    """Archive rows of ticks that received readings after the cutoff, recomputed and upserted.

    Parsed lines and readings are written once, since later steps read them several times.
    """
    session.configure(spark)
    root = session.new_run_folder(spark, "repair")
    parsed = IG.stage_lines(T.decoder_lines(spark, base), f"{root}/parsed")
    arrivals = IG.ingest_parsed(parsed, T.devices(spark, base)).arrivals
    arrivals.withColumnRenamed("line_id", "reading_id").write.parquet(f"{root}/arrivals")
    rows = A.repair_late_ticks(spark.read.parquet(f"{root}/arrivals"), REPAIR_CUTOFF)
    table = store.archive_table(spark, root)
    table.upsert(rows)
    return _stored(table, rows, A.ARCHIVE_COLUMNS)


def late_readings(spark: SparkSession, base: str) -> DataFrame:
    messages = _accepted(spark, base).select("line_id", "model_id", "timestamp", "received_at")
    return RD.late_readings(session.cut_lineage(messages))


# --- weather networks and delivery --------------------------------------------------------

def _provider(spark: SparkSession, base: str, name: str, compat: bool = False) -> DataFrame:
    readings = _readings(spark, base)
    interval = P.provider_interval(T.destinations(spark, base), name)
    return P.provider_report(readings, name, interval, compat=compat)


def metoffice_report(spark: SparkSession, base: str) -> DataFrame:
    return _provider(spark, base, "metoffice")


def openweathermap_report(spark: SparkSession, base: str) -> DataFrame:
    return _provider(spark, base, "openweathermap")


def pwsweather_report(spark: SparkSession, base: str) -> DataFrame:
    return _provider(spark, base, "pwsweather")


def pwsweather_report_compat(spark: SparkSession, base: str) -> DataFrame:
    return _provider(spark, base, "pwsweather", compat=True)


def wunderground_report(spark: SparkSession, base: str) -> DataFrame:
    return _provider(spark, base, "wunderground")


def wunderground_report_compat(spark: SparkSession, base: str) -> DataFrame:
    return _provider(spark, base, "wunderground", compat=True)


def windy_report(spark: SparkSession, base: str) -> DataFrame:
    return _provider(spark, base, "windy")


def windy_report_compat(spark: SparkSession, base: str) -> DataFrame:
    return _provider(spark, base, "windy", compat=True)


def station_requests(spark: SparkSession, base: str) -> DataFrame:
    return DL.station_requests(_readings(spark, base), T.provider_stations(spark, base), T.destinations(spark, base))


def encode_requests(spark: SparkSession, base: str) -> DataFrame:
    return DL.encode_requests(_readings(spark, base), T.provider_stations(spark, base), T.destinations(spark, base))


def provider_requests_compat(spark: SparkSession, base: str) -> DataFrame:
    """Requests as the historic software sent them, one station id per network for all devices."""
    readings = _readings(spark, base)
    stations = DL.shared_stations(readings, T.provider_stations(spark, base))
    return DL.encode_requests(readings, stations, T.destinations(spark, base), compat=True)


def provider_notifications(spark: SparkSession, base: str) -> DataFrame:
    """Every Nth report of each network; the alert feed pushes them as ``report`` events."""
    notices = DL.provider_notifications(_readings(spark, base), T.destinations(spark, base))
    message_queue(spark, base).append(AL.notice_messages(notices, F.col("destination"), "tick"))
    return notices


def deliver_requests(spark: SparkSession, base: str) -> DataFrame:
    """Plans delivery of every encoded request not yet acknowledged, through the dry-run transport."""
    requests = DL.encode_requests(
        _readings(spark, base), T.provider_stations(spark, base), T.destinations(spark, base)
    )
    answered = T.delivery_responses(spark, base).join(T.delivery_targets(spark, base), "response_id")
    sent = DL.deliver_requests(requests, acknowledged=answered)
    log = store.AppendTable(spark, f"{session.new_run_folder(spark, 'responses')}/responses",
                            ["destination", "device_id", "tick", "station_id"])
    log.append(sent, batch_id="delivery")
    return _stored(log, sent, sent.columns)


def redeliver_reports(spark: SparkSession, base: str, transport: DL.Transport = DL.dry_run_transport) -> DataFrame:
    """Reports their network station never acknowledged, rebuilt from the ingested lines and sent again.

    Responses are kept for all runs over ``base``: what one of them acknowledges is not sent once more.
    """
    folder = session.new_run_folder(spark, "redelivered-readings")
    ingest_decoder_lines(spark, base).write.parquet(folder)
    readings = spark.read.parquet(folder)
    stations = T.provider_stations(spark, base)
    waiting = RE.unacknowledged(T.delivery_responses(spark, base), T.delivery_targets(spark, base), stations)
    reports = session.cut_lineage(RE.redeliver_reports(readings, session.cut_lineage(waiting), T.destinations(spark, base)))
    log = redelivery_log(spark, base)
    sent = DL.deliver_requests(reports.where("sent_again"), transport, acknowledged=store.read_or_none(spark, log))
    sent.write.mode("append").parquet(log)
    return reports


def upload_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per network station and day, how many reports of the ingested lines were due and what became of them."""
    readings = ingest_decoder_lines(spark, base)
    due = DL.station_requests(readings, T.provider_stations(spark, base), T.destinations(spark, base))
    attempts = RE.attempts_by_station(T.delivery_responses(spark, base), T.delivery_targets(spark, base))
    return RE.upload_coverage(due, attempts)


def redelivery_log(spark: SparkSession, base: str) -> str:
    """The folder with the responses to every report of ``base`` that was sent again."""
    return f"{session.lasting_folder(spark, 'redelivery', base)}/responses"


def check_acks(spark: SparkSession, base: str) -> DataFrame:
    session.configure(spark)
    return DL.check_acks(T.delivery_responses(spark, base))


def pending_requests(spark: SparkSession, base: str) -> DataFrame:
    session.configure(spark)
    return DL.pending_requests(T.delivery_responses(spark, base))


def delivery_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Failed attempts as error events; the alert feed pushes them."""
    session.configure(spark)
    responses = T.delivery_responses(spark, base)
    message_queue(spark, base).append(AL.failure_messages(responses))
    return DL.delivery_alerts(responses)


def alert_feed(spark: SparkSession, base: str, transport: AL.PushTransport = AL.dry_run_push) -> DataFrame:
    """The push feed of the event log; pushes it and the queued messages of other jobs, each once."""
    session.configure(spark)
    events = T.log_events(spark, base)
    messages, queued = AL.log_messages(events), message_queue(spark, base).read()
    AL.push(messages if queued is None else messages.unionByName(queued), transport, push_log(spark, base))
    return DL.alert_feed(events)


def push_alerts(spark: SparkSession, base: str, transport: AL.PushTransport = AL.dry_run_push) -> DataFrame:
    """Every message due for the push topic, from log, uploads, archive and networks; pushes each once."""
    readings, destinations = _readings(spark, base), T.destinations(spark, base)
    due = AL.due_messages(T.log_events(spark, base), T.delivery_responses(spark, base), readings, destinations)
    due = session.cut_lineage(due)
    AL.push(due, transport, push_log(spark, base))
    return due


def message_queue(spark: SparkSession, base: str) -> store.AppendTable:
    """Messages that jobs over ``base`` have left for the alert feed."""
    return store.AppendTable(spark, f"{session.lasting_folder(spark, 'push', base)}/queue", AL.KEY)


def push_log(spark: SparkSession, base: str) -> str:
    """The folder with every attempt to push a message of the tables in ``base``."""
    return f"{session.lasting_folder(spark, 'push', base)}/attempts"


def archive_compaction(spark: SparkSession, base: str) -> DataFrame:
    """The versioned archive rewritten with one row per key, read back.

    The compacted archive goes to a folder of its own and the versions stay as
    they are, so an interrupted run loses nothing.
    """
    session.configure(spark)
    folder = session.new_run_folder(spark, "compacted-archive")
    A.compact_versions(T.read_table(spark, base, "archive_versions")).write.parquet(folder)
    return spark.read.parquet(folder)


def archive_migration(spark: SparkSession, base: str) -> DataFrame:
    """The archive brought up to today's formulas without its readings, written and read back.

    It goes to a folder of its own, so an interrupted run leaves the old archive whole.
    """
    session.configure(spark)
    folder = session.new_run_folder(spark, "migrated-archive")
    A.migrate_archive(A.compact_versions(T.read_table(spark, base, "archive_versions"))).write.parquet(folder)
    return spark.read.parquet(folder)


# --- streaming: bounded replays of the decoder lines ------------------------------------

def _line_stream(spark: SparkSession, base: str, root: str) -> DataFrame:
    session.configure(spark)
    return S.line_stream(T.decoder_lines(spark, base), f"{root}/lines")


def _stream_readings(spark: SparkSession, base: str, name: str) -> tuple[str, DataFrame]:
    """Ingest stream into a fresh store, run twice (the second run resumes from the checkpoint)."""
    root = session.new_run_folder(spark, name)
    devices = T.devices(spark, base)
    S.run_ingest(_line_stream(spark, base, root), devices, root)
    return root, S.run_ingest(_line_stream(spark, base, root), devices, root)


def stream_ingest(spark: SparkSession, base: str) -> DataFrame:
    return _stream_readings(spark, base, "stream-ingest")[1]


def stream_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Lines that the streaming ingest rejects, read back from its quarantine table after a restart."""
    root = session.new_run_folder(spark, "stream-quarantine")
    for _ in range(2):
        S.start_quarantine(_line_stream(spark, base, root), root).awaitTermination()
    return spark.read.schema(L.QUARANTINE_SCHEMA).parquet(f"{root}/quarantine_stream")


def stream_rain_delta(spark: SparkSession, base: str) -> DataFrame:
    """Keyed-state increments of every accepted message, via a file sink with a checkpoint."""
    root = session.new_run_folder(spark, "stream-rain")
    parsed = L.parse_lines(_line_stream(spark, base, root))
    messages = IG.normalize(L.accepted_messages(parsed)).select("line_id", "model", "model_id", "timestamp", R.COUNTER)
    out = S.stream_rain_increments(messages).select("line_id", "model", "model_id", "timestamp", "rainfall_mm")
    for _ in range(2):
        q = (out.writeStream.format("parquet").option("checkpointLocation", f"{root}/_checkpoint")
             .trigger(availableNow=True).start(f"{root}/increments"))
        q.awaitTermination()
    return spark.read.parquet(f"{root}/increments")


def stream_interval_summary(spark: SparkSession, base: str) -> DataFrame:
    """Closed intervals from the stream, restarted once; the end of the input closes the last ones."""
    root, stored = _stream_readings(spark, base, "stream-summary")
    runs = []
    for _ in range(2):
        runs.append(SR.start_interval_summary(
            SR.reading_stream(spark, f"{root}/ingested_readings"), f"{root}/summary", f"{root}/_checkpoints/summary"
        ))
        runs[-1].awaitTermination()
    last = I.interval_summary(SR.open_readings(stored, SR.final_watermark(*runs))).select(*I.SUMMARY_COLUMNS)
    emitted = store.read_or_none(spark, f"{root}/summary")
    return last if emitted is None else emitted.select(*I.SUMMARY_COLUMNS).unionByName(last)


def stream_archive(spark: SparkSession, base: str) -> DataFrame:
    """Closed intervals as archive rows, restarted once; the end of the input closes the last ones."""
    root, stored = _stream_readings(spark, base, "stream-archive")
    runs = []
    for _ in range(2):
        runs.append(SR.start_archive(SR.reading_stream(spark, f"{root}/ingested_readings"), root))
        runs[-1].awaitTermination()
    last = A.archive_report(SR.open_readings(stored, SR.final_watermark(*runs)))
    archive = store.archive_table(spark, root)
    archive.upsert(last)
    return _stored(archive, last, A.ARCHIVE_COLUMNS)


def stream_silent_devices(spark: SparkSession, base: str) -> DataFrame:
    """Outages from the stream of reading times, restarted once; late readings don't count."""
    root, _ = _stream_readings(spark, base, "stream-outages")
    folder = f"{root}/outage_stream"
    for _ in range(2):
        SO.start_outages(SO.times_log(spark, root).stream(SO.TIMES, SO.FILES_PER_TRIGGER), folder).awaitTermination()
    return SO.all_outages(spark, folder)


def stream_provider_reports(spark: SparkSession, base: str) -> DataFrame:
    """Every closed tick of each enabled network, sent once through the dry-run transport; the responses."""
    root, _ = _stream_readings(spark, base, "stream-providers")
    sent = SR.send_closed_ticks(f"{root}/ingested_readings", root, T.provider_stations(spark, base), T.destinations(spark, base))
    return sent if sent is not None else spark.createDataFrame([], DL.RESPONSE_SCHEMA)
