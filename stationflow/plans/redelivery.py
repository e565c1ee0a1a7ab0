"""Sending again what a weather network never acknowledged.

Each attempt was addressed to one station id of its network, and only an
acknowledgement under the same id settles a report. What is still open, and
still has its id, is rebuilt from the readings and encoded as it was first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow import session
from stationflow.operators.instants import report_bases_at
from stationflow.plans.delivery import enabled_destinations, is_acknowledged, wire_request
from stationflow.plans.providers import PROVIDERS

REPORT = ["destination", "device_id", "tick", "station_id"]
#: What payloads are made from, besides rain over the networks' horizons.
BASE_COLUMNS = [
    "device_id", "tick", "interval_min", "temperature_c", "humidity", "wind_speed_avg_ms", "wind_direction_degrees",
    "rainfall_mm", "rain_today", "wind_2m", "dir_2m",
]
SCHEMA = (
    "destination string, device_id bigint, tick timestamp, station_id string, attempts bigint, "
    "last_sent_at timestamp, sent_again boolean, query string, body string"
)


def attempts_by_station(responses: DataFrame, targets: DataFrame) -> DataFrame:
    """Each report's attempts by station id: their number, the latest, and whether one was acknowledged (``ok``).

    Attempts whose station id is not known are left out.
    """
    ok = is_acknowledged(F.col("destination"), F.col("status"), F.col("body"))
    attempts = responses.join(targets.where(F.col("station_id").isNotNull()), "response_id")
    return attempts.groupBy(*REPORT).agg(
        F.bool_or(ok).alias("ok"), F.count("*").alias("attempts"), F.max("sent_at").alias("last_sent_at")
    )


def unacknowledged(responses: DataFrame, targets: DataFrame, stations: DataFrame) -> DataFrame:
    """Reports without an acknowledged attempt, by station id, with ``attempts`` and ``last_sent_at``.

    Ids that ``stations`` no longer lists for that network and device are left out.
    """
    reports = attempts_by_station(responses, targets)
    return reports.where(~F.col("ok")).drop("ok").join(stations, ["destination", "device_id", "station_id"], "left_semi")


def upload_coverage(due: DataFrame, attempts: DataFrame) -> DataFrame:
    """What became of the ``due`` reports, per network station and UTC day.

    A due report counts as acknowledged, refused (tried in vain) or never sent.
    ``stray_attempts`` are those of reports that weren't due, such as uploads of
    disabled networks or to station ids given up since.
    """
    both = due.select(*REPORT, F.lit(True).alias("_due")).join(attempts, REPORT, "full")
    is_due, tried = F.col("_due").isNotNull(), F.col("attempts").isNotNull()
    return both.groupBy("destination", "device_id", "station_id", F.to_date("tick").alias("day")).agg(
        F.count_if(is_due).alias("due"),
        F.count_if(is_due & F.col("ok")).alias("acknowledged"),
        F.count_if(is_due & ~F.col("ok")).alias("refused"),
        F.count_if(is_due & ~tried).alias("never_sent"),
        F.coalesce(F.sum(F.when(~is_due, F.col("attempts"))), F.lit(0)).alias("stray_attempts"),
    )


def redeliver_reports(readings: DataFrame, open_reports: DataFrame, destinations: DataFrame) -> DataFrame:
    """The requests of ``open_reports`` of enabled networks, rebuilt from ``readings``.

    ``sent_again`` is false, without a request, where the device has no reading
    in the report's interval.
    """
    out = readings.sparkSession.createDataFrame([], SCHEMA)
    networks = enabled_destinations(destinations)
    if not networks:
        return out
    # Reports of all networks share one pass over the readings; what each needs of it is stored once.
    specs = [PROVIDERS[name] for name, _, _ in networks]
    horizons = {label: length for spec in specs for label, length in spec.horizons.items()}
    interval = F.create_map(*[F.lit(part) for name, minutes, _ in networks for part in (name, minutes)])
    due = open_reports.withColumn("interval_min", interval[F.col("destination")]).where(F.col("interval_min").isNotNull())
    bases = report_bases_at(readings, due, horizons, rain_today=True, two_minute=True)
    bases = session.cut_lineage(bases.select(*BASE_COLUMNS, *[f"rain_{label}" for label in horizons]))
    for (name, minutes, software), spec in zip(networks, specs):
        reports = open_reports.where(F.col("destination") == F.lit(name))
        base = bases.where(F.col("interval_min") == F.lit(minutes))
        payload = base.select("device_id", "tick", *spec.fields(False), F.lit(True).alias("_built"))
        query, body = wire_request(name, software, payload.columns[2:-1])
        built = F.col("_built").isNotNull()
        part = reports.join(payload, ["device_id", "tick"], "left").select(
            *REPORT, "attempts", "last_sent_at", built.alias("sent_again"),
            F.when(built, query).alias("query"), F.when(built, body).alias("body"),
        )
        out = out.unionByName(part)
    return out
