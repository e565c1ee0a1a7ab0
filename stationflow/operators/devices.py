"""Device registry: lookup, unknown stations, registration and resolution.

A station is identified by ``(model, model_id)``, where ``model_id`` is the
message ``id`` as text. The registry may hold a key more than once (a station
registered twice); the lowest ``device_id`` wins everywhere, so two stations
never share an id and one station always resolves to the same id.

The registry is a dimension: one row per station, far smaller than the
readings. Joins against it are left to the planner, which broadcasts it when
its measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and
AQE's runtime statistics confirm it, and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNPLACED = {"lon": 0.0, "lat": 0.0, "location": "Unknown"}


def load_devices(devices: DataFrame) -> DataFrame:
    """One lookup row per station key, from its lowest ``device_id``.

    Columns: model, model_id, device_id, lon, lat, location, registrations.
    """
    first = F.min(F.struct("device_id", "lon", "lat", "location")).alias("first")
    return (
        devices.groupBy("model", "model_id")
        .agg(first, F.count(F.lit(1)).alias("registrations"))
        .select(
            "model", "model_id", "first.device_id", "first.lon", "first.lat",
            "first.location", "registrations",
        )
    )


def station_keys(devices: DataFrame) -> DataFrame:
    """Station key to lowest ``device_id``."""
    return devices.groupBy("model", "model_id").agg(F.min("device_id").alias("device_id"))


def unknown_devices(messages: DataFrame, devices: DataFrame) -> DataFrame:
    """Stations sending messages that have no registry row.

    ``messages`` needs model, model_id and line_id. Returns model, model_id,
    first_line_id (its smallest line_id) and lines (its number of messages).
    Aggregating first keeps the anti join to one row per station.
    """
    seen = messages.groupBy("model", "model_id").agg(
        F.min("line_id").alias("first_line_id"), F.count(F.lit(1)).alias("lines")
    )
    known = devices.select("model", "model_id").distinct()
    return seen.join(known, ["model", "model_id"], "left_anti")


# Stations first seen within so many line ids of each other are numbered together.
NUMBERING_BLOCK = 1_000_000


def serial_numbers(df: DataFrame, order: list[str], first: int, name: str) -> DataFrame:
    """Number rows ``first, first + 1, ...`` in ``order``, whose first column is a whole number.

    Rows are ranked inside blocks of that column, and each block starts after
    the rows of the blocks before it. Only the blocks' counts meet in one task.
    """
    blocked = df.withColumn("_block", F.floor(F.col(order[0]) / F.lit(NUMBERING_BLOCK)))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocked.groupBy("_block").agg(F.count("*").alias("_rows"))
    starts = starts.select("_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    rank = F.row_number().over(Window.partitionBy("_block").orderBy(*order))
    numbered = blocked.withColumn("_rank", rank).join(starts, "_block")
    return numbered.withColumn(name, F.col("_start") + F.col("_rank") + F.lit(first - 1)).drop("_block", "_rank", "_start")


def new_registrations(messages: DataFrame, devices: DataFrame) -> DataFrame:
    """Registry rows for unknown stations, with the next serial ids.

    Ids continue from the registry's maximum, ranked by first sighting, then
    model, then model_id.
    """
    unknown = unknown_devices(messages, devices)
    top = devices.agg(F.max("device_id")).first()[0] or 0
    numbered = serial_numbers(unknown, ["first_line_id", "model", "model_id"], top + 1, "device_id")
    return numbered.select(
        "device_id", "model", "model_id",
        F.lit(UNPLACED["lon"]).alias("lon"),
        F.lit(UNPLACED["lat"]).alias("lat"),
        F.lit(UNPLACED["location"]).alias("location"),
    )


def register_devices(messages: DataFrame, devices: DataFrame) -> DataFrame:
    """The whole registry after adding every unknown station once.

    Existing rows are returned unchanged; running again on the result adds
    nothing.
    """
    cols = ["device_id", "model", "model_id", "lon", "lat", "location"]
    return devices.select(*cols).unionByName(new_registrations(messages, devices).select(*cols))


def resolve_device(messages: DataFrame, devices: DataFrame) -> DataFrame:
    """Attach ``device_id`` (lowest registry id of the key, NULL if unknown)."""
    return messages.join(station_keys(devices), ["model", "model_id"], "left")
