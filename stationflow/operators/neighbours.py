"""Stations held against their nearest neighbours, day by day.

A neighbour must have reported on the same day, so the nearest ones are looked
for anew each day. The sphere lies in a cube that is cut into cells, halved from
level to level. A station searches on the finest level that is sure to hold its
neighbours: if its own cell holds enough stations, they are no farther away than
the cell's diagonal, and all that are as near lie in the cells of twice the side
around it. So dense regions search small cells and lonely stations large ones,
the result is exact, and no station meets all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.aggregates import exact_mean
from stationflow.functions.rounding import r2, round_half_even
from stationflow.functions.sphere import great_circle_km, is_placed, unit_vector

#: Side of the only cell of level 0, which holds the whole sphere of radius 1.
WHOLE = 4.0
#: Levels of cells; those of the finest are about 1.5 km wide.
LEVELS = 15


def _cell(level: Column, vector: list[Column]) -> list[Column]:
    """Numbers of the cell that holds a position on one level."""
    side = F.lit(WHOLE) / F.pow(F.lit(2.0), level)
    return [F.floor((x + 1) / side).cast("int").alias(name) for x, name in zip(vector, "xyz")]


def nearest(points: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest other stations of each station and day (all, if fewer).

    ``points`` has one row per device_id and day with lon, lat and temperature_c.
    Returns device_id, day, km and neighbour_c (the neighbour's temperature).
    Ties go to the smallest device_id. Of stations at one spot only the first
    ``k`` + 1 can be anyone's neighbours, so no spot makes a cell overflow.
    """
    if k < 1:
        raise ValueError("at least one neighbour is needed")
    cell = ["day", "level", "x", "y", "z"]
    points = points.withColumn("_v", F.array(*unit_vector(F.col("lon"), F.col("lat"))))
    vector = [F.col("_v")[i] for i in range(3)]
    on_levels = lambda rows: rows.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1)))).select(
        "*", *_cell(F.col("level"), vector))

    at_spot = Window.partitionBy("day", "lon", "lat").orderBy("device_id")
    candidates = on_levels(points.withColumn("_place", F.row_number().over(at_spot)).where(F.col("_place") <= k + 1))
    full = candidates.groupBy(*cell).count().where(F.col("count") > k)
    finest = on_levels(points).join(full, cell, "left_semi").groupBy("device_id", "day").agg(F.max("level").alias("_full"))

    around = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    search = points.join(finest, ["device_id", "day"], "left").withColumn(
        "level", F.greatest(F.coalesce("_full", F.lit(0)) - 1, F.lit(0)))
    search = search.select("device_id", "day", "lon", "lat", "level", *_cell(F.col("level"), vector))
    for axis in "xyz":
        search = search.withColumn("_step", F.explode(around)).withColumn(axis, F.col(axis) + F.col("_step")).drop("_step")

    others = candidates.select(*cell, F.col("device_id").alias("_other"), F.col("lon").alias("_lon"),
                               F.col("lat").alias("_lat"), F.col("temperature_c").alias("neighbour_c"))
    km = great_circle_km(F.col("lon"), F.col("lat"), F.col("_lon"), F.col("_lat"))
    pairs = search.join(others, cell).where(F.col("device_id") != F.col("_other")).withColumn("km", km)
    by_distance = Window.partitionBy("device_id", "day").orderBy("km", "_other")
    ranked = pairs.withColumn("_rank", F.row_number().over(by_distance)).where(F.col("_rank") <= k)
    return ranked.select("device_id", "day", "km", "neighbour_c")


def neighbour_check(readings: DataFrame, devices: DataFrame, k: int = 5) -> DataFrame:
    """Mean temperature of each placed station and UTC day beside the median of its ``k`` nearest neighbours'.

    A station far off its neighbours day after day is badly placed or faulty.
    Stations without a position, and days on which no other station reported,
    give no row.
    """
    placed = devices.where(is_placed(F.col("lon"), F.col("lat"))).select("device_id", "lon", "lat")
    means = readings.groupBy("device_id", F.to_date("timestamp").alias("day")).agg(exact_mean(F.col("temperature_c")).alias("temperature_c"))
    points = means.where(F.col("temperature_c").isNotNull()).join(placed, "device_id")
    found = nearest(points, k).groupBy("device_id", "day").agg(
        F.count("*").alias("neighbours"),
        round_half_even(F.max("km"), 1).alias("farthest_km"),
        F.median("neighbour_c").alias("neighbour_median_c"),
    )
    return points.join(found, ["device_id", "day"]).select(
        "device_id", "day", "temperature_c", "neighbours", "farthest_km", "neighbour_median_c",
        r2(F.col("temperature_c") - F.col("neighbour_median_c")).alias("difference_c"),
    )
