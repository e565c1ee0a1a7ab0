"""Monthly climate on a regular grid, from stations scattered over it."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions.aggregates import exact_mean, exact_sum
from stationflow.functions.sphere import EARTH_RADIUS_KM, great_circle_km, is_placed
from stationflow.operators.rain import COUNTER, rain_increments

#: Cells of the grid in a degree, and around a circle of latitude.
PER_DEGREE = 4
AROUND = 360 * PER_DEGREE

MEASURES = ("temperature_c", "humidity", "rainfall_mm")


def monthly_climate(readings: DataFrame) -> DataFrame:
    """Mean temperature and humidity and total rain of each station and UTC month; NULL without values."""
    rows = rain_increments(readings.select("reading_id", "device_id", "timestamp", COUNTER, "temperature_c", "humidity"))
    return rows.groupBy("device_id", F.to_date(F.date_trunc("month", "timestamp")).alias("month")).agg(
        exact_mean(F.col("temperature_c")).alias("temperature_c"),
        exact_mean(F.col("humidity")).alias("humidity"),
        exact_sum(F.col("rainfall_mm")).alias("rainfall_mm"),
    )


def cells_near(stations: DataFrame, radius_km: float) -> DataFrame:
    """The cells whose centre lies within ``radius_km`` of each station (device_id, lon, lat).

    Returns device_id, cell_lon, cell_lat (the centre) and km. On each row of
    cells within reach, the haversine formula solved for the longitude tells how
    far east and west to go; near a pole that is all the way round.
    """
    reach = math.degrees(radius_km / EARTH_RADIUS_KM)
    centre = lambda number, first: (number + 0.5) / PER_DEGREE + first
    row = lambda lat, limit: F.least(F.greatest(F.floor((lat + 90) * PER_DEGREE), F.lit(0)), F.lit(limit))
    last = 180 * PER_DEGREE - 1
    rows = stations.withColumn("_row", F.explode(F.sequence(row(F.col("lat") - reach, last), row(F.col("lat") + reach, last))))
    rows = rows.withColumn("cell_lat", centre(F.col("_row"), -90))

    left = math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2) ** 2 - F.pow(F.sin(F.radians(F.col("cell_lat") - F.col("lat")) / 2), F.lit(2.0))
    scale = F.cos(F.radians("lat")) * F.cos(F.radians("cell_lat"))
    width = F.degrees(2 * F.asin(F.sqrt(F.when(left >= scale, F.lit(1.0)).otherwise(F.greatest(left, F.lit(0.0)) / scale))))
    column = lambda lon: F.floor((lon + 180) * PER_DEGREE)
    part = F.sequence(column(F.col("lon") - F.col("_width")) - 1, column(F.col("lon") + F.col("_width")) + 1)
    columns = F.when(F.col("_width") > 179, F.sequence(F.lit(0).cast("long"), F.lit(AROUND - 1).cast("long"))).otherwise(part)
    cells = rows.withColumn("_width", width).withColumn("_column", F.explode(columns))
    cells = cells.withColumn("cell_lon", centre(F.pmod("_column", F.lit(AROUND)), -180))
    km = great_circle_km(F.col("lon"), F.col("lat"), F.col("cell_lon"), F.col("cell_lat"))
    return cells.withColumn("km", km).where(F.col("km") <= radius_km).select("device_id", "cell_lon", "cell_lat", "km")


def _weighted_mean(name: str) -> Column:
    """Mean of the stations' values by nearness, kept between the smallest and the greatest of them."""
    value = F.col(name)
    weight = 1 / (1 + F.col("km") * F.col("km"))
    mean = F.sum(value * weight) / F.sum(F.when(value.isNotNull(), weight))
    return F.when(F.count(value) > 0, F.greatest(F.min(value), F.least(F.max(value), mean))).alias(name)


def climate_map(readings: DataFrame, devices: DataFrame, radius_km: float = 100.0) -> DataFrame:
    """Temperature, humidity and rain of each month and grid cell that has a station within ``radius_km``.

    Readings are reduced to one row per station and month before they meet the
    cells, and cells are summed where they arise, so a region crowded with
    stations costs one partial sum per cell and task.
    """
    placed = devices.where(is_placed(F.col("lon"), F.col("lat"))).select("device_id", "lon", "lat")
    near = monthly_climate(readings).join(cells_near(placed, radius_km), "device_id")
    return near.groupBy("month", F.col("cell_lon").alias("lon"), F.col("cell_lat").alias("lat")).agg(
        F.count("*").alias("stations"), *[_weighted_mean(name) for name in MEASURES])
