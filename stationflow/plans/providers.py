"""Observation payloads for the public weather networks.

Each network is described by a ``ProviderSpec``: the trailing horizons its
payload needs, how each field is computed from the per-tick aggregates, how a
row is encoded on the wire and which response acknowledges it. One
``report_base`` table (a single aggregate of the readings plus one running
sum per station over tick rows) feeds every field, so adding a network means
adding a spec, not a job.

Fields are rounded to 2 decimals from unrounded aggregates. Formulas apply to
aggregates: the dew point is that of the mean temperature and mean humidity.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions import units as U
from stationflow.functions import weather as W
from stationflow.functions.rounding import r2
from stationflow.functions.timefmt import epoch_seconds, text_time
from stationflow.operators.horizons import DAY, HOUR, MONTH, YEAR, report_base
from stationflow.operators.intervals import DEFAULT_INTERVAL_MIN


@dataclass(frozen=True)
class ProviderSpec:
    name: str
    horizons: dict[str, int]
    rain_today: bool
    two_minute: bool
    fields: Callable[[bool], list[Column]]
    encoding: str
    ack_status: int
    ack_body: str
    identity: tuple[str, ...] = field(default_factory=tuple)
    drop_without_2min_in_compat: bool = False


def _t() -> Column:
    return F.col("temperature_c")


def _rh() -> Column:
    return F.col("humidity")


def _wind() -> Column:
    return F.col("wind_speed_avg_ms")


def _dir(compat: bool) -> Column:
    return F.col("_dir_arith") if compat else F.col("wind_direction_degrees")


def _dew(compat: bool) -> Column:
    return W.dew_point(_t(), _rh(), compat=compat)


def _inch(label: str) -> Column:
    return r2(U.mm_to_inch(F.col(label)))


def _metoffice(compat: bool) -> list[Column]:
    return [
        text_time(F.col("tick")).alias("dateutc"),
        _inch("rain_today").alias("dailyrainin"),
        r2(U.celsius_to_fahrenheit(_dew(compat))).alias("dewptf"),
        r2(_rh()).alias("humidity"),
        _inch("rainfall_mm").alias("rainin"),
        r2(U.celsius_to_fahrenheit(_t())).alias("tempf"),
        r2(_dir(compat)).alias("winddir"),
        r2(U.ms_to_mph(_wind())).alias("windspeedmph"),
    ]


def _openweathermap(compat: bool) -> list[Column]:
    return [
        epoch_seconds(F.col("tick")).alias("dt"),
        r2(_t()).alias("temperature"),
        r2(_wind()).alias("wind_speed"),
        r2(_dir(compat)).alias("wind_deg"),
        r2(_rh()).alias("humidity"),
        r2(F.col("rain_1h")).alias("rain_1h"),
        r2(F.col("rain_6h")).alias("rain_6h"),
        r2(F.col("rain_24h")).alias("rain_24h"),
    ]


def _pwsweather(compat: bool) -> list[Column]:
    hour = "rain_24h" if compat else "rain_1h"
    year = "rain_2y" if compat else "rain_year"
    return [
        text_time(F.col("tick")).alias("dateutc"),
        r2(F.col("wind_direction_degrees")).alias("winddir"),
        r2(U.ms_to_mph(_wind())).alias("windspeedmph"),
        r2(U.celsius_to_fahrenheit(_t())).alias("tempf"),
        _inch(hour).alias("rainin"),
        _inch("rain_24h").alias("dailyrainin"),
        _inch("rain_month").alias("monthrainin"),
        _inch(year).alias("yearrainin"),
        r2(U.celsius_to_fahrenheit(_dew(compat))).alias("dewptf"),
        r2(_rh()).alias("humidity"),
    ]


def _wunderground(compat: bool) -> list[Column]:
    mph = r2(U.ms_to_mph(_wind()))
    if compat:
        wind2, dir2 = mph, r2(_dir(True))
    else:
        wind2 = r2(U.ms_to_mph(F.col("wind_2m")))
        dir2 = r2(F.col("dir_2m"))
    return [
        text_time(F.col("tick")).alias("dateutc"),
        r2(_dir(compat)).alias("winddir"),
        mph.alias("windspeedmph"),
        wind2.alias("windspdmph_avg2m"),
        dir2.alias("winddir_avg2m"),
        r2(_rh()).alias("humidity"),
        r2(U.celsius_to_fahrenheit(_dew(compat))).alias("dewptf"),
        r2(U.celsius_to_fahrenheit(_t())).alias("tempf"),
        _inch("rain_1h").alias("rainin"),
        _inch("rain_today").alias("dailyrainin"),
    ]


def _windy(compat: bool) -> list[Column]:
    dew = _dew(compat)
    return [
        text_time(F.col("tick")).alias("dateutc"),
        r2(_t()).alias("temp"),
        r2(_wind()).alias("wind"),
        r2(_dir(compat)).alias("winddir"),
        r2(_rh()).alias("rh"),
        (dew if compat else r2(dew)).alias("dewpoint"),
        r2(F.col("rain_1h")).alias("precip"),
    ]


# Expected acknowledgements: HTTP status and exact response body.
PROVIDERS: dict[str, ProviderSpec] = {
    "metoffice": ProviderSpec(
        "metoffice", {}, True, False, _metoffice, "query", 200, "{}",
        ("siteid", "siteAuthenticationKey", "softwaretype"),
    ),
    "openweathermap": ProviderSpec(
        "openweathermap", {"1h": HOUR, "6h": 6 * HOUR, "24h": DAY}, False, False, _openweathermap,
        "json", 204, "", ("appid", "station_id"),
    ),
    "pwsweather": ProviderSpec(
        "pwsweather", {"1h": HOUR, "24h": DAY, "month": MONTH, "year": YEAR}, False, False, _pwsweather,
        "query", 200, '{"error":null,"success":true}\n', ("ID", "PASSWORD", "softwaretype", "action"),
    ),
    "wunderground": ProviderSpec(
        "wunderground", {"1h": HOUR}, True, True, _wunderground, "query", 200, "success\n",
        ("action", "ID", "PASSWORD", "softwaretype"), drop_without_2min_in_compat=True,
    ),
    "windy": ProviderSpec(
        "windy", {"1h": HOUR}, False, False, _windy, "query", 200, "SUCCESS", ("station",),
    ),
}

# Horizons the historic software used for PWSWeather: a day for "hour", two years for "year".
PWSWEATHER_COMPAT_HORIZONS = {"24h": DAY, "month": MONTH, "2y": 2 * YEAR}


def provider_interval(destinations: DataFrame | None, name: str, default: int = DEFAULT_INTERVAL_MIN) -> int:
    """Report interval of a network from the destinations table (one small lookup)."""
    if destinations is None:
        return default
    row = destinations.where(F.col("destination") == F.lit(name)).select("send_interval_minutes").first()
    return int(row[0]) if row is not None and row[0] is not None else default


def provider_report(
    readings: DataFrame, name: str, interval_min: int = DEFAULT_INTERVAL_MIN, compat: bool = False
) -> DataFrame:
    """Payload rows of one network: ``device_id`` and its wire fields, per report tick."""
    spec = PROVIDERS[name]
    horizons = PWSWEATHER_COMPAT_HORIZONS if (compat and name == "pwsweather") else spec.horizons
    base = report_base(
        readings, interval_min, horizons=horizons, rain_today=spec.rain_today,
        two_minute=spec.two_minute or (compat and spec.drop_without_2min_in_compat), compat=compat,
    )
    if compat and spec.drop_without_2min_in_compat:
        base = base.where(F.col("readings_2m") > 0)
    if compat and name == "metoffice":  # its day opens at midnight; without a reading since, there is no report
        base = base.where(F.col("on_tick") | (F.col("tick") != F.date_trunc("day", "tick")))
    return base.select(F.col("device_id"), *spec.fields(compat))
