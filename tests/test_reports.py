"""Archive, horizons and increments against DuckDB SQL, brute force and small fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import stationflow
from stationflow.operators import horizons as H
from stationflow.operators import rain as R
from stationflow.operators import readings as RD
from stationflow.plans import archive as A
from stationflow.plans import providers as P
from stationflow.sources import tables as T

from .compare import assert_frames_match
from .helpers import readings

SQL = Path(stationflow.__file__).resolve().parent / "plans"


def one_tick(spark):
    return readings(spark, [
        dict(reading_id=1, time="2024-01-01 00:05:00", temperature_c=19.0, humidity=48.0, wind_speed_max_ms=3.0,
             wind_speed_avg_ms=1.0, wind_direction_degrees=337.5, rainfall_mm_accumulated_since_boot=10.0,
             device_battery_status=True, device_modulation="FSK"),
        dict(reading_id=2, time="2024-01-01 00:10:00", temperature_c=20.0, humidity=50.0, wind_speed_max_ms=5.5,
             wind_speed_avg_ms=2.0, wind_direction_degrees=22.5, rainfall_mm_accumulated_since_boot=10.8,
             device_battery_status=False, device_modulation="FSK"),
        dict(reading_id=3, time="2024-01-01 00:15:00", temperature_c=21.0, humidity=52.0, wind_speed_max_ms=4.0,
             wind_speed_avg_ms=3.0, wind_direction_degrees=0.0, rainfall_mm_accumulated_since_boot=0.4,
             device_battery_status=False, device_modulation="ASK"),
    ])


def test_one_tick_archive_default_and_compat(spark):
    base = one_tick(spark)
    inc = R.rain_delta(base).select("reading_id", "rainfall_mm")
    rows = base.drop("rainfall_mm").join(inc, "reading_id")
    assert {r.reading_id: r.rainfall_mm for r in inc.collect()} == {1: 0.0, 2: 0.8, 3: 0.4}
    got = A.archive_report(rows).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.temperature_c, r.temperature_f, r.temperature_k, r.humidity) == (20.0, 68.0, 293.15, 50.0)
    assert (r.wind_speed_max_ms, r.wind_speed_max_bft, r.wind_speed_avg_ms, r.wind_speed_avg_bft) == (5.5, 4, 2.0, 2)
    assert (r.rainfall_mm, r.rainfall_mm_accumulated_since_boot) == (1.2, 10.8)
    assert (r.wind_direction_degrees, r.wind_direction_cardinal) == (0.0, "N")
    assert (r.device_battery_status, r.device_modulation, r.dew_point_c) == (True, "FSK", 9.25)

    compat_inc = R.rain_delta_storage_order(base).select("reading_id", "rainfall_mm")
    assert {r.reading_id: r.rainfall_mm for r in compat_inc.collect()} == {1: 0.0, 2: 0.8, 3: -10.4}
    compat = A.archive_report(base.drop("rainfall_mm").join(compat_inc, "reading_id"), compat=True)
    got = sorted(compat.collect(), key=lambda x: x.timestamp)
    assert len(got) == 2
    assert (got[0].rainfall_mm, got[0].wind_direction_degrees, got[0].wind_direction_cardinal) == (-9.6, 120.0, "ESE")
    assert got[0].dew_point_c == 16.77


HORIZON_AGES = [(300, 1.0), (3600, 2.0), (5 * 3600, 4.0), (18 * 3600, 8.0), (20 * 86400, 16.0),
                (200 * 86400, 32.0), (500 * 86400, 64.0), (800 * 86400, 128.0)]
AS_OF = "2024-06-15 12:00:00"


@pytest.fixture(scope="module")
def horizon_readings(spark):
    t0 = pd.Timestamp(AS_OF)
    rows = [dict(reading_id=i + 1, time=str(t0 - pd.Timedelta(seconds=age)), rainfall_mm=mm)
            for i, (age, mm) in enumerate(HORIZON_AGES)]
    return readings(spark, rows)


def test_trailing_rain_snapshot(spark, horizon_readings):
    d = H.rain_trailing(horizon_readings, AS_OF).first()
    assert (d.rain_1h, d.rain_6h, d.rain_24h, d.rain_month, d.rain_year) == (1, 7, 15, 31, 63)
    c = H.rain_trailing(horizon_readings, AS_OF, inclusive_start=True).first()
    assert (c.rain_1h, c.rain_6h, c.rain_24h, c.rain_month, c.rain_year) == (3, 7, 15, 31, 63)


def test_backfill_horizons_match_snapshot_at_tick(spark, horizon_readings):
    base = H.report_base(horizon_readings, 15, horizons=H.STANDARD_HORIZONS, rain_today=True, two_minute=True)
    row = base.where(F.col("tick") == F.to_timestamp(F.lit(AS_OF))).first()
    assert (row.rain_1h, row.rain_6h, row.rain_24h, row.rain_month, row.rain_year, row.rain_today) == (1, 7, 15, 31, 63, 7)
    assert row.wind_2m is None and row.dir_2m is None


def test_provider_horizons_default_and_compat(spark, horizon_readings):
    tick = F.col("dateutc") == F.lit(AS_OF)
    inch = 0.0393700787
    d = P.provider_report(horizon_readings, "pwsweather").where(tick).first()
    assert (d.rainin, d.yearrainin) == (round(1 * inch, 2), round(63 * inch, 2))
    c = P.provider_report(horizon_readings, "pwsweather", compat=True).where(tick).first()
    assert (c.rainin, c.yearrainin) == (round(15 * inch, 2), round(127 * inch, 2))
    assert P.provider_report(horizon_readings, "wunderground").where(tick).count() == 1
    assert P.provider_report(horizon_readings, "wunderground", compat=True).where(tick).count() == 0


def brute_horizons(pdf: pd.DataFrame, interval_s: int, lengths: dict[str, int]) -> pd.DataFrame:
    pdf = pdf.assign(s=pdf.timestamp.astype("int64") // 10**9)
    out = []
    for dev, g in pdf.groupby("device_id"):
        s = g.s.to_numpy()
        rain = g.rainfall_mm.fillna(0.0).to_numpy()
        for t in np.unique(s + (-s) % interval_s):
            row = {"device_id": dev, "t": t}
            for label, h in lengths.items():
                row[label] = rain[(s > t - h) & (s <= t)].sum()
            out.append(row)
    return pd.DataFrame(out)


def test_horizons_match_brute_force(spark, sf001):
    r = T.load_readings(spark, sf001)
    lengths = {"1h": 3600, "24h": 86400, "month": H.MONTH}
    got = H.report_base(r, 15, horizons=lengths).select(
        "device_id", F.unix_seconds("tick").alias("t"), "rain_1h", "rain_24h", "rain_month").toPandas()
    exp = brute_horizons(r.select("device_id", "timestamp", "rainfall_mm").toPandas(), 900, lengths)
    exp = exp.rename(columns={"1h": "rain_1h", "24h": "rain_24h", "month": "rain_month"})
    assert_frames_match(got, exp, ["device_id", "t"], atol=1e-6)


def brute_delta(pdf: pd.DataFrame) -> dict[int, float | None]:
    out = {}
    for _, g in pdf.sort_values(["timestamp", "reading_id"]).groupby("device_id"):
        prev = None
        for row in g.itertuples():
            c = row.rainfall_mm_accumulated_since_boot
            if pd.isna(c):
                out[row.reading_id] = None
                continue
            out[row.reading_id] = 0.0 if prev is None else round(c - prev if c >= prev else c, 2) + 0.0
            prev = c
    return out


def brute_delta_storage(pdf: pd.DataFrame) -> dict[int, float | None]:
    out = {}
    for _, g in pdf.sort_values("reading_id").groupby("device_id"):
        best = None
        for row in g.itertuples():
            c = row.rainfall_mm_accumulated_since_boot
            if pd.isna(c):
                out[row.reading_id] = None
                continue
            out[row.reading_id] = 0.0 if best is None else round(c - best[2], 2) + 0.0
            key = (row.timestamp, row.reading_id, c)
            best = key if best is None or key[:2] > best[:2] else best
    return out


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_rain_increments_match_brute_force(spark, data_dir, which):
    r = T.load_readings(spark, os.path.join(data_dir, which))
    pdf = r.select("reading_id", "device_id", "timestamp", "rainfall_mm_accumulated_since_boot").toPandas()
    got = {x.reading_id: x.rainfall_mm for x in R.rain_delta(r).collect()}
    assert got == brute_delta(pdf)
    got_c = {x.reading_id: x.rainfall_mm for x in R.rain_delta_storage_order(r).collect()}
    assert got_c == brute_delta_storage(pdf)


def test_increments_sum_to_counter_growth_without_resets(spark):
    counters = [5.0, 5.2, 5.2, 6.9, 7.4, 7.45, 9.0]
    rows = [dict(reading_id=i, time=f"2024-01-0{1 + i // 3} 0{i}:00:00", rainfall_mm_accumulated_since_boot=c)
            for i, c in enumerate(counters)]
    got = R.rain_delta(readings(spark, rows)).agg(F.sum("rainfall_mm")).first()[0]
    assert got == pytest.approx(counters[-1] - counters[0])


def test_outage_boundary(spark):
    rows = [dict(reading_id=1, time="2024-01-01 00:00:00"), dict(reading_id=2, time="2024-01-01 00:14:59"),
            dict(reading_id=3, time="2024-01-01 00:29:59"), dict(reading_id=4, time="2024-01-01 00:29:59"),
            dict(reading_id=5, time="2024-01-02 00:10:00")]
    got = sorted((r.silent_from.isoformat(sep=" "), r.seconds) for r in RD.silent_devices(readings(spark, rows)).collect())
    assert got == [("2024-01-01 00:14:59", 900), ("2024-01-01 00:29:59", 85201)]


def test_outages_match_brute_force(spark, sf001):
    r = T.load_readings(spark, sf001)
    got = RD.silent_devices(r).select("device_id", F.unix_seconds("silent_from").alias("a"), "seconds").toPandas()
    pdf = r.select("device_id", F.unix_seconds("timestamp").alias("s")).toPandas()
    exp = []
    for dev, g in pdf.groupby("device_id"):
        s = np.unique(g.s.to_numpy())
        d = np.diff(s)
        exp += [(dev, a, b) for a, b in zip(s[:-1][d >= 900], d[d >= 900])]
    assert_frames_match(got, pd.DataFrame(exp, columns=["device_id", "a", "seconds"]), ["device_id", "a"])


def test_snapshot_at_a_tick_equals_backfill_row(spark, sf001):
    r = T.load_readings(spark, sf001)
    tick = A.archive_report(r).agg(F.max("timestamp")).first()[0]
    instant = tick.strftime("%Y-%m-%d %H:%M:%S")
    snap = A.archive_snapshot(r, instant).toPandas()
    back = A.archive_report(r).where(F.col("timestamp") == F.lit(tick)).toPandas()
    assert len(snap) > 0
    assert_frames_match(snap, back, ["device_id", "timestamp"])


def test_results_ignore_input_partitioning(spark, sf001):
    r = T.load_readings(spark, sf001)
    shuffled = r.repartition(13, F.rand(seed=3))
    a = A.archive_report(r).toPandas()
    b = A.archive_report(shuffled).toPandas()
    assert_frames_match(a, b, ["device_id", "timestamp"], atol=0.0)
    d1 = R.rain_delta(r).toPandas()
    d2 = R.rain_delta(shuffled).toPandas()
    assert_frames_match(d1, d2, ["reading_id"], atol=0.0)


def test_longer_horizons_hold_at_least_as_much_rain(spark, sf001):
    r = T.load_readings(spark, sf001).withColumn("rainfall_mm", F.abs("rainfall_mm"))
    rows = H.report_base(r, 15, horizons=H.STANDARD_HORIZONS).select(
        "rain_1h", "rain_6h", "rain_24h", "rain_month", "rain_year").collect()
    assert all(x.rain_1h <= x.rain_6h <= x.rain_24h <= x.rain_month <= x.rain_year for x in rows)


def test_measures_nobody_reads_are_not_worked_out(spark):
    """Trailing rain alone needs no means and no most frequent modulation."""
    r = readings(spark, [dict(reading_id=1, time="2024-01-01 00:10:00")])
    base = H.report_base(r, 15, horizons={"1h": H.HOUR}, rain_today=True)
    plan = lambda rows: rows._jdf.queryExecution().optimizedPlan().toString()
    assert "mode(" in plan(base) and "mode(" not in plan(base.select("device_id", "tick", "rain_1h", "rain_today"))
