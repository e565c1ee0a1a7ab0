"""Rain events on planted counters."""

from __future__ import annotations

import pytest

from stationflow.operators.rain_events import rain_events

from .helpers import readings

# Time and rain counter: a gap of exactly six hours, a silence of over an hour, a reset, a repeated reading.
COUNTERS = [
    ("00:00:00", 1.0), ("00:30:00", 1.5), ("01:29:59", 2.5), ("01:30:00", 2.6), ("02:30:00", 2.6), ("04:00:00", 9.0),
    ("06:40:00", 9.0), ("07:30:00", 9.2), ("08:00:00", 0.3), ("08:00:00", 0.3),
]


def test_events_end_after_six_dry_hours(spark):
    rows = readings(spark, [dict(reading_id=i, time=f"2024-01-01 {at}", rainfall_mm_accumulated_since_boot=counter)
                            for i, (at, counter) in enumerate(COUNTERS)])
    shown = lambda r: (f"{r.started_at:%H:%M:%S}", f"{r.ended_at:%H:%M:%S}", r.wet_readings, r.rainfall_mm,
                       r.heaviest_hour_mm, f"{r.heaviest_hour_at:%H:%M:%S}")
    got = sorted(shown(r) for r in rain_events(rows).collect())
    assert got == [("00:30:00", "01:30:00", 3, 1.6, 1.5, "01:29:59"), ("07:30:00", "08:00:00", 2, 0.5, 0.5, "08:00:00")]
    assert [shown(r)[2:4] for r in rain_events(rows, 7).collect()] == [(5, 2.1)]
    with pytest.raises(ValueError):
        rain_events(rows, 0)
