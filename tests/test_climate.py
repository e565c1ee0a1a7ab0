"""Climate means keep all decimals."""

from __future__ import annotations

import pytest

from stationflow.operators.climate import climate_summary

from .helpers import readings


def test_means_are_not_cut(spark):
    rows = readings(spark, [dict(reading_id=i, time=f"2024-01-0{1 + i % 2} 12:0{i}:00", temperature_c=1 / 3 + i) for i in range(4)])
    month = climate_summary(rows).where("period = 'month'").first()
    assert month.readings == 4 and month.temperature_mean_c == pytest.approx(1 / 3 + 1.5, abs=1e-12)
