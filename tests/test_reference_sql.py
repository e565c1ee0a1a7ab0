"""Every job that has reference SQL beside its code gives the same rows as that SQL in DuckDB."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

import stationflow
from stationflow import jobs

from .compare import assert_frames_match, duck

SQL_FILES = sorted(Path(stationflow.__file__).resolve().parent.rglob("*.sql"))


def key_of(sql: str) -> list[str]:
    for line in sql.splitlines():
        if line.startswith("-- key:"):
            return [k.strip() for k in line[len("-- key:"):].split(",")]
    raise AssertionError("reference SQL without a key line")


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("path", SQL_FILES, ids=[p.stem for p in SQL_FILES])
def test_job_matches_reference_sql(spark, data_dir, which, path):
    base = os.path.join(data_dir, which)
    sql = path.read_text()
    got = getattr(jobs, path.stem)(spark, base).toPandas()
    expected = duck(sql, base)
    assert list(got.columns) == list(expected.columns)
    assert_frames_match(got, expected, key_of(sql), atol=1e-6)
