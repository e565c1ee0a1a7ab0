"""The push topic: what is due, and that each message arrives once."""

from __future__ import annotations

import os
import shutil

import pandas as pd
import pytest

from stationflow import jobs
from stationflow.plans import alerts as AL

SOURCES = ("log_events", "delivery_responses", "readings", "destinations")


@pytest.fixture
def base(data_dir, tmp_path) -> str:
    """A copy of the small tables, whose push log starts empty; networks give a notice every 50 reports."""
    for name in SOURCES[:3]:
        shutil.copy(os.path.join(data_dir, "sf0.001", f"{name}.parquet"), tmp_path)
    settings = pd.read_parquet(os.path.join(data_dir, "sf0.001", "destinations.parquet"))
    settings["notify_every"] = settings["notify_every"].clip(upper=50)
    settings.to_parquet(tmp_path / "destinations.parquet")
    return str(tmp_path)


def keys(df):
    return sorted((r.source, r.number) for r in df.select("source", "number").collect())


def test_due_messages_come_from_every_source(spark, base):
    due = jobs.push_alerts(spark, base)
    feed = {r.event_id: r.text for r in jobs.alert_feed(spark, base).collect()}
    assert {r.number: r.text for r in due.where("source = 'log'").collect()} == feed
    wanted = [("log", number) for number in feed]
    wanted += [("delivery", r.response_id) for r in jobs.delivery_alerts(spark, base).collect()]
    wanted += [("archive", r.ordinal) for r in jobs.report_notifications(spark, base).collect()]
    wanted += [(r.destination, r.ordinal) for r in jobs.provider_notifications(spark, base).collect()]
    assert keys(due) == sorted(wanted) and len({source for source, _ in wanted}) > 3
    assert due.where("text IS NULL AND source <> 'log'").count() == 0


def test_nothing_is_due_without_the_topic(spark, base):
    tables = [spark.read.parquet(f"{base}/{name}.parquet") for name in SOURCES[:2]]
    destinations = spark.read.parquet(f"{base}/destinations.parquet").where("destination <> 'ntfy'")
    due = AL.due_messages(*tables, jobs.scan_readings(spark, base), destinations)
    assert due.count() == 0 and due.columns == ["source", "number", "category", "logged_at", "text"]
