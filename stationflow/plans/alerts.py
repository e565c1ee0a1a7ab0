"""Messages for the push topic: what is due, and delivering each one once.

Every message has a ``source`` and a ``number`` within it: an event of the log
(``log``), a failed upload (``delivery``), an archive notice (``archive``) or a
notice of a weather network (its name). Each attempt to push is kept, and only
an attempt that the topic accepted (status 200 to 299) counts as delivered, so
a failed push is repeated by the next run and a dry run delivers nothing.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions.timefmt import log_time
from stationflow.plans import delivery
from stationflow.plans.archive import archive_report, notify_every, report_notifications
from stationflow.plans.delivery import Response, alert_text, delivery_alerts, provider_notifications
from stationflow.sinks import store

MESSAGE_SCHEMA = "source string, number bigint, category string, logged_at timestamp, text string"
ATTEMPT_SCHEMA = "source string, number bigint, sent_at timestamp, status int, error string"
KEY = ["source", "number"]

PushTransport = Callable[[str], Response]
"""Callable (text) -> Response that posts one line to the push topic."""


def dry_run_push(text: str) -> Response:
    """Pushes nothing: records that the line was not sent."""
    return Response(None, None, "dry run: not sent")


def _messages(rows: DataFrame, source: Column, number: str, category: Column, logged_at: str, caller: Column,
              message: Column) -> DataFrame:
    return rows.select(
        source.alias("source"), F.col(number).alias("number"), category.alias("category"),
        F.col(logged_at).alias("logged_at"), alert_text(F.col(logged_at), category, caller, message).alias("text"),
    )


def log_messages(events: DataFrame, categories: tuple[str, ...] = delivery.PUSHED_CATEGORIES) -> DataFrame:
    """Events of the log with one of ``categories``."""
    pushed = events.where(F.col("category").isin(*categories))
    return _messages(pushed, F.lit("log"), "event_id", F.col("category"), "logged_at", F.col("caller"), F.col("message"))


def failure_messages(responses: DataFrame) -> DataFrame:
    """Upload attempts that their network did not acknowledge, as errors."""
    message = F.format_string(
        "%s report of device %d at %s was not acknowledged: %s %s",
        F.col("destination"), F.col("device_id"), log_time(F.col("tick")),
        F.coalesce(F.col("status").cast("string"), F.lit("no status")), F.coalesce(F.col("detail"), F.lit("")),
    )
    source = F.lit("delivery")
    return _messages(delivery_alerts(responses), source, "response_id", F.lit("error"), "logged_at", source, message)


def notice_messages(notices: DataFrame, source: Column, time: str) -> DataFrame:
    """Notices of every Nth report, whose report time is in the column ``time``."""
    shown = lambda name: F.coalesce(F.round(name, 2).cast("string"), F.lit("unknown"))
    message = F.format_string(
        "report %d, device %d: %s C, humidity %s %%, rain %s mm",
        "ordinal", "device_id", shown("temperature_c"), shown("humidity"), shown("rainfall_mm"),
    )
    return _messages(notices, source, "ordinal", F.lit("report"), time, source, message)


def due_messages(events: DataFrame, responses: DataFrame, readings: DataFrame, destinations: DataFrame,
                 topic: str = "ntfy") -> DataFrame:
    """All messages due for the push topic, pushed before or not; none if ``destinations`` doesn't enable it."""
    if not destinations.where((F.col("destination") == F.lit(topic)) & F.col("enabled")).take(1):
        return events.sparkSession.createDataFrame([], MESSAGE_SCHEMA)
    archive = report_notifications(archive_report(readings), notify_every(destinations))
    networks = provider_notifications(readings, destinations)
    due = log_messages(events).unionByName(failure_messages(responses))
    due = due.unionByName(notice_messages(archive, F.lit("archive"), "timestamp"))
    return due.unionByName(notice_messages(networks, F.col("destination"), "tick"))


def delivered(attempts: DataFrame) -> DataFrame:
    """Keys of the messages that the topic accepted."""
    return attempts.where(F.col("status").between(200, 299)).select(*KEY).distinct()


def push(messages: DataFrame, transport: PushTransport, log: str) -> None:
    """Push the messages not delivered yet; add each attempt to the table in the folder ``log``.

    Executors send a partition at a time and write what came of it in the same
    task. A task lost after sending and before its rows are committed sends
    again: a message may then arrive twice, but is never lost.
    """
    # Executors need not have the package installed.
    for name in (__name__, delivery.__name__):
        cloudpickle.register_pickle_by_value(sys.modules[name])
    attempts = store.read_or_none(messages.sparkSession, log)
    todo = messages if attempts is None else messages.join(delivered(attempts), KEY, "left_anti")

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                sent_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                try:
                    answer = transport(row.text)
                    status, error = answer.status, answer.error
                except Exception as failure:
                    status, error = None, f"{type(failure).__name__}: {failure}"
                out.append((row.source, row.number, sent_at, status, error))
            columns = [*KEY, "sent_at", "status", "error"]
            yield pd.DataFrame(out, columns=columns).astype({"status": "Int64"})

    todo.select(*KEY, "text").mapInPandas(send, ATTEMPT_SCHEMA).write.mode("append").parquet(log)
