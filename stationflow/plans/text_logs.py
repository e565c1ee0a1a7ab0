"""From plain text decoder logs to the archive.

Text lines have no number, so nothing here depends on their order: stations
are registered by their earliest message, and rain counters follow each other
by time, then by value. A batch and a stream both leave their parsed lines in
one folder, from which everything else is worked out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationflow.operators.devices import UNPLACED, resolve_device, serial_numbers
from stationflow.operators.rain import COUNTER, rain_increments
from stationflow.plans.archive import archive_report
from stationflow.plans.ingest import REGISTRY_COLUMNS, STAGED_COLUMNS, normalize
from stationflow.sinks import store
from stationflow.sources.lines import accepted_messages, parse_lines, quarantine_lines

# Sorts stations whose messages all lack a readable time behind the others.
NEVER = 253_402_300_799


def stage_stream(lines: DataFrame, folder: str, checkpoint: str) -> StreamingQuery:
    """Parse the lines that a stream has now and add them to ``folder``, each once across restarts."""
    parsed = parse_lines(lines).select(*STAGED_COLUMNS, F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"))
    writer = parsed.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start(folder)


def registrations_by_time(messages: DataFrame, devices: DataFrame) -> DataFrame:
    """Registry rows of unregistered stations, numbered by earliest message, then by id as text."""
    first = F.coalesce(F.min(F.unix_seconds("timestamp")), F.lit(NEVER)).alias("first_seen")
    unknown = messages.groupBy("model", "model_id").agg(first).join(devices, ["model", "model_id"], "left_anti")
    top = devices.agg(F.max("device_id")).first()[0] or 0
    numbered = serial_numbers(unknown, ["first_seen", "model_id", "model"], top + 1, "device_id")
    unplaced = {name: F.lit(value) for name, value in UNPLACED.items()}
    return numbered.withColumns(unplaced).select(*REGISTRY_COLUMNS)


def archive_logs(staged: DataFrame, devices: DataFrame, root: str, source_tz: str) -> DataFrame | None:
    """Store bad lines, new stations and the archive of the parsed lines ``staged`` under ``root``; the archive.

    Message times without an offset are local in ``source_tz``. None if there
    is nothing to archive.
    """
    spark = staged.sparkSession
    quarantine_lines(staged).drop("line_id").write.parquet(f"{root}/quarantine")
    messages = normalize(accepted_messages(staged, source_tz))
    additions = store.registry_additions(spark, root)
    additions.append(registrations_by_time(messages, devices))
    registry = devices.select(*REGISTRY_COLUMNS).unionByName(additions.read().select(*REGISTRY_COLUMNS))
    readings = resolve_device(messages, registry).withColumn("_order", F.col(COUNTER))
    archive = store.archive_table(spark, root)
    archive.upsert(archive_report(rain_increments(readings, seq="_order")))
    return archive.read()
