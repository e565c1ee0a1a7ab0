"""The archive kept up day by day, while raw readings are stored for some days only.

Each batch of lines works on what it touches: the stations and days that got
readings, and each one's next day with readings, whose first increment may
change. What came before them is known from a small table with the last rain
counter of every station and day, which outlives the readings. So removing old
readings changes no increment and no archive row.

Days end with 00:00 inclusive, as report intervals do, so that a day's
readings make whole ticks and expire together.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationflow.operators.intervals import DEFAULT_INTERVAL_MIN
from stationflow.operators.rain import last_counters, rain_increments
from stationflow.plans.archive import archive_report
from stationflow.plans.ingest import STORED_COLUMNS, normalize, stage_lines
from stationflow.sinks import store
from stationflow.sources.lines import accepted_messages, quarantine_lines

STATION_DAY = ["model_id", "_day"]


class RollingArchive:
    """Readings of the last ``keep_days`` days, last counters, quarantine and archive under ``root``.

    The interval must divide a day.
    """

    def __init__(self, spark: SparkSession, root: str, keep_days: int = 7, interval_min: int = DEFAULT_INTERVAL_MIN) -> None:
        self.spark, self.root, self.keep_days, self.interval_min = spark, root, keep_days, interval_min
        self.readings = store.AppendTable(spark, f"{root}/readings", ["line_id"], partition="day")
        self.counters = store.VersionedTable(spark, f"{root}/counters", STATION_DAY, day="_day")
        self.quarantine = store.quarantine_table(spark, root)
        self.archive = store.VersionedTable(spark, f"{root}/archive", ["model_id", "timestamp"], day="timestamp")

    def take(self, lines: DataFrame, first: dt.date) -> None:
        """Take the lines received from the UTC date ``first`` on, up to those of the next batch.

        Batches come in date order. A batch may be taken again, also after an
        interruption: what is stored already isn't stored twice, and the rest
        is worked out anew.
        """
        self.readings.remove_partitions(below=(first - dt.timedelta(days=self.keep_days)).isoformat())
        staging = f"{self.root}/_staging/{first}-{uuid.uuid4().hex[:8]}"
        staged = stage_lines(lines, f"{staging}/lines")
        self.quarantine.append(quarantine_lines(staged))
        # A line counts if its reading would still be stored on the day it came in.
        oldest = F.date_trunc("day", "received_at") - F.expr(f"INTERVAL {self.keep_days} DAYS")
        taken = normalize(accepted_messages(staged)).where(F.col("timestamp") > oldest)
        day = F.to_date(F.col("timestamp") - F.expr("INTERVAL 1 SECOND"))
        taken.select(*[c for c in STORED_COLUMNS if c != "device_id"], "model_id", day.alias("day")).write.parquet(f"{staging}/taken")
        taken = self.spark.read.parquet(f"{staging}/taken")
        self.readings.append(taken)
        self._report(taken.select("model_id", F.col("day").alias("_day")).distinct(), f"{staging}/affected")
        store.remove_own_folder(self.spark, staging)

    def _report(self, touched: DataFrame, folder: str) -> None:
        """Renew counters and archive rows of the touched stations and days; the readings used are staged in ``folder``."""
        stored = self.readings.read()
        if stored is None:
            return
        stored = stored.withColumnRenamed("day", "_day")
        self.counters.upsert(last_counters(stored.join(touched, STATION_DAY, "left_semi"), "model_id", "timestamp", "line_id"))
        known = self.counters.read()
        if known is None:
            return
        known = known.join(touched.select("model_id").distinct(), "model_id", "left_semi")
        marked = known.join(touched.withColumn("_touched", F.lit(True)), STATION_DAY, "left")
        # A day without counters passes the change on to the next one.
        since = Window.partitionBy("model_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
        before = F.max_by(F.coalesce("_touched", F.lit(False)), F.when(F.col("_last").isNotNull() | F.col("_touched"), F.col("_day"))).over(since)
        affected = marked.withColumn("_before", before).where(F.col("_touched") | F.col("_before")).select(*STATION_DAY)
        rows = rain_increments(
            stored.join(affected, STATION_DAY, "left_semi").withColumn("day", F.col("_day")).drop("_day"),
            key="model_id", seq="line_id", day=F.col("day"), earlier=known,
        )
        rows.withColumnRenamed("model_id", "device_id").withColumnRenamed("line_id", "reading_id").write.parquet(folder)
        rows = self.spark.read.parquet(folder)
        self.archive.upsert(archive_report(rows, self.interval_min).withColumnRenamed("device_id", "model_id"))


def roll(lines: DataFrame, archive: RollingArchive, days_at_once: int = 1) -> None:
    """Take a table of lines by the UTC dates they were received on, some days at a time to catch up."""
    first, last = lines.agg(F.min(F.to_date("received_at")), F.max(F.to_date("received_at"))).first()
    while first is not None and first <= last:
        after = first + dt.timedelta(days=days_at_once)
        received = (F.col("received_at") >= F.lit(first).cast("timestamp")) & (F.col("received_at") < F.lit(after).cast("timestamp"))
        archive.take(lines.where(received), first)
        first = after
    archive.archive.compact()
