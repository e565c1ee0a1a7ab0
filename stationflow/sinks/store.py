"""Tables the jobs write: readings, archive, registry additions, quarantine.

All are Parquet datasets under one folder, partitioned by UTC ``date`` where
rows carry a time, so time-bounded reads prune partitions. Writes only ever
append, and only folders made in the same run are removed:

* Appends are idempotent by key. New rows are anti-joined with the stored
  keys between their least and greatest (a pruned scan, which finds nothing
  where keys rise from batch to batch), and a finished batch leaves a marker under ``_batches`` so an exact rerun
  is skipped without a scan. A crash between the data commit and the marker
  therefore cannot duplicate rows.
* The archive is an upsert on ``(device_id, timestamp)``: each write is a
  numbered folder of row versions, and the table is read as the newest version
  of every key. A rerun or a late-data repair replaces earlier rows, and a
  compaction stores the current rows as one write.

Each table has a single writer (one job at a time), as with any Parquet
table without a transaction log.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def _path(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(conf).exists(p))


def _touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (no Spark job), leaving an existing one as it is."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        fs.create(p, False).close()


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this process created earlier in the same run.

    Only for folders whose name the caller generated itself (a fresh unique
    suffix); never for a path that came from an argument or a setting.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(conf).delete(p, True)


@contextmanager
def staged(batch: DataFrame, spark: SparkSession, root: str) -> Iterator[DataFrame]:
    """A streamed micro-batch, worked out once and read back in the session ``spark``.

    Steps on the batch itself would carry the whole stream's plan, whose figures
    every task reports to the driver, and may run its stateful part again. They
    would also keep its fixed number of partitions, since Spark plans stateful
    streams without AQE. The copy is removed at the end.
    """
    folder = _path(root, "_staging", f"batch-{uuid.uuid4().hex}")
    batch.write.parquet(folder)
    yield spark.read.schema(batch.schema).parquet(folder)
    remove_own_folder(spark, folder)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path of any file system that Spark reads is a folder."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if it doesn't exist."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    if not exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":  # a folder without data files
            return None
        raise


def _cluster_by_partition(partition: str, key: list[str]):
    """Rebalance rows on the partition column before a partitioned write.

    Each date then goes to few tasks, so a date partition gets a few large
    files instead of one small file from every task; AQE splits a date too
    large for one task and merges small ones, without a sampling pass. Spark
    turns AQE off within stateful streams and then ignores the hint; there the
    rows are ranged by date and key, which gives about a file a task or date.
    """
    def apply(df: DataFrame) -> DataFrame:
        if df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
            return df.hint("rebalance", partition)
        return df.repartitionByRange(partition, *key)

    return apply


class AppendTable:
    """Append-only Parquet table, idempotent by ``key`` and by batch id."""

    def __init__(self, spark: SparkSession, path: str, key: list[str], partition: str | None = None,
                 time_column: str | None = None):
        self.spark = spark
        self.path = path
        self.key = key
        self.partition = partition
        self.time_column = time_column
        self._made: set[str] = set()  # partition folders that this object created

    def remove_partitions(self, below: str) -> list[str]:
        """Remove the partitions with a value below ``below`` that this object created; the others stay on disk."""
        old = sorted(name for name in self._made if name.partition("=")[2] < below)
        for name in old:
            remove_own_folder(self.spark, _path(self.path, name))
        self._made -= set(old)
        return old

    def _marker(self, batch_id: str) -> str:
        return _path(self.path, "_batches", f"batch={batch_id}")

    def has_batch(self, batch_id: str) -> bool:
        return exists(self.spark, self._marker(batch_id))

    def read(self) -> DataFrame | None:
        """The stored rows, without rows expired by the retention policy."""
        rows = read_or_none(self.spark, self.path)
        cutoff = read_or_none(self.spark, _path(self.path, "_retention"))
        if rows is None or cutoff is None or self.time_column is None:
            return rows
        latest = cutoff.orderBy(F.col("cutoff").desc()).first()
        t = F.lit(latest["cutoff"]).cast("timestamp")
        keep = F.col(self.time_column) >= t if latest["inclusive"] else F.col(self.time_column) > t
        if self.partition == "date":
            keep = (F.col("date") >= F.to_date(t)) & keep
        return rows.where(keep)

    def expire_before(self, cutoff: str, inclusive: bool) -> None:
        """Expire rows older than ``cutoff`` (kept: time >= cutoff, or > with ``inclusive`` false).

        Expiry is recorded as a retention marker that every read applies, and
        date partitions wholly before it are pruned from scans; files are
        left to the storage's own lifecycle rules rather than deleted here.
        """
        marker = self.spark.createDataFrame([(cutoff, inclusive)], "cutoff string, inclusive boolean")
        marker.coalesce(1).write.mode("append").parquet(_path(self.path, "_retention"))

    def append(self, rows: DataFrame, batch_id: str | None = None) -> bool:
        """Append rows whose key is not stored yet; return False if the batch was already done."""
        if batch_id is not None and self.has_batch(batch_id):
            return False
        stored = self.read()
        new = rows
        if stored is not None:
            keys = stored.select(*self.key, *([self.partition] if self.partition else []))
            if self.partition:
                limits = rows.agg(*[f(c) for c in (self.key[0], self.partition) for f in (F.min, F.max)]).first()
                for column, least, greatest in ((self.key[0], *limits[:2]), (self.partition, *limits[2:])):
                    keys = keys.where(F.col(column).between(F.lit(least), F.lit(greatest)))
                new = rows.join(keys, [*self.key, self.partition], "left_anti")
            else:
                new = rows.join(keys, self.key, "left_anti")
        if self.partition:
            there = set(folder_names(self.spark, self.path))
            new.transform(_cluster_by_partition(self.partition, self.key)).write.mode("append").partitionBy(
                self.partition
            ).parquet(self.path)
            self._made |= {name for name in folder_names(self.spark, self.path) if "=" in name} - there
        else:
            new.write.mode("append").parquet(self.path)
        if batch_id is not None:
            _touch(self.spark, self._marker(batch_id))
        return True


class VersionedTable:
    """An upsert on ``key``: each write is a folder of row versions, numbered in rising order.

    A key's row is the one of the greatest write. ``compact`` stores all current
    rows as one write and so spares later reads the merge. Writes count once
    Spark has marked them complete, so an interrupted one changes nothing.
    Within one write, a key must not repeat.
    """

    def __init__(self, spark: SparkSession, path: str, key: list[str], day: str) -> None:
        self.spark, self.path, self.key, self.day = spark, path.rstrip("/"), key, day
        self._made: set[int] = set()  # by this object, so that it may remove them

    def _numbers(self, folder: str) -> set[int]:
        return {int(name.partition("=")[2]) for name in folder_names(self.spark, folder) if name.startswith("write=")}

    def _current(self) -> list[str]:
        """Folders of the complete writes from the last compaction on."""
        whole = max(self._numbers(_path(self.path, "_compacted")), default=0)
        paths = [_path(self.path, f"write={number}") for number in sorted(self._numbers(self.path)) if number >= whole]
        return [path for path in paths if exists(self.spark, _path(path, "_SUCCESS"))]

    def upsert(self, rows: DataFrame) -> int:
        """Store ``rows``; a later write of the same key replaces the earlier row. Returns the write's number."""
        number = max(self._numbers(self.path), default=0) + 1
        clustered = rows.withColumn("date", F.to_date(self.day)).transform(_cluster_by_partition("date", self.key))
        clustered.write.partitionBy("date").parquet(_path(self.path, f"write={number}"))
        self._made.add(number)
        return number

    def read(self) -> DataFrame | None:
        """The current row of every key."""
        paths = self._current()
        if not paths:
            return None
        try:
            stored = self.spark.read.option("basePath", self.path).parquet(*paths)
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":  # writes without rows
                return None
            raise
        columns = [c for c in stored.columns if c not in ("write", "date", *self.key)]
        if len(paths) == 1:
            return stored.select(*self.key, *columns)
        newest = F.max_by(F.struct(*columns), "write").alias("_row")
        return stored.groupBy(*self.key).agg(newest).select(*self.key, "_row.*")

    def compact(self) -> None:
        """Store the current rows as one write; earlier writes made by this object are removed."""
        rows = self.read()
        if rows is None:
            return
        number = self.upsert(rows)
        _touch(self.spark, _path(self.path, "_compacted", f"write={number}"))
        for earlier in sorted(self._made - {number}):
            remove_own_folder(self.spark, _path(self.path, f"write={earlier}"))
        self._made = {number}


def readings_table(spark: SparkSession, root: str) -> AppendTable:
    return AppendTable(spark, _path(root, "readings"), ["reading_id"], partition="date", time_column="timestamp")


def expire(table: AppendTable, as_of: str, policy: str | int = "day") -> DataFrame:
    """Apply a retention policy at ``as_of`` and return the rows still kept.

    ``"day"`` keeps rows at or after UTC midnight of as_of's date; a number of
    seconds keeps rows after as_of minus that duration.
    """
    instant = datetime.datetime.fromisoformat(as_of)
    if policy == "day":
        cutoff, inclusive = instant.replace(hour=0, minute=0, second=0, microsecond=0), True
    else:
        cutoff, inclusive = instant - datetime.timedelta(seconds=int(policy)), False
    table.expire_before(cutoff.isoformat(sep=" "), inclusive)
    return table.read()


def ingested_readings_table(spark: SparkSession, root: str) -> AppendTable:
    return AppendTable(spark, _path(root, "ingested_readings"), ["line_id"], partition="date",
                       time_column="timestamp")


def quarantine_table(spark: SparkSession, root: str) -> AppendTable:
    return AppendTable(spark, _path(root, "quarantine"), ["line_id"])


def registry_additions(spark: SparkSession, root: str) -> AppendTable:
    return AppendTable(spark, _path(root, "device_additions"), ["model", "model_id"])


def archive_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, _path(root, "archive"), ["device_id", "timestamp"], day="timestamp")
