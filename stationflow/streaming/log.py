"""Files that a stream reads in the order of their rows.

Spark's file stream takes files by modification time, so a table whose files
were written in any other order would reach the keyed state out of turn. A log
holds its rows in segments, one folder for each append. A segment's files are
cut by ranges of the order column, get rising modification times in that order,
and appear at once, when the finished folder is moved into the log. Any number
of files that a trigger takes from the log is then a run of successive rows.

The storage must let modification times be set and folders be renamed, as HDFS
and local disks do; otherwise an append fails, and nothing is added.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows in a file; files per trigger times this bounds what one micro-batch holds.
ROWS_PER_FILE = 62_500


class OrderedLog:
    """A log under ``folder``; each append is named by a number that rises, and happens once."""

    def __init__(self, spark: SparkSession, folder: str, order: str, rows_per_file: int = ROWS_PER_FILE) -> None:
        self.spark, self.folder, self.order, self.rows_per_file = spark, folder.rstrip("/"), order, rows_per_file
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _segments(self) -> dict[int, object]:
        root = self._path(self.folder)
        found = self._files.listStatus(root) if self._files.exists(root) else []
        names = {status.getPath().getName(): status.getPath() for status in found}
        return {int(name.removeprefix("segment-")): path for name, path in names.items() if name.startswith("segment-")}

    def last(self) -> int | None:
        """Number of the newest segment."""
        return max(self._segments(), default=None)

    def read_before(self, number: int, schema: str) -> DataFrame | None:
        """The newest segment below ``number``."""
        below = {n: path for n, path in self._segments().items() if n < number}
        return self.spark.read.schema(schema).parquet(below[max(below)].toString()) if below else None

    def append(self, rows: DataFrame, number: int, count: int) -> bool:
        """Add ``count`` rows as segment ``number``; False if it is there already."""
        segments = self._segments()
        if number in segments:
            return False
        if segments and number < max(segments):
            raise ValueError(f"segment {number} comes after segment {max(segments)}")
        staged = f"{self.folder}-staged-{uuid.uuid4().hex}"
        files = max(1, -(-count // self.rows_per_file))
        rows.repartitionByRange(files, self.order).sortWithinPartitions(self.order).write.parquet(staged)

        earlier = self._times(segments[max(segments)]) if segments else {}
        now = max(time.time_ns() // 1_000_000, max(earlier.values(), default=0) + 1)
        for place, name in enumerate(sorted(self._times(self._path(staged)))):  # part numbers follow the ranges
            self._files.setTimes(self._path(f"{staged}/{name}"), now + place, -1)
        times = self._times(self._path(staged))
        if [times[name] for name in sorted(times)] != [now + place for place in range(len(times))]:
            raise OSError(f"the storage of {self.folder} keeps no modification times, so files can't be ordered")
        self._files.mkdirs(self._path(self.folder))
        if not self._files.rename(self._path(staged), self._path(f"{self.folder}/segment-{number:019d}")):
            raise OSError(f"segment {number} could not be moved into {self.folder}")
        return True

    def _times(self, folder: object) -> dict[str, int]:
        found = {status.getPath().getName(): status.getModificationTime() for status in self._files.listStatus(folder)}
        return {name: at for name, at in found.items() if name.startswith("part-")}

    def stream(self, schema: str, files_per_trigger: int | None = None) -> DataFrame:
        """The log as a stream, in order over all micro-batches."""
        self._files.mkdirs(self._path(self.folder))
        reader = self.spark.readStream.schema(schema).option("recursiveFileLookup", True)
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        return reader.parquet(self.folder)


def admit_lines(lines: DataFrame, log: OrderedLog) -> bool:
    """Add the lines after the last admitted ``line_id``; False if there are none.

    Line ids are arrival offsets, so new lines have greater ones; a line that
    turns up behind those admitted counts as known.
    """
    last = log.last()
    new = lines if last is None else lines.where(F.col("line_id") > F.lit(last))
    found = new.agg(F.max("line_id").alias("last"), F.count("line_id").alias("count")).first()
    return found["last"] is not None and log.append(new, found["last"], found["count"])
