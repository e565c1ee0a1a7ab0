"""Plain text that a receiver's decoder prints, kept in log files.

Every file below a folder is read, as a table or as a stream of new files, in
the shape of decoder lines: ``receiver_id`` is the path of the log, and
``line_id`` and ``received_at`` are NULL, as text has neither. Lines end with a
line feed, a carriage return or both. A stream takes each file once, so a log
must be complete when it appears in the folder (move it there after rotation).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _as_lines(text: DataFrame) -> DataFrame:
    return text.select(
        F.lit(None).cast("bigint").alias("line_id"), F.col("_metadata.file_path").alias("receiver_id"),
        F.lit(None).cast("timestamp").alias("received_at"), "value",
    )


def read_logs(spark: SparkSession, folder: str) -> DataFrame:
    return _as_lines(spark.read.option("recursiveFileLookup", True).text(folder))


def stream_logs(spark: SparkSession, folder: str) -> DataFrame:
    return _as_lines(spark.readStream.option("recursiveFileLookup", True).text(folder))
