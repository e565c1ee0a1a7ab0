"""Outages found from the stream of readings, with event-time timers in Spark's keyed state.

The ingest logs the time of every reading in line order, with the newest time of
all lines before it (``log_times``). A reading is late when it is more than W
behind that; late readings are dropped. The watermark therefore trails the
newest time by W, and no reading that counts can still fall at or before it.

The state holds each station's last final time and its times after the
watermark, which are about as many as it sends within W. Times behind the
watermark are final, and the gaps between them are emitted once. Stations share
state in groups by a hash of their id; a group is looked at when one of its
stations sends again, or when its timer fires.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from stationflow.operators.readings import running_max_before, silent_devices
from stationflow.sinks.store import exists, read_or_none
from stationflow.streaming.log import OrderedLog

TIMES = "line_id bigint, device_id bigint, timestamp timestamp, newest_before timestamp"
STATE = "stations array<bigint>, lasts array<bigint>, waiting_stations array<bigint>, waiting array<bigint>"
GAPS = "device_id bigint, silent_from bigint, silent_until bigint"

#: Number of groups, which is part of a checkpoint. Each call of the state function has a fixed
#: price, so there are fewer groups than stations.
STATION_GROUPS = 256

#: Files of the log of times that one micro-batch reads; with the rows in a file this bounds its memory.
FILES_PER_TRIGGER = 256


def times_log(spark: SparkSession, root: str) -> OrderedLog:
    """The times of all ingested readings, in line order, a segment for each micro-batch."""
    return OrderedLog(spark, f"{root}/reading_times", "line_id")


def log_times(readings: DataFrame, epoch: int, log: OrderedLog) -> None:
    """Add a micro-batch of readings (line_id, device_id, timestamp) to the log of times."""
    rows = readings.select("line_id", "device_id", F.unix_seconds("timestamp").alias("s")).where("s is not null")
    count = rows.count()
    if not count:
        return
    earlier, newest = log.read_before(epoch, TIMES), None
    if earlier is not None:
        newest = earlier.agg(F.max(F.unix_seconds(F.greatest("timestamp", "newest_before")))).first()[0]
    before = F.greatest("before", F.lit(newest).cast("bigint"))
    ranked = running_max_before(rows, "line_id", "s", "before").select(
        "line_id", "device_id", F.timestamp_seconds("s").alias("timestamp"), F.timestamp_seconds(before).alias("newest_before")
    )
    log.append(ranked, epoch, count)


def _gaps_of(gap_s: int) -> Callable:
    def table(stations: list[int], times: list[int]) -> pd.DataFrame:
        return pd.DataFrame({"device_id": stations, "s": times}, dtype="int64")

    def step(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        stations, lasts, waiting_stations, waiting = state.get if state.exists else ([], [], [], [])
        new = [chunk[["device_id", "s"]] for chunk in chunks]
        times = pd.concat([table(waiting_stations, waiting), *new], ignore_index=True).drop_duplicates()
        is_final = times["s"] <= state.getCurrentWatermarkMs() // 1000
        final = pd.concat([table(stations, lasts), times[is_final]], ignore_index=True).sort_values(["device_id", "s"])
        final["before"] = final.groupby("device_id")["s"].shift()
        gaps = final[final["s"] - final["before"] >= gap_s]
        newest, times = final.drop_duplicates("device_id", keep="last"), times[~is_final]
        state.update(tuple(column.tolist() for column in (newest["device_id"], newest["s"], times["device_id"], times["s"])))
        if len(times):
            state.setTimeoutTimestamp(int(times["s"].min()) * 1000)
        if len(gaps):
            yield pd.DataFrame({"device_id": gaps["device_id"], "silent_from": gaps["before"].astype("int64"), "silent_until": gaps["s"]})

    return step


def _shaped(gaps: DataFrame) -> DataFrame:
    return gaps.select(
        "device_id", F.timestamp_seconds("silent_from").alias("silent_from"), F.timestamp_seconds("silent_until").alias("silent_until"),
        (F.col("silent_until") - F.col("silent_from")).alias("seconds"),
    )


def outages(times: DataFrame, gap_s: int = 15 * 60, lateness_s: int = 3600) -> DataFrame:
    """Outages of at least ``gap_s`` from a stream of logged times."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    behind = F.unix_seconds("newest_before") - F.unix_seconds("timestamp")
    counting = times.where(behind.isNull() | (behind <= lateness_s))
    # One second more than W: Spark also drops what lies on the watermark.
    group = F.pmod(F.xxhash64("device_id"), F.lit(STATION_GROUPS)).alias("station_group")
    marked = counting.withWatermark("timestamp", f"{lateness_s + 1} seconds")
    marked = marked.select(group, "device_id", "timestamp", F.unix_seconds("timestamp").alias("s"))
    return _shaped(marked.groupBy("station_group").applyInPandasWithState(_gaps_of(gap_s), GAPS, STATE, "append", GroupStateTimeout.EventTimeTimeout))


def start_outages(times: DataFrame, folder: str, gap_s: int = 15 * 60, lateness_s: int = 3600, available_now: bool = True):
    """Write outages to ``folder``/outages as they become final; a restart goes on from the checkpoint."""
    writer = outages(times, gap_s, lateness_s).writeStream.format("parquet").outputMode("append")
    writer = writer.option("checkpointLocation", f"{folder}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(f"{folder}/outages")


def all_outages(spark: SparkSession, folder: str, gap_s: int = 15 * 60) -> DataFrame:
    """The outages of a stopped stream as if its input ended there.

    To those written come the gaps between times that wait in the state, which
    is only read; the stream can still go on.
    """
    if not exists(spark, f"{folder}/_checkpoint/state"):  # no reading has come yet
        return _shaped(spark.createDataFrame([], GAPS))
    state = spark.read.format("statestore").load(f"{folder}/_checkpoint").select("value.groupState.*")
    pairs = F.arrays_zip(F.concat("stations", "waiting_stations").alias("device_id"), F.concat("lasts", "waiting").alias("s"))
    times = state.select(F.inline(pairs))
    last = silent_devices(times.select("device_id", F.timestamp_seconds("s").alias("timestamp")), gap_s)
    written = read_or_none(spark, f"{folder}/outages")
    return last if written is None else written.select(*last.columns).unionByName(last)
