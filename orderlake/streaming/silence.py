"""Noticing when a topic partition falls silent.

The stream's state has, for each partition, the stretches of time in which messages follow each
other closely. A message may extend a stretch, join two, or start one, however late it
arrives. Silences are what lies between them, so each micro-batch reports those that it
ended, split or began: the earlier report is withdrawn and the new ones are added. State and
reports grow with the number of silences, not of messages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from orderlake.sinks.batches import read_batches, write_batch

#: Longest time between two messages that is no silence, in microseconds.
LONGEST_PAUSE = 3_600_000_000
_REPORT = "topic string, partition int, silent_from long, silent_to long, holds boolean"


def join_stretches(starts: np.ndarray, ends: np.ndarray, pause: int = LONGEST_PAUSE) -> tuple[np.ndarray, np.ndarray]:
    """Joins stretches of time at most ``pause`` apart; the result is in order."""
    order = np.argsort(starts, kind="stable")
    starts, latest = starts[order], np.maximum.accumulate(ends[order])
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > latest[:-1] + pause
    return starts[opens], latest[np.append(np.flatnonzero(opens)[1:] - 1, len(starts) - 1)]


def _changes(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    starts, ends = (np.array(x, np.int64) for x in (state.get if state.exists else ((), ())))
    before = set(zip(ends[:-1].tolist(), starts[1:].tolist()))
    for batch in batches:
        times = batch["time"].dropna().to_numpy(np.int64)
        if len(times):
            starts, ends = join_stretches(np.concatenate([starts, times]), np.concatenate([ends, times]))
    state.update((starts.tolist(), ends.tolist()))
    after = set(zip(ends[:-1].tolist(), starts[1:].tolist()))
    rows = [(*key, a, b, holds) for pairs, holds in ((before - after, False), (after - before, True)) for a, b in pairs]
    yield pd.DataFrame(rows, columns=["topic", "partition", "silent_from", "silent_to", "holds"])


def watch_silences(stream: DataFrame, run: str) -> None:
    """Takes in everything that has arrived on ``stream`` (message-source layout) and adds changed silences to ``run``."""
    times = stream.select("topic", "partition", F.unix_micros("timestamp").alias("time"))
    changes = times.groupBy("topic", "partition").applyInPandasWithState(
        _changes, _REPORT, "starts array<long>, ends array<long>", "update", GroupStateTimeout.NoTimeout
    )

    def land(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("version", F.lit(batch_id)), f"{run}/silences", batch_id)

    query = changes.writeStream.outputMode("update").foreachBatch(land).option("checkpointLocation", f"{run}/checkpoint")
    query.trigger(availableNow=True).start().awaitTermination()


def silent_periods(spark: SparkSession, run: str) -> DataFrame:
    """The silences that hold by the messages so far: each is between two successive create times."""
    reports = read_batches(spark, f"{run}/silences")
    if reports is None:
        reports = spark.createDataFrame([], _REPORT + ", version long")
    key = ["topic", "partition", "silent_from", "silent_to"]
    last = reports.groupBy(*key).agg(F.max_by("holds", "version").alias("holds")).where("holds")
    return last.select(
        "topic", "partition", F.timestamp_micros("silent_from").alias("silent_from"), F.timestamp_micros("silent_to").alias("silent_to"),
        ((F.col("silent_to") - F.col("silent_from")) / 1e6).alias("silent_seconds"),
    )
