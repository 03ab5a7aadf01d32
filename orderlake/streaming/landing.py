"""Landing export files into the raw layer as they arrive.

A file stream over the export folder reads each new comma-separated file
once (the checkpoint remembers which), parses it like the batch reader and
appends its rows, with the file name, to the raw destination through the
file sink, whose commit log makes every file land exactly once across
restarts.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderlake.sources.exports import stream_order_exports


def start_file_landing(
    spark: SparkSession,
    folder: str,
    dest: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start landing ``*.csv`` files of ``folder`` into Parquet at ``dest``."""
    rows = stream_order_exports(spark, folder, ",", ".csv", max_files_per_trigger)
    return (
        rows.writeStream.format("parquet")
        .option("path", dest)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def land_available_files(spark: SparkSession, folder: str, dest: str, checkpoint: str) -> None:
    """Land every file that has arrived and is not yet landed, then stop."""
    query = start_file_landing(spark, folder, dest, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
