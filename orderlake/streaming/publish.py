"""Publishing every line of the export files as a JSON message.

The folder of export files is read as a text stream; each line becomes one
unkeyed message whose value is the JSON array of the line's tab-separated
fields (header and blank lines included). With ``availableNow`` the stream
sends every file present and stops; its checkpoint remembers the files
already sent, so a restart sends only files that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.records import encode_string_array, split_record


def encode_records(lines: DataFrame, sep: str = "\t") -> DataFrame:
    """One ``value`` (JSON array text) per line of ``lines`` (column ``value``)."""
    return lines.select(encode_string_array(split_record(F.col("value"), sep)).alias("value"))


def read_export_lines_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every line of every file in ``folder`` as a text stream (line ends removed)."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def start_publish(
    spark: SparkSession,
    folder: str,
    checkpoint: str,
    sink_format: str = "kafka",
    sink_options: dict | None = None,
    sep: str = "\t",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start publishing ``folder``'s lines; stops when caught up by default.

    ``sink_format`` and ``sink_options`` configure the message sink, e.g.
    ``kafka`` with ``kafka.bootstrap.servers`` and ``topic``; messages are
    unkeyed (no ``key`` column) and the Kafka sink batches them. A file
    format such as ``json`` with a ``path`` option stores the messages
    instead.
    """
    messages = encode_records(read_export_lines_stream(spark, folder), sep)
    writer = (
        messages.writeStream.format(sink_format)
        .options(**(sink_options or {}))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    return writer.start()


def publish_available(spark: SparkSession, folder: str, checkpoint: str, **kwargs) -> None:
    """Publish every file not yet sent and wait until done."""
    query = start_publish(spark, folder, checkpoint, **kwargs)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
