"""Carrying live orders from the topic into the cleansed and curated layers.

Lines equal in all twelve columns are kept once, however far apart they arrive. Spark's
deduplication state remembers a digest of every line so far, dealt out by digest: a micro-batch looks up its own
lines only and reads nothing that landed before. Replayed and re-sent messages give equal
lines, so they need no handling of their own.

New lines are repaired and appended to both layers' destinations, exactly once by micro-batch.
The state grows by one digest for each distinct line. It is kept in RocksDB, on the executors'
disks and in the stream's checkpoint, unless the session names another state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.operators.cleanse import normalize_raw_text, repair_lines
from orderlake.operators.curate import derive_net_sales
from orderlake.schema import ORDER_COLUMNS, ORDER_TEXT_SCHEMA
from orderlake.sinks.appends import append_dataset
from orderlake.sinks.batches import read_batches, write_batch
from orderlake.sinks.publish import CLEANSED, CURATED, Destinations
from orderlake.streaming import messages as M

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def new_lines(stream: DataFrame) -> DataFrame:
    """Each distinct trimmed order line of a stream of topic messages, when it first arrives."""
    lines = normalize_raw_text(M.order_lines(M.decode(stream)).select(*ORDER_COLUMNS))
    # JSON leaves NULL fields out and quotes the others, so different lines have different texts.
    digest = F.unhex(F.sha2(F.to_json(F.struct(*ORDER_COLUMNS)), 256))
    return lines.withColumn("line_digest", digest).dropDuplicates(["line_digest"]).select(*ORDER_COLUMNS)


def start_curating(stream: DataFrame, run: str, dest: Destinations, trigger: dict | None = None) -> StreamingQuery:
    """Starts carrying ``stream`` (message-source layout) into the layers at ``dest``.

    ``run`` holds the checkpoint and the curated lines as Parquet by micro-batch, below
    ``curated``. ``trigger`` defaults to taking what has arrived, then stopping.
    """
    spark = stream.sparkSession

    def land(batch: DataFrame, batch_id: int) -> None:
        write_batch(derive_net_sales(repair_lines(batch)), f"{run}/curated", batch_id)
        curated = batch.sparkSession.read.parquet(f"{run}/curated/batch_id={batch_id}")
        append_dataset(curated.select(*ORDER_COLUMNS), CLEANSED, dest, f"topic-{batch_id}")
        append_dataset(curated, CURATED, dest, f"topic-{batch_id}")

    chosen = spark.conf.get(STATE_STORE)
    if chosen.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE, ROCKS_DB)
    try:
        writer = new_lines(stream).writeStream.foreachBatch(land).option("checkpointLocation", f"{run}/checkpoint")
        return writer.trigger(**(trigger or {"availableNow": True})).start()
    finally:
        spark.conf.set(STATE_STORE, chosen)


def curate_available(stream: DataFrame, run: str, dest: Destinations) -> None:
    """Carries everything that has arrived into the layers and waits for it."""
    start_curating(stream, run, dest).awaitTermination()


def live_curated_lines(spark: SparkSession, run: str) -> DataFrame:
    """The curated lines that the stream has landed so far."""
    landed = read_batches(spark, f"{run}/curated")
    return derive_net_sales(repair_lines(spark.createDataFrame([], ORDER_TEXT_SCHEMA))) if landed is None else landed
