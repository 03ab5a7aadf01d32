"""One raw layer from every feed of order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators.lineage import order_lines_of_feed
from orderlake.plans.layers import land_raw
from orderlake.plans.topic import topic_ingest_order_lines
from orderlake.schema import ORDER_COLUMNS
from orderlake.sinks.publish import Destinations
from orderlake.sources.tables import read_feed_lines, read_order_lines


def combine_batches(*batches: DataFrame) -> DataFrame:
    """All rows of the batches, with columns matched by name; those that a batch lacks are null."""
    combined = batches[0]
    for batch in batches[1:]:
        combined = combined.unionByName(batch, allowMissingColumns=True)
    return combined


def raw_layer_all_feeds(spark: SparkSession, source_dir: str, dest: Destinations | None = None) -> DataFrame:
    """Land the table export, the export files and the topic together as the raw layer."""
    files = order_lines_of_feed(read_feed_lines(spark, source_dir)).select(*ORDER_COLUMNS, "file_name")
    combined = combine_batches(read_order_lines(spark, source_dir), files, topic_ingest_order_lines(spark, source_dir))
    layer, _ = land_raw(combined, dest or Destinations.for_session(spark))
    return layer
