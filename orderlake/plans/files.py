"""Batch jobs over folders of export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import feeds, lineage
from orderlake.plans.layers import run_flow
from orderlake.sinks.publish import Destinations, PublishError
from orderlake.sources.exports import read_order_exports, read_order_exports_inferred
from orderlake.sources.tables import read_feed_lines


def scan_order_files(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines from the comma-separated exports in ``folder``, every column text."""
    return read_order_exports(spark, folder, ",", ".csv")


def tab_export_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines from the tab-separated exports (``*.txt``) in ``folder``."""
    return read_order_exports(spark, folder, "\t", ".txt")


def scan_multiline_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines from comma-separated exports whose quoted fields may hold line breaks."""
    return read_order_exports(spark, folder, ",", ".csv", multi_line=True)


def scan_order_files_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Comma-separated exports with column types inferred from the data."""
    return read_order_exports_inferred(spark, folder)


def end_to_end_from_files(spark: SparkSession, folder: str, dest: Destinations | None = None) -> DataFrame:
    """The whole batch flow from a folder of comma-separated exports to every
    destination; returns the product and category ranking."""
    dest = dest or Destinations.for_session(spark)
    result = run_flow(read_order_exports(spark, folder, ",", ".csv"), dest)
    if not result.report.ok:
        raise PublishError(result.report)
    return result.top_product_categories


def feed_file_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-file checks over the line table of the export files."""
    return feeds.feed_file_validation(read_feed_lines(spark, source_dir))


def order_line_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order line of the export files with the curated line it became."""
    return lineage.order_line_lineage(read_feed_lines(spark, source_dir))


def strict_expansion_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which export files the strict expansion would refuse, and at which line."""
    return lineage.strict_expansion_check(read_feed_lines(spark, source_dir))
