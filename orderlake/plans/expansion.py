"""Building larger order tables by shifted generations, and auditing them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import expand as _expand
from orderlake.operators import quality
from orderlake.operators.lineage import order_lines_of_feed
from orderlake.operators.scans import indexed_in_order
from orderlake.session import output_root
from orderlake.sinks.indexed import write_indexed_csv
from orderlake.sources.tables import read_feed_lines, read_numbered_order_lines, read_order_lines


def expand_and_export(numbered: DataFrame, path: str, generations: int = 2, index: str = "row_index", compress: bool = False) -> DataFrame:
    """Expand order lines and write them to ``path`` as CSV with the column ``index`` in front.

    A line has the same index in every generation, so the index restarts in each.
    """
    expanded = _expand.expand_orders(numbered, generations, keep=(index,))
    write_indexed_csv(expanded, path, index, compress)
    return expanded


def expand_orders(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Three generations of the export table, exported as CSV with each line's place in the table."""
    path = path or f"{output_root(spark)}/folders/expanded_orders"
    return expand_and_export(read_numbered_order_lines(spark, source_dir), path, compress=True).drop("row_index")


def expand_order_files(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Three generations of the export files' order lines, exported with their place over all files."""
    path = path or f"{output_root(spark)}/folders/expanded_order_files"
    lines = order_lines_of_feed(read_feed_lines(spark, source_dir))
    place = [F.col("file_name"), F.col("line_no"), F.col("line_id")]
    return expand_and_export(indexed_in_order(lines, place, "row_index"), path, compress=True)


def expand_orders_n_generations(spark: SparkSession, source_dir: str, generations: int = 5) -> DataFrame:
    """The export table expanded into ``generations`` shifted copies beyond the original."""
    return _expand.expand_orders(read_order_lines(spark, source_dir), generations)


def expansion_order_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order numbers the three-generation expansion gives to several source orders."""
    expanded = _expand.expand_orders(read_order_lines(spark, source_dir), 2, keep_source_number=True)
    return quality.expansion_order_collisions(expanded)
