"""Tracing order lines back to the lines of the export files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.cleanse import normalize_raw_text, repair_lines
from orderlake.operators.curate import derive_net_sales
from orderlake.operators.expand import first_unreadable
from orderlake.schema import NET, ORDER_COLUMNS
from orderlake.sources.exports import parse_export_lines


def order_lines_of_feed(feed: DataFrame) -> DataFrame:
    """The order lines in a table of file lines, each with its line_id, file_name and line_no."""
    lines = feed.select("line", "line_id", "file_name", "line_no")
    commas = parse_export_lines(lines.where(F.endswith("file_name", F.lit(".csv"))), ",")
    return commas.unionByName(parse_export_lines(lines.where(F.endswith("file_name", F.lit(".txt"))), "\t"))


def order_line_lineage(feed: DataFrame) -> DataFrame:
    """Every order line of the files with the curated line it became.

    ``curated_id`` is the smallest line_id among the ``copies`` that are equal after
    trimming. Copies are counted by a digest of the trimmed line, with partial sums in each
    task, so a line sent very often is no hot group; the digest has one row on the other
    side of the join, which adaptive execution can split.
    """
    lines = normalize_raw_text(order_lines_of_feed(feed))
    lines = lines.withColumn("_key", F.sha2(F.to_json(F.array(*ORDER_COLUMNS)), 256))
    groups = lines.groupBy("_key").agg(F.min("line_id").alias("curated_id"), F.count("*").alias("copies"))
    traced = derive_net_sales(repair_lines(lines.join(groups, "_key")))
    return traced.select("line_id", "file_name", "line_no", "curated_id", "copies", *ORDER_COLUMNS, NET)


def strict_expansion_check(feed: DataFrame) -> DataFrame:
    """For each export file, whether the strict expansion would accept it, else its first bad value."""
    lines = order_lines_of_feed(feed).withColumn("bad", first_unreadable())
    place = F.array_position(F.array(*map(F.lit, ORDER_COLUMNS)), F.col("bad"))
    lines = lines.select("file_name", F.lit(1).alias("is_line"), F.when(F.col("bad").isNotNull(), F.struct("line_no", "line_id", place.alias("place"), "bad")).alias("first"))
    # Files without any order line have a row too.
    rows = lines.unionByName(feed.select("file_name"), allowMissingColumns=True)
    files = rows.groupBy("file_name").agg(F.count("is_line").alias("order_lines"), F.count("first").alias("bad_lines"), F.min("first").alias("first"))
    return files.select(
        "file_name", "order_lines", "bad_lines", (F.col("bad_lines") == 0).alias("accepted"),
        F.col("first.line_no").alias("first_bad_line"), F.col("first.bad").alias("first_bad_column"),
    )
