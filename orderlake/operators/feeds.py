"""Checks on arriving export files, computed from their lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.records import field_count, strip_carriage_return
from orderlake.schema import ORDER_COLUMNS


def feed_file_validation(lines: DataFrame, expected_fields: int = 12) -> DataFrame:
    """One row per file of ``lines`` (file_name, line_no, line).

    Counts lines, lines ending in a carriage return, blank lines, lines with
    too few or too many fields, and repeats of the header; checks that line
    1 is the expected header. Files ending ``.csv`` are comma-separated,
    others tab-separated. The per-file header text is one row per file and is
    joined back to the lines, so a file of any size is counted in parallel.
    """
    is_csv = F.col("file_name").endswith(".csv")
    text = strip_carriage_return("line")
    rows = lines.select(
        "file_name",
        "line_no",
        text.alias("text"),
        F.col("line").endswith("\r").alias("cr"),
        F.when(is_csv, field_count(text, ",")).otherwise(field_count(text, "\t")).alias("fields"),
    )
    headers = rows.where(F.col("line_no") == 1).select("file_name", F.col("text").alias("header"))
    joined = rows.join(headers, "file_name", "left")
    later = F.col("line_no") > 1
    nonblank_later = later & (F.col("text") != "")
    agg = joined.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("cr"), 1)).alias("cr_lines"),
        F.max(F.when(F.col("line_no") == 1, F.col("text"))).alias("_first"),
        F.count(F.when(F.col("text") == "", 1)).alias("blank_lines"),
        F.count(F.when(nonblank_later & (F.col("fields") < expected_fields), 1)).alias("short_lines"),
        F.count(F.when(nonblank_later & (F.col("fields") > expected_fields), 1)).alias("long_lines"),
        F.count(F.when(later & (F.col("text") == F.col("header")), 1)).alias("header_repeats"),
    )
    expected = F.when(
        F.col("file_name").endswith(".csv"), F.lit(",".join(ORDER_COLUMNS))
    ).otherwise(F.lit("\t".join(ORDER_COLUMNS)))
    return agg.select(
        "file_name", "lines", "cr_lines",
        F.coalesce(F.col("_first") == expected, F.lit(False)).alias("header_ok"),
        "blank_lines", "short_lines", "long_lines", "header_repeats",
    )
