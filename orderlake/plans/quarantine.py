"""Validating raw lines before landing: good lines on, bad lines aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import quality
from orderlake.schema import ORDER_COLUMNS
from orderlake.sinks.publish import QUARANTINE, RAW, Destinations, publish
from orderlake.sources.tables import read_order_lines


def split_and_land(raw: DataFrame, dest: Destinations) -> DataFrame:
    """Publish good lines as the raw layer and bad ones, with ``bad_column``, as the
    catalog table ``quarantine``; return every line with its ``bad_column``.

    Validation is a row-level projection of a stable scan, so each write
    re-reads the input rather than caching it.
    """
    checked = quality.quarantine_bad_order_lines(raw)
    publish(checked.where(F.col("bad_column").isNull()).select(*ORDER_COLUMNS), RAW, dest, stabilize=False)
    publish(checked.where(F.col("bad_column").isNotNull()), QUARANTINE, dest, stabilize=False)
    return checked


def quarantine_bad_order_lines(spark: SparkSession, source_dir: str, dest: Destinations | None = None) -> DataFrame:
    """Validate each raw line; land good ones and set bad ones aside."""
    return split_and_land(read_order_lines(spark, source_dir), dest or Destinations.for_session(spark))
