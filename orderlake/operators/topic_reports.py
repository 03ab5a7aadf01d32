"""Reports over the landed topic: messages, order lines and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.cleanse import cleanse_rows_without_dedup
from orderlake.operators.curate import derive_net_sales
from orderlake.operators.scans import ordered_scan
from orderlake.schema import NET
from orderlake.streaming import messages as M


def hourly_message_counts(messages: DataFrame) -> DataFrame:
    """Distinct messages, invalid ones and order lines per UTC clock hour of create time.

    Hours are tumbling one-hour windows aligned to the epoch, so they are UTC
    hours whatever the session time zone; a late message counts in the hour
    of its own timestamp.
    """
    hour = F.window("timestamp", "1 hour").start.alias("window_start")
    counts = messages.groupBy(hour).agg(
        F.count(F.lit(1)).alias("messages"), F.count(F.when(F.col("fields").isNull(), 1)).alias("invalid")
    )
    lines = M.order_lines(messages).groupBy(hour).agg(F.count(F.lit(1)).alias("lines"))
    return counts.join(lines, "window_start", "left").select(
        "window_start", "messages", "invalid", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")
    )


def daily_net_sales(lines: DataFrame) -> DataFrame:
    """Lines, units and net per UTC day of the message timestamp."""
    cleaned = derive_net_sales(cleanse_rows_without_dedup(lines))
    return cleaned.groupBy(M.utc_day("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.col("OrderQuantity").cast("bigint")), F.lit(0)).cast("bigint").alias("units"),
        F.sum(F.when(~F.isnan(NET), F.col(NET))).alias("net"),
    )


def late_messages(messages: DataFrame, threshold_seconds: float = 3600.0) -> DataFrame:
    """Messages created more than ``threshold_seconds`` before the latest
    earlier message (smaller offset) of their topic partition.

    The running maximum over offsets is a distributed prefix scan segmented
    by topic partition, so a hot partition is spread over many tasks.
    """
    rows = messages.select("topic", "partition", "offset", "timestamp")
    scanned = ordered_scan(
        rows, [F.col("offset")], "timestamp", "max", "prior_max", segment=("topic", "partition"), exclusive=True
    )
    lateness = (F.unix_micros("prior_max") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    return scanned.select("topic", "partition", "offset", "timestamp", lateness.alias("lateness_seconds")).where(
        F.col("lateness_seconds") > threshold_seconds
    )
