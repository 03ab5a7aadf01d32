"""Approximate and sampled estimates over the curated layer.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
the Greenwald-Khanna summary behind ``percentile_approx``: both keep a
fixed-size summary per group, merged map-side, so memory does not grow with
the rows of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.analytics import order_day
from orderlake.schema import NET

# Relative standard deviation of the distinct-count sketches (about 0.8%).
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error about 1/10000 of the rows.
QUANTILE_ACCURACY = 10000


def approx_distinct_orders_by_month(curated: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact lines and estimated distinct orders per order month."""
    rows = curated.select("OrderNumber", F.trunc(order_day(curated), "month").alias("month")).where(
        F.col("month").isNotNull() & F.col("OrderNumber").isNotNull()
    )
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("OrderNumber", rsd).cast("double").alias("orders_estimate"),
    )


def approx_distinct_orders_per_product(curated: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact lines and estimated distinct orders per product name."""
    rows = curated.where(F.col("OrderNumber").isNotNull())
    return rows.groupBy("ProductName").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("OrderNumber", rsd).cast("double").alias("orders_estimate"),
    )


def approx_line_net_quantiles(curated: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line net per category."""
    rows = curated.where(F.col(NET).isNotNull() & ~F.isnan(NET))
    agg = rows.groupBy("Category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx(NET, [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return agg.select("Category", "lines", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def heavy_hitter_products(curated: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all lines, with their line counts.

    Counts are exact: a hash aggregate with map-side combining already keeps
    one counter per product and task, which bounds memory by the number of
    products rather than lines, and an exact count meets any error bound.
    The total is a scalar subquery.
    """
    counts = curated.groupBy("ProductName").agg(F.count(F.lit(1)).alias("lines_estimate"))
    total = curated.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("lines_estimate") >= F.lit(share) * total)


def stratified_sample_net_estimate(curated: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Per category: all lines, a Bernoulli sample of them and the net total
    estimated from the sample (sampled net divided by ``fraction``).

    Each line is kept independently with probability ``fraction``, which is
    a sample stratified by category with the same rate in every stratum; the
    exact counts and the sample come from one pass.
    """
    kept = F.rand(seed) < F.lit(fraction)
    net = F.coalesce(F.when(~F.isnan(NET), F.col(NET)), F.lit(0.0))
    rows = curated.select("Category", kept.alias("kept"), net.alias("net"))
    return rows.groupBy("Category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("kept"), 1)).alias("sampled"),
        (F.coalesce(F.sum(F.when(F.col("kept"), F.col("net"))), F.lit(0.0)) / F.lit(fraction)).alias("net_estimate"),
    )
