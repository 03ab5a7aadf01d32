"""Sketch estimates and the stratified sample within their stated errors."""

import math

import pytest
from pyspark.sql import functions as F

from orderlake.operators import sketches
from orderlake.operators.analytics import order_day
from orderlake.plans.reports import curated_from


@pytest.fixture(scope="module")
def curated(spark, odd_dir):
    return curated_from(spark, odd_dir).persist()


def test_distinct_orders_by_month_within_five_percent(curated):
    got = {r.month: r for r in sketches.approx_distinct_orders_by_month(curated).collect()}
    exact = (
        curated.select("OrderNumber", F.trunc(order_day(curated), "month").alias("month"))
        .where(F.col("month").isNotNull() & F.col("OrderNumber").isNotNull())
        .groupBy("month").agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("OrderNumber").alias("orders"))
        .collect()
    )
    assert len(got) == len(exact)
    for r in exact:
        assert got[r.month].lines == r.lines
        assert abs(got[r.month].orders_estimate - r.orders) <= 0.05 * r.orders


def test_distinct_orders_per_product_within_five_percent(curated):
    got = {r.ProductName: r.orders_estimate for r in sketches.approx_distinct_orders_per_product(curated).collect()}
    exact = curated.where(F.col("OrderNumber").isNotNull()).groupBy("ProductName").agg(
        F.countDistinct("OrderNumber").alias("orders")
    ).collect()
    assert len(got) == len(exact)
    for r in exact:
        assert abs(got[r.ProductName] - r.orders) <= 0.05 * r.orders


def test_quantiles_within_rank_tolerance(curated):
    got = {r.Category: r for r in sketches.approx_line_net_quantiles(curated).collect()}
    rows = curated.where(F.col("salesamt_pstded").isNotNull() & ~F.isnan("salesamt_pstded")).select(
        "Category", "salesamt_pstded"
    ).collect()
    by_cat = {}
    for r in rows:
        by_cat.setdefault(r.Category, []).append(r.salesamt_pstded)
    assert set(got) == set(by_cat)
    for cat, values in by_cat.items():
        values.sort()
        n = len(values)
        assert got[cat].lines == n
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = getattr(got[cat], name)
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            target = math.ceil(q * n)
            assert lo <= target + 0.01 * n and hi >= target - 0.01 * n


def test_stratified_sample(curated):
    got = sketches.stratified_sample_net_estimate(curated).collect()
    exact = {r.Category: r.n for r in curated.groupBy("Category").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert {r.Category for r in got} == set(exact)
    for r in got:
        assert r.lines == exact[r.Category]
        assert abs(r.sampled - 0.01 * r.lines) <= 4 * math.sqrt(0.0099 * r.lines)


def test_forecast_beats_recent_weekday_mean(spark, small_dir):
    """Held out: the last 28 days. The rule to beat is the weekday's mean over the eight weeks before."""
    import datetime as dt

    import numpy as np

    from orderlake.operators.analytics import order_day
    from orderlake.operators.timeseries import product_demand_forecast
    from orderlake.plans.reports import cleansed_from

    lines = cleansed_from(spark, small_dir)
    lines = lines.withColumn("day", order_day(lines))
    last = lines.agg(F.max("day")).first()[0]
    cut = last - dt.timedelta(days=28)
    daily = {(r.ProductName, r.day): r.q or 0 for r in lines.where("ProductName is not null and day is not null").groupBy("ProductName", "day").agg(F.sum("OrderQuantity").alias("q")).collect()}
    ours = product_demand_forecast(lines.where(F.col("day") <= cut).drop("day")).collect()
    start = max(d for _, d in daily if d <= cut)
    assert {(r.forecast_day - start).days for r in ours} == set(range(1, 29))
    errors = []
    for r in ours:
        real = daily.get((r.ProductName, r.forecast_day), 0)
        back = [r.forecast_day - dt.timedelta(days=7 * w) for w in range(1, 13)]
        rule = np.mean([daily.get((r.ProductName, d), 0) for d in [d for d in back if d <= start][:8]])
        errors.append(((r.units_forecast - real) ** 2, (rule - real) ** 2))
    mine, simple = np.mean(errors, 0)
    assert mine < simple
