"""Batch reports over the order-line export.

Every function takes the session and the folder holding the ``order_lines``
table and returns a lazy DataFrame. The curated layer is built once per plan;
Catalyst prunes the columns each report does not need down to the Parquet
scan, except below the whole-row deduplication, which needs every column.
"""

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import cleanse as _cleanse
from orderlake.operators import analytics
from orderlake.operators import curate as _curate
from orderlake.operators import baskets, communities, demand, dependencies, prices, products, quality, segments, sketches, timeseries, typos
from orderlake.schema import ORDER_COLUMNS
from orderlake.sources.tables import read_order_lines


def raw_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw export lines."""
    return read_order_lines(spark, source_dir)


def cleansed_from(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleansed layer over the export table in ``source_dir``."""
    return _cleanse.cleanse(read_order_lines(spark, source_dir))


def curated_from(spark: SparkSession, source_dir: str) -> DataFrame:
    """The curated layer over the export table in ``source_dir``."""
    return _curate.derive_net_sales(cleansed_from(spark, source_dir))


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten product names with the highest net sales, with their gross."""
    return _curate.top_products(curated_from(spark, source_dir))


def top_product_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten product and category pairs with the highest net sales."""
    return _curate.top_product_categories(curated_from(spark, source_dir))


# Sales reports over the curated layer.


def _curated_report(op):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        return op(curated_from(spark, source_dir))

    run.__doc__ = op.__doc__
    run.__name__ = op.__name__
    return run


deductions_by_category = _curated_report(analytics.deductions_by_category)
returns_by_product = _curated_report(analytics.returns_by_product)
top_products_by_quantity = _curated_report(analytics.top_products_by_quantity)
product_price_history = _curated_report(analytics.product_price_history)
product_first_last_order = _curated_report(analytics.product_first_last_order)
monthly_active_products = _curated_report(analytics.monthly_active_products)
category_product_rollup = _curated_report(analytics.category_product_rollup)
category_year_cube = _curated_report(analytics.category_year_cube)
category_year_pivot = _curated_report(analytics.category_year_pivot)
ship_delay_stats = _curated_report(analytics.ship_delay_stats)
late_shipments = _curated_report(analytics.late_shipments)
open_lines_by_day = _curated_report(analytics.open_lines_by_day)
unshipped_lines = _curated_report(analytics.unshipped_lines)
negative_net_lines = _curated_report(analytics.negative_net_lines)
order_totals = _curated_report(analytics.order_totals)
net_sales_by_category_month = _curated_report(analytics.net_sales_by_category_month)
daily_net_sales = _curated_report(analytics.daily_net_sales)
yoy_category_growth = _curated_report(analytics.yoy_category_growth)
top_products_per_category = _curated_report(analytics.top_products_per_category)
product_sales_share = _curated_report(analytics.product_sales_share)
pareto_product_classes = _curated_report(analytics.pareto_product_classes)


def order_size_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders counted by their number of lines, with those orders' net."""
    return analytics.order_size_histogram(analytics.order_totals(curated_from(spark, source_dir)))


def running_net_sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cumulative and year-to-date net per category, month by month."""
    return analytics.running_net_sales_by_month(analytics.net_sales_by_category_month(curated_from(spark, source_dir)))


# Data-quality reports on the raw export.


def order_line_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing, padded and malformed values per column of the raw lines."""
    return quality.order_line_quality_report(raw_lines(spark, source_dir))


def duplicate_line_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines occurring more than once as the cleansing deduplication sees them."""
    return quality.duplicate_line_groups(raw_lines(spark, source_dir))


def product_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed product names reached from several raw spellings."""
    return quality.product_name_variants(raw_lines(spark, source_dir))


def category_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed product names sold under more than one category."""
    return quality.category_conflicts(cleansed_from(spark, source_dir))


def order_number_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order numbers that are not ``SO`` followed by digits."""
    return quality.order_number_audit(raw_lines(spark, source_dir))


def stale_sales_amount_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often and by how much exported sales amounts are stale, per category."""
    return quality.stale_sales_amount_audit(raw_lines(spark, source_dir))


# Estimates, baskets and series.

approx_distinct_orders_by_month = _curated_report(sketches.approx_distinct_orders_by_month)
approx_distinct_orders_per_product = _curated_report(sketches.approx_distinct_orders_per_product)
approx_line_net_quantiles = _curated_report(sketches.approx_line_net_quantiles)
approx_heavy_hitter_products = _curated_report(sketches.heavy_hitter_products)
stratified_sample_net_estimate = _curated_report(sketches.stratified_sample_net_estimate)
product_pairs_in_orders = _curated_report(baskets.product_pairs)
frequent_itemsets = _curated_report(baskets.frequent_itemsets)
association_rules = _curated_report(baskets.association_rules)
product_segments = _curated_report(segments.product_segments)
product_communities = _curated_report(communities.product_communities)
demand_change_points = _curated_report(demand.demand_levels)
product_name_typos = _curated_report(typos.alike_names)
product_price_periods = _curated_report(prices.price_periods)


def daily_net_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order days whose net stands out from the preceding four weeks."""
    return timeseries.daily_net_anomalies(analytics.daily_net_sales(curated_from(spark, source_dir)))


def product_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily units per product for the four weeks after the last order day."""
    return timeseries.product_demand_forecast(cleansed_from(spark, source_dir))


def parse_dates_day_first(spark: SparkSession, source_dir: str) -> DataFrame:
    """The export with its three dates read day-first."""
    return _cleanse.parse_dates_day_first(raw_lines(spark, source_dir))


def product_return_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returned units as a share of units sold per product and month."""
    return products.product_return_rate(cleansed_from(spark, source_dir))


def product_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """One record per product, whatever the case and spacing of its name."""
    return products.product_master(cleansed_from(spark, source_dir))


def export_column_dependencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns of the export that determine others, and how many lines break each rule."""
    return dependencies.column_dependencies(read_order_lines(spark, source_dir), ORDER_COLUMNS)
