"""Data-quality reports on the raw order lines.

These profile and audit the export before cleansing: missing, padded and
malformed values, duplicate lines, spelling variants of product names,
category conflicts, odd order numbers and stale exported amounts. Each is a
single aggregation over the lines (map-side partial aggregation first), so
hot keys cost one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.forms import first_bad_column, malformed, missing, padded, parse_order_number
from orderlake.functions.numbers import decimal_number, finite_number
from orderlake.functions.text import clean_text, hyphenate_commas, strip_edges
from orderlake.operators.cleanse import cast_quantity, normalize_raw_text
from orderlake.schema import ORDER_COLUMNS


def order_line_quality_report(raw: DataFrame) -> DataFrame:
    """One row per column: rows, missing, padded and malformed value counts.

    All 36 counts come from one aggregate over the lines; the single result
    row is then unpivoted into twelve.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in ORDER_COLUMNS:
        aggs += [
            F.count(F.when(missing(c), 1)).alias(f"{c}__null"),
            F.count(F.when(padded(c), 1)).alias(f"{c}__pad"),
            F.count(F.when(malformed(c), 1)).alias(f"{c}__bad"),
        ]
    wide = raw.agg(*aggs)
    stacked = F.explode(
        F.array(*[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__null").alias("null_count"),
                F.col(f"{c}__pad").alias("padded_count"),
                F.col(f"{c}__bad").alias("malformed_count"),
            )
            for c in ORDER_COLUMNS
        ])
    ).alias("s")
    return wide.select("rows", stacked).select(
        "s.column_name", "rows", "s.null_count", "s.padded_count", "s.malformed_count"
    )


def quarantine_bad_order_lines(raw: DataFrame) -> DataFrame:
    """Every line with ``bad_column``: the first failing column, NULL if good."""
    return raw.select(*ORDER_COLUMNS, first_bad_column().alias("bad_column"))


def duplicate_line_groups(raw: DataFrame) -> DataFrame:
    """Lines occurring more than once after trimming, with their copies."""
    return (
        normalize_raw_text(raw.select(*ORDER_COLUMNS))
        .groupBy(*ORDER_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def product_name_variants(raw: DataFrame) -> DataFrame:
    """Cleansed product names reached from two or more distinct raw spellings."""
    names = raw.select(F.col("ProductName").alias("raw_name")).where(clean_text("raw_name").isNotNull())
    spelled = names.select("raw_name", hyphenate_commas(strip_edges("raw_name")).alias("ProductName"))
    per_spelling = spelled.groupBy("ProductName", "raw_name").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_spelling.groupBy("ProductName")
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("lines"))
        .where(F.col("spellings") >= 2)
    )


def category_conflicts(cleansed: DataFrame) -> DataFrame:
    """Cleansed product names sold under two or more categories.

    Distinct (product, category) pairs are formed first, so the category
    list of even the hottest product is built from a handful of rows.
    """
    rows = cleansed.where(F.col("ProductName").isNotNull() & F.col("Category").isNotNull())
    pairs = rows.groupBy("ProductName", "Category").agg(F.count(F.lit(1)).alias("n"))
    return (
        pairs.groupBy("ProductName")
        .agg(
            F.sort_array(F.collect_list("Category")).alias("categories"),
            F.sum("n").alias("lines"),
            F.count(F.lit(1)).alias("_k"),
        )
        .where(F.col("_k") >= 2)
        .select("ProductName", "categories", "lines")
    )


def order_number_audit(raw: DataFrame) -> DataFrame:
    """Trimmed order numbers that are NULL or not ``SO`` and digits, with
    their line counts and the number they parse to."""
    num = clean_text("OrderNumber")
    rows = raw.select(num.alias("order_number")).where(
        F.col("order_number").isNull() | ~F.col("order_number").rlike(r"^SO\d+$")
    )
    return rows.groupBy("order_number").agg(F.count(F.lit(1)).alias("lines")).select(
        "order_number", "lines", parse_order_number(F.col("order_number")).alias("parsed")
    )


def stale_sales_amount_audit(raw: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Per category, how often the exported amount differs from quantity × price."""
    t = normalize_raw_text(raw.select(*ORDER_COLUMNS))
    qty = cast_quantity(F.col("OrderQuantity"))
    price = finite_number(decimal_number("UnitPrice"))
    exported = finite_number(decimal_number("SalesAmount"))
    rows = t.select(
        "Category", (exported - qty * price).alias("diff"),
        (qty.isNotNull() & price.isNotNull() & exported.isNotNull()).alias("compared"),
    )
    stale = F.col("compared") & (F.abs("diff") > tolerance)
    return rows.groupBy("Category").agg(
        F.count(F.when(F.col("compared"), 1)).alias("compared"),
        F.count(F.when(stale, 1)).alias("stale"),
        F.coalesce(F.sum(F.when(stale, F.col("diff"))), F.lit(0.0)).alias("stale_difference"),
    )


def expansion_order_collisions(expanded: DataFrame) -> DataFrame:
    """Expanded order numbers given to two or more (generation, original number) sources."""
    rows = expanded.where(F.col("OrderNumber").isNotNull())
    sources = rows.groupBy("OrderNumber", "generation", "source_number").agg(F.count(F.lit(1)).alias("n"))
    return (
        sources.groupBy("OrderNumber")
        .agg(
            F.count(F.lit(1)).alias("n_sources"),
            F.sum("n").alias("n_lines"),
            F.min("generation").alias("min_generation"),
            F.max("generation").alias("max_generation"),
        )
        .where(F.col("n_sources") >= 2)
    )
