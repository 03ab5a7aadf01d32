"""The curated layer and the two sales rankings.

Net sales (``salesamt_pstded``) are gross sales minus tax, freight and
discount. Rankings sum per group exactly (each value rounded to six
decimals) and keep the top ``k`` groups with a deterministic tie-break, so
the answer does not depend on partitioning.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.numbers import decimal_number, exact_sum6
from orderlake.schema import DEDUCTION_COLUMNS, NET
from orderlake.session import staged


def net_sales(df: DataFrame) -> "F.Column":
    """SalesAmount − TaxAmount − Freight − DiscountAmount, in that order.

    Each deduction is its text read as a decimal number; any NULL operand
    makes the result NULL and NaN propagates.
    """
    gross = F.col("SalesAmount").cast("double")
    for c in DEDUCTION_COLUMNS:
        gross = gross - decimal_number(c)
    return gross


def derive_net_sales(cleansed: DataFrame) -> DataFrame:
    """Append the net sales column to every cleansed row."""
    return cleansed.withColumn(NET, net_sales(cleansed))


def top_by(df: DataFrame, keys: list[str], measure: str, k: int) -> DataFrame:
    """The first ``k`` rows by ``measure`` descending (NULL last), ties by keys.

    ``orderBy`` directly followed by ``limit`` plans as a single
    TakeOrderedAndProject: each task keeps its own top ``k`` and only those
    reach the final merge, so no full sort or shuffle of the groups happens.
    """
    order = [F.col(measure).desc_nulls_last()] + [F.col(k_).asc_nulls_last() for k_ in keys]
    return df.orderBy(*order).limit(k)


def agg_sales_by_product(curated: DataFrame) -> DataFrame:
    """Net and gross sales summed per product name."""
    return curated.groupBy("ProductName").agg(
        exact_sum6(NET).alias(NET), exact_sum6("SalesAmount").alias("SalesAmount")
    )


def agg_net_by_product_category(curated: DataFrame) -> DataFrame:
    """Net sales summed per product name and category."""
    return curated.groupBy("ProductName", "Category").agg(exact_sum6(NET).alias(NET))


def top_products(curated: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` product names with the highest net sales, with their gross."""
    return top_by(agg_sales_by_product(curated), ["ProductName"], NET, k)


def top_product_categories(curated: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` product and category pairs with the highest net sales."""
    return top_by(agg_net_by_product_category(curated), ["ProductName", "Category"], NET, k)


def rank_products_and_pairs(curated: DataFrame, k: int = 10) -> tuple[DataFrame, DataFrame]:
    """Both rankings from a single aggregation of the curated layer.

    Net and gross are summed exactly (as decimals) per product and category;
    the per-product sums are those pair sums added up, which is exact for
    decimals. The pair sums are stored, so the curated rows are read once for both.
    """
    pairs = staged(curated.groupBy("ProductName", "Category").agg(
        F.sum(F.col(NET).try_cast("decimal(28,6)")).alias("_net"),
        F.sum(F.col("SalesAmount").try_cast("decimal(28,6)")).alias("_gross"),
    ))
    by_pair = top_by(
        pairs.select("ProductName", "Category", F.col("_net").cast("double").alias(NET)),
        ["ProductName", "Category"], NET, k,
    )
    by_product = top_by(
        pairs.groupBy("ProductName").agg(
            F.sum("_net").cast("double").alias(NET), F.sum("_gross").cast("double").alias("SalesAmount")
        ),
        ["ProductName"], NET, k,
    )
    return by_product, by_pair
