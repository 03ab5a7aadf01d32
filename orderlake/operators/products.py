"""Reports on products: returns, and one record for each product's spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import month_first_slash_date


def product_return_rate(lines: DataFrame) -> DataFrame:
    """Units sold and returned per product and month of the order, and their ratio (NULL if nothing was sold)."""
    units = F.col("OrderQuantity").cast("long")
    month = F.trunc(month_first_slash_date("Orderdate"), "month").alias("month")
    sums = lines.where(units != 0).groupBy("ProductName", month).agg(
        F.sum(F.greatest(units, F.lit(0))).alias("sold_units"), F.sum(F.greatest(-units, F.lit(0))).alias("returned_units")
    )
    return sums.withColumn("return_rate", F.try_divide(F.col("returned_units").cast("double"), F.col("sold_units")))


def product_master(lines: DataFrame) -> DataFrame:
    """One record for all spellings of a product that differ only in letter case or white space.

    Name and category are those with the most lines, ties going to the smallest text. Lines
    are counted once by spelling and category; the rest works on these few counts.
    """
    key = F.lower(F.regexp_replace("ProductName", r"\s+", " ")).alias("key")
    counts = lines.where(F.col("ProductName").isNotNull()).groupBy(key, "ProductName", "Category").agg(F.count("*").alias("n"))
    spellings = counts.groupBy("key", "ProductName").agg(F.sum("n").alias("n"))
    names = spellings.groupBy("key").agg(
        F.min(F.struct(-F.col("n"), "ProductName")).alias("best"), F.sort_array(F.collect_list("ProductName")).alias("all"), F.sum("n").alias("lines")
    )
    categories = counts.where(F.col("Category").isNotNull()).groupBy("key", "Category").agg(F.sum("n").alias("n"))
    categories = categories.groupBy("key").agg(F.min(F.struct(-F.col("n"), "Category"))["Category"].alias("Category"))
    name = F.col("best.ProductName")
    return names.join(categories, "key", "left").select(name.alias("ProductName"), "Category", F.array_remove("all", name).alias("other_names"), "lines")
