"""The curated sales as a star schema: one fact table with a product and a date dimension."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.analytics import with_days
from orderlake.plans.reports import curated_from
from orderlake.schema import NET
from orderlake.session import staged
from orderlake.sinks.publish import Dataset, Destinations, publish

PRODUCT_DIMENSION = Dataset("dim_product", "dim_product", "dim_product")
DATE_DIMENSION = Dataset("dim_date", "dim_date", "dim_date")
SALES_FACTS = Dataset("fact_sales", "fact_sales", "fact_sales")

DAYS = ("order_day", "due_day", "ship_day")
#: Columns of the curated layer that the schema is made of.
USED = ("ProductName", "Category", "OrderNumber", "Orderdate", "Duedate", "Shipdate", "OrderQuantity", "SalesAmount", NET)


@dataclass
class StarSchema:
    products: DataFrame
    dates: DataFrame
    facts: DataFrame


class MissingKeys(ValueError):
    """A fact names a product or day that its dimension doesn't have."""


def product_dimension(curated: DataFrame) -> DataFrame:
    """Each distinct (ProductName, Category), NULL being a value, with a key.

    Keys are unique numbers that every task gives on its own. They hold for the table as written,
    so facts must be joined to the stored dimension.
    """
    return curated.select("ProductName", "Category").distinct().select(F.monotonically_increasing_id().alias("product_key"), "ProductName", "Category")


def date_key(day: str) -> "F.Column":
    """A day as the number yyyymmdd; NULL without one."""
    return F.year(day) * 10_000 + F.month(day) * 100 + F.day(day)


def date_dimension(curated: DataFrame) -> DataFrame:
    """Each order, due and ship day once, with its calendar fields."""
    days = with_days(curated).select(F.explode(F.array(*DAYS)).alias("day")).where("day is not null").distinct()
    return days.select(
        date_key("day").alias("date_key"), "day", F.year("day").alias("year"), F.quarter("day").alias("quarter"), F.month("day").alias("month"),
        F.weekofyear("day").alias("iso_week"), (F.weekday("day") + 1).alias("iso_weekday"),
    )


def sales_facts(curated: DataFrame, products: DataFrame) -> DataFrame:
    """One row for each curated row, with the keys of its product and days."""
    names = products.select("product_key", F.col("ProductName").alias("name"), F.col("Category").alias("kind"))
    same = F.col("ProductName").eqNullSafe(F.col("name")) & F.col("Category").eqNullSafe(F.col("kind"))
    return with_days(curated).join(names, same).select(
        "product_key", *[date_key(d).alias(d.replace("day", "date_key")) for d in DAYS], "OrderNumber",
        F.col("OrderQuantity").alias("quantity"), F.col("SalesAmount").alias("gross"), F.col(NET).alias("net"),
    )


def check_references(star: StarSchema) -> None:
    """Raises :class:`MissingKeys` if a fact has no product, or names a product or day that isn't in its dimension."""
    lost = {"product_key": star.facts.join(star.products, "product_key", "left_anti")}
    for key in (d.replace("day", "date_key") for d in DAYS):
        lost[key] = star.facts.where(F.col(key).isNotNull()).join(star.dates, star.facts[key] == star.dates["date_key"], "left_anti")
    wrong = [key for key, rows in lost.items() if not rows.isEmpty()]
    if wrong:
        raise MissingKeys(f"keys without a row in their dimension: {', '.join(wrong)}")


def publish_star_schema(curated: DataFrame, dest: Destinations) -> StarSchema:
    """Writes both dimensions and the fact table to every destination and checks the facts' keys.

    The curated rows are stored first, so that they are cleansed once for all three tables.
    """
    curated = staged(curated.select(*USED))
    products, _ = publish(product_dimension(curated), PRODUCT_DIMENSION, dest)
    dates, _ = publish(date_dimension(curated), DATE_DIMENSION, dest)
    facts, _ = publish(sales_facts(curated, products), SALES_FACTS, dest)
    star = StarSchema(products, dates, facts)
    check_references(star)
    return star


def sales_lines(star: StarSchema) -> DataFrame:
    """The fact table joined back to its dimensions: one row for each fact."""
    rows = star.facts.join(star.products, "product_key")
    for day in DAYS:
        rows = rows.join(star.dates.select(F.col("date_key").alias(day.replace("day", "date_key")), F.col("day").alias(day)), day.replace("day", "date_key"), "left")
    return rows.select("product_key", "ProductName", "Category", "OrderNumber", *DAYS, "quantity", "gross", "net")


def sales_star_schema(spark: SparkSession, source_dir: str, dest: Destinations | None = None) -> DataFrame:
    """Publishes the export's curated lines as a star schema; returns the facts with their products and days."""
    return sales_lines(publish_star_schema(curated_from(spark, source_dir), dest or Destinations.for_session(spark)))
