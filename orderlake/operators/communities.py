"""Groups of products that are bought together more often than chance explains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.baskets import basket_items, product_pairs
from orderlake.session import staged


def spread_labels(products: DataFrame, links: DataFrame, rounds: int = 20) -> DataFrame:
    """Communities by label propagation: ``products`` (name) with the column ``label``.

    ``links`` has each link once, as (one, two, weight). At first every product has its own name as
    label. In each round all take the label with the greatest weight among their neighbours; on a tie they keep
    their own if it is among the greatest, else take the smallest. Each round is stored, one short row for each product.
    """
    both = staged(links.select("one", "two", "weight").union(links.select("two", "one", "weight")))
    labels = staged(products.select("name", F.col("name").alias("label")))
    for _ in range(rounds):
        heard = both.join(labels.select(F.col("name").alias("two"), "label"), "two").groupBy(F.col("one").alias("name"), F.col("label").alias("heard")).agg(F.sum("weight").alias("weight"))
        choice = F.min(F.struct(-F.col("weight"), F.col("heard") != F.col("label"), "heard"))["heard"]
        chosen = heard.join(labels, "name").groupBy("name").agg(choice.alias("chosen"))
        after = staged(labels.join(chosen, "name", "left").select("name", F.coalesce("chosen", "label").alias("label"), (F.col("chosen") != F.col("label")).alias("changed")))
        labels = after.select("name", "label")
        if after.where("changed").isEmpty():
            break
    return labels


def product_communities(curated: DataFrame, above_chance: int = 2) -> DataFrame:
    """Each product of any order with the smallest name of its community and the community's size.

    Two products are linked if at least two orders have both, and ``above_chance`` times as many as if they were bought independently.
    """
    items = staged(basket_items(curated))
    orders = items.agg(F.count_distinct("OrderNumber")).first()[0]
    counts = items.groupBy(F.col("ProductName").alias("name")).agg(F.count("*").alias("n"))
    pairs = product_pairs(items).join(counts.select(F.col("name").alias("product_a"), F.col("n").alias("a")), "product_a")
    pairs = pairs.join(counts.select(F.col("name").alias("product_b"), F.col("n").alias("b")), "product_b")
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    linked = pairs.where(exact("orders") * F.lit(orders).cast("decimal(19,0)") >= above_chance * exact("a") * exact("b"))
    labels = spread_labels(counts.select("name"), linked.select(F.col("product_a").alias("one"), F.col("product_b").alias("two"), F.col("orders").alias("weight")))
    groups = labels.groupBy("label").agg(F.min("name").alias("community"), F.count("*").alias("products"))
    return labels.join(groups, "label").select(F.col("name").alias("ProductName"), "community", "products")
