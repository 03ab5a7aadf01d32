"""Days on which a product's daily demand moved to a lasting new level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.analytics import order_day

#: Days compared before and after a day.
SPAN = 56


def daily_units(curated: DataFrame) -> DataFrame:
    """Units of each product on every day from its first to its last order; 0 on days without."""
    rows = curated.select("ProductName", order_day(curated).alias("day"), F.coalesce("OrderQuantity", F.lit(0)).cast("bigint").alias("units"))
    sold = rows.where("ProductName is not null and day is not null").groupBy("ProductName", "day").agg(F.sum("units").alias("units"))
    spans = sold.groupBy("ProductName").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    days = spans.select("ProductName", F.explode(F.sequence("first", "last")).alias("day"), F.lit(0).cast("bigint").alias("units"))
    return sold.union(days).groupBy("ProductName", "day").agg(F.sum("units").alias("units"))


def demand_levels(curated: DataFrame) -> DataFrame:
    """Each product's levels of demand: from_day, to_day and the mean daily units between.

    A day is a shift where the means of the SPAN days before it and from it on differ by more than five
    standard errors. Of shifts less than SPAN days apart only the greatest starts a new level, the earliest on a tie.
    Lines are first summed by day, so what a window sorts is a calendar, however often the product is sold.
    Running sums give the sums of any span; they are whole numbers, so comparisons are exact.
    """
    product = Window.partitionBy("ProductName")
    by_day = product.orderBy("day")
    units = F.col("units").cast("decimal(16,0)")
    running = daily_units(curated).select("ProductName", "day", F.sum(units).over(by_day).alias("s"), F.sum(units * units).over(by_day).alias("q"))
    zero = F.lit(0).cast("decimal(26,0)")
    until = lambda c, days: F.when(F.col("place") > days, F.lag(c, days).over(by_day)).otherwise(zero)
    days = running.withColumn("place", F.row_number().over(by_day)).select(
        "ProductName", "day", (F.col("place") == 1).alias("first"), (F.col("place") > SPAN).alias("after_span"),
        until("s", 1).alias("s_before"), *[(until(c, 1) - until(c, SPAN + 1)).alias(c + "1") for c in "sq"],
        *[(F.lead(c, SPAN - 1).over(by_day) - until(c, 1)).alias(c + "2") for c in "sq"],
        F.max_by("s", "day").over(product).alias("total"), F.max("day").over(product).alias("last_day"),
    )
    # Both sides of D² > 25 (v1 + v2) / SPAN, times SPAN³. Near the end there is no later window: s2 is NULL.
    whole = {c: F.col(c).cast("decimal(18,0)") for c in ("s1", "s2")}
    spread = SPAN * (F.col("q1") + F.col("q2")) - whole["s1"] * whole["s1"] - whole["s2"] * whole["s2"]
    moved = whole["s2"] - whole["s1"]
    is_shift = F.coalesce(F.col("after_span") & (SPAN * (moved * moved) > 25 * spread), F.lit(False))
    number = F.unix_date("day")
    few = days.withColumn("rank", F.when(is_shift, F.struct(F.abs(moved).alias("size"), (-number).alias("earlier")))).where("first or rank is not null")
    near = product.orderBy(number).rangeBetween(1 - SPAN, SPAN - 1)
    starts = few.withColumn("greatest", F.max("rank").over(near)).where("first or rank = greatest")
    to_day = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), "last_day")
    levels = starts.select("ProductName", F.col("day").alias("from_day"), to_day.alias("to_day"), (F.coalesce(F.lead("s_before").over(by_day), "total") - F.col("s_before")).alias("units"))
    mean = F.col("units").cast("double") / (F.datediff("to_day", "from_day") + 1)
    return levels.select("ProductName", "from_day", "to_day", mean.alias("daily_units"))
