"""Sales reports over the curated layer.

Every function takes the curated layer (cleansed lines plus net sales) and
returns an aggregated DataFrame. Sums skip NULL and NaN and are NULL when
nothing remains. Groups are formed by hash aggregation with a map-side
partial step, so a product or order holding a large share of all lines is
pre-aggregated inside each task before any shuffle. Windows only run over
already aggregated rows (one per category and month, say), never over raw
lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import month_first_hyphen_date, month_first_slash_date
from orderlake.functions.numbers import decimal_number, finite_number, nan_skipping_sum
from orderlake.operators.curate import top_by
from orderlake.operators.scans import ordered_running_sum
from orderlake.schema import NET
from orderlake.session import staged


def order_day(df: DataFrame) -> "F.Column":
    """Orderdate read month/day/year with slashes, else NULL."""
    return month_first_slash_date("Orderdate")


def with_days(df: DataFrame) -> DataFrame:
    """Add order_day, due_day and ship_day read from the export's date texts."""
    return (
        df.withColumn("order_day", month_first_slash_date("Orderdate"))
        .withColumn("due_day", month_first_hyphen_date("Duedate"))
        .withColumn("ship_day", month_first_hyphen_date("Shipdate"))
    )


def _money(c: str) -> "F.Column":
    """A deduction read as a number; non-numbers and NaN as NULL."""
    return finite_number(decimal_number(c))


def deductions_by_category(curated: DataFrame) -> DataFrame:
    """Gross sales, the tax, freight and discount taken from them, net, and shares of gross."""
    agg = curated.groupBy("Category").agg(
        nan_skipping_sum("SalesAmount").alias("gross"),
        F.sum(_money("TaxAmount")).alias("tax"),
        F.sum(_money("Freight")).alias("freight"),
        F.sum(_money("DiscountAmount")).alias("discount"),
        nan_skipping_sum(NET).alias("net"),
    )

    def rate(c):
        return F.when(F.col("gross") != 0, F.col(c) / F.col("gross"))

    return agg.select(
        "Category", "gross", "tax", "freight", "discount", "net",
        rate("tax").alias("tax_rate"), rate("freight").alias("freight_rate"),
        rate("discount").alias("discount_rate"),
    )


def returns_by_product(curated: DataFrame) -> DataFrame:
    """Return lines (quantity below zero), returned units and the gross they reverse."""
    returns = curated.where(F.col("OrderQuantity") < 0)
    return returns.groupBy("ProductName").agg(
        F.count(F.lit(1)).alias("return_lines"),
        F.sum(-F.col("OrderQuantity").cast("bigint")).alias("returned_units"),
        nan_skipping_sum("SalesAmount").alias("returned_gross"),
    )


def top_products_by_quantity(curated: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` product names with the most units, returned units netted out."""
    agg = curated.groupBy("ProductName").agg(
        F.sum(F.col("OrderQuantity").cast("bigint")).alias("units"),
        F.count(F.lit(1)).alias("lines"),
    )
    return top_by(agg, ["ProductName"], "units", k)


def product_price_history(curated: DataFrame) -> DataFrame:
    """Each product's distinct unit prices with the first and last order day charged."""
    price = decimal_number("UnitPrice")
    rows = curated.select(
        "ProductName", price.alias("unit_price"), order_day(curated).alias("day")
    ).where(F.col("ProductName").isNotNull() & F.col("unit_price").isNotNull() & ~F.isnan("unit_price"))
    return rows.groupBy("ProductName", "unit_price").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).alias("lines")
    )


def product_first_last_order(curated: DataFrame) -> DataFrame:
    """Each product's first and last order day, distinct orders and lines."""
    rows = curated.select("ProductName", "OrderNumber", order_day(curated).alias("day"))
    return rows.groupBy("ProductName").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.countDistinct("OrderNumber").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
    )


def monthly_active_products(curated: DataFrame) -> DataFrame:
    """Distinct products sold per month and those selling for the first time."""
    rows = (
        curated.select("ProductName", F.trunc(order_day(curated), "month").alias("month"))
        .where(F.col("ProductName").isNotNull() & F.col("month").isNotNull())
        .distinct()
    )
    active = rows.groupBy("month").agg(F.count(F.lit(1)).alias("products"))
    first = (
        rows.groupBy("ProductName").agg(F.min("month").alias("month"))
        .groupBy("month").agg(F.count(F.lit(1)).alias("new_products"))
    )
    return active.join(first, "month", "left").select(
        "month", "products", F.coalesce("new_products", F.lit(0)).cast("bigint").alias("new_products")
    )


def category_product_rollup(curated: DataFrame) -> DataFrame:
    """Lines and net per product within category, category subtotals and a grand total."""
    agg = curated.rollup("Category", "ProductName").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("lines"), nan_skipping_sum(NET).alias("net")
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    return agg.select(level.cast("int").alias("level"), "Category", "ProductName", "lines", "net")


def category_year_cube(curated: DataFrame) -> DataFrame:
    """Lines and net by category and order year with every subtotal.

    ``gid`` is 2 when Category is totalled over plus 1 when the year is.
    """
    rows = curated.select("Category", F.year(order_day(curated)).alias("year"), NET).where(
        F.col("year").isNotNull()
    )
    return rows.cube("Category", "year").agg(
        F.grouping_id().cast("int").alias("gid"),
        F.count(F.lit(1)).alias("lines"),
        nan_skipping_sum(NET).alias("net"),
    ).select("gid", "Category", "year", "lines", "net")


PIVOT_YEARS = [2019, 2020, 2021, 2022, 2023]


def category_year_pivot(curated: DataFrame, years: list[int] = PIVOT_YEARS) -> DataFrame:
    """One row per category with its net sales for each year side by side."""
    rows = curated.select("Category", F.year(order_day(curated)).alias("year"), NET).where(
        F.col("year").isNotNull()
    )
    wide = rows.groupBy("Category").pivot("year", years).agg(nan_skipping_sum(NET))
    return wide.select("Category", *[F.col(str(y)).alias(f"net_{y}") for y in years])


def ship_delay_stats(curated: DataFrame) -> DataFrame:
    """Days from order to shipment per category and how many lines shipped late."""
    d = with_days(curated)
    shipped = F.col("ship_day").isNotNull() & F.col("order_day").isNotNull()
    delay = F.when(shipped, F.datediff("ship_day", "order_day"))
    both = F.col("ship_day").isNotNull() & F.col("due_day").isNotNull()
    late = F.col("ship_day") > F.col("due_day")
    agg = d.groupBy("Category").agg(
        F.count(F.when(shipped, 1)).alias("shipped"),
        F.avg(delay).alias("avg_days"),
        F.max(delay).cast("int").alias("max_days"),
        F.count(F.when(late, 1)).alias("late"),
        F.count(F.when(both, 1)).alias("_both"),
    )
    return agg.select(
        "Category", "shipped", "avg_days", "max_days", "late",
        F.when(F.col("_both") > 0, F.col("late") / F.col("_both")).alias("late_share"),
    )


def late_shipments(curated: DataFrame) -> DataFrame:
    """Every line shipped after its due day, with the days late."""
    d = with_days(curated)
    return d.where(F.col("ship_day") > F.col("due_day")).select(
        "OrderNumber", "ProductName", "Category", "order_day", "due_day", "ship_day",
        F.datediff("ship_day", "due_day").alias("days_late"),
    )


def open_lines_by_day(curated: DataFrame) -> DataFrame:
    """Per category and day: lines ordered but not yet shipped, and their gross sales.

    A line is open from its order day to the day before its ship day; without one it stays
    open. Every category has every day from the first order day to the last. Lines are first
    counted by category and days; the running sums then go over one row for each day.
    """
    lines = with_days(curated).groupBy("Category", "order_day", "ship_day").agg(
        F.count("*").alias("lines"), F.coalesce(F.sum(F.col("SalesAmount").try_cast("decimal(28,6)")), F.lit(0)).alias("gross")
    )
    lines = staged(lines)
    spans = lines.groupBy("Category").agg(F.min("order_day").alias("first"), F.max("order_day").alias("last"))
    whole = Window.partitionBy()
    days = F.sequence(F.min("first").over(whole), F.max("last").over(whole))
    calendar = spans.select("Category", days.alias("days")).select("Category", F.explode("days").alias("day"), F.lit(1).alias("listed"))
    opened = lines.where("order_day < ship_day or (order_day is not null and ship_day is null)")
    changes = F.array(
        F.struct(F.col("order_day").alias("day"), F.col("lines"), F.col("gross")),
        F.struct(F.col("ship_day").alias("day"), (-F.col("lines")).alias("lines"), (-F.col("gross")).alias("gross")),
    )
    moves = opened.select("Category", F.inline(changes)).where("day is not null")
    daily = calendar.unionByName(moves, allowMissingColumns=True).groupBy("Category", "day").agg(
        F.max("listed").alias("listed"), F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"), F.coalesce(F.sum("gross"), F.lit(0)).alias("gross")
    )
    so_far = Window.partitionBy("Category").orderBy("day")
    return daily.where("listed = 1").select(
        "Category", "day", F.sum("lines").over(so_far).alias("open_lines"), F.sum("gross").over(so_far).cast("double").alias("open_gross")
    )


def unshipped_lines(curated: DataFrame) -> DataFrame:
    """Per category: lines without a ship date, lines whose ship date is unreadable, and the unshipped gross."""
    ship_day = month_first_hyphen_date("Shipdate")
    missing = F.col("Shipdate").isNull()
    return curated.groupBy("Category").agg(
        F.count(F.when(missing, 1)).alias("unshipped"),
        F.count(F.when(~missing & ship_day.isNull(), 1)).alias("bad_ship_date"),
        F.coalesce(F.sum(F.when(missing, finite_number("SalesAmount"))), F.lit(0.0)).alias("unshipped_gross"),
    )


def negative_net_lines(curated: DataFrame) -> DataFrame:
    """Curated lines whose net is a number below zero."""
    return curated.where((F.col(NET) < 0) & ~F.isnan(NET))


def order_totals(curated: DataFrame) -> DataFrame:
    """Per order: lines, units, gross and net, distinct products and order day."""
    rows = curated.withColumn("_day", order_day(curated))
    return rows.groupBy("OrderNumber").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.col("OrderQuantity").cast("bigint")), F.lit(0)).cast("bigint").alias("quantity"),
        nan_skipping_sum("SalesAmount").alias("gross"),
        nan_skipping_sum(NET).alias("net"),
        F.countDistinct("ProductName").alias("products"),
        F.min("_day").alias("order_day"),
    )


def order_size_histogram(totals: DataFrame) -> DataFrame:
    """Orders counted by their number of lines, with those orders' net."""
    return (
        totals.where(F.col("OrderNumber").isNotNull())
        .groupBy("lines")
        .agg(F.count(F.lit(1)).alias("orders"), nan_skipping_sum("net").alias("net"))
    )


def net_sales_by_category_month(curated: DataFrame) -> DataFrame:
    """Monthly lines, units, gross and net per category (NULL month for unreadable days)."""
    rows = curated.withColumn("month", F.trunc(order_day(curated), "month"))
    return rows.groupBy("Category", "month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.col("OrderQuantity").cast("bigint")), F.lit(0)).cast("bigint").alias("quantity"),
        nan_skipping_sum("SalesAmount").alias("gross"),
        nan_skipping_sum(NET).alias("net"),
    )


def daily_net_sales(curated: DataFrame) -> DataFrame:
    """Per order day: lines, distinct orders, gross and net."""
    rows = curated.withColumn("order_day", order_day(curated)).where(F.col("order_day").isNotNull())
    return rows.groupBy("order_day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("OrderNumber").alias("orders"),
        nan_skipping_sum("SalesAmount").alias("gross"),
        nan_skipping_sum(NET).alias("net"),
    )


def running_net_sales_by_month(monthly: DataFrame) -> DataFrame:
    """Cumulative and year-to-date net per category, month by month.

    The windows run over the monthly aggregate (one row per category and
    month), so each window partition is as small as the calendar.
    """
    rows = monthly.where(F.col("month").isNotNull()).select("Category", "month", "net")
    upto = Window.partitionBy("Category").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    ytd = (
        Window.partitionBy("Category", F.year("month")).orderBy("month")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return rows.select(
        "Category", "month", "net",
        F.sum("net").over(upto).alias("running_net"),
        F.sum("net").over(ytd).alias("ytd_net"),
    )


def yoy_category_growth(curated: DataFrame) -> DataFrame:
    """Net per category and year with the previous year's net and the change."""
    rows = curated.select("Category", F.year(order_day(curated)).alias("year"), NET).where(
        F.col("year").isNotNull()
    )
    yearly = rows.groupBy("Category", "year").agg(nan_skipping_sum(NET).alias("net"))
    w = Window.partitionBy("Category").orderBy("year")
    prev_year = F.lag("year").over(w)
    prior = F.when(prev_year == F.col("year") - 1, F.lag("net").over(w))
    out = yearly.select("Category", F.col("year").cast("int").alias("year"), "net", prior.alias("prior_net"))
    growth = F.when(F.col("prior_net") != 0, (F.col("net") - F.col("prior_net")) / F.abs("prior_net"))
    return out.withColumn("growth", growth)


def top_products_per_category(curated: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best-selling product names by net within each category."""
    agg = curated.groupBy("Category", "ProductName").agg(nan_skipping_sum(NET).alias("net"))
    w = Window.partitionBy("Category").orderBy(F.col("net").desc_nulls_last(), F.col("ProductName").asc_nulls_last())
    ranked = agg.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("Category", "rank", "ProductName", "net")


def product_sales_share(curated: DataFrame) -> DataFrame:
    """Each product's net and its share of the total net.

    The total is a scalar subquery, computed once as its own aggregate and
    inlined as a literal, so nothing is joined or windowed over all rows.
    """
    per = curated.groupBy("ProductName").agg(
        F.count(F.lit(1)).alias("lines"), nan_skipping_sum(NET).alias("net")
    )
    total = curated.select(nan_skipping_sum(NET)).scalar()
    share = F.when(total != 0, F.col("net") / total)
    return per.select("ProductName", "lines", "net", share.alias("share"))


def pareto_product_classes(curated: DataFrame, a_share: float = 0.80, b_share: float = 0.95) -> DataFrame:
    """Class products A, B or C by cumulative share of positive net sales.

    The running sum over all products in net order is a distributed prefix
    sum (range partitions, per-partition totals, carried offsets), so no
    single task sees every product.
    """
    per = curated.groupBy("ProductName").agg(nan_skipping_sum(NET).alias("net")).where(F.col("net") > 0)
    order = [F.col("net").desc(), F.col("ProductName").asc_nulls_last()]
    running = ordered_running_sum(per, order, "net", "_before", exclusive=True)
    total = per.select(F.sum("net")).scalar()
    earlier = F.coalesce(F.col("_before"), F.lit(0.0))
    cls = F.when(earlier / total < a_share, "A").when(earlier / total < b_share, "B").otherwise("C")
    cumulative = (earlier + F.col("net")) / total
    return running.select("ProductName", "net", cumulative.alias("cumulative_share"), cls.alias("class"))
