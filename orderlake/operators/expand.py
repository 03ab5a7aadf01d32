"""Expanding the order table into cumulatively shifted generations.

Generation ``g`` shifts order numbers by 1000·T(g), unit prices by 500·T(g),
order and due dates by T(g) days and ship dates by Q(g) days, where
T(g) = g(g+1)/2 and Q(g) = g(g+1)(2g+1)/6: the running sums of g and g² that
repeated shifting by g and g² produces. Computing them in closed form lets
every generation come from one ``explode`` and one projection, with no
shuffle and no repeated union of a growing table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import month_first_hyphen_date, month_first_slash_date
from orderlake.functions.forms import parse_order_number
from orderlake.functions.numbers import decimal_number, finite_number
from orderlake.functions.text import clean_text
from orderlake.schema import ORDER_COLUMNS


def triangular(g: Column) -> Column:
    """T(g) = g(g+1)/2."""
    return (g * (g + 1) / 2).cast("int")


def square_pyramidal(g: Column) -> Column:
    """Q(g) = g(g+1)(2g+1)/6."""
    return (g * (g + 1) * (2 * g + 1) / 6).cast("int")


def readings() -> dict[str, Column]:
    """What the expansion reads from each column that it shifts and that has a strict form."""
    return {
        "OrderNumber": parse_order_number(F.col("OrderNumber")),
        "Orderdate": month_first_slash_date("Orderdate", trim=True),
        "Duedate": month_first_hyphen_date("Duedate", trim=True),
        "Shipdate": month_first_hyphen_date("Shipdate", trim=True),
    }


def first_unreadable() -> Column:
    """The first column, in export order, that the expansion can't read, else NULL: an order
    number that is missing or no 64-bit integer, or a date that is there but malformed."""
    bad = [
        F.when(value.isNull() & (F.lit(c == "OrderNumber") | clean_text(c).isNotNull()), F.lit(c))
        for c, value in readings().items()
    ]
    return F.coalesce(*bad)


def require_readable(orders: DataFrame) -> DataFrame:
    """``orders``, raising an error at the first row with a value that the expansion can't read."""
    bad = first_unreadable()
    failed = F.raise_error(F.concat(F.lit("can't expand order line: malformed "), bad))
    return orders.where(F.when(bad.isNotNull(), failed.cast("boolean")).otherwise(F.lit(True)))


def expand_orders(
    orders: DataFrame,
    generations: int = 2,
    order_step: int = 1000,
    price_step: int = 500,
    keep_source_number: bool = False,
    strict: bool = False,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """The table plus ``generations`` shifted copies: (generations + 1) rows per row.

    Columns: ``generation``, those named in ``keep``, then the twelve order-line columns, with
    OrderNumber re-prefixed ``SO`` (no padding), UnitPrice a double and the
    three dates as dates; unparseable values are NULL. The other seven
    columns pass through unchanged. An order number too large to shift is NULL.
    With ``strict`` a malformed order number or date stops the job instead.
    """
    if strict:
        orders = require_readable(orders)
    g = F.col("generation")
    t = triangular(g)
    source = parse_order_number(F.col("OrderNumber"))
    gens = orders.select(
        F.explode(F.sequence(F.lit(0), F.lit(generations))).alias("generation"),
        *keep,
        *ORDER_COLUMNS,
        source.alias("source_number"),
    )
    out = {
        "OrderNumber": F.concat(F.lit("SO"), F.try_add("source_number", order_step * t.cast("long")).cast("string")),
        "UnitPrice": finite_number(decimal_number("UnitPrice")) + price_step * t,
        "Orderdate": F.date_add(month_first_slash_date("Orderdate", trim=True), t),
        "Duedate": F.date_add(month_first_hyphen_date("Duedate", trim=True), t),
        "Shipdate": F.date_add(month_first_hyphen_date("Shipdate", trim=True), square_pyramidal(g)),
    }
    cols = [g.cast("int").alias("generation"), *keep] + [out.get(c, F.col(c)).alias(c) for c in ORDER_COLUMNS]
    if keep_source_number:
        cols.append("source_number")
    return gens.select(*cols)
