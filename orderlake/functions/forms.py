"""Expected text forms of the order-line columns, for validation reports.

Each check applies to the value after edge white space is removed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions.dates import month_first_hyphen_date, month_first_slash_date
from orderlake.functions.text import strip_edges
from orderlake.schema import KNOWN_CATEGORIES, ORDER_COLUMNS

_ORDER_NUMBER = r"^SO\d+$"
_QUANTITY = r"^-?\d+$"
_MONEY = r"^-?\d+(\.\d+)?$"
_INTEGER = r"^[+-]?\d+$"

# Columns that must be present for a line to be usable.
REQUIRED_COLUMNS = ["OrderNumber", "ProductName", "Orderdate", "OrderQuantity", "UnitPrice"]


def well_formed(name: str, value: Column) -> Column:
    """True when the trimmed, non-empty ``value`` of column ``name`` has its expected form."""
    if name == "OrderNumber":
        return value.rlike(_ORDER_NUMBER)
    if name == "Category":
        return value.isin(KNOWN_CATEGORIES)
    if name == "ProductName":
        return F.lit(True)
    if name == "Orderdate":
        return month_first_slash_date(value).isNotNull()
    if name in ("Duedate", "Shipdate"):
        return month_first_hyphen_date(value).isNotNull()
    if name == "OrderQuantity":
        return value.rlike(_QUANTITY) & value.try_cast("int").isNotNull()
    return value.rlike(_MONEY)


def trimmed(name: str) -> Column:
    return strip_edges(F.col(name))


def missing(name: str) -> Column:
    """NULL, or empty after trimming."""
    return F.col(name).isNull() | (trimmed(name) == "")


def malformed(name: str) -> Column:
    """Non-empty after trimming and not in the column's form."""
    t = trimmed(name)
    return F.col(name).isNotNull() & (t != "") & ~well_formed(name, t)


def padded(name: str) -> Column:
    """Non-NULL with white space at either edge."""
    return F.col(name).isNotNull() & (trimmed(name) != F.col(name))


def first_bad_column(columns=ORDER_COLUMNS) -> Column:
    """Name of the first column, in export order, that is missing though
    required or present but malformed; NULL for a good line."""
    expr = None
    for name in reversed(columns):
        bad = malformed(name)
        if name in REQUIRED_COLUMNS:
            bad = missing(name) | bad
        expr = F.when(bad, F.lit(name)).otherwise(expr if expr is not None else F.lit(None).cast("string"))
    return expr


def parse_order_number(c, prefix_len: int = 2) -> Column:
    """The order number without its first ``prefix_len`` characters, as a
    64-bit integer; edge white space is ignored, NULL if not an integer."""
    rest = F.substring(strip_edges(c), prefix_len + 1, 1 << 30)
    return F.when(rest.rlike(_INTEGER), rest.try_cast("long"))
