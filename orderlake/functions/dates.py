"""Strict date readings of the export's date texts.

Each reading first checks the exact digit layout with a regular expression
and then lets Spark's parser reject impossible calendar dates, so malformed
text gives NULL regardless of the ANSI flag.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions.text import _col, strip_edges


def _guarded(c: Column, layout: str, pattern: str) -> Column:
    return F.when(c.rlike(layout), F.try_to_date(c, pattern))


def month_first_slash_date(c, trim: bool = False) -> Column:
    """``M/d/yyyy``: one- or two-digit month and day, four-digit year (Orderdate)."""
    c = strip_edges(c) if trim else _col(c)
    return _guarded(c, r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/yyyy")


def month_first_hyphen_date(c, trim: bool = False) -> Column:
    """``M-d-yyyy``: one- or two-digit month and day, four-digit year (Duedate, Shipdate)."""
    c = strip_edges(c) if trim else _col(c)
    return _guarded(c, r"^\d{1,2}-\d{1,2}-\d{4}$", "M-d-yyyy")


def day_first_date(c) -> Column:
    """``d/MM/yyyy`` after trimming: day one or two digits, month exactly two."""
    c = strip_edges(c)
    return _guarded(c, r"^\d{1,2}/\d{2}/\d{4}$", "d/MM/yyyy")


def day_first_date_loose_month(c) -> Column:
    """``d/M/yyyy`` after trimming: day and month one or two digits."""
    c = strip_edges(c)
    return _guarded(c, r"^\d{1,2}/\d{1,2}/\d{4}$", "d/M/yyyy")
