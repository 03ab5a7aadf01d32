"""Column expressions for order-line text, numbers, dates and records.

Every function here returns a ``pyspark.sql.Column`` built from Spark's own
expressions, so they run inside whole-stage code generation and let filters
on their inputs reach the scan.
"""

from orderlake.functions.dates import (
    day_first_date,
    day_first_date_loose_month,
    month_first_hyphen_date,
    month_first_slash_date,
)
from orderlake.functions.numbers import (
    decimal_number,
    exact_sum6,
    finite_number,
    lenient_int,
    nan_skipping_sum,
)
from orderlake.functions.text import clean_text, hyphenate_commas, impute_token, strip_edges

__all__ = [
    "clean_text",
    "day_first_date",
    "day_first_date_loose_month",
    "decimal_number",
    "exact_sum6",
    "finite_number",
    "hyphenate_commas",
    "impute_token",
    "lenient_int",
    "month_first_hyphen_date",
    "month_first_slash_date",
    "nan_skipping_sum",
    "strip_edges",
]
