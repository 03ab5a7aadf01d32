"""The cleansed layer: trim, deduplicate, then repair order lines.

Order matters and is part of the result: values are trimmed (empty text
becomes NULL) before rows are compared, duplicates are dropped before any
repair, so two lines that only become equal through the repairs (``Nan``
versus ``1``) both survive.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions.dates import day_first_date, day_first_date_loose_month
from orderlake.functions.numbers import decimal_number, lenient_int
from orderlake.functions.text import clean_text, hyphenate_commas, impute_token


def normalize_raw_text(df: DataFrame) -> DataFrame:
    """Trim every string column and turn empty strings into NULL.

    Non-string columns pass through unchanged, as do columns beyond the
    twelve order-line columns.
    """
    return df.select(
        [
            clean_text(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, T.StringType)
            else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def dedup_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of rows equal in every column (NULL equals NULL).

    Planned as a partial (map-side) and a final hash aggregate on the whole
    row, so a line repeated a billion times costs one row per map task in
    the shuffle rather than a hot reducer.
    """
    return df.dropDuplicates()


def cast_quantity(c) -> "F.Column":
    """``Nan`` imputed as 1, then the lenient integer reading."""
    return lenient_int(impute_token(c, "Nan", "1"))


def repair_lines(df: DataFrame) -> DataFrame:
    """Hyphenate product names, impute and cast quantities, recompute SalesAmount."""
    qty = cast_quantity(F.col("OrderQuantity"))
    return (
        df.withColumn("ProductName", hyphenate_commas("ProductName"))
        .withColumn("OrderQuantity", qty)
        .withColumn("SalesAmount", F.col("OrderQuantity") * decimal_number("UnitPrice"))
    )


def cleanse(raw: DataFrame) -> DataFrame:
    """The cleansed layer over raw order lines (every column text).

    One row per distinct trimmed line; OrderQuantity becomes int and
    SalesAmount double, the other columns keep their trimmed text. An input
    read by fewer tasks than the cluster has cores is spread over them
    first, since trimming and the map side of the dedup are the heavy part.
    """
    return repair_lines(dedup_rows(normalize_raw_text(raw)))


def cleanse_rows_without_dedup(raw: DataFrame) -> DataFrame:
    """Row-level cleansing rules alone: trim, repair, recompute; no dedup."""
    return repair_lines(normalize_raw_text(raw))


def parse_dates_day_first(df: DataFrame) -> DataFrame:
    """The day-first date layout, an opt-in of the cleansing job.

    Orderdate and Duedate read ``d/MM/yyyy`` (two-digit month), Shipdate
    ``d/M/yyyy``; other layouts and impossible dates give NULL. The other
    columns are unchanged.
    """
    return (
        df.withColumn("Orderdate", day_first_date("Orderdate"))
        .withColumn("Duedate", day_first_date("Duedate"))
        .withColumn("Shipdate", day_first_date_loose_month("Shipdate"))
    )
