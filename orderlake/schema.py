"""Column names and schemas shared by the order-line jobs."""

from pyspark.sql import types as T

# The twelve order-line columns, in export order.
ORDER_COLUMNS = [
    "OrderNumber",
    "ProductName",
    "Category",
    "Orderdate",
    "Duedate",
    "Shipdate",
    "OrderQuantity",
    "UnitPrice",
    "SalesAmount",
    "DiscountAmount",
    "TaxAmount",
    "Freight",
]

# Columns holding money amounts as text.
MONEY_COLUMNS = ["UnitPrice", "SalesAmount", "DiscountAmount", "TaxAmount", "Freight"]

# The deductions taken from gross sales, in the order they are subtracted.
DEDUCTION_COLUMNS = ["TaxAmount", "Freight", "DiscountAmount"]

# The categories a well-formed order line may carry, exact case.
KNOWN_CATEGORIES = ["Clothing", "Accessories", "Bikes", "Components"]

# Name of the net sales column inside DataFrames and as written to files/tables.
NET = "salesamt_pstded"
NET_WRITTEN = "salesamt-pstded"

ORDER_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in ORDER_COLUMNS])

# Layout of records read from a message topic (the Kafka source layout).
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)
