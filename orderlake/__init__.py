"""orderlake: Spark jobs for a retailer's order-line data.

The package lands an order-line export, cleanses and curates it, ranks
products by sales after deductions, publishes every layer to folders,
catalog tables and a warehouse, expands the order table into shifted
generations, and moves export records through a message topic. Every job is
a DataFrame or Structured Streaming plan: the caller owns the SparkSession
and passes paths and tables in.
"""

from orderlake.schema import ORDER_COLUMNS

__all__ = ["ORDER_COLUMNS"]
__version__ = "0.1.0"
