"""Reading the order tables from a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.schema import ORDER_COLUMNS

INPUT_PARTITIONS = "spark.orderlake.input.partitions"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw order lines: the twelve export columns as nullable text.

    A table stored as one large row group is read by one task. Where that is so, set
    ``spark.orderlake.input.partitions`` to deal its rows out to so many.
    """
    df = _spread(read_table(spark, folder, "order_lines"))
    extra = [c for c in df.columns if c not in ORDER_COLUMNS]
    return df.select(*ORDER_COLUMNS, *extra)


def _spread(df: DataFrame) -> DataFrame:
    partitions = df.sparkSession.conf.get(INPUT_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def read_numbered_order_lines(spark: SparkSession, folder: str, index: str = "row_index") -> DataFrame:
    """The raw order lines with each one's place in the table, from 0, in the column ``index``.

    Files count in order of their paths, and lines as they stand in their file. A line's
    place is its place in the file, which the scan knows, plus the lines of earlier files,
    so nothing is sorted. The line counts are broadcast: they have one row for each file,
    as has the table's listing that the driver holds anyway.
    """
    place = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]
    rows = read_table(spark, folder, "order_lines").select(*ORDER_COLUMNS, *place)
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("_file").agg(F.count("*").alias("_lines"))
    files = files.select("_file", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"))
    numbered = rows.join(F.broadcast(files), "_file")
    return _spread(numbered.select((F.col("_before") + F.col("_row")).alias(index), *ORDER_COLUMNS))


def read_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the delimited export files: line_id, file_name, line_no, line."""
    return read_table(spark, folder, "feed_lines")


def read_topic_table(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the order-update topic, in the message-source layout."""
    return read_table(spark, folder, "topic_messages")
