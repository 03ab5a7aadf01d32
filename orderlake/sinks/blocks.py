"""Layers stored in blocks of orders, so that a change rewrites only the blocks it touches.

An order's lines are all in one block, chosen by a hash of its number, and a block is one file.
Lines without an order number never change; they have a block of their own with several files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.text import clean_text
from orderlake.sinks.appends import table_location
from orderlake.sinks.publish import Dataset, Destinations
from orderlake.sinks.writers import COMPRESSED, CSV_OPTIONS, for_writing

BLOCK = "order_block"
#: The block of lines without an order number, and the number of its files.
NO_ORDER, NO_ORDER_FILES = -1, 64
BLOCK_FILE = "order_block_file"
#: A task that writes several blocks keeps their files open, as else it would sort all its rows by block, on disk if they are many.
OPEN_FILES, MOST_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters", 100


def order_block(order: Column | str, blocks: int) -> Column:
    order = F.col(order) if isinstance(order, str) else order
    return F.when(order.isNull(), NO_ORDER).otherwise(F.pmod(F.xxhash64(order), F.lit(blocks))).cast("int")


def dealt_to_blocks(df: DataFrame, order: Column, blocks: int) -> DataFrame:
    """``df`` with its block and the file in it, and the rows of each file brought together.

    Rows of text that are equal once trimmed come together too, so dropping them needs no further shuffle.
    """
    rest = F.pmod(F.xxhash64(*[clean_text(c) for c in df.columns]), F.lit(NO_ORDER_FILES))
    placed = df.withColumns({BLOCK: order_block(order, blocks), BLOCK_FILE: F.when(order.isNull(), rest).cast("int")})
    return placed.repartition(BLOCK, BLOCK_FILE)


def write_blocks(df: DataFrame, path: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Replaces the blocks that ``df`` has rows of (by its column ``order_block``) and leaves the others as they are.

    Rows are written where they are: bring those of a block together before, or read them from stored blocks.
    """
    conf, before = df.sparkSession.conf, df.sparkSession.conf.get(OPEN_FILES, None)
    conf.set(OPEN_FILES, str(MOST_OPEN_FILES))
    try:
        writer = df.write.mode("overwrite").partitionBy(BLOCK).format(fmt)
        writer.option("partitionOverwriteMode", "dynamic").options(**(options or {})).save(path)
    finally:
        conf.unset(OPEN_FILES) if before is None else conf.set(OPEN_FILES, before)


def publish_blocks(df: DataFrame, ds: Dataset, dest: Destinations) -> None:
    """Replaces the blocks of ``df`` at every file-based destination of a dataset; a first call creates them.

    A warehouse that is a database has no blocks; publish the whole layer there.
    """
    spark, out = df.sparkSession, for_writing(df)
    if ds.folder is not None:
        write_blocks(out, dest.folder(ds), "csv", CSV_OPTIONS | COMPRESSED)
    if ds.table is not None:
        name = dest.table(ds)
        if not spark.catalog.tableExists(name):
            writer = out.limit(0).write.format("csv").options(**CSV_OPTIONS).partitionBy(BLOCK)
            (writer.option("path", dest.table_path(ds)) if dest.table_path(ds) else writer).saveAsTable(name)
        write_blocks(out, table_location(spark, name), "csv", CSV_OPTIONS | COMPRESSED)
        spark.catalog.recoverPartitions(name)
        spark.catalog.refreshTable(name)
    if ds.warehouse_table is not None and dest.warehouse is not None and dest.warehouse.path_root:
        write_blocks(out, f"{dest.warehouse.path_root.rstrip('/')}/{ds.warehouse_table}", dest.warehouse.fmt, dest.warehouse.options)
