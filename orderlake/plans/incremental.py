"""Appending newly arrived batches to the published cleansed layer.

Each batch is cleansed on its own (deduplication acts within the batch) and added to every
destination that the layer is published to, without reading the batches before. The
destinations record their batches, so a rerun changes nothing and a stopped append is completed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.cleanse import cleanse
from orderlake.schema import ORDER_COLUMNS
from orderlake.session import staged
from orderlake.sinks.appends import append_dataset, has_batch
from orderlake.sinks.publish import CLEANSED, Destinations


def append_cleansed_batch(raw_batch: DataFrame, dest: Destinations, batch: str) -> bool:
    """Cleanse ``raw_batch`` and append it to the published layer; False if it was there already."""
    if has_batch(raw_batch.sparkSession, CLEANSED, dest, batch):
        return False
    append_dataset(staged(cleanse(raw_batch.select(*ORDER_COLUMNS))), CLEANSED, dest, batch)
    return True


def read_cleansed_layer(spark: SparkSession, dest: Destinations) -> DataFrame:
    """The published cleansed layer, by its catalog table."""
    kinds = {"OrderQuantity": "int", "SalesAmount": "double"}
    return spark.table(dest.table(CLEANSED)).select(*[F.col(c).cast(kinds.get(c, "string")).alias(c) for c in ORDER_COLUMNS])
