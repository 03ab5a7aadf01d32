"""Reading every published dataset back and comparing it with the layer it should hold."""

from __future__ import annotations

from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.reconcile import bucket_sums, compare_counts, differing_buckets, row_counts
from orderlake.plans.layers import FlowResult, run_flow
from orderlake.session import staged
from orderlake.sinks.publish import CATEGORY, CLEANSED, CURATED, PRODUCTS, RAW, Dataset, Destinations
from orderlake.sinks.writers import from_written, read_csv_folder, read_warehouse_table
from orderlake.sources.tables import read_order_lines


def _readers(spark: SparkSession, ds: Dataset, dest: Destinations) -> dict:
    """How to read a dataset back from each destination that it has."""
    readers = {}
    if ds.folder is not None:
        readers["folder"] = lambda: read_csv_folder(spark, dest.folder(ds))
    if ds.table is not None:
        readers["catalog"] = lambda: from_written(spark.table(dest.table(ds)))
    if ds.warehouse_table is not None and dest.warehouse is not None:
        readers["warehouse"] = lambda: read_warehouse_table(spark, ds.warehouse_table, dest.warehouse)
    return readers


def reconcile(spark: SparkSession, flow: FlowResult, dest: Destinations) -> DataFrame:
    """For each dataset and destination: the rows there, those missing and those in excess.

    Repeated rows count one by one. A destination that can't be read has no rows, so all are missing;
    the others are still compared. Only where the sums over a bucket of rows differ are single rows compared.
    """
    layers = {RAW: flow.raw, CLEANSED: flow.cleansed, CURATED: flow.curated, CATEGORY: flow.top_products, PRODUCTS: flow.top_product_categories}
    reports = []
    for ds, layer in layers.items():
        demanded = staged(bucket_sums(layer))
        for kind, read in _readers(spark, ds, dest).items():
            try:
                copy = read()
                found = staged(bucket_sums(copy, like=layer))
            except (PySparkException, Py4JJavaError):
                copy, found = layer.limit(0), demanded.limit(0)
            buckets = differing_buckets(demanded, found)
            counts = found.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"))
            if buckets:
                counts = counts.crossJoin(staged(compare_counts(row_counts(layer, buckets), row_counts(copy, buckets, like=layer))))
            else:
                counts = counts.select("rows", F.lit(0).cast("bigint").alias("missing"), F.lit(0).cast("bigint").alias("extra"))
            reports.append(counts.select(F.lit(ds.table).alias("dataset"), F.lit(kind).alias("destination"), "rows", "missing", "extra"))
    return reduce(DataFrame.union, reports)


def reconcile_destinations(spark: SparkSession, source_dir: str, dest: Destinations | None = None) -> DataFrame:
    """Runs the whole flow over the export, then compares everything it wrote with what it should hold."""
    dest = dest or Destinations.for_session(spark)
    return reconcile(spark, run_flow(read_order_lines(spark, source_dir), dest), dest)
