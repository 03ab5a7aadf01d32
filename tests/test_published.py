"""Published datasets: comparing them with their layers, and the star schema."""

import os

import pytest
from pyspark.sql import functions as F
from orderlake.operators.reconcile import BUCKETS, bucket_sums, differing_buckets
from orderlake.plans import star
from orderlake.sinks.writers import  read_csv_folder, write_csv_folder
from tests.compare import same_rows


def test_equal_copies_are_told_without_their_rows(spark):
    rows = spark.range(20_000).selectExpr("cast(id % 15000 as string) as name", "id % 15000 as n")
    sums = bucket_sums(rows)
    assert sums.count() <= BUCKETS
    assert differing_buckets(sums, bucket_sums(rows.repartition(3, "n").select("n", "name"))) == []
    once_more = rows.where("n <> 7").union(rows.where("n = 8"))
    assert len(differing_buckets(sums, bucket_sums(once_more))) == 2


def _bytes(folder):
    return sum(os.path.getsize(os.path.join(folder, f)) for f in os.listdir(folder) if f.startswith("part-"))


def test_layers_are_published_compressed(spark, scratch):
    lines = spark.range(5000).selectExpr("concat('SO', id) as OrderNumber", "' Made-up, Lamp ' as ProductName", "'Lights' as Category")
    write_csv_folder(lines, f"{scratch}/out")
    assert _bytes(f"{scratch}/out") < 5000 * len("SO1000, Made-up, Lamp ,Lights") / 3
    ok, why = same_rows(read_csv_folder(spark, f"{scratch}/out").collect(), lines.collect())
    assert ok, why
