"""Comparing datasets row by row without a key: as multisets, by a digest of each row.

Rows are dealt into buckets by a hash. Two datasets whose buckets agree in their numbers of rows and
sums of hashes hold the same rows, so a sound copy is told without shuffling or storing its rows.
Rows of other buckets are compared by digest: one small row for each distinct row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _comparable(column: str, kind: T.DataType | None) -> Column:
    """Numbers by value, whatever text they were stored as; other text exactly, empty text as NULL."""
    value = F.col(f"`{column}`")
    text = F.nullif(value.cast("string"), F.lit(""))
    if isinstance(kind, T.NumericType):
        # Adding 0.0 makes -0.0 equal to 0.0.
        text = F.coalesce((value.cast("string").try_cast("double") + F.lit(0.0)).cast("string"), text)
    return text.alias(column)


#: Into so many buckets a dataset's rows are dealt.
BUCKETS = 4096
_SUMS = ["n", "high", "low", "other_high", "other_low"]


def _row_texts(df: DataFrame, like: DataFrame | None) -> DataFrame:
    """Each row as a text with its bucket. Columns count by name; those that are numbers in ``like`` count by value."""
    kinds = {f.name: f.dataType for f in (like or df).schema.fields}
    columns = [_comparable(c, kinds.get(c)) for c in sorted(df.columns)]
    # JSON leaves NULL fields out and quotes the others, so different rows have different texts.
    texts = df.select((F.to_json(F.struct(*columns)) if columns else F.lit("")).alias("text"))
    return texts.withColumn("hash", F.xxhash64("text")).withColumn("bucket", F.pmod("hash", F.lit(BUCKETS)))


def bucket_sums(df: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """The number of rows in each bucket and the sums of two hashes of each, in halves that can't overflow."""
    rows = _row_texts(df, like).select("bucket", "hash", F.xxhash64(F.lit(1), "text").alias("other"))
    halves = [half for h in ("hash", "other") for half in (F.shiftright(h, 32), F.col(h).bitwiseAND(F.lit(0xFFFFFFFF)))]
    return rows.groupBy("bucket").agg(F.count("*").alias("n"), *[F.sum(half).alias(name) for half, name in zip(halves, _SUMS[1:])])


def differing_buckets(demanded: DataFrame, found: DataFrame) -> list[int]:
    """The buckets in which two datasets differ, by their :func:`bucket_sums`."""
    both = demanded.union(found.select("bucket", *[(-F.col(c)).alias(c) for c in _SUMS]))
    left = both.groupBy("bucket").agg(*[F.sum(c).alias(c) for c in _SUMS])
    return [r.bucket for r in left.where(" or ".join(f"{c} <> 0" for c in _SUMS)).select("bucket").collect()]


def row_counts(df: DataFrame, buckets: list[int], like: DataFrame | None = None) -> DataFrame:
    """The number of rows with each digest, in some of the buckets."""
    rows = _row_texts(df, like).where(F.col("bucket").isin(buckets))
    return rows.select(F.unhex(F.sha2("text", 256)).alias("digest")).groupBy("digest").agg(F.count("*").alias("n"))


def compare_counts(demanded: DataFrame, found: DataFrame) -> DataFrame:
    """One row: the demanded rows missing among those found, and the found ones that nothing demands."""
    both = demanded.select("digest", F.col("n").alias("wanted"), F.lit(0).alias("held")).union(found.select("digest", F.lit(0), "n"))
    sums = both.groupBy("digest").agg(F.sum("wanted").alias("wanted"), F.sum("held").alias("held"))
    total = lambda c, name: F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(name)
    return sums.agg(
        total(F.greatest(F.col("wanted") - F.col("held"), F.lit(0)), "missing"),
        total(F.greatest(F.col("held") - F.col("wanted"), F.lit(0)), "extra"),
    )
