"""Distributed prefix scans over a total order: running sums, running
maxima and row positions that do not funnel all rows through one task.

A window with no ``partitionBy`` (or partitioned by a key that may hold a
third of the data) sorts everything for that key in a single task. Here the
rows are instead range-partitioned on (segment, order) into balanced
partitions, each partition's total is computed, the totals of earlier
partitions of the same segment are carried in (a table of one row per
partition and segment), and the scan inside each partition is a window over
that partition alone. The range-partitioned rows are checkpointed to the
session's reliable checkpoint folder so the partition tags stay fixed when
the two branches read them and when a lost executor's work is redone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.session import ensure_checkpoint_dir

_TAG = "_range_part"


def _num_partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def ordered_scan(
    df: DataFrame,
    order: list[Column],
    value: str | None,
    kind: str,
    out: str,
    segment: tuple[str, ...] = (),
    exclusive: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the ``kind`` ('sum', 'max' or 'count') of ``value`` over
    all rows of the same ``segment`` up to this row in ``order``.

    ``exclusive`` leaves the row itself out (strictly earlier rows only);
    an exclusive scan with no earlier rows gives NULL for 'sum' and 'max'
    and 0 for 'count'. ``order`` must be a total order within a segment.
    """
    if kind not in ("sum", "max", "count"):
        raise ValueError(f"unknown scan kind {kind!r}")
    ensure_checkpoint_dir(df.sparkSession)
    n = _num_partitions(df, partitions)
    seg = [F.col(s) for s in segment]
    ranged = (
        df.repartitionByRange(n, *seg, *order)
        .withColumn(_TAG, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    agg = {"sum": F.sum, "max": F.max, "count": F.count}[kind]
    target = F.lit(1) if kind == "count" else F.col(value)
    totals = ranged.groupBy(_TAG, *segment).agg(agg(target).alias("_part_total"))
    earlier = Window.partitionBy(*segment).orderBy(_TAG).rowsBetween(Window.unboundedPreceding, -1)
    carry_fn = F.sum if kind in ("sum", "count") else F.max
    carried = totals.select(_TAG, *segment, carry_fn("_part_total").over(earlier).alias("_carry"))
    on = reduce(
        lambda a, b: a & b,
        [ranged[_TAG] == carried[_TAG]] + [ranged[s].eqNullSafe(carried[s]) for s in segment],
    )
    joined = ranged.join(carried, on, "left").select(ranged["*"], carried["_carry"])
    frame_end = -1 if exclusive else 0
    inner = Window.partitionBy(_TAG, *segment).orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)
    local = agg(target).over(inner)
    if kind == "count":
        scanned = F.coalesce(F.col("_carry"), F.lit(0)) + F.coalesce(local, F.lit(0))
    elif kind == "sum":
        scanned = F.when(
            F.col("_carry").isNull() & local.isNull(), F.lit(None)
        ).otherwise(F.coalesce(F.col("_carry"), F.lit(0)) + F.coalesce(local, F.lit(0)))
    else:
        scanned = F.greatest(F.col("_carry"), local)
    return joined.withColumn(out, scanned).drop(_TAG, "_carry")


def ordered_running_sum(
    df: DataFrame, order: list[Column], value: str, out: str, exclusive: bool = False,
    segment: tuple[str, ...] = (), partitions: int | None = None,
) -> DataFrame:
    """Running sum of ``value`` in ``order`` (see :func:`ordered_scan`)."""
    return ordered_scan(df, order, value, "sum", out, segment, exclusive, partitions)


def indexed_in_order(
    df: DataFrame,
    order: list[Column],
    out: str,
    segment: tuple[str, ...] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``, the 0-based position of each row in ``order`` within its
    segment, without a window.

    Rows are range-partitioned on (segment, order), sorted inside each
    partition and checkpointed with their partition number and row number
    inside the partition. A row's position is its row number in the
    partition, minus that of the segment's first row there, plus the rows of
    the segment in earlier partitions. Those offsets are at most (partitions +
    segments) rows and are broadcast, which keeps the rows in their range order;
    segments are thus meant to be few, such as the generations of an expansion.
    """
    ensure_checkpoint_dir(df.sparkSession)
    n = _num_partitions(df, partitions)
    keys = [F.col(s) for s in segment] + list(order)
    local = F.monotonically_increasing_id() - F.spark_partition_id().cast("long") * F.lit(1 << 33)
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_TAG, F.spark_partition_id())
        .withColumn("_local", local)
        .checkpoint(eager=True)
    )
    totals = ranged.groupBy(_TAG, *segment).agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first"))
    earlier = Window.partitionBy(*segment).orderBy(_TAG).rowsBetween(Window.unboundedPreceding, -1)
    seg_alias = {c: f"_seg{i}" for i, c in enumerate(segment)}
    shifts = totals.select(
        F.col(_TAG).alias("_tag_r"),
        *[F.col(c).alias(a) for c, a in seg_alias.items()],
        (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
    ).checkpoint(eager=True)
    on = reduce(
        lambda a, b: a & b,
        [F.col(_TAG) == F.col("_tag_r")] + [F.col(c).eqNullSafe(F.col(a)) for c, a in seg_alias.items()],
    )
    joined = ranged.join(F.broadcast(shifts), on, "inner")
    cols = [F.col(f"`{c}`") for c in df.columns]
    return joined.select(*cols, (F.col("_local") + F.col("_shift")).alias(out))
