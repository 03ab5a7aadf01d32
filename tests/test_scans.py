"""Distributed prefix scans and the indexed CSV export against plain Python."""

import glob
import os
import random

import pandas as pd
from pyspark.sql import functions as F

from orderlake.operators.scans import ordered_scan
from orderlake.plans.expansion import expand_and_export, expand_orders
from orderlake.schema import ORDER_COLUMNS, ORDER_TEXT_SCHEMA
from orderlake.sources.tables import read_numbered_order_lines


def test_scans_match_sequential(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", "c", None]), i, float(rng.randint(-5, 9))) for i in range(400)]
    df = spark.createDataFrame(rows, "seg string, k int, v double")
    for kind in ["sum", "max", "count"]:
        for exclusive in [False, True]:
            got = ordered_scan(df, [F.col("k")], "v", kind, "out", segment=("seg",), exclusive=exclusive, partitions=5)
            got = {(r.seg, r.k): r.out for r in got.collect()}
            state = {}
            for seg, k, v in rows:
                before = state.get(seg)
                if kind == "count":
                    after = (before or 0) + 1
                elif kind == "sum":
                    after = v if before is None else before + v
                else:
                    after = v if before is None else max(before, v)
                want = (before if kind != "count" else (before or 0)) if exclusive else after
                assert got[(seg, k)] == want, (kind, exclusive, seg, k)
                state[seg] = after


def test_expansion_is_indexed_in_input_order(spark, scratch):
    # Made-up lines in two files; the names say where each stands.
    for part in range(2):
        rows = [tuple("SO1" if c == "OrderNumber" else f"{part}-{i:03}" if c == "ProductName" else None for c in ORDER_COLUMNS) for i in range(200)]
        spark.createDataFrame(rows, ORDER_TEXT_SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(scratch, "order_lines.parquet"))
    numbered = read_numbered_order_lines(spark, scratch)
    assert "rangepartitioning" not in numbered._jdf.queryExecution().toString()
    expand_and_export(numbered, os.path.join(scratch, "out"), 2)
    data = pd.concat([pd.read_csv(f) for f in glob.glob(os.path.join(scratch, "out", "part-*.csv"))])
    assert list(data.columns)[0].startswith("Unnamed") and len(data) == 1200
    for _, grp in data.groupby("generation"):
        grp = grp.sort_values(grp.columns[0])
        assert list(grp.iloc[:, 0]) == list(range(400))
        names = list(grp.ProductName)
        assert names[:200] == sorted(names[:200]) and names[200:] == sorted(names[200:])


def test_exported_expansion_is_compressed(spark, scratch):
    rows = [tuple("SO1" if c == "OrderNumber" else None for c in ORDER_COLUMNS) for _ in range(50)]
    spark.createDataFrame(rows, ORDER_TEXT_SCHEMA).coalesce(1).write.parquet(os.path.join(scratch, "order_lines.parquet"))
    expand_orders(spark, scratch, os.path.join(scratch, "out"))
    data = pd.concat([pd.read_csv(f) for f in glob.glob(os.path.join(scratch, "out", "part-*.csv.gz"))])
    assert sorted(data.iloc[:, 0]) == sorted(3 * list(range(50)))


def test_row_index(spark):
    from orderlake.operators.scans import indexed_in_order

    df = spark.range(0, 500).select((F.col("id") % 4).alias("g"), (F.col("id") * 13 % 500).alias("x"))
    out = indexed_in_order(df, [F.col("x")], "i", ("g",), partitions=5)
    for g in range(4):
        rows = out.where(F.col("g") == g).collect()
        got = {r.x: r.i for r in rows}
        assert [got[x] for x in sorted(got)] == list(range(len(rows)))
