"""Correction files replace whole orders and leave everything else alone."""

import glob
import os

import pytest

from orderlake.functions.text import clean_text
from orderlake.operators.cleanse import cleanse
from orderlake.operators.curate import derive_net_sales
from orderlake.schema import ORDER_COLUMNS
from orderlake.sinks.blocks import dealt_to_blocks
from orderlake.sources.tables import read_order_lines
from tests.compare import same_rows


def applied_in_turn(spark, folder, parsed):
    """The corrected lines by plain Python: file after file, each replacing its orders."""
    lines = [tuple(r) for r in cleanse(read_order_lines(spark, folder)).collect()]
    for name in sorted({r.file_name for r in parsed.select("file_name").collect()}, key=str.encode):
        new = [tuple(r) for r in cleanse(parsed.where(parsed.file_name == name).select(*ORDER_COLUMNS)).collect()]
        orders = {r[0] for r in new if r[0] is not None}
        lines = [r for r in lines if r[0] not in orders] + [r for r in new if r[0] is not None]
    return lines


def stored_files(*folders):
    return {(path, os.stat(path).st_mtime_ns) for folder in folders for path in glob.glob(f"{folder}/order_block=*/part-*")}


def test_lines_dealt_to_blocks_are_cleansed_without_another_shuffle(spark):
    rest = ["1"] * 9
    rows = [(None, "Bell", "", *rest), (" ", " Bell", None, *rest), ("SO1", "Bell", " ", *rest), ("SO1 ", "Bell", None, *rest), ("SO2", None, None, *rest)]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ORDER_COLUMNS))
    lines = cleanse(dealt_to_blocks(raw, clean_text("OrderNumber"), 8))
    assert lines._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    ok, why = same_rows(lines.select(*ORDER_COLUMNS).collect(), cleanse(raw).collect())
    assert ok and lines.count() == 3, why
