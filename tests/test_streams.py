"""Publishing, file landing and incremental appends across restarts."""

import json
import os

import pandas as pd
from pyspark.sql import functions as F
from orderlake.operators.cleanse import cleanse
from orderlake.streaming.publish import publish_available
from tests.brute import split_quoted


def _write(folder, name, lines):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(line + "\n" for line in lines))


def _expected_message(line):
    line = line[:-1] if line.endswith("\r") else line
    return [] if line == "" else split_quoted(line, "\t")


def test_publish_then_restart_sends_only_new_files(spark, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    # Made-up export lines, tab and comma separated, with a Windows line end.
    first = ["a\tb", 'x,"y, z"', "", '"q\tr"\t"s""t"\r']
    second = ["\tlast\t", "only,commas"]
    _write(src, "f1.txt", first)
    sink = {"sink_format": "parquet"}
    publish_available(spark, src, os.path.join(scratch, "ck"), sink_options={"path": os.path.join(scratch, "m1")}, **sink)
    got1 = [json.loads(r.value) for r in spark.read.parquet(os.path.join(scratch, "m1")).collect()]
    assert sorted(map(tuple, got1)) == sorted(tuple(_expected_message(x)) for x in first)
    _write(src, "f2.csv", second)
    publish_available(spark, src, os.path.join(scratch, "ck"), sink_options={"path": os.path.join(scratch, "m2")}, **sink)
    got2 = [json.loads(r.value) for r in spark.read.parquet(os.path.join(scratch, "m2", "part-*.parquet")).collect()]
    assert sorted(map(tuple, got2)) == sorted(tuple(_expected_message(x)) for x in second)
    publish_available(spark, src, os.path.join(scratch, "ck"), sink_options={"path": os.path.join(scratch, "m3")}, **sink)
    assert not os.path.exists(os.path.join(scratch, "m3")) or not [
        f for f in os.listdir(os.path.join(scratch, "m3")) if f.endswith(".parquet")
    ]
