"""Topic ingestion against plain-Python restatements of the message rules."""

import datetime
import json
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orderlake.plans import feeds
from orderlake.schema import ORDER_COLUMNS, ORDER_TEXT_SCHEMA, TOPIC_SCHEMA
from tests.brute import split_quoted


def _decode(value):
    if value is None:
        return None
    try:
        text = bytes(value).decode("utf-8")
        arr = json.loads(text)
    except (UnicodeDecodeError, ValueError):
        return None
    if isinstance(arr, list) and all(isinstance(x, str) for x in arr):
        return arr
    return None


def _line(fields):
    if not fields:
        return None
    vals = split_quoted(fields[0], ",") if len(fields) == 1 else list(fields)
    vals = (vals + [None] * 12)[:12]
    vals = [None if v == "" else v for v in vals]
    if vals == ORDER_COLUMNS:
        return None
    return vals


@pytest.fixture(scope="module")
def odd_messages(odd_dir):
    pdf = pd.read_parquet(os.path.join(odd_dir, "topic_messages.parquet"))
    pdf = pdf.drop_duplicates(["topic", "partition", "offset"]).reset_index(drop=True)
    pdf["timestamp"] = pdf["timestamp"].dt.tz_convert("UTC").dt.tz_localize(None)
    pdf["fields"] = [_decode(v) for v in pdf["value"]]
    return pdf


@pytest.fixture(scope="module")
def topic_in_parts(spark, tmp_path_factory):
    """Made-up tables, with the topic as a folder of part files: a line, an invalid message two hours older, and the line's replay."""
    folder = str(tmp_path_factory.mktemp("parts"))
    line = ["SO1", "Made-up Lamp", "Lights", "1/2/2020", "01-03-2020", "1-3-2020", "2", "5.0", "10.0", "0", "1.0", "0.5"]
    at = datetime.datetime(2024, 1, 1, 12, tzinfo=datetime.timezone.utc)
    sent = ("made-up", 0, 0, at, 0, None, bytearray(json.dumps(line).encode()))
    older = ("made-up", 0, 1, at - datetime.timedelta(hours=2), 0, None, bytearray(b"no JSON"))
    for part in ([sent, older], [sent]):
        spark.createDataFrame(part, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/topic_messages.parquet")
    spark.createDataFrame([tuple(line)], ORDER_TEXT_SCHEMA).write.parquet(f"{folder}/order_lines.parquet")
    spark.createDataFrame([], "line_id long, file_name string, line_no long, line string").write.parquet(f"{folder}/feed_lines.parquet")
    return folder


@pytest.mark.parametrize("job, rows", [
    (feeds.raw_layer_all_feeds, 2),
])
def test_topic_in_part_files(spark, topic_in_parts, job, rows):
    assert job(spark, topic_in_parts).count() == rows
