"""Export-file readers and feed checks against plain-Python restatements."""

import os

import pandas as pd
import pytest

from orderlake.operators.feeds import feed_file_validation
from orderlake.plans import files
from orderlake.schema import ORDER_COLUMNS
from orderlake.sources.tables import read_feed_lines
from tests.brute import feed_rows, split_quoted
from tests.compare import same_rows


def write_files(feed: pd.DataFrame, folder: str) -> None:
    for name, grp in feed.groupby("file_name"):
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            for line in grp.sort_values("line_no").line:
                fh.write(line + "\n")


@pytest.fixture(scope="module")
def odd_feed(odd_dir):
    return pd.read_parquet(os.path.join(odd_dir, "feed_lines.parquet"))


def test_split_quoted_rules():
    assert split_quoted('a\t"b\tc"\t', "\t") == ["a", "b\tc", ""]
    assert split_quoted('"x, y",2', ",") == ["x, y", "2"]
    assert split_quoted('"a""b"c,d', ",") == ['a"bc', "d"]
    assert split_quoted('ab"c,"d', ",") == ['ab"c', "d"]


def test_csv_files_match_line_rules(spark, odd_feed, scratch):
    write_files(odd_feed, scratch)
    got = files.scan_order_files(spark, scratch).collect()
    ok, why = same_rows(got, feed_rows(odd_feed, ".csv", ","))
    assert ok, why


def test_feed_validation_matches_line_rules(spark, odd_dir, odd_feed):
    got = feed_file_validation(read_feed_lines(spark, odd_dir)).collect()
    expected = []
    for name, g in odd_feed.groupby("file_name"):
        g = g.sort_values("line_no")
        sep = "," if name.endswith(".csv") else "\t"
        texts = [t[:-1] if t.endswith("\r") else t for t in g.line]
        first = texts[0]
        later = texts[1:]
        expected.append((
            name, len(g), int(g.line.str.endswith("\r").sum()), first == sep.join(ORDER_COLUMNS),
            sum(t == "" for t in texts),
            sum(t != "" and len(split_quoted(t, sep)) < 12 for t in later),
            sum(t != "" and len(split_quoted(t, sep)) > 12 for t in later),
            sum(t == first for t in later),
        ))
    ok, why = same_rows(got, expected)
    assert ok, why
