"""Open lines, price checks and combined feeds, on made-up rows worked out by hand."""

import datetime

from orderlake.operators.analytics import open_lines_by_day
from orderlake.plans.expansion import expand_order_files
from orderlake.plans.feeds import combine_batches
from orderlake.schema import ORDER_COLUMNS


def day(n):
    return datetime.date(2020, 1, n)


def test_open_lines(spark):
    rows = [
        ("Bikes", "1/1/2020", "1-3-2020", 10.0), ("Bikes", "1/2/2020", None, 5.5), ("Bikes", "1/2/2020", None, float("nan")),
        ("Bikes", "1/3/2020", "1-3-2020", 9.0), ("Bikes", None, "1-4-2020", 9.0), (None, "1/4/2020", "1-9-2020", None), ("Gifts", "TBD", None, 1.0),
    ]
    got = {(r.Category, r.day): (r.open_lines, r.open_gross) for r in open_lines_by_day(spark.createDataFrame(rows, "Category string, Orderdate string, Shipdate string, SalesAmount double").selectExpr("*", "null Duedate")).collect()}
    want = {("Bikes", day(1)): (1, 10.0), ("Bikes", day(2)): (3, 15.5), ("Bikes", day(3)): (2, 5.5), ("Bikes", day(4)): (2, 5.5), (None, day(4)): (1, 0.0)}
    assert got == {(c, day(n)): want.get((c, day(n)), (0, 0.0)) for c in ("Bikes", "Gifts", None) for n in range(1, 5)}


def test_open_lines_without_any_day(spark):
    assert open_lines_by_day(spark.createDataFrame([], "Category string, Orderdate string, Duedate string, Shipdate string, SalesAmount double")).count() == 0


def test_batches_combine_by_name(spark):
    got = combine_batches(spark.createDataFrame([("a", "b")], "x string, y string"), spark.createDataFrame([("c", 1, "d")], "y string, n int, x string"))
    assert got.columns == ["x", "y", "n"] and {tuple(r) for r in got.collect()} == {("a", "b", None), ("d", "c", 1)}


def test_files_are_expanded_in_file_order(spark, scratch):
    header = ",".join(ORDER_COLUMNS)
    lines = [(9, "b.csv", 2, "SO3,Cap"), (1, "a.csv", 1, header), (2, "a.csv", 2, "SO1,Cap"), (3, "a.csv", 3, ""), (4, "a.csv", 4, "SO2,Cap"), (8, "b.csv", 1, header)]
    spark.createDataFrame(lines, "line_id long, file_name string, line_no long, line string").write.parquet(f"{scratch}/feed_lines.parquet")
    got = expand_order_files(spark, scratch, f"{scratch}/out")
    assert got.columns == ["generation", "row_index", *ORDER_COLUMNS]
    want = {(g, i, f"SO{i + 1 + shift}") for g, shift in enumerate((0, 1000, 3000)) for i in range(3)}
    assert {(r.generation, r.row_index, r.OrderNumber) for r in got.collect()} == want
