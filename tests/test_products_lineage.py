"""Product reports and the tracing of order lines, on rows worked out by hand.

All order lines here are made up for the tests.
"""

import datetime

import pytest
from pyspark.sql import functions as F

from orderlake.operators.expand import expand_orders
from orderlake.operators.lineage import order_line_lineage, strict_expansion_check
from orderlake.operators.products import product_master, product_return_rate
from orderlake.schema import ORDER_COLUMNS

HEADER = ",".join(ORDER_COLUMNS)


def order(number="SO1", name="Cap", day="1/2/2020", quantity="1", due="01-14-2020"):
    return f"{number},{name},Clothing,{day},{due},,{quantity},5.00,5.00,0,0,0"


def feed(spark, *files):
    rows = [(100 * i + n, name, n, line) for i, (name, lines) in enumerate(files) for n, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string")


def test_return_rate(spark):
    rows = [("Cap", "1/2/2020", 3), ("Cap", "1/30/2020", -1), ("Cap", "2/1/2020", -2), ("Cap", "TBD", 1), (None, None, 4), ("Pump", "1/1/2020", 0), ("Pump", "1/1/2020", None)]
    got = product_return_rate(spark.createDataFrame(rows, "ProductName string, Orderdate string, OrderQuantity int"))
    january, february = datetime.date(2020, 1, 1), datetime.date(2020, 2, 1)
    assert {tuple(r) for r in got.collect()} == {("Cap", january, 3, 1, 1 / 3), ("Cap", february, 0, 2, None), ("Cap", None, 1, 0, 0.0), (None, None, 4, 0, 0.0)}


def test_product_master(spark):
    rows = [("Road  Bike", "Bikes"), ("road bike", "Bikes"), ("Road Bike", "Gifts"), ("Road Bike", None), ("Cap", None), (None, "Bikes")]
    got = product_master(spark.createDataFrame(rows, "ProductName string, Category string"))
    assert {(r.ProductName, r.Category, tuple(r.other_names), r.lines) for r in got.collect()} == {("Road Bike", "Bikes", ("Road  Bike", "road bike"), 4), ("Cap", None, (), 1)}


def test_lineage_counts_copies_across_files(spark):
    tabs = [HEADER.replace(",", "\t"), order(name=" Cap ").replace(",", "\t")]
    lines = feed(spark, ("a.csv", [HEADER + "\r", order(), "", order(quantity="Nan"), HEADER]), ("b.txt", tabs))
    got = {r.line_id: r for r in order_line_lineage(lines).collect()}
    assert {i: (r.curated_id, r.copies) for i, r in got.items()} == {2: (2, 2), 4: (4, 1), 102: (2, 2)}
    assert got[102].ProductName == "Cap" and got[4].OrderQuantity == 1 and got[2].salesamt_pstded == 5.0


def test_strict_check_names_the_first_bad_value(spark):
    lines = feed(spark, ("good.csv", [HEADER, order(day="")]), ("bad.csv", [HEADER, order(), order(due="soon", day="TBD"), order("SOx")]), ("empty.txt", [HEADER.replace(",", "\t")]))
    got = {tuple(r) for r in strict_expansion_check(lines).collect()}
    assert got == {("good.csv", 1, 0, True, None, None), ("bad.csv", 3, 2, False, 3, "Orderdate"), ("empty.txt", 0, 0, True, None, None)}


def test_strict_expansion_stops_at_a_bad_value(spark):
    lines = spark.createDataFrame([order().split(","), order("SOx").split(",")], ORDER_COLUMNS)
    assert expand_orders(lines).count() == 6
    assert expand_orders(lines.where("OrderNumber = 'SO1'"), strict=True).count() == 3
    with pytest.raises(Exception, match="OrderNumber"):
        expand_orders(lines, strict=True).collect()
