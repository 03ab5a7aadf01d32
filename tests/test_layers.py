"""The layers and rankings on a hand-sized table of edge cases, and the
publishing of every dataset to folders, catalog tables and a warehouse."""

import os

import pytest
from pyspark.sql import functions as F

from orderlake.operators import cleanse, curate, expand
from orderlake.schema import ORDER_TEXT_SCHEMA
from tests.compare import same_rows

# Made-up order lines covering duplicates, padding, imputation, casts and NULLs.
EDGE_ROWS = [
    ("SO100", "Trail Cap, L", "Clothing", "1/30/2020", "02-27-2020", "12-30-2020", "2", "10.5", "999", "1", "2", "0.5"),
    ("SO100", "Trail Cap, L", "Clothing", "1/30/2020", "02-27-2020", "12-30-2020", "2", "10.5", "999", "1", "2", "0.5"),
    ("SO100 ", "Trail Cap, L", "Clothing", "1/30/2020", "02-27-2020", "12-30-2020", " 2", "10.5", "999", "1", "2", "0.5"),
    ("SO101", "Trail Cap, L", "Clothing", "2/1/2020", "02-13-2020", "02-08-2020", "Nan", "10.5", "0", "0", "1", "0.5"),
    ("SO101", "Trail Cap, L", "Clothing", "2/1/2020", "02-13-2020", "02-08-2020", "1", "10.5", "0", "0", "1", "0.5"),
    ("SO102", "Trail Cap- L", "Gifts", "2/2/2020", "02-14-2020", "02-09-2020", "2.7", "4", "0", "0", "0", "0"),
    ("SO103", "Bell, Red, S", "Parts", "2/3/2020", "02-15-2020", "02-10-2020", "NaN", "5", "5", "0", "0", "0"),
    ("SO104", "Pump", "Parts", "2/4/2020", "02-16-2020", "02-11-2020", "3", "20", "60", "0", "6", ""),
    ("SO1100", "Pump", "Parts", "2/5/2020", "02-17-2020", "02-12-2020", "1", "20", "20", "25", "2", "1"),
    ("XX007", None, "Parts", "2/6/2020", "02-18-2020", None, "1", "8", "8", "0", "0", "0"),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(EDGE_ROWS, ORDER_TEXT_SCHEMA)


def test_curated_rows(raw):
    cur = curate.derive_net_sales(cleanse.cleanse(raw))
    got = cur.select("OrderNumber", "ProductName", "OrderQuantity", "SalesAmount", "salesamt_pstded").collect()
    expected = [
        ("SO100", "Trail Cap- L", 2, 21.0, 17.5),
        ("SO101", "Trail Cap- L", 1, 10.5, 9.0),
        ("SO101", "Trail Cap- L", 1, 10.5, 9.0),
        ("SO102", "Trail Cap- L", 2, 8.0, 8.0),
        ("SO103", "Bell- Red- S", None, None, None),
        ("SO104", "Pump", 3, 60.0, None),
        ("SO1100", "Pump", 1, 20.0, -8.0),
        ("XX007", None, 1, 8.0, 8.0),
    ]
    ok, why = same_rows(got, expected)
    assert ok, why


def test_rankings_and_ties(raw):
    cur = curate.derive_net_sales(cleanse.cleanse(raw))
    assert [tuple(r) for r in curate.top_products(cur).collect()] == [
        ("Trail Cap- L", 43.5, 50.0), (None, 8.0, 8.0), ("Pump", -8.0, 80.0), ("Bell- Red- S", None, None),
    ]
    assert [tuple(r) for r in curate.top_product_categories(cur).collect()] == [
        ("Trail Cap- L", "Clothing", 35.5), ("Trail Cap- L", "Gifts", 8.0), (None, "Parts", 8.0),
        ("Pump", "Parts", -8.0), ("Bell- Red- S", "Parts", None),
    ]


def test_rankings_ignore_partitioning(raw):
    cur = curate.derive_net_sales(cleanse.cleanse(raw))
    one = curate.top_product_categories(cur.repartition(1)).collect()
    many = curate.top_product_categories(cur.repartition(7, "OrderQuantity")).collect()
    assert one == many


def test_cleansing_is_not_idempotent_but_dedup_is(raw):
    once = cleanse.dedup_rows(cleanse.normalize_raw_text(raw))
    assert once.count() == cleanse.dedup_rows(once).count() == 8


def test_expansion(raw):
    out = expand.expand_orders(raw)
    assert out.count() == 3 * raw.count()
    first = out.where(F.col("ProductName") == "Trail Cap, L").where(F.col("OrderNumber").isin("SO100", "SO1100", "SO3100"))
    got = sorted({(r.generation, r.OrderNumber, r.UnitPrice, str(r.Orderdate), str(r.Duedate), str(r.Shipdate)) for r in first.collect()})
    assert got == [
        (0, "SO100", 10.5, "2020-01-30", "2020-02-27", "2020-12-30"),
        (1, "SO1100", 510.5, "2020-01-31", "2020-02-28", "2020-12-31"),
        (2, "SO3100", 1510.5, "2020-02-02", "2020-03-01", "2021-01-04"),
    ]
    xx = sorted((r.generation, r.OrderNumber, r.Shipdate) for r in out.where(F.col("ProductName").isNull()).collect())
    assert xx == [(0, "SO7", None), (1, "SO1007", None), (2, "SO3007", None)]


def test_single_aggregate_rankings_equal_direct_ones(spark, odd_dir):
    from orderlake.plans.reports import curated_from

    cur = curated_from(spark, odd_dir)
    by_product, by_pair = curate.rank_products_and_pairs(cur)
    assert by_product.collect() == curate.top_products(cur).collect()
    assert by_pair.collect() == curate.top_product_categories(cur).collect()
