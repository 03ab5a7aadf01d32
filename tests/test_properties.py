"""Invariants on generated order lines, checked with hypothesis."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlake.functions.numbers import lenient_int
from orderlake.operators import cleanse, curate, expand
from orderlake.schema import ORDER_TEXT_SCHEMA

# Made-up values mixing clean text with the export's kinds of dirt.
text = st.sampled_from(["SO1", " SO1 ", "so2", "PO3", None, ""])
name = st.sampled_from(["Cap, L", "Cap- L", " Cap, L", "Pump", None, "Élan, M"])
category = st.sampled_from(["Bikes", "bikes", None, "Gifts"])
day = st.sampled_from(["1/2/2020", "12/31/2021", "TBD", None, "2021-03-04"])
hday = st.sampled_from(["01-14-2020", "1-9-2020", "00-00-0000", None])
qty = st.sampled_from(["1", "2", "Nan", "NaN", "2.7", "-1", "1e2", None, " 3 "])
money = st.sampled_from(["1.5", "10", "Nan", "1,299.00", "0", None, "-2.25"])
row = st.tuples(text, name, category, day, hday, hday, qty, money, money, money, money, money)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(row, min_size=1, max_size=25))
def test_dedup_is_idempotent_and_layers_keep_rows(spark, rows):
    raw = spark.createDataFrame(rows, ORDER_TEXT_SCHEMA)
    once = cleanse.dedup_rows(cleanse.normalize_raw_text(raw))
    assert cleanse.dedup_rows(once).count() == once.count()
    cleansed = cleanse.cleanse(raw)
    assert curate.derive_net_sales(cleansed).count() == cleansed.count() == once.count()


@SETTINGS
@given(st.lists(row, min_size=1, max_size=25), st.integers(min_value=0, max_value=4))
def test_expansion_row_count(spark, rows, generations):
    raw = spark.createDataFrame(rows, ORDER_TEXT_SCHEMA)
    out = expand.expand_orders(raw, generations)
    assert out.count() == (generations + 1) * len(rows)
    assert out.where(F.col("generation") == 0).count() == len(rows)


@SETTINGS
@given(st.lists(row, min_size=1, max_size=25), st.integers(min_value=1, max_value=6))
def test_rankings_ignore_partitioning(spark, rows, parts):
    cur = curate.derive_net_sales(cleanse.cleanse(spark.createDataFrame(rows, ORDER_TEXT_SCHEMA)))
    assert curate.top_products(cur).collect() == curate.top_products(cur.repartition(parts)).collect()
    assert (
        curate.top_product_categories(cur).collect()
        == curate.top_product_categories(cur.repartition(parts, "OrderQuantity")).collect()
    )


def _lenient(s):
    if s is None:
        return None
    m = re.fullmatch(r"[ \t\n\r\f\v]*([+-]?)([0-9]*)(\.[0-9]*)?[ \t\n\r\f\v]*", s)
    if not m or (m.group(3) is None and not m.group(2)):
        return None
    v = int(m.group(2) or "0")
    v = -v if m.group(1) == "-" else v
    return v if -(2**31) <= v < 2**31 else None


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.from_regex(r"\s?[+-]?\d{0,11}(\.\d{0,3})?\s?", fullmatch=True), st.text(max_size=6)), min_size=1, max_size=30))
def test_lenient_int_matches_plain_reading(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(lenient_int("s")).collect()]
    assert got == [_lenient(v) for v in values]
