"""Scalar readings of text, under both settings of the ANSI flag."""

import datetime
import math

import pytest
from pyspark.sql import functions as F

from orderlake.functions import dates, numbers, records, text


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", old)


LENIENT = [
    ("3", 3), (" 3 ", 3), ("2.0", 2), ("2.7", 2), ("2.", 2), ("-2.7", -2), ("+4", 4), (".5", 0), ("-.5", 0),
    (".", 0), ("1e2", None), ("NaN", None), ("nan", None), ("1,000", None), ("1.2.3", None), ("2.x", None),
    ("2147483648", None), ("", None), (None, None),
]


def test_lenient_int(spark, ansi):
    df = spark.createDataFrame([(t,) for t, _ in LENIENT], "s string")
    got = [r[0] for r in df.select(numbers.lenient_int("s")).collect()]
    assert got == [v for _, v in LENIENT]


def test_decimal_number(spark, ansi):
    cases = ["12.50", " 7 ", "-0.5", "1e2", "NaN", "nan", "Nan", "1,299.00", "Infinity", "3d", "", None, ".5"]
    df = spark.createDataFrame([(t,) for t in cases], "s string")
    got = [r[0] for r in df.select(numbers.decimal_number("s")).collect()]
    assert got[:4] == [12.5, 7.0, -0.5, 100.0]
    assert all(math.isnan(v) for v in got[4:7])
    assert got[7:12] == [None] * 5
    assert got[12] == 0.5


def test_exact_sum_skips_nan_and_rounds(spark):
    df = spark.createDataFrame([(1.0000004,), (float("nan"),), (None,), (2.0,), (float("inf"),)], "v double")
    assert df.select(numbers.exact_sum6("v")).first()[0] == 3.0
    assert spark.createDataFrame([(None,)], "v double").select(numbers.exact_sum6("v")).first()[0] is None


def test_impute_and_hyphenate(spark):
    df = spark.createDataFrame([("Nan", "a, b,c"), ("2Nan", None), ("NaN", "x")], "q string, p string")
    got = df.select(text.impute_token("q"), text.hyphenate_commas("p")).collect()
    assert [tuple(r) for r in got] == [("1", "a- b-c"), ("21", None), ("NaN", "x")]


def test_dates(spark, ansi):
    df = spark.createDataFrame(
        [("7/4/2021", "07-16-2021", "4/07/2021"), ("31/12/2021", "2-30-2021", "4/7/2021"), ("TBD", "00-00-0000", None)],
        "a string, b string, c string",
    )
    got = df.select(
        dates.month_first_slash_date("a"), dates.month_first_hyphen_date("b"),
        dates.day_first_date("c"), dates.day_first_date_loose_month("c"),
    ).collect()
    d = datetime.date
    assert [tuple(r) for r in got] == [
        (d(2021, 7, 4), d(2021, 7, 16), d(2021, 7, 4), d(2021, 7, 4)),
        (None, None, None, d(2021, 7, 4)),
        (None, None, None, None),
    ]


def test_split_record_cases(spark):
    tab = "\t"
    cases = [
        ("h1,h2", ["h1,h2"]),
        ('1,"x, y"', ['1,"x, y"']),
        (f"a{tab}b", ["a", "b"]),
        (f"{tab}a{tab}", ["", "a", ""]),
        (f'"a{tab}b"{tab}"c""d"', [f"a{tab}b", 'c"d']),
        ('"x, y",2', ["x, y,2"]),
        ("", []),
        (f'a{tab}"open{tab}quote', ["a", f"open{tab}quote"]),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "value string")
    got = [r[0] for r in df.select(records.split_record("value")).collect()]
    assert got == [e for _, e in cases]


def test_json_validity(spark):
    cases = ['["a","b"]', "[]", '["a",1]', '["a",null]', "ping", '["trunc', '{"a":1}', '["\\u00e9", "x"]', '[["a"]]']
    df = spark.createDataFrame([(c,) for c in cases], "s string")
    got = [r[0] for r in df.select(records.decode_string_array("s")).collect()]
    assert got == [["a", "b"], [], None, None, None, None, None, ["é", "x"], None]
    assert F is not None
