"""Every operator on odd rows and on empty tables: nothing fails, and each row has a result."""

import pytest
from pyspark.sql import functions as F

from orderlake.llm import decontaminate, language, licenses, lines, mixing, near_duplicates, quality, tokens, toxicity, urls
from tests.llm.odd_rows import odd_documents


def labels(docs):
    return docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))


def languages(docs):
    return docs.select("*", language.language_of(language.learn_languages(docs))("text").alias("out"))


def toxic(docs):
    model = toxicity.learn_toxicity(docs, labels(docs), language.learn_languages(docs))
    return docs.select("*", toxicity.toxicity_of(model)("text").alias("out"))


OPERATORS = {
    "passages": lambda d: decontaminate.find_passages(d, d.select(F.col("id").alias("item_id"), "text").limit(5), out="out"),
    "near duplicates": near_duplicates.with_class_ids,
    "licences": lambda d: licenses.find_licenses(d, out="out"),
    "language": languages,
    "mixing": mixing.mix_sources,
    "quality": lambda d: d.select("*", quality.describe(quality.learn_references(d))("text").alias("out")),
    "tokens": lambda d: d.select("*", tokens.token_counts(5)("text").alias("out")),
    "lines": lines.drop_shared_lines,
    "toxicity": toxic,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_table(spark, monkeypatch, name):
    monkeypatch.setattr(toxicity, "STEPS", 20)
    docs = odd_documents(spark)
    rows = OPERATORS[name](docs).collect()
    assert len(rows) == docs.count()
    assert all(r["out"] is not None for r in rows if "out" in r)
    assert OPERATORS[name](docs.where("false")).collect() == []


def test_near_duplicates_keep_one_row_of_each_class(spark):
    docs = odd_documents(spark)
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = sorted(r.doc_id for r in kept.collect() if r.doc_id is not None)
    assert ids == sorted({r.doc_id for r in docs.collect() if r.doc_id not in (None, 46)})


def test_urls(spark):
    pages = spark.createDataFrame(
        [(1, "HTTP://A.Net", "<p>cheap win pills</p>", "x"), (2, None, None, None), (3, "no scheme", "", ""), (4, "http://b.example.com/de/x?q=/a", "text", "y"), (4, "http://b.example.com/de/x?q=/a", "text", "y"), (5, "x://y.net/en#f://z", "text", "z"), (6, "http://cheappills.org/win/1", "cheap pills", "")],
        "page_id long, url string, html string, host string",
    )
    rules = (urls.Rule("block", "net/"), urls.Rule("allow", "y.net/en"), urls.Rule("block", "example.com/de/"))
    rows = {r.page_id: r for r in urls.judge_urls(pages, rules, urls.learn_urls(pages)).collect()}
    assert (rows[1].host, rows[1].path, rows[1].rule) == ("a.net", "", None)
    assert (rows[2].host, rows[2].path) == (rows[3].host, rows[3].path) == ("", "")
    assert (rows[4].host, rows[4].path, rows[4].rule, rows[4].verdict) == ("b.example.com", "/de/x", "example.com/de/", "block")
    assert (rows[5].path, rows[5].rule, rows[5].verdict) == ("/en", "y.net/en", "allow")
    assert rows[6].verdict == "block"
    assert urls.judge_urls(pages.where("false"), rules, urls.learn_urls(pages.where("false"))).count() == 0


def test_names_are_split_into_likely_words():
    words = {"cheap": -4.0, "pills": -5.0, "heap": -5.0, "pill": -6.0}
    assert urls.split_name("cheappills", words, -9.0) == ["cheap", "pills"]
    assert urls.split_name("qqcheap", words, -9.0) == ["qq", "cheap"]
