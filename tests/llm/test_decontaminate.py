"""Benchmark passages against a plain search. All texts are made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from orderlake.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, window):
    for _, text in docs:
        own, hit, found = words(text), set(), set()
        for item, other in items:
            test = words(other)
            runs = {tuple(test[i : i + window]) for i in range(max(1, len(test) - window + 1))} if test else set()
            for run in runs:
                for i in range(len(own) - len(run) + 1):
                    if tuple(own[i : i + len(run)]) == run:
                        hit.update(range(i, i + len(run)))
                        found.add(str(item))
        yield len(own), len(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_same_as_plain_search(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block_bytes)
    rng = random.Random(5)
    some = lambda n: " ".join(rng.choice(["a", "B", "été", "x-y", "9", "zz."]) for _ in range(n))
    items = [(i, some(rng.randint(0, 9))) for i in range(60)] + [(90, None), (91, ""), (7, "a a a a a a")]
    docs = [(i, some(rng.randint(0, 60))) for i in range(80)] + [(100, None), (101, ""), (102, "?!"), (5, "a " * 500), (5, "a " * 500)]
    got = decontaminate.find_passages(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), window=4
    )
    rows = got.select("doc_id", "text", "found.*").collect()
    expected = list(plain([(r.doc_id, r.text) for r in rows], items, 4))
    assert [(r.n_words, r.n_hit, sorted(set(r["items"]))) for r in rows] == expected
    for r in rows:
        own = words(r.text)
        assert sum(s.stop - s.start for s in r.word_spans) == r.n_hit
        assert [words((r.text or "").encode()[s.start : s.stop].decode()) for s in r.byte_spans] == [own[s.start : s.stop] for s in r.word_spans]


def test_removal_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "Intro. ünder the old oak tree, we sat; the end", "x"), (2, None, "y")], "doc_id long, text string, found string")
    items = spark.createDataFrame([("q1", "under the old oak"), ("q2", "old oak tree")], "item_id string, text string")
    found = decontaminate.find_passages(docs, items, window=3, out="hits")
    cleaned = found.select("doc_id", decontaminate.without_spans("text", F.col("hits.byte_spans")).alias("text")).collect()
    assert [tuple(r) for r in cleaned] == [(1, "Intro. ünder , we sat; the end"), (2, None)]
    none = decontaminate.find_passages(docs, items.where("false"), out="hits").select("hits.n_hit", "hits.n_words").collect()
    assert [tuple(r) for r in none] == [(0, 10), (0, 0)]
    assert decontaminate.find_passages(docs.where("false"), items, out="hits").count() == 0
