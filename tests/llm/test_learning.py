"""What models may learn from, and that they don't depend on how rows fall into batches."""

import random

import numpy as np

from orderlake.llm import language, quality, queries, toxicity
from tests.llm.odd_rows import make_text, odd_documents

NAMES = [a + b for a in ("ba", "ko", "lé", "mi", "tu", "zz") for b in ("r", "n", "sto", "ß", "")]


def test_held_out_labels_have_no_effect(spark, scratch, monkeypatch):
    """With more labels than a slice has, so that their number counts as well."""
    monkeypatch.setattr(toxicity, "STEPS", 20)
    monkeypatch.setattr(toxicity, "SLICE_TEXTS", 100)
    rng = random.Random(4)
    rows = [(i, make_text(rng, 30, NAMES) + (" vile" if i % 3 == 0 else ""), "xx", int(i % 3 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int").withColumn("held_out", queries.held_out(queries.F.col("doc_id")))
    scores = []
    for name, kind in (("a", "toxic"), ("b", "if(held_out, 1, toxic)")):
        docs.select("doc_id", "text", "lang").write.parquet(f"{scratch}/{name}/documents.parquet")
        docs.selectExpr("doc_id", f"{kind} as toxic").write.parquet(f"{scratch}/{name}/labels.parquet")
        scores.append(sorted(map(tuple, queries.document_toxicity(spark, f"{scratch}/{name}").collect())))
    assert scores[0] == scores[1] and len({s[2] for s in scores[0]}) > 100


def test_every_labelled_text_trains_the_network():
    labels = (np.arange(1000) % 50 == 0).astype(int)
    batches = toxicity.batches_of(labels, 5, np.random.default_rng(0))
    assert set(batches.ravel()) == set(range(1000))
    assert (labels[batches].mean(1) > 0.3).all()


def test_toxic_words_of_all_slices_are_learned(spark, monkeypatch):
    """Forty made-up insults, each in so few texts that no slice has enough of every one."""
    monkeypatch.setattr(toxicity, "SLICE_TEXTS", 300)
    rng = random.Random(9)
    insults = [f"{a}{b}grob" for a in ("ka", "lo", "mu", "ne", "pi") for b in ("f", "g", "h", "k", "l", "m", "n", "p")]
    rows = [(i, make_text(rng, 20, NAMES) + (" " + insults[i // 3 % 40] if i % 3 == 0 else ""), "xx", int(i % 3 == 0)) for i in range(2400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = toxicity.learn_toxicity(docs, docs, language.learn_languages(docs))
    new = spark.createDataFrame([(f"bar kosto {w} mir", 1) for w in insults] + [("bar kosto mir tun", 0)] * 10, "text string, toxic int")
    got = new.select("toxic", toxicity.toxicity_of(model)("text").alias("score")).collect()
    assert np.mean([(r.score >= toxicity.THRESHOLD) == bool(r.toxic) for r in got]) > 0.9


def test_quality_references_do_not_depend_on_batches(spark):
    docs = odd_documents(spark)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    found = []
    for parts, size in ((1, 10_000), (5, 2)):
        spark.conf.set(setting, size)
        found.append(quality.learn_references(docs.repartition(parts)))
    spark.conf.unset(setting)
    one, two = found
    assert one.languages == two.languages and np.array_equal(one.kinds, two.kinds)
    assert all(np.array_equal(a, b) for a, b in zip([*one.words, *one.shares], [*two.words, *two.shares]))
