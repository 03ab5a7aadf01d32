"""The corpus stages on odd rows, with columns named like those the stages add."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderlake.llm import language, licenses, lines
from tests.llm.odd_rows import make_text, odd_documents

CLASHING = ("lines_before", "lines_dropped", "_found", "copy", "target", "source_size", "text_hash", "kept", "other_0", "share", "_words", "_places")


def clashing(docs):
    return docs.select("*", *[F.lit(i).alias(c) for i, c in enumerate(CLASHING)])


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_keeps_other_columns(spark, tmp_path, name, stage):
    docs = clashing(odd_documents(spark))
    docs.select(F.col("id").alias("item_id"), F.lit("none of these words stands in any text of the table").alias("text")).limit(1).write.parquet(f"{tmp_path}/benchmark.parquet")
    done = stage(spark, docs, str(tmp_path))
    last = name == "source_mix"
    assert sorted(done.columns) == sorted(docs.columns)
    rows = done.collect()
    assert rows and all(r[c] == i for r in rows for i, c in enumerate(CLASHING) if not (last and c == "copy"))
    assert stage(spark, docs.where("false"), str(tmp_path)).collect() == []


def test_operators_stand_columns_named_like_their_own(spark):
    docs = clashing(odd_documents(spark))
    assert {(r["_words"], r["_places"]) for r in licenses.find_licenses(docs).collect()} == {(10, 11)}
    assert all(r.lines_before >= 1 for r in lines.drop_shared_lines(docs).collect())


def test_languages_without_labelled_texts_go(spark):
    """Three invented languages, of which one has no labels, and texts of random letters."""
    rng = random.Random(9)
    names = {x: ["".join(rng.choice(parts) for _ in range(rng.randint(1, 3))) for _ in range(400)] for x, parts in {"aa": ["ko", "la", "mi", "ru"], "bb": ["sch", "eit", "ung", "ver"], "cc": ["pao", "nio", "dje", "lak"]}.items()}
    rows = [(i, make_text(rng, rng.randint(3, 60), names["aa" if i % 3 else "bb"]), "aa" if i % 3 else "bb") for i in range(300)]
    rows += [(i, make_text(rng, 30, names["cc"]), None) for i in range(300, 350)]
    rows += [(i, " ".join("".join(rng.choice("bcdfgjqxyz") for _ in range(6)) for _ in range(20)), None) for i in range(350, 400)]
    rows += [(400, "Неизвестный язык и другое письмо в этом тексте", None), (401, rows[0][1], None), (402, None, None), (403, "12 ?", "aa")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in language.in_learned_languages(docs).collect()} == {*range(300), 401}
