"""Turns raw web documents into a training corpus, in five stages.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with the
columns of ``documents``; ``folder`` holds the other tables. ``run`` writes each
stage's result as Parquet under the session's checkpoint folder and reads it for the
next, so a lost executor costs a part of one stage at most.

Columns beyond those of ``documents`` may have any name and come back unchanged; only the
last stage replaces a column ``copy``. Repeated rows are documents of their own, of which
the third stage keeps one. Empty tables stay empty.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import decontaminate, language, lines, mixing, near_duplicates
from orderlake.session import ensure_checkpoint_dir
from orderlake.sources.tables import read_table

#: Columns that the stages read or change.
USED = ("doc_id", "text", "lang", "source", "n_chars")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def with_other_columns(stage: Stage) -> Stage:
    """The stage with all other columns under neutral names, so that none clashes with those it works with."""

    @wraps(stage)
    def call(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        neutral = {c: c if c in USED else f"other_{i}" for i, c in enumerate(docs.columns)}
        done = stage(spark, docs.toDF(*neutral.values()), folder)
        added = [c for c in done.columns if c not in neutral.values()]
        return done.select(*[F.col(new).alias(old) for old, new in neutral.items() if old not in added], *added)

    return call


@with_other_columns
def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that labelled ones have. Null texts and texts without a letter go."""
    return language.in_learned_languages(docs)


@with_other_columns
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that an earlier one has. One that loses all its words goes.

    A null text becomes empty. Rows without an id come last, as one document.
    """
    cleaned = lines.drop_shared_lines(docs)
    left = cleaned.where((F.col("lines_dropped") == 0) | F.col("text").rlike(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


@with_other_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near-duplicates, that with the smallest id.

    Documents without words all stay; a row without an id stays only if no other of its class has one.
    """
    return near_duplicates.drop_near_duplicates(docs)


@with_other_columns
def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark. Null and empty texts hold none."""
    found = decontaminate.find_passages(docs, read_table(spark, folder, "benchmark"), out="_found")
    return found.where("_found.n_hit = 0").select(*docs.columns)


@with_other_columns
def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The weighted mix: a document appears as often as it is taken, numbered by ``copy``.

    Documents without a source are a source of their own.
    """
    mixed = mixing.mix_sources(docs).where("copies > 0")
    return mixed.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))


STAGES = [
    ("language", keep_known_languages),
    ("repeated_lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus made from ``documents`` in ``folder``."""
    docs = read_table(spark, folder, "documents")
    out = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
