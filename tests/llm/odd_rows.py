"""Rows that text operators must stand; all made up for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, size string, copies string, content string, id string, key string"


def make_text(rng: random.Random, words: int, names: list[str]) -> str:
    return " ".join(rng.choice(names) for _ in range(words))


def odd_documents(spark: SparkSession) -> DataFrame:
    """Nulls in any column, empty and very long texts, repeated rows, and names that operators use themselves."""
    rng = random.Random(3)
    names = [a + b for a in ("ba", "ko", "lé", "mi", "tu", "zz") for b in ("r", "n", "sto", "ß", "")]
    rows = [(i, make_text(rng, rng.randint(1, 80), names) + "\n" + make_text(rng, 12, names), "xx", f"s{i % 3}") for i in range(30)]
    rows += [(40, None, None, None), (None, "Only this row has no id, but a text", "xx", None), (None, None, None, "s0"), (41, "", "xx", ""), (42, "?!\n\n#%", None, "s1"), (43, "漢字 <|endoftext|> \u2028 x", "yy", "s1")]
    rows += [(44, make_text(rng, 60_000, names), "xx", "s2"), (45, "x" * 70_000, "xx", "s2"), (3, rows[3][1], "xx", "s0"), (3, rows[3][1], "xx", "s0"), (46, rows[3][1], "xx", "s0")]
    return spark.createDataFrame([(*r, 1, "a", "b", "c", "d", "e") for r in rows], COLUMNS)
