"""Finds licence notices in texts, with Spark's own functions only.

Every licence has a key phrase that must stand word for word, and the notice around
it. How rare each of their words is comes from all texts. Of each phrase the two
rarest words are looked up in a text; where their places lie as far apart as in the
phrase, the whole phrase is checked. So a German text full of "mit" costs nothing,
as "license" is the rarer word of "MIT license". The share of the notice that stands
around the phrase gives the score.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.lines import LOWER, UPPER

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class License(NamedTuple):
    """``family``: whether the phrase only names a kind of licence; its places are then counted."""

    label: str
    phrase: str
    notice: str
    family: bool = False


#: Key phrases and notices of common licences, in lower case without punctuation.
LICENSES = (
    License("gpl", "gnu general public license", "licensed under the gnu general public license", True),
    License("apache", "apache license", "licensed under the apache license", True),
    License("cc-by", "cc by", "licensed under cc by", True),
    License("mit", "mit license", "released under the mit license", True),
    License("gpl-2.0", "general public license version 2", "under the terms of the gnu general public license version 2"),
    License("gpl-3.0", "general public license version 3", "under the terms of the gnu general public license version 3"),
    License("apache-2.0", "apache license version 2 0", "licensed under the apache license version 2 0"),
    License("cc-by-4.0", "cc by 4 0", "licensed under cc by 4 0"),
    License("cc-by-sa-4.0", "cc by sa 4 0", "licensed under cc by sa 4 0"),
    License("cc-by-nc-4.0", "cc by nc 4 0", "licensed under cc by nc 4 0"),
    License("mpl-2.0", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
    License("bsd", "redistribution and use in source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted"),
    License("all-rights-reserved", "all rights reserved", "all rights reserved"),
)


def text_words(text: str) -> Column:
    """Runs of letters, digits and characters beyond ASCII, A-Z in lower case; none in a null."""
    return F.regexp_extract_all(F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER), F.lit(WORD), F.lit(0))


def texts_with_word(docs: DataFrame, text: str = "text", licenses: tuple[License, ...] = LICENSES) -> dict[str, int]:
    """In how many texts each word of the key phrases occurs."""
    wanted = sorted({w for x in licenses for w in x.phrase.split()})
    found = F.array_intersect(text_words(text), F.array(*map(F.lit, wanted)))
    counts = docs.select(F.explode(found).alias("word")).groupBy("word").count().collect()
    return dict.fromkeys(wanted, 0) | {r["word"]: r["count"] for r in counts}


def _starts(words: Column, word: str, place: int) -> Column:
    """Where a phrase would begin that has ``word`` at ``place``, for each time the word occurs."""
    at = F.transform(words, lambda w, i: F.when(w == word, i - place))
    return F.filter(at, lambda i: i >= 0)


def _places(words: Column, phrase: list[str], texts: dict[str, int]) -> Column:
    rare = sorted(range(len(phrase)), key=lambda i: (texts[phrase[i]], i))[:2]
    starts = reduce(F.array_intersect, [_starts(words, phrase[i], i) for i in rare])
    return F.filter(starts, lambda s: F.slice(words, s + 1, len(phrase)) == F.array(*map(F.lit, phrase)))


def _share_in_place(words: Column, places: Column, license: License) -> Column:
    """The largest share of the notice's words that stand in their places around the phrase."""
    notice = license.notice.split()
    phrase = license.phrase.split()
    offset = next(i for i in range(len(notice)) if notice[i : i + len(phrase)] == phrase)
    hits = lambda s: sum((F.coalesce((F.get(words, s + (i - offset)) == w).cast("int"), F.lit(0)) for i, w in enumerate(notice)), F.lit(0))
    return F.coalesce(F.array_max(F.transform(places, hits)) / len(notice), F.lit(0.0))


def find_licenses(docs: DataFrame, text: str = "text", licenses: tuple[License, ...] = LICENSES, out: str = "license") -> DataFrame:
    """``docs`` with a struct column ``out``, in place of any of this name, of what licences each text names.

    It has n_words; n_family, first_word and last_word: the number of places where a
    licence family's phrase begins, and the first and last of them (words from 0; null
    without any); families and labels: the families' labels, and all, distinct and
    sorted; score: the largest share of a notice that stands around its phrase, 0
    where no phrase is found. A null text has no words.
    """
    texts = texts_with_word(docs, text, licenses)
    rarest = sorted({min(x.phrase.split(), key=lambda w: texts[w]) for x in licenses})
    words = F.col("_words")
    some = F.arrays_overlap(words, F.array(*map(F.lit, rarest)))
    given = {c: f"c{i}" for i, c in enumerate(docs.columns)}
    found = docs.toDF(*given.values()).withColumn("_words", text_words(given[text])).withColumn(
        "_places", F.when(some, F.array(*[_places(words, x.phrase.split(), texts) for x in licenses]))
    )
    places = [F.get("_places", F.lit(i)) for i in range(len(licenses))]
    family = F.flatten(F.slice("_places", 1, sum(x.family for x in licenses)))
    names = lambda only: F.array_sort(F.array_compact(F.array(*[F.when(F.size(p) > 0, x.label) for p, x in zip(places, licenses) if x.family or not only])))
    found = found.withColumn("_license", F.struct(
        F.size(words).cast("long").alias("n_words"), F.coalesce(F.size(F.when(some, family)), F.lit(0)).cast("long").alias("n_family"),
        F.array_min(family).cast("long").alias("first_word"), F.array_max(family).cast("long").alias("last_word"),
        names(True).alias("families"), names(False).alias("labels"),
        F.when(F.col("_places").isNull(), 0.0).otherwise(F.greatest(*[_share_in_place(words, p, x) for p, x in zip(places, licenses)])).alias("score"),
    ))
    return found.select(*[F.col(n).alias(c) for c, n in given.items() if c != out], F.col("_license").alias(out))
