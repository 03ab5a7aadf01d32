"""Quality rules: how far a text's make-up is from that of its language.

Two histograms describe a text: its kinds of characters, and how often it uses the
most common words of a language. Each is compared with the language's own by the
Jensen-Shannon distance, 0 for equal to 1 for nothing in common. A text is judged by
the language it is closest to, and only if it is long enough for its histograms to
mean something.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.llm.batches import bound_batches, text_function
from orderlake.llm.near_duplicates import distinct_shingles, shingle_hashes
from orderlake.llm.words import AS_IS, NOT_SPACE, TextSlice, find, split_words, sums, text_slices
from orderlake.session import staged

COMMON_WORDS = 50
#: Texts of fewer words are not judged by their histograms.
MIN_WORDS = 50
FARTHEST = 0.45
REPEAT_WORDS = 8

_B = np.arange(256)
#: Lower case, upper case, digits, white space, sentence marks, other ASCII, lead bytes of other characters, bytes that follow.
KINDS = np.select(
    [(_B >= 97) & (_B <= 122), (_B >= 65) & (_B <= 90), (_B >= 48) & (_B <= 57), ~NOT_SPACE, np.isin(_B, list(b".,;:!?'\"()-")), _B < 128, _B >= 192],
    range(7), 7,
)
SYMBOLS = np.isin(_B, list(b"#*$%&|<>"))
NOT_NEWLINE = _B != 10


class References(NamedTuple):
    """For each language its share of each kind of character, and the common words' hashes and shares."""

    languages: list[str]
    kinds: np.ndarray
    words: list[np.ndarray]
    shares: list[np.ndarray]


def _kinds(piece: TextSlice) -> np.ndarray:
    texts = len(piece.offsets) - 1
    of = np.repeat(np.arange(texts), np.diff(piece.offsets))
    return np.bincount(of * 8 + KINDS[piece.data], minlength=texts * 8).reshape(texts, 8)[:, :7]


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, kind or null, word or null, count) of each batch."""
    for batch in batches:
        table = pa.table(batch)
        for lang in table["lang"].unique().to_pylist():
            texts = table.filter(pc.equal(table["lang"], lang))["text"]
            kinds, hashes = np.zeros(7, np.int64), []
            for piece in text_slices(texts):
                kinds += _kinds(piece).sum(0)
                hashes.append(split_words(piece).hashes)
            words, counts = np.unique(np.concatenate(hashes) if hashes else np.zeros(0, np.uint64), return_counts=True)
            rows = np.arange(7 + len(words))
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang], pa.string()).take(pa.array(np.zeros(len(rows), np.int64))), "kind": pa.array(rows.astype(np.int32), mask=rows >= 7),
                "word": pa.array(np.concatenate([np.zeros(7, np.int64), words.view(np.int64)]), mask=rows < 7), "count": pa.array(np.concatenate([kinds, counts])),
            })


def learn_references(docs: DataFrame, text: str = "text", lang: str = "lang") -> References:
    """The histograms of each language over all of its texts. Rows without text or language are left out."""
    bound_batches()
    rows = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    counts = staged(rows.mapInArrow(_count_batches, "lang string, kind int, word long, count long").groupBy("lang", "kind", "word").agg(F.sum("count").alias("count")))
    # With only the place to filter by, each task keeps its own first words before any are sent on.
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    common = counts.where("kind is null").withColumn("place", place).where(F.col("place") <= COMMON_WORDS).drop("place")
    found = counts.where("kind is not null").union(common).toArrow()
    languages, kinds, words, shares = sorted(set(found["lang"].to_pylist())), [], [], []
    for name in languages:
        own = found.filter(pc.equal(found["lang"], name))
        kind = own.filter(pc.is_valid(own["kind"])).sort_by("kind")["count"].to_numpy().astype(float)
        word = own.filter(pc.is_valid(own["word"]))
        hashes = word["word"].to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        common = word["count"].to_numpy().astype(float)[order]
        kinds.append(kind / max(kind.sum(), 1))
        words.append(hashes[order])
        shares.append(common / max(common.sum(), 1))
    return References(languages, np.array(kinds).reshape(-1, 7), words, shares)


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2) of each row of ``p`` to ``q``."""
    middle = (p + q) / 2
    part = lambda x: np.where(x > 0, x * np.log2(np.where(x > 0, x, 1) / np.where(middle > 0, middle, 1)), 0).sum(-1)
    return np.sqrt(np.clip((part(p) + part(q)) / 2, 0, 1))


def _repeated(piece: TextSlice, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Words of each text, and those in runs of ``width`` words that the text has twice or more."""
    words = split_words(piece, NOT_SPACE, AS_IS)
    hashes, first = shingle_hashes(words, width)
    of = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((hashes, of))
    same = (hashes[order][1:] == hashes[order][:-1]) & (of[order][1:] == of[order][:-1])
    again = order[np.concatenate([[False], same]) | np.concatenate([same, [False]])] if len(order) else order
    start = again - first[of[again]] + words.first[of[again]]
    edge = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(edge, start, 1)
    np.add.at(edge, start + width, -1)
    return words.counts, sums((np.cumsum(edge[:-1]) > 0).astype(np.int64), words.first)


FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RESULT = T.StructType([*[T.StructField(name, T.LongType()) for name in FIELDS], T.StructField("distance", T.DoubleType())])


def describe(references: References):
    """A column function: struct of a text's counts and its distance to the closest language.

    n_words (divided by ASCII white space), word_chars (characters in them),
    n_symbols (``#*$%&|<>``), n_dup_lines (lines with a word that equal an earlier
    one), n_repeat_words (words in runs of eight that occur twice or more), and
    distance: the mean of both histograms' distances; null below MIN_WORDS words
    and where no language is known. A null text has no words.
    """

    @text_function(RESULT)
    def judge(texts: pa.Array) -> pa.Array:
        parts = []
        for piece in text_slices(texts):
            counts, repeated = _repeated(piece, REPEAT_WORDS)
            at = piece.offsets
            starts = NOT_SPACE[piece.data] & ((piece.data & 0xC0) != 0x80)
            lines = split_words(piece, NOT_NEWLINE, AS_IS)
            filled = sums(NOT_SPACE[piece.data].astype(np.int64), np.stack([lines.starts, lines.ends], 1).ravel())[::2] > 0 if len(lines.starts) else np.zeros(0, bool)
            text, _, times = distinct_shingles(lines.hashes[filled], np.concatenate([[0], np.cumsum(filled)])[lines.first])
            again = np.bincount(text, times - 1, len(at) - 1).astype(np.int64)
            kinds = _kinds(piece).astype(float)
            kinds /= np.maximum(kinds.sum(1, keepdims=True), 1)
            split = split_words(piece)
            nearest = np.full(len(at) - 1, np.inf)
            for i in range(len(references.languages)):
                place = find(references.words[i], split.hashes)
                size = len(references.words[i])
                used = np.bincount(split.text_of[place >= 0] * size + place[place >= 0], minlength=(len(at) - 1) * size).reshape(-1, size).astype(float)
                used /= np.maximum(used.sum(1, keepdims=True), 1)
                apart = np.where(used.sum(1) > 0, distance(used, references.shares[i]), 1.0)
                nearest = np.minimum(nearest, (distance(kinds, references.kinds[i]) + apart) / 2)
            longs = [counts, sums(starts.astype(np.int64), at), sums(SYMBOLS[piece.data].astype(np.int64), at), again, repeated]
            unknown = (counts < MIN_WORDS) | ~np.isfinite(nearest)
            parts.append(pa.StructArray.from_arrays([*[pa.array(x, pa.int64()) for x in longs], pa.array(nearest, mask=unknown)], [f.name for f in RESULT]))
        return pa.concat_arrays(parts)

    return judge
