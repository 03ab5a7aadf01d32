"""Language identification by known words, and by parts of the words it doesn't know.

The model has the frequency of common words in each language. A word it knows
scores by these. One it doesn't know falls back to the frequencies of its longest
known character runs: all of five characters, else of four, and so on to one; each
step back costs a little. The language with the highest sum wins.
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
from orderlake.llm.words import TextSlice, find, run_hashes, sums, text_slices
from orderlake.session import ensure_checkpoint_dir

#: Texts the model learns from, for each language about so many at most.
SAMPLE_TEXTS = 2000
#: Words, and character runs of each length, kept for each language.
KNOWN_WORDS, KNOWN_RUNS = 20_000, 5_000
LONGEST_RUN = 5
#: Log factor of each step back, and a smoothing count.
STEP_BACK, SMOOTH = -0.7, 0.5
UNDETERMINED = "und"
#: Words that count as known in every text when languages not learned are told from others.
GIVEN_WORDS = 2


class Model(NamedTuple):
    """Hashes and log frequencies (one column for each language) of words and of runs by length."""

    languages: list[str]
    prior: np.ndarray
    words: tuple[np.ndarray, np.ndarray]
    runs: dict[int, tuple[np.ndarray, np.ndarray]]


class LetterWords(NamedTuple):
    """Lower-case words of letters: code points end to end, with the words' and texts' bounds."""

    points: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    first: np.ndarray


_LETTERS: list[np.ndarray] = []


def _is_letter(points: np.ndarray) -> np.ndarray:
    if not _LETTERS:
        _LETTERS.append(np.array([chr(c).isalpha() for c in range(0x110000)]))
    return _LETTERS[0][points]


def letter_words(texts: list[str]) -> LetterWords:
    """Runs of letters in the texts, in lower case."""
    lower = [t.lower() for t in texts]
    points = np.frombuffer("\n".join([*lower, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    inside = np.concatenate([[False], _is_letter(points), [False]])
    starts = np.flatnonzero(inside[1:-1] & ~inside[:-2])
    ends = np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1
    begins = np.concatenate([[0], np.cumsum([len(t) + 1 for t in lower])])
    return LetterWords(points[inside[1:-1]], np.cumsum(ends - starts) - (ends - starts), ends - starts, np.searchsorted(starts, begins))


def _runs_of(words: LetterWords, which: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all character runs of the given words, and how many each word has."""
    many = np.maximum(words.lengths[which] - length + 1, 0)
    start = np.arange(int(many.sum())) - np.repeat(np.cumsum(many) - many, many) + np.repeat(words.starts[which], many)
    points = words.points[start[:, None] + np.arange(length)]
    return run_hashes(points.ravel(), np.full(len(start), length)), many


def _texts(piece: TextSlice) -> list[str]:
    raw, at = piece.data.tobytes(), piece.offsets
    return [raw[a:b].decode("utf-8", "replace") for a, b in zip(at[:-1], at[1:])]


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, length, hash, count) of the words (length 0) and character runs in each batch."""
    for batch in batches:
        table = pa.table(batch)
        for lang in table["lang"].unique().to_pylist():
            for piece in text_slices(table.filter(pc.equal(table["lang"], lang))["text"]):
                words = letter_words(_texts(piece))
                for length in range(LONGEST_RUN + 1):
                    hashes = _runs_of(words, np.arange(len(words.starts)), length)[0] if length else run_hashes(words.points, words.lengths)
                    values, counts = np.unique(hashes, return_counts=True)
                    rows = [pa.array([lang] * len(values), pa.string()), pa.array(np.full(len(values), length, np.int32)), pa.array(values.view(np.int64)), pa.array(counts)]
                    yield pa.RecordBatch.from_arrays(rows, ["lang", "length", "hash", "count"])


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang", sample_texts: int = SAMPLE_TEXTS) -> Model:
    """The model of labelled documents; rows without a label or text are left out.

    It learns from ``sample_texts`` whole texts of each language, drawn by a hash
    of the text. A language needs one text with a letter to be known.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    labelled = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    sizes = labelled.groupBy("lang").count().toArrow().to_pydict()
    total = dict(zip(sizes["lang"], sizes["count"]))
    if not total:
        return Model([], np.zeros(0), (np.zeros(0, np.uint64), np.zeros((0, 0))), {})
    odds = F.lit(1.0)
    for name, count in total.items():
        odds = F.when(F.col("lang") == name, F.lit(min(1.0, sample_texts / count))).otherwise(odds)
    drawn = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < odds * (1 << 20))
    bound_batches()
    parts = drawn.mapInArrow(_count_batches, "lang string, length int, hash long, count long").groupBy("lang", "length", "hash").agg(F.sum("count").alias("count")).checkpoint()
    totals_ = parts.groupBy("lang", "length").agg(F.sum("count").alias("total"))
    place = F.row_number().over(Window.partitionBy("lang", "length").orderBy(F.desc("count"), "hash"))
    common = parts.withColumn("place", place).where(F.col("place") <= F.when(F.col("length") == 0, KNOWN_WORDS).otherwise(KNOWN_RUNS))
    rows = common.join(F.broadcast(totals_), ["lang", "length"]).select("lang", "length", "hash", "count", "total").toArrow()
    languages = sorted(set(rows["lang"].to_pylist()))
    number = {name: i for i, name in enumerate(languages)}
    column = np.array([number[x] for x in rows["lang"].to_pylist()], int)
    length, hashes = rows["length"].to_numpy(), rows["hash"].to_numpy().view(np.uint64)
    count, totals = rows["count"].to_numpy(), rows["total"].to_numpy()
    tables = {}
    for n in range(LONGEST_RUN + 1):
        own = length == n
        values, at = np.unique(hashes[own], return_inverse=True)
        size = np.ones(len(languages))
        size[column[own]] = totals[own]
        seen = np.full((len(values), len(languages)), SMOOTH)
        seen[at, column[own]] += count[own]
        tables[n] = (values, np.log(seen / (size + SMOOTH * (len(values) + 1))).astype(np.float32))
    share = np.array([total[x] for x in languages], float)
    return Model(languages, np.log(share / share.sum()), tables[0], {n: tables[n] for n in range(1, LONGEST_RUN + 1)})


def language_scores(texts: pa.Array, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Log score of each text in each language, and whether the text has a letter."""
    scores, letters = [], []
    for piece in text_slices(texts):
        words = letter_words(_texts(piece))
        known, logs = model.words
        place = find(known, run_hashes(words.points, words.lengths))
        points = np.zeros((len(place), len(model.languages)), np.float32)
        points[place >= 0] = logs[place[place >= 0]]
        rest = np.flatnonzero(place < 0)
        for step, length in enumerate(range(LONGEST_RUN, 0, -1)):
            known, logs = model.runs[length]
            hashes, many = _runs_of(words, rest, length)
            place = find(known, hashes)
            found = np.concatenate([logs, np.zeros((1, logs.shape[1]), np.float32)])[place]
            bounds = np.concatenate([[0], np.cumsum(many)])
            hits = sums((place >= 0).astype(np.int64), bounds)
            total = sums(found.astype(np.float64), bounds)
            some = hits > 0
            points[rest[some]] = total[some] / hits[some, None] + (step + 1) * STEP_BACK
            rest = rest[~some]
        scores.append(sums(points.astype(np.float64), words.first) + model.prior)
        letters.append(np.diff(words.first) > 0)
    if not scores:
        return np.zeros((0, len(model.languages))), np.zeros(0, bool)
    return np.concatenate(scores), np.concatenate(letters)


def language_of(model: Model):
    """A column function: struct (lang, score) of a text.

    ``lang`` is one of the languages learned, or ``und`` where the text is null or
    has no letter; ``score`` is the probability of that language, 0 for ``und``.
    """

    @text_function(T.StructType().add("lang", T.StringType()).add("score", T.DoubleType()))
    def judge(texts: pa.Array) -> pa.Array:
        scores, letters = language_scores(texts, model)
        if not model.languages:
            letters[:] = False
            scores = np.zeros((len(letters), 1))
        odds = np.exp(scores - scores.max(1, keepdims=True)) if len(scores) else scores
        best = scores.argmax(1) if len(scores) else np.zeros(0, int)
        score = np.where(letters, 1 / odds.sum(1), 0.0)
        names = np.array([*model.languages, UNDETERMINED], object)[np.where(letters, best, len(model.languages))]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score)], ["lang", "score"])

    return judge


def known_share(model: Model):
    """A column function: the share of a text's words that the model knows in any language.

    Texts in a language it has not learned have few. A few more words count as known, so
    very short texts don't fail for a rare word. 0 where a text has no letter.
    """

    @text_function(T.DoubleType())
    def share(texts: pa.Array) -> pa.Array:
        shares = [np.zeros(0)]
        for piece in text_slices(texts):
            words = letter_words(_texts(piece))
            known = sums((find(model.words[0], run_hashes(words.points, words.lengths)) >= 0).astype(np.int64), words.first)
            count = np.diff(words.first)
            shares.append(np.where(count > 0, (known + GIVEN_WORDS) / (count + GIVEN_WORDS), 0.0))
        return pa.array(np.concatenate(shares))

    return share


def in_learned_languages(docs: DataFrame, text: str = "text", lang: str = "lang", certain: float = 0.5, least: float = 0.45) -> DataFrame:
    """The rows of ``docs`` whose text is in one of the languages that its labelled rows have.

    The likeliest language must have a probability of ``certain`` among those learned, and
    the text ``least`` times as many known words as that language's labelled texts have on
    average. Rows without a text or a letter in it go; without any labelled text all go.
    """
    model = learn_languages(docs, text, lang)
    if not model.languages:
        return docs.where("false")
    labelled = docs.select(F.col(lang).alias("lang"), known_share(model)(text).alias("share")).where("lang is not null and share > 0")
    usual = labelled.groupBy("lang").agg(F.avg("share").alias("share")).collect()
    needed = F.create_map(*[F.lit(x) for r in usual for x in (r["lang"], least * r["share"])])
    found = language_of(model)(text)
    return docs.where((found["score"] >= certain) & (known_share(model)(text) >= needed[found["lang"]]))
