"""Finds fixed phrases: words that stand together more often than apart.

Which phrases are frequent is settled by sampling first, then counting (Toivonen).
A sample proposes phrases. One pass over all texts counts every single word, the
proposed phrases, and their negative border: runs of words that were not proposed, though
both runs that are one word shorter were. Where a frequent run turns out not to have been proposed, runs around it may
have been missed, so a further pass counts those, until no such run is left. The counts are exact whatever the
sample holds; a good sample only saves passes.

Proposed phrases are kept as bits of a table of fixed size, so that each worker can hold
it however many there are. Runs that share a bit by chance are counted as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.batches import bound_batches
from orderlake.llm.words import LOWER, mix, run_hashes, split_words, text_slices
from orderlake.session import staged

#: About how many texts the first proposals come from.
SAMPLE_TEXTS = 5000
#: Words of the longest phrase.
LONGEST = 4
#: The table of proposed phrases has 64 bits in each of so many cells (8 MB).
CELLS = 1 << 20
SLICE_BYTES = 1 << 20
UNDETERMINED = "und"

_BYTE = np.arange(256)
_BREAK = np.isin(_BYTE, [*b".,;:!?", *range(10, 14)])
_IN_WORD = ~_BREAK & (_BYTE != 32) & (_BYTE != 9)
_COUNTS = "lang string, words int, phrase string, count long"


def _places(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cell and the bit of each hash."""
    cells = (hashes >> np.uint64(20)) % np.uint64(CELLS)
    return cells.astype(np.int64), np.uint64(1) << (hashes & np.uint64(63))


def _has(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    cells, bits = _places(hashes)
    return (table[cells] & bits) != 0


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, np.uint64, pa.Array]]:
    """Language, seed of its hashes, and texts."""
    langs = pc.fill_null(batch.column(0), UNDETERMINED)
    for lang in pc.unique(langs).to_pylist():
        name = np.frombuffer(lang.encode(), np.uint8)
        seed = run_hashes(name, np.array([len(name)]))[0] if len(name) else np.uint64(0)
        yield lang, seed, batch.column(1).filter(pc.equal(langs, lang))


class _Runs:
    """All runs of up to LONGEST words in some texts; none crosses a text or a punctuation mark.

    ``starts[k]`` has the first word of each run of k words and ``hashes[k]`` the run's hash
    at that word's index.
    """

    def __init__(self, texts, seed: np.uint64):
        words = split_words(texts, _IN_WORD, LOWER)
        self.words, n = words, len(words.hashes)
        breaks = np.concatenate([[0], np.cumsum(_BREAK[texts.data])])
        joined = np.zeros(n, bool)
        joined[:-1] = breaks[words.starts[1:]] == breaks[words.ends[:-1]]
        joined[words.first[1:][words.counts > 0] - 1] = False
        single = mix(words.hashes ^ seed)
        self.hashes, self.starts = {1: single}, {1: np.arange(n)}
        for k in range(2, LONGEST + 1):
            at = self.starts[k - 1]
            at = at[joined[at + k - 2]]
            longer = np.zeros(n, np.uint64)
            longer[at] = mix(self.hashes[k - 1][at] * np.uint64(0x9E3779B97F4A7C15) + single[at + k - 1])
            self.hashes[k], self.starts[k] = longer, at
        lengths = words.ends - words.starts
        self._ends = np.cumsum(lengths + 1) - 1
        self._begins = self._ends - lengths
        # The words in lower case, one space after each.
        self._text = np.full(int((lengths + 1).sum()), 32, np.uint8)
        inside = np.flatnonzero(_IN_WORD[texts.data])
        self._text[np.arange(len(inside)) + np.repeat(np.arange(n), lengths)] = LOWER[texts.data[inside]]

    def shorter_in(self, table: np.ndarray, k: int) -> np.ndarray:
        """Of each run of k words, whether both runs of k - 1 words in it are in the table."""
        known = np.zeros(len(self.words.hashes) + 1, bool)
        at = self.starts[k - 1]
        known[at] = _has(table, self.hashes[k - 1][at])
        return known[self.starts[k]] & known[self.starts[k] + 1]

    def phrases(self, at: np.ndarray, k: int) -> pa.Array:
        """The words of runs, with single spaces."""
        begins, ends = self._begins[at], self._ends[at + k - 1]
        offsets = np.concatenate([[0], np.cumsum(ends - begins)])
        source = np.arange(offsets[-1]) + np.repeat(begins - offsets[:-1], ends - begins)
        buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(self._text[source])]
        return pa.Array.from_buffers(pa.large_string(), len(at), buffers).cast(pa.string())


def _count_runs(proposed: np.ndarray | None, before: np.ndarray | None):
    """Counts the runs that ``proposed`` calls for and ``before`` did not; all without ``proposed``.

    Single words are counted where nothing was before. A row with no words has the number of words.
    """

    def rows(lang: str, k: int, phrases: pa.Array, counts) -> pa.RecordBatch:
        n = len(phrases)
        columns = [pa.array([lang], pa.string()).take(pa.array(np.zeros(n, np.int64))), pa.array(np.full(n, k, np.int32)), phrases, pa.array(counts, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["lang", "words", "phrase", "count"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, seed, texts in _by_language(batch):
                for part in text_slices(texts, SLICE_BYTES):
                    runs = _Runs(part, seed)
                    if before is None:
                        yield rows(lang, 0, pa.array([""]), [len(runs.starts[1])])
                    for k in range(1 if before is None else 2, LONGEST + 1):
                        at = runs.starts[k]
                        if k > 1 and proposed is not None:
                            wanted = runs.shorter_in(proposed, k)
                            if before is not None:
                                wanted &= ~runs.shorter_in(before, k)
                            at = at[wanted]
                        _, first, counts = np.unique(runs.hashes[k][at], return_index=True, return_counts=True)
                        if len(first):
                            yield rows(lang, k, runs.phrases(at[first], k), counts)

    return count


def _bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cells and bits of phrases in the table."""
    for batch in batches:
        for _, seed, phrases in _by_language(batch):
            for part in text_slices(phrases, SLICE_BYTES):
                runs = _Runs(part, seed)
                many, first = runs.words.counts, runs.words.first[:-1]
                hashes = np.zeros(len(many), np.uint64)
                for k in range(1, LONGEST + 1):
                    hashes[many == k] = runs.hashes[k][first[many == k]]
                cells, bits = _places(hashes)
                yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(bits.view(np.int64))], ["cell", "bits"])


def _table(frequent: DataFrame) -> np.ndarray:
    """The table of those phrases that a longer one can extend. It has one row for a cell, so its size is bounded."""
    short = frequent.where(F.col("words").between(1, LONGEST - 1)).select("lang", "phrase")
    cells = short.mapInArrow(_bits, "cell long, bits long").groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(CELLS, np.uint64)
    table[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)
    return table


def count_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 30, sample_texts: int = SAMPLE_TEXTS) -> DataFrame:
    """All runs of one to LONGEST words with at least ``least`` occurrences, by language.

    Columns: lang, words, phrase, count. A row with 0 words has the number of all words of
    the language. Overlapping occurrences count. ``sample_texts`` has no effect on the result.
    """
    bound_batches()
    rows = docs.select(F.coalesce(F.col(lang), F.lit(UNDETERMINED)).alias("lang"), F.col(text).alias("text")).where("text is not null")

    def counted(of: DataFrame, proposed, before, at_least: int) -> DataFrame:
        runs = of.mapInArrow(_count_runs(proposed, before), _COUNTS)
        sums = runs.groupBy("lang", "words", "phrase").agg(F.sum("count").alias("count"))
        return staged(sums.where((F.col("count") >= at_least) | (F.col("words") == 0)))

    share = min(1.0, sample_texts / max(1, rows.count()))
    proposed = _table(counted(rows.sample(share, seed=7), None, None, max(2, int(least * share / 2))))
    found = [counted(rows, proposed, None, least)]
    while True:
        more = _table(found[-1])
        if not (more & ~proposed).any():
            break
        before, proposed = proposed, proposed | more
        found.append(counted(rows, proposed, before, least))
    every = found[0]
    for part in found[1:]:
        every = every.union(part)
    return every


def _exact(number: Column) -> Column:
    """Whole numbers whose products may pass 64 bits."""
    return number.cast("decimal(20,0)")


def _weakest_cuts(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Each phrase with a, l, r and score of the place where it holds together least."""
    parts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    parts = parts.withColumn("left", F.expr("substring_index(phrase, ' ', k)")).withColumn("right", F.expr("substring_index(phrase, ' ', k - words)"))
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r"))
    both = parts.join(left, ["lang", "left"]).join(right, ["lang", "right"])
    both = both.withColumn("a", _exact(F.col("count"))).withColumn("lr", _exact(F.col("l")) + _exact(F.col("r")))
    cut = F.min(F.struct(F.expr("2000000 * a div lr").alias("score"), "k", "l", "r")).alias("cut")
    return both.groupBy("lang", "phrase", F.col("count").alias("a")).agg(cut).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _inside_longer(counts: DataFrame) -> DataFrame:
    """Phrases that stand in longer ones, with the count of the most frequent of those."""
    spans = F.expr("flatten(transform(sequence(2, words - 1), m -> transform(sequence(1, words - m + 1), s -> array_join(slice(split(phrase, ' '), s, m), ' '))))")
    parts = counts.where("words > 2").select("lang", F.explode(spans).alias("phrase"), "count")
    return parts.groupBy("lang", "phrase").agg(F.max("count").alias("longer"))


def find_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 30, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to LONGEST words of each language, strongest first.

    A phrase with ``a`` occurrences is cut in two where it holds together least; with l and
    r occurrences of the parts, its score is 2,000,000 a / (l + r), rounded down. Phrases of which 80 % or more
    stand in one longer phrase are left out. Columns: lang, rank (from 1), phrase, a, l, r, n (words of the
    language) and score. Ties go to the more frequent phrase, then by its bytes.

    Null and empty texts have no words, a null language is ``und``, repeated rows count each
    time, other columns are not looked at, and an empty table gives no rows.
    """
    counts = count_phrases(docs, text, lang, least)
    scored = _weakest_cuts(counts.where("words > 1"), counts.where("words between 1 and 3"))
    apart = scored.join(_inside_longer(counts), ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * _exact(F.col("longer")) < 80 * _exact(F.col("a"))))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = apart.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top)
    sizes = counts.where("words = 0").select("lang", F.col("count").alias("n"))
    return best.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
