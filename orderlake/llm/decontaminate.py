"""Finds and removes benchmark passages in training texts.

Each shard of texts gets an FM-index over its words, and all test phrases are
searched in it at once: backward search gives the suffix range of a phrase,
sampled suffix positions give its places, and overlapping places merge into
spans to remove. Words that no phrase has can't be part of a place, so the index
holds only the runs of phrase words that are as long as the shortest phrase.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.llm.batches import text_function
from orderlake.llm.fm_index import FmIndex
from orderlake.llm.words import find, split_words, text_slices

WINDOW_WORDS = 10
#: Benchmark text that is sent to the executors at once; larger benchmarks are searched in several passes.
BLOCK_BYTES = 32 << 20
#: Texts are indexed in shards of about so many bytes.
SHARD_BYTES = 1 << 20

SPANS = T.ArrayType(T.StructType().add("start", T.IntegerType()).add("stop", T.IntegerType()))
FOUND = (
    T.StructType().add("n_words", T.LongType()).add("n_hit", T.LongType())
    .add("items", T.ArrayType(T.StringType())).add("word_spans", SPANS).add("byte_spans", SPANS)
)


class Phrases(NamedTuple):
    """Distinct phrases as rows of word numbers from 1 on, padded with 0 on the left."""

    words: np.ndarray
    rows: np.ndarray
    items: np.ndarray
    #: Items of phrase i: of_item[first[i]:first[i + 1]].
    of_item: np.ndarray
    first: np.ndarray


def phrases(items: list[str], texts: list[str | None], window: int = WINDOW_WORDS) -> Phrases:
    """All runs of ``window`` words in the texts; a text of fewer words is one phrase."""
    (piece,) = list(text_slices(pa.array(texts, pa.large_string()), 1 << 62)) or [None]
    names = np.array(items, dtype=object)
    if piece is None:
        return Phrases(np.zeros(0, np.uint64), np.zeros((0, window), np.int64), names, np.zeros(0, int), np.zeros(1, int))
    split = split_words(piece)
    known, number = np.unique(split.hashes, return_inverse=True)
    counts = split.counts
    windows = np.where(counts >= window, counts - window + 1, np.minimum(counts, 1))
    item = np.repeat(np.arange(len(counts)), windows)
    start = np.arange(len(item)) - np.repeat(np.cumsum(windows) - windows, windows) + split.first[item]
    length = np.minimum(counts[item], window)
    column = np.arange(window)[None] - (window - length)[:, None]
    padded = np.append(number + 1, 0)
    rows = np.where(column >= 0, padded[np.minimum(start[:, None] + np.maximum(column, 0), len(number))], 0)
    rows, which = np.unique(rows, axis=0, return_inverse=True)
    pairs = np.unique(np.stack([which.ravel(), item], 1), axis=0)
    return Phrases(known, rows, names, pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(len(rows) + 1)))


def _runs(number: np.ndarray, text: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of known words of one text that are long enough: their symbols, 0 after each, and the words' places."""
    known = number >= 0
    new = known & np.concatenate([[True], ~known[:-1] | (text[1:] != text[:-1])])
    run = np.cumsum(new) - 1
    size = np.bincount(run[known], minlength=int(new.sum()))
    keep = known.copy()
    keep[known] = size[run[known]] >= shortest
    place = np.flatnonzero(keep)
    run = run[place]
    gap = np.cumsum(np.concatenate([[0], run[1:] != run[:-1]])) if len(run) else run
    symbols = np.zeros(len(place) + (int(gap[-1]) + 1 if len(place) else 0), np.int64)
    at = np.arange(len(place)) + gap
    symbols[at] = number[place] + 1
    places = np.zeros(len(symbols), np.int64)
    places[at] = place
    return symbols, places


def _spans(first: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    items = pa.StructArray.from_arrays([pa.array(starts.astype(np.int32)), pa.array(stops.astype(np.int32))], ["start", "stop"])
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), items)


def search_texts(texts: pa.Array, wanted: Phrases, earlier: pa.Array | None = None) -> pa.Array:
    """What ``find_passages`` adds to each text; ``earlier``: its result for other phrases, to merge with."""
    parts, row = [], 0
    shortest = int((wanted.rows > 0).sum(1).min(initial=1 << 30))
    lengths = (wanted.rows > 0).sum(1)
    for piece in text_slices(texts, SHARD_BYTES):
        split = split_words(piece)
        n, text = len(piece.offsets) - 1, split.text_of
        symbols, places = _runs(find(wanted.words, split.hashes), text, shortest) if len(text) else (np.zeros(0, int),) * 2
        edge = np.zeros(len(text) + 1, np.int64)
        pairs = np.zeros((0, 2), np.int64)
        if len(symbols):
            index = FmIndex(symbols)
            phrase, position = index.locate(*index.search(wanted.rows))
            start = places[position]
            np.add.at(edge, start, 1)
            np.add.at(edge, start + lengths[phrase], -1)
            seen = np.unique(np.stack([text[start], phrase], 1), axis=0)
            many = np.diff(wanted.first)[seen[:, 1]]
            at = np.arange(int(many.sum())) - np.repeat(np.cumsum(many) - many, many) + np.repeat(wanted.first[seen[:, 1]], many)
            pairs = np.unique(np.stack([np.repeat(seen[:, 0], many), wanted.of_item[at]], 1), axis=0)
        names = [wanted.items[pairs[a:b, 1]].tolist() for a, b in zip(*(np.searchsorted(pairs[:, 0], np.arange(n) + k) for k in (0, 1)))]
        if earlier is not None:
            for i, old in enumerate(earlier.slice(row, n).to_pylist()):
                names[i] = [*old["items"], *names[i]]
                for span in old["word_spans"]:
                    edge[split.first[i] + span["start"]] += 1
                    edge[split.first[i] + span["stop"]] -= 1
        hit = np.cumsum(edge[:-1]) > 0
        apart = np.concatenate([[True], text[1:] != text[:-1]]) if len(text) else hit
        start = np.flatnonzero(hit & (apart | ~np.concatenate([[False], hit[:-1]])[: len(hit)]))
        stop = np.flatnonzero(hit & np.concatenate([apart[1:] | ~hit[1:], [True]])[: len(hit)]) + 1
        first = np.searchsorted(start, split.first)
        base, zero = np.repeat(split.first[:-1], np.diff(first)), np.repeat(piece.offsets[:-1], np.diff(first))
        total = np.concatenate([[0], np.cumsum(hit)])
        parts.append(pa.StructArray.from_arrays(
            [
                pa.array(split.counts, pa.int64()), pa.array(total[split.first[1:]] - total[split.first[:-1]], pa.int64()),
                pa.array(names, pa.list_(pa.string())), _spans(first, start - base, stop - base),
                _spans(first, split.starts[start] - zero, split.ends[stop - 1] - zero),
            ],
            [f.name for f in FOUND],
        ))
        row += n
    return pa.concat_arrays(parts)


def _searcher(wanted: Phrases):
    @text_function(FOUND)
    def search(texts: pa.Array) -> pa.Array:
        return search_texts(texts, wanted)

    return search


def _merging_searcher(wanted: Phrases):
    @text_function(FOUND)
    def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        return search_texts(texts, wanted, earlier)

    return search


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = WINDOW_WORDS, out: str = "found") -> DataFrame:
    """``docs`` with a column ``out``: the benchmark passages that each text holds.

    Words are runs of letters, digits and characters beyond ASCII, A-Z in lower
    case. A passage is any ``window`` consecutive words of a benchmark text, or all
    words of a shorter one. ``out`` has n_words, n_hit (words inside passages),
    items (ids, as text, of the benchmark texts that have them), and the merged
    passages as word_spans and byte_spans [start, stop). Null texts have no words;
    benchmark rows without an id count as hits but are not in items. Repeated
    rows are treated alike. No row is shuffled.
    """
    tests = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text")).where("text is not null").distinct()
    total = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    for k in range(blocks):
        block = (tests if blocks == 1 else tests.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k)).toArrow()
        wanted = phrases(block["item"].to_pylist(), block["text"].to_pylist(), window)
        docs = docs.withColumn(out, _searcher(wanted)(text) if k == 0 else _merging_searcher(wanted)(text, out))
    return docs


def without_spans(text: str | Column, spans: str | Column) -> Column:
    """The text without the given byte spans; null texts stay null."""
    raw = (F.col(text) if isinstance(text, str) else text).cast("binary")
    spans = F.col(spans) if isinstance(spans, str) else spans
    starts = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["stop"]))
    stops = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.octet_length(raw)))
    kept = F.zip_with(starts, stops, lambda a, b: F.substring(raw, a + 1, b - a).cast("string"))
    return F.when(raw.isNotNull(), F.array_join(kept, ""))
