"""Toxicity scores by a small convolutional network over words.

A word's vector is the sum of two hashed ones: its own, and that of its beginning,
which also serves forms never seen before. Filters of one, two and three words slide
over the text, and of each filter only its highest answer counts, so a single passage
can decide. All labelled texts train it, in slices that each fit a task: a first slice
gives a network from which every slice goes on by its own texts, and the mean of their
networks is the result. Words and beginnings in few of the texts share one vector, so it
can't learn texts by their rare words. As the network is not equally sure in all
languages, each has its own threshold, found on labelled texts kept out of training;
scores are shifted so that it lies at the same value for all. The language is told from the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.llm.batches import bound_batches, text_function
from orderlake.llm import language
from orderlake.llm.words import LOWER, TextSlice, find, run_hashes, split_words, text_slices

#: About so many texts, and bytes of text, are one slice.
SLICE_TEXTS, SLICE_BYTES = 8000, 32 << 20
#: A word with a vector of its own is in so many texts, and in one of so many.
MIN_TEXTS, MOST_TEXTS = 4, 1500
STEM_BYTES = 5
WIDTHS, FILTERS, SIZE = (1, 2, 3), 8, 12
STEPS, BATCH, RATE, DECAY = 2500, 32, 0.01, 1e-4
#: At least this part of each batch is toxic.
TOXIC_SHARE = 1 / 3
#: Steps and rate of the slices that go on from the first network, as parts of its own.
LATER_STEPS, LATER_RATE = 0.25, 0.3
#: Bits that mark documents with a label: so many for each label, and so many in all at most.
LABEL_BITS, MOST_BITS = 16, 1 << 26
#: Parameters are added up as whole multiples of this, so that their order doesn't matter.
UNIT = 2.0**-32
#: One text in so many finds the thresholds instead of training; a language needs so many toxic ones for its own.
CALIBRATION, MIN_TOXIC = 5, 8
#: Score from which a text counts as toxic.
THRESHOLD = 0.3


class Network(NamedTuple):
    """Vectors of known words and stems (row 0: all unknown), filters by width, and the output layer."""

    words: np.ndarray
    stems: np.ndarray
    vectors: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    base: np.ndarray

    def numbers(self, hashes: np.ndarray, stems: np.ndarray) -> np.ndarray:
        """Rows of ``vectors`` for each word: (words, 2)."""
        stem = find(self.stems, stems)
        return np.stack([find(self.words, hashes) + 1, np.where(stem < 0, 0, stem + 1 + len(self.words))], 1)


class Classifier(NamedTuple):
    network: Network
    languages: language.Model
    #: What is added to the log odds in each language.
    shifts: np.ndarray


def _hashed_words(piece: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of words and of their first bytes, and where each text's words begin."""
    words = split_words(piece)
    many = np.minimum(words.ends - words.starts, STEM_BYTES)
    at = np.arange(int(many.sum())) - np.repeat(np.cumsum(many) - many, many) + np.repeat(words.starts, many)
    return words.hashes, run_hashes(LOWER[piece.data[at]], many), words.first


def _count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(stem, hash, texts): in how many texts of each batch a word, or a stem, is."""
    for batch in batches:
        for piece in text_slices(batch.column("text")):
            words, stems, first = _hashed_words(piece)
            text = np.repeat(np.arange(len(first) - 1), np.diff(first))
            for stem, hashes in enumerate((words, stems)):
                values, which = np.unique(hashes, return_inverse=True)
                texts = np.bincount(np.unique(which * len(first) + text) // len(first), minlength=len(values))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), stem, np.int32)), pa.array(values.view(np.int64)), pa.array(texts)], ["stem", "hash", "texts"])


def _untrained(words: np.ndarray, stems: np.ndarray) -> Network:
    rng = np.random.default_rng(0)
    make = lambda *shape, scale=0.3: rng.normal(0, scale, shape)
    outputs = FILTERS * len(WIDTHS)
    return Network(words, stems, make(1 + len(words) + len(stems), SIZE, scale=0.1), [make(w, SIZE, FILTERS) for w in WIDTHS], np.zeros(outputs), make(outputs), np.array([-2.0]))


def _parts(net: Network) -> list[np.ndarray]:
    return [net.vectors, *net.filters, net.bias, net.weights, net.base]


def _packed(net: Network) -> np.ndarray:
    """All parameters in rows of SIZE, the vectors first."""
    rest = np.concatenate([p.ravel() for p in _parts(net)[1:]])
    return np.concatenate([net.vectors, np.pad(rest, (0, -len(rest) % SIZE)).reshape(-1, SIZE)])


def _unpacked(net: Network, rows: np.ndarray) -> Network:
    """A network like ``net`` with the parameters of ``_packed`` rows."""
    values, at, parts = rows.ravel(), 0, []
    for p in _parts(net):
        parts.append(values[at : at + p.size].reshape(p.shape).copy())
        at += p.size
    return Network(net.words, net.stems, parts[0], parts[1:-3], *parts[-3:])


def batches_of(labels: np.ndarray, steps: int, rng: np.random.Generator) -> np.ndarray:
    """Numbers of the texts in each batch, at least ``steps`` batches: every text has its turn, toxic ones more often if they are few."""
    kinds = [np.flatnonzero(labels == kind) for kind in (0, 1)]
    toxic = round(BATCH * max(TOXIC_SHARE, len(kinds[1]) / len(labels))) if len(kinds[1]) else 0
    sizes = [BATCH - toxic, toxic] if len(kinds[0]) else [0, BATCH]
    sizes = [max(1, size) if len(kind) else 0 for kind, size in zip(kinds, sizes)]
    steps = max([steps] + [-(-len(kind) // size) for kind, size in zip(kinds, sizes) if size])
    turns = []
    for kind, size in zip(kinds, sizes):
        if size:
            rounds = -(-steps * size // len(kind))
            turns.append(np.concatenate([rng.permutation(kind) for _ in range(rounds)])[: steps * size].reshape(steps, size))
    return np.concatenate(turns, 1)


def train(net: Network, texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, steps: int, rate: float, seed: int = 0) -> np.ndarray:
    """Trains ``net`` in place on texts given as (word hashes, stem hashes), by Adam on the log loss.

    Returns which of its vectors changed.
    """
    numbers = [net.numbers(*t).astype(np.int32) if len(t[0]) else np.zeros((1, 2), np.int32) for t in texts]
    parts, changed = _parts(net), np.zeros(len(net.vectors), bool)
    first, second = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    gap = max(WIDTHS) - 1
    for step, batch in enumerate(batches_of(labels, steps, np.random.default_rng(seed)), 1):
        number = np.concatenate([numbers[i] for i in batch])
        ends = np.cumsum([len(numbers[i]) for i in batch])
        spans = list(zip(np.concatenate([[0], ends[:-1]]), ends))
        vectors = np.concatenate([net.vectors[number[:, 0]] + net.vectors[number[:, 1]], np.zeros((gap, SIZE))])
        # Of each text and filter the highest answer; a filter that begins near the end of a text doesn't see the next one.
        tops, places = [], []
        for taps in net.filters:
            answer = vectors[: len(number)] @ taps[0]
            for j in range(1, len(taps)):
                inside = np.ones(len(number), bool)
                for k in range(1, j + 1):
                    inside[np.maximum(ends - k, 0)] = False
                answer += (vectors[j : len(number) + j] @ taps[j]) * inside[:, None]
            place = np.array([begin + answer[begin:end].argmax(0) for begin, end in spans])
            places.append(place)
            tops.append(np.take_along_axis(answer, place, 0))
        top = np.concatenate(tops, 1) + net.bias
        active = np.maximum(top, 0)
        error = 1 / (1 + np.exp(-(active @ net.weights + net.base[0]))) - labels[batch]
        back = error[:, None] * net.weights * (top > 0)
        slopes, rows_seen, row_slopes = [], [], []
        for k, (taps, place) in enumerate(zip(net.filters, places)):
            own = back[:, k * FILTERS : (k + 1) * FILTERS]
            slope = np.zeros_like(taps)
            for j in range(len(taps)):
                text, filter_ = np.nonzero(place + j < ends[:, None])
                at, part = place[text, filter_] + j, own[text, filter_][:, None]
                np.add.at(slope[j].T, filter_, vectors[at] * part)
                for side in (0, 1):
                    rows_seen.append(number[at, side])
                    row_slopes.append(taps[j].T[filter_] * part)
            slopes.append(slope)
        slopes += [back.sum(0), error @ active, np.array([error.sum()])]
        # Only the vectors that a filter answered to change.
        seen, which = np.unique(np.concatenate(rows_seen), return_inverse=True)
        moved = np.zeros((len(seen), SIZE))
        np.add.at(moved, which, np.concatenate(row_slopes))
        changed[seen] = True
        for k, (p, slope) in enumerate(zip(parts, [moved, *slopes])):
            at = seen if k == 0 else slice(None)
            slope = slope / len(batch) + DECAY * p[at]
            first[k][at] += 0.1 * (slope - first[k][at])
            second[k][at] += 0.001 * (slope**2 - second[k][at])
            p[at] -= rate * (first[k][at] / (1 - 0.9**step)) / (np.sqrt(second[k][at] / (1 - 0.999**step)) + 1e-8)
    return changed


def log_odds(texts: pa.Array, net: Network) -> np.ndarray:
    """The network's answer for each text, over all of its words."""
    out = []
    gap = max(WIDTHS) - 1
    taps = [[(net.vectors @ taps[j]).astype(np.float32) for j in range(len(taps))] for taps in net.filters]
    for piece in text_slices(texts):
        hashes, stems, first = _hashed_words(piece)
        n, counts = len(first) - 1, np.maximum(np.diff(first), 1)
        begin = np.cumsum(counts + gap) - (counts + gap)
        # Behind each text stands a gap of empty words, so no filter sees two texts; a text without words is one unknown word.
        spaced = np.full((int((counts + gap).sum()) + gap, 2), -1)
        spaced[begin] = 0
        spaced[np.arange(len(hashes)) + np.repeat(begin - first[:-1], np.diff(first))] = net.numbers(hashes, stems)
        real = spaced[:, 0] >= 0
        tops = []
        for filters in taps:
            answer = np.zeros((len(spaced) - gap, FILTERS), np.float32)
            for j, values in enumerate(filters):
                here = slice(j, len(spaced) - gap + j)
                answer += (values[spaced[here, 0]] + values[spaced[here, 1]]) * real[here, None]
            answer[~real[: len(answer)]] = -np.inf
            tops.append(np.maximum.reduceat(answer, begin, axis=0) if n else answer)
        out.append(np.maximum(np.concatenate(tops, 1) + net.bias, 0) @ net.weights + net.base[0])
    return np.concatenate(out) if out else np.zeros(0)


def _threshold(odds: np.ndarray, toxic: np.ndarray, texts: np.ndarray) -> float:
    """Log odds that part toxic from other texts best (by F1), midway between the two next to it.

    ``texts`` of them have the same odds, ``toxic`` of these are toxic. At most twice as many texts as are toxic lie above it.
    """
    order = np.argsort(-odds)
    right, above = np.cumsum(toxic[order]), np.cumsum(texts[order])
    score = 2 * right / (above + toxic.sum())
    at = int(score[: max(1, int((above <= 2 * toxic.sum()).sum()))].argmax())
    return float(odds[order[at : at + 2]].mean())


def _with_labels(texts: DataFrame, marked: DataFrame, labels: int) -> DataFrame:
    """The texts that have a label, and few others.

    The ids' hashes are marked in bitmaps small enough for every task, so that texts without a label are not shuffled.
    """
    block = 1 << 15
    place = F.pmod(F.xxhash64("id"), F.lit(min(MOST_BITS, max(block, LABEL_BITS * labels))))
    marks = marked.select(place.alias("place")).groupBy(F.floor(F.col("place") / block).alias("block")).agg(F.bitmap_construct_agg(F.col("place") % block).alias("bits"))
    byte = F.conv(F.hex(F.expr(f"substring(bits, cast(place % {block} div 8 as int) + 1, 1)")), 16, 10).cast("long")
    here = (F.floor(F.col("place") / block) == F.col("block")) & (F.getbit(byte, (F.col("place") % 8).cast("int")) == 1)
    return texts.withColumn("place", place).join(F.broadcast(marks), here, "left_semi").drop("place")


def _train_slices(texts: DataFrame, marked: DataFrame, net: Network, steps: int, rate: float) -> Network:
    """The mean of the networks that the slices of ``texts`` make of ``net``; a vector's is over the slices that changed it."""
    values = [f"v{i}" for i in range(SIZE)]
    kinds = pa.schema([("row", pa.int32()), *[(v, pa.int64()) for v in values]])

    def one(texts: pa.Table, marked: pa.Table) -> pa.Table:
        if not texts.num_rows or not marked.num_rows:
            return kinds.empty_table()
        number = texts["slice"][0].as_py()
        table = texts.select(["id", "text"]).join(marked.select(["id", "label"]), "id", join_type="inner")
        table = table.group_by(["text", "label"]).aggregate([]).sort_by([("text", "ascending"), ("label", "ascending")])
        if not table.num_rows:
            return kinds.empty_table()
        own, hashed = _unpacked(net, _packed(net)), []
        for piece in text_slices(table["text"]):
            words, stems, first = _hashed_words(piece)
            hashed += [(words[a:b], stems[a:b]) for a, b in zip(first[:-1], first[1:])]
        changed = train(own, hashed, table["label"].to_numpy(), steps, rate, number)
        rows = _packed(own)
        at = np.flatnonzero(np.pad(changed, (0, len(rows) - len(changed)), constant_values=True))
        whole = np.round(rows[at] / UNIT).astype(np.int64)
        return pa.table([pa.array(at.astype(np.int32)), *[pa.array(column) for column in whole.T]], schema=kinds)

    trained = texts.groupBy("slice").cogroup(marked.groupBy("slice")).applyInArrow(one, ", ".join(["row int", *[f"{v} long" for v in values]]))
    means = trained.groupBy("row").agg(*[(F.sum(F.col(v).cast("decimal(20,0)")) / F.count("*")).cast("double").alias(v) for v in values]).toArrow()
    rows = _packed(net)
    rows[means["row"].to_numpy()] = np.stack([means[v].to_numpy() for v in values], 1) * UNIT
    return _unpacked(net, rows)


def learn_toxicity(docs: DataFrame, labels: DataFrame, languages: language.Model, doc_id: str = "doc_id", text: str = "text", label: str = "toxic") -> Classifier:
    """A classifier from all labelled documents: 1 is toxic, 0 is not.

    Leave out of ``labels`` what it must not learn from. Rows without text or label are left
    out, and equal texts of a slice count once. Without labelled texts of both kinds, every
    score is the same.
    """
    marked = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")).where("id is not null and label in (0, 1)")
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where("text is not null")
    texts = _with_labels(texts, marked, marked.count())
    # By its hash a text either trains the network or finds the thresholds, whatever its label.
    held = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION)) == 0
    training, calibration = texts.where(~held), texts.where(held)
    sizes = training.select("id", F.octet_length("text").alias("bytes")).join(marked, "id")
    total = sizes.agg(F.count("*").alias("texts"), F.sum("label").alias("toxic"), F.sum("bytes").alias("bytes")).first()
    if not total.texts or total.toxic in (0, total.texts):
        share = total.toxic / total.texts if total.texts else -0.5
        none = _untrained(np.zeros(0, np.uint64), np.zeros(0, np.uint64))
        one = _unpacked(none, 0 * _packed(none))._replace(base=np.array([2.0 * share - 1]))
        return Classifier(one, languages, np.zeros(len(languages.languages) + 1))
    bound_batches()
    common = training.select("text").mapInArrow(_count_texts, "stem int, hash long, texts long").groupBy("stem", "hash").agg(F.sum("texts").alias("texts"))
    common = common.where(F.col("texts") >= max(MIN_TEXTS, total.texts // MOST_TEXTS)).toArrow()
    hashes, stem = common["hash"].to_numpy().view(np.uint64), common["stem"].to_numpy()
    net = _untrained(np.sort(hashes[stem == 0]), np.sort(hashes[stem == 1]))

    slices = int(max(1, total.texts // SLICE_TEXTS, total.bytes // SLICE_BYTES))
    number = F.pmod(F.xxhash64("id", F.lit("slice")), F.lit(slices)).cast("int").alias("slice")
    training, marks = training.select("*", number), marked.select("*", number)
    net = _train_slices(training.where("slice = 0"), marks.where("slice = 0"), net, STEPS, RATE)
    if slices > 1:
        net = _train_slices(training, marks, net, int(STEPS * LATER_STEPS), RATE * LATER_RATE)

    @text_function(T.StructType().add("language", T.IntegerType()).add("odds", T.DoubleType()))
    def judge(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(_languages(texts, languages).astype(np.int32)), pa.array(np.round(log_odds(texts, net), 2))], ["language", "odds"])

    judged = calibration.select("id", F.xxhash64("text").alias("same"), judge("text").alias("j")).join(marked, "id").select("same", "label", "j.*").distinct()
    judged = judged.groupBy("language", "odds").agg(F.sum("label").alias("toxic"), F.count("*").alias("texts")).toArrow()
    spoken, odds, toxic, texts_ = (judged[c].to_numpy() for c in ("language", "odds", "toxic", "texts"))
    aim = np.log(THRESHOLD / (1 - THRESHOLD))
    shifts = np.full(len(languages.languages) + 1, aim - _threshold(*_by_odds(odds, toxic, texts_)) if toxic.sum() else 0.0)
    for k in range(len(languages.languages)):
        own = spoken == k
        if toxic[own].sum() >= MIN_TOXIC:
            shifts[k] = aim - _threshold(odds[own], toxic[own], texts_[own])
    return Classifier(net, languages, shifts)


def _by_odds(odds: np.ndarray, toxic: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The counts of all languages together."""
    values, which = np.unique(odds, return_inverse=True)
    return values, np.bincount(which, toxic), np.bincount(which, texts)


def _languages(texts: pa.Array, model: language.Model) -> np.ndarray:
    """Number of each text's language; the last number for texts without letters."""
    scores, letters = language.language_scores(texts, model)
    return np.where(letters, scores.argmax(1), len(model.languages)) if scores.size else np.full(len(texts), len(model.languages))


def toxicity_of(model: Classifier):
    """A column function: score of a text from 0 to 1; from THRESHOLD on it counts as toxic.

    Null and empty texts score as a text of one unknown word.
    """

    @text_function(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        odds = log_odds(texts, model.network) + model.shifts[_languages(texts, model.languages)]
        return pa.array(1 / (1 + np.exp(-np.clip(odds, -50, 50))))

    return score
