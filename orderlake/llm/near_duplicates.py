"""Near-duplicate documents by ProbMinHash.

Every text becomes its set of distinct five-word shingles. A shingle is a Poisson
process whose arrivals fall into random slots; a slot keeps the shingle that arrives
first, and a text is done once the next arrival of every shingle comes after its
fullest slots. Shingles of long words say more about a text than those of "of" and "the",
so they arrive up to a quarter faster. The share of equal slots estimates the probability
Jaccard similarity of two weighted sets; it is at least 0.76 for sets that have 0.8 of
their shingles in common, whatever the weights.

Four slots make a band, and texts that share a band can be near-duplicates. Each first
meets its bucket's most central members, those that share the largest buckets over all
bands. Pairs whose estimate is high enough are verified on their whole shingle sets,
and verified pairs are joined into classes. That joins most of a group of thousands of
variants without comparing all with all. Where a large bucket still holds several
classes, their members are compared across classes; pairs that can't be similar enough,
as they share none of their rarest shingles, are never made.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.llm.batches import text_function
from orderlake.llm.components import connected_components
from orderlake.llm.words import Words, mix, split_words, text_slices
from orderlake.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_SLOTS = 20, 4
SLOTS = BANDS * BAND_SLOTS
#: Texts of a bucket that all its members are compared with first.
CENTRES = 8
#: A pair this far below the wanted similarity by its slots isn't verified; a link has a chance below 1 in 10**8 of that.
SLACK = 0.34
#: How much faster than the slowest the shingles of the longest words arrive, and the bytes a shingle then has.
FASTER, LONG_SHINGLE = 0.25, 45

_STEP = np.uint64(0x9E3779B97F4A7C15)
_TAG = np.uint64(0xFFFFFFFF)


def shingle_hashes(words: Words, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and where each text's begin.

    A text of fewer words, but not none, has one shingle: all its words.
    """
    counts = words.counts
    shingles = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(shingles)])
    at = np.arange(first[-1]) - np.repeat(first[:-1], shingles) + np.repeat(words.first[:-1], shingles)
    stop = np.repeat(words.first[1:], shingles)
    padded = np.append(words.hashes, np.zeros(width, np.uint64))
    total = np.zeros(len(at), np.uint64)
    for k in range(width):
        total = mix(total + np.where(at + k < stop, padded[at + k], np.uint64(k)))
    return total, first


def with_weights(hashes: np.ndarray, first: np.ndarray, words: Words, width: int = SHINGLE_WORDS) -> np.ndarray:
    """The shingles' hashes with their weight, 0 to 15 by the length of their words, as the first four bits."""
    sizes = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
    start = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], np.diff(first))
    stop = np.minimum(start + width, np.repeat(words.first[1:], np.diff(first)))
    weight = np.minimum((sizes[stop] - sizes[start]) * 15 // LONG_SHINGLE, 15).astype(np.uint64)
    return (hashes >> np.uint64(4)) | (weight << np.uint64(60))


def distinct_shingles(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, shingle, occurrences) of each text's distinct shingles, by text."""
    texts = len(first) - 1
    bits = np.uint64(max(1, texts.bit_length()))
    rest = np.uint64(64) - bits
    keys = np.sort((np.repeat(np.arange(texts, dtype=np.uint64), np.diff(first)) << rest) | (hashes >> bits))
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
    return (keys[new] >> rest).astype(np.int64), keys[new] << bits >> np.uint64(16), np.diff(np.append(new, len(keys)))


def first_arrivals(text: np.ndarray, shingle: np.ndarray, texts: int) -> np.ndarray:
    """Slots of each text: the 32-bit tag of the shingle that arrives first.

    ``shingle`` has 48 bits, of which the first four are its weight.
    """
    rate = 1 + FASTER / 15 * (shingle >> np.uint64(44)).astype(np.float64)
    state = mix(shingle)
    tag = state & _TAG
    time = np.zeros(len(text))
    best = np.full(texts * SLOTS, np.uint64(2**64 - 1))
    while len(text):
        state = mix(state + _STEP)
        time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / rate
        slot = (mix(state ^ _STEP) % np.uint64(SLOTS)).astype(np.int64)
        arrival = (time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | tag
        np.minimum.at(best, text * SLOTS + slot, arrival)
        more = arrival < best.reshape(texts, SLOTS).max(1)[text]
        text, state, tag, time, rate = text[more], state[more], tag[more], time[more], rate[more]
    return (best & _TAG).astype(np.uint32).reshape(texts, SLOTS)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.view(np.int64)))


@text_function(T.StructType().add("content", T.LongType()).add("slots", T.BinaryType()).add("bands", T.ArrayType(T.LongType())))
def sketch(texts: pa.Array) -> pa.Array:
    """The text's words as one hash, its slots, and one hash for each band (none without words)."""
    parts = []
    for piece in text_slices(texts):
        words = split_words(piece)
        hashes, first = shingle_hashes(words)
        text, shingle, _ = distinct_shingles(with_weights(hashes, first, words), first)
        n = len(first) - 1
        slots = first_arrivals(text, shingle, n)
        some = np.diff(first) > 0
        content = np.zeros(n, np.uint64)
        weights = mix(words.hashes + (np.arange(len(words.hashes)) - np.repeat(words.first[:-1], words.counts)).astype(np.uint64) * _STEP)
        content[some] = mix(np.add.reduceat(weights, words.first[:-1][some]) if some.any() else weights)
        bands = np.full((n, BANDS), 0, np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for k in range(BAND_SLOTS):
            bands = mix(bands + slots.reshape(n, BANDS, BAND_SLOTS)[:, :, k] * _STEP)
        parts.append(pa.StructArray.from_arrays(
            [pa.array(content.view(np.int64), mask=~some), pa.array([x.tobytes() for x in slots], pa.binary()), _lists(bands[some].ravel(), some * BANDS)],
            ["content", "slots", "bands"],
        ))
    return pa.concat_arrays(parts)


@text_function(T.ArrayType(T.LongType()))
def shingle_set(texts: pa.Array) -> pa.Array:
    """The text's distinct shingles as hashes."""
    parts = []
    for piece in text_slices(texts):
        text, shingle, _ = distinct_shingles(*shingle_hashes(split_words(piece)))
        parts.append(_lists(mix(shingle), np.bincount(text, minlength=len(piece.offsets) - 1)))
    return pa.concat_arrays(parts)


@text_function(T.DoubleType())
def equal_slots(a: pa.Array, b: pa.Array) -> pa.Array:
    """Share of equal slots: the estimated Jaccard similarity."""
    x, y = (np.frombuffer(b"".join(v.to_pylist()), np.uint32).reshape(-1, SLOTS) for v in (a, b))
    return pa.array((x == y).mean(1))


def shared_buckets(sketches: DataFrame) -> DataFrame:
    """(bucket, content, members) of all buckets with more than one content.

    ``sketches`` has content and bands; rows of the same content count once.
    """
    rows = sketches.select("content", F.explode("bands").alias("bucket")).distinct()
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    return rows.join(sizes, "bucket")


def central_pairs(buckets: DataFrame) -> DataFrame:
    """Pairs (a < b) of each bucket's members with its most central ones: all its pairs, unless it is large."""
    central = buckets.groupBy("content").agg(F.sum(F.log("members")).alias("central"))
    rank = F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc("central"), "content"))
    centres = buckets.join(central, "content").withColumn("rank", rank).where(F.col("rank") <= CENTRES)
    centres = centres.groupBy("bucket").agg(F.collect_list("content").alias("centres"))
    # A text meets the same centres in many buckets, so they are gathered before they become rows.
    met = buckets.join(centres, "bucket").groupBy("content").agg(F.array_distinct(F.flatten(F.collect_list("centres"))).alias("centres"))
    pairs = met.select("content", F.explode("centres").alias("centre")).where("content != centre")
    return pairs.select(F.least("content", "centre").alias("a"), F.greatest("content", "centre").alias("b")).distinct()


def divided_members(buckets: DataFrame, classes: DataFrame) -> DataFrame:
    """(content, class) of the members of large buckets that hold more than one class."""
    large = buckets.where(F.col("members") > CENTRES + 1).join(classes, "content", "left")
    large = large.select("bucket", "content", F.coalesce("class", "content").alias("class"))
    divided = large.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low != high")
    return large.join(divided, "bucket").select("content", "class").distinct()


def possible_pairs(sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of contents of different classes, without those whose shingles rule out ``similarity``.

    ``sets`` has content, class and shingles. With all shingles in one order, two similar
    sets share one among the first of both, and enough can follow it in both. The order
    begins with shingles that only one class has, then come rare ones, so few pairs remain.
    """
    rows = sets.select("content", "class", F.explode("shingles").alias("shingle"))
    held = rows.groupBy("shingle").agg((F.min("class") != F.max("class")).alias("mixed"), F.count("*").alias("holders"))
    ordered = rows.join(held, "shingle").groupBy("content", "class").agg(F.sort_array(F.collect_list(F.struct("mixed", "holders", "shingle"))).alias("all"))
    size = F.size("all")
    # Rounding may only make the beginning longer.
    first = F.slice("all", F.lit(1), (size - F.ceil(size * similarity - 1e-6) + 1).cast("int"))
    begins = ordered.select("content", "class", size.alias("size"), F.posexplode(first).alias("place", "s")).where("s.mixed")
    begins = begins.select(F.col("s.shingle").alias("shingle"), "content", "class", "size", (F.col("size") - F.col("place")).alias("left")).checkpoint()
    a, b = begins.alias("a"), begins.alias("b")
    needed = (F.col("a.size") + F.col("b.size")) * (similarity / (1 + similarity)) - 1e-6
    fits = (F.col("a.class") < F.col("b.class")) & (F.least("a.left", "b.left") >= needed)
    return a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & fits).select(F.col("a.content").alias("a"), F.col("b.content").alias("b")).distinct()


def similar_pairs(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Those of ``pairs`` (a, b) whose shingles in ``sets`` (id, shingles) are similar enough."""
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    both = pairs.join(sets.toDF("a", "shingles_a"), "a").join(sets.toDF("b", "shingles_b"), "b")
    return both.where(common >= similarity * (F.size("shingles_a") + F.size("shingles_b") - common)).select("a", "b")


def near_duplicate_classes(docs: DataFrame, text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """Classes of near-duplicate texts: one row (text_hash, class) for each distinct text with words.

    ``text_hash`` is ``xxhash64`` of the text, ``class`` a number that all texts
    of a class share. Two texts are linked if at least ``similarity`` of their
    distinct five-word shingles, in lower case and without punctuation, are
    common to both; a class holds all texts that links connect. A link of 0.8 shares
    no band, and is missed, with a chance of 3 in 10,000 at most.
    Texts without a word, and nulls, are in no class. Repeated rows count once.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(text).alias("text"), F.xxhash64(F.col(text)).alias("text_hash"))
    known = texts.select("text_hash", sketch("text").alias("s")).select("text_hash", "s.*").where("content is not null").checkpoint()
    buckets = shared_buckets(known).checkpoint()
    pairs = central_pairs(buckets).checkpoint()
    one = known.join(buckets.select("content").distinct(), "content").groupBy("content").agg(F.min(F.struct("text_hash", "slots")).alias("one"))
    one = one.select("content", "one.*").checkpoint()

    def shingles_of(contents: DataFrame) -> DataFrame:
        wanted = contents.join(one.select("content", "text_hash"), "content")
        return texts.join(wanted, "text_hash").dropDuplicates(["text_hash"]).select(*contents.columns, shingle_set("text").alias("shingles"))

    side = lambda n: one.select(F.col("content").alias(n), F.col("slots").alias(f"slots_{n}"))
    near = pairs.join(side("a"), "a").join(side("b"), "b").where(equal_slots("slots_a", "slots_b") >= similarity - SLACK).select("a", "b").checkpoint()
    paired = near.select(F.explode(F.array("a", "b")).alias("content")).distinct()
    classes = connected_components(similar_pairs(near, shingles_of(paired), similarity)).toDF("content", "class").checkpoint()

    divided = shingles_of(divided_members(buckets, classes)).checkpoint()
    found = known.select("text_hash", "content").distinct().join(classes, "content", "left")
    found = found.select("text_hash", F.coalesce("class", "content").alias("class"))
    if divided.isEmpty():
        return found
    links = similar_pairs(possible_pairs(divided, similarity), divided.select("content", "shingles"), similarity)
    label = lambda n: divided.select(F.col("content").alias(n), F.col("class").alias(f"class_{n}"))
    joined = connected_components(links.join(label("a"), "a").join(label("b"), "b").select("class_a", "class_b")).toDF("class", "whole")
    return found.join(joined, "class", "left").select("text_hash", F.coalesce("whole", "class").alias("class"))


def with_class_ids(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, class_id) of every row: class_id is the smallest id in its class.

    A text without words, or a null, is a class of its own.
    """
    ids = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(text)).alias("text_hash"))
    classed = ids.join(near_duplicate_classes(docs, text), "text_hash", "left")
    smallest = classed.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("smallest"))
    return classed.join(smallest, "class", "left").select("doc_id", F.coalesce("smallest", "doc_id").alias("class_id"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each class, the one with the smallest id.

    Rows without words or text all stay. Columns are unchanged.
    """
    classes = near_duplicate_classes(docs, text).checkpoint()
    ids = docs.select(F.col(doc_id).alias("id"), F.xxhash64(F.col(text)).alias("text_hash"))
    first = F.min(F.struct(F.col("id").isNull().alias("last"), "id", "text_hash"))
    # A row with this id and text; of classes with one row nothing goes.
    rows = ids.join(classes, "text_hash").groupBy("class", "text_hash", "id").agg(F.count("*").alias("repeats"))
    grouped = rows.groupBy("class").agg(first.alias("kept"), F.sum("repeats").alias("rows"), F.max("repeats").alias("repeats")).where("rows > 1")
    lost = classes.join(grouped, "class").select("text_hash", "kept", "repeats").checkpoint()
    names = {c: f"c{i}" for i, c in enumerate(docs.columns)}
    known = docs.toDF(*names.values()).withColumn("text_hash", F.xxhash64(names[text])).join(lost, "text_hash", "left")
    best = (F.col("text_hash") == F.col("kept.text_hash")) & F.col(names[doc_id]).eqNullSafe(F.col("kept.id"))
    back = [F.col(new).alias(old) for old, new in names.items()]
    if lost.where("repeats > 1").isEmpty():
        return known.where(F.col("kept").isNull() | best).select(*back)
    # Rows repeated with their id can't be told apart: one of them is picked.
    single = known.where(F.col("kept").isNull() | (best & (F.col("repeats") == 1)))
    return single.select(*back).union(known.where(best & (F.col("repeats") > 1)).dropDuplicates(["text_hash"]).select(*back))
