"""Fingerprints against a plain version, and likeness against texts with known common parts."""

import random
import re
import struct

import xxhash
from pyspark.sql import functions as F

from orderlake.llm import fingerprints as P
from tests.llm.odd_rows import make_text, odd_documents

NAMES = [a + b for a in ("ba", "ko", "lé", "mi", "tu", "zz") for b in ("r", "nalto", "sto", "ß", "gerim")]


def xx(*numbers):
    seed = 42
    for x in numbers:
        seed = xxhash.xxh64_intdigest(struct.pack("<q", x), seed)
    return seed - (1 << 64) if seed >> 63 else seed


def murmur(*numbers):
    """Murmur3 (32 bits) of 64-bit numbers, each seeding the next."""
    turn = lambda x, r: (x << r | x >> 32 - r) & 0xFFFFFFFF
    seed = 42
    for x in numbers:
        for half in struct.unpack("<II", struct.pack("<q", x)):
            seed ^= turn(half * 0xCC9E2D51 & 0xFFFFFFFF, 15) * 0x1B873593 & 0xFFFFFFFF
            seed = turn(seed, 13) * 5 + 0xE6546B64 & 0xFFFFFFFF
        seed ^= 8
        for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
            seed = (seed ^ seed >> shift) * factor & 0xFFFFFFFF
        seed ^= seed >> 16
    return seed - (1 << 32) if seed >> 31 else seed


def plain(text):
    pieces = re.findall(r"[\x21-෿຀-〿ꀀ-\U0010FFFF]{1,4}|[฀-๿぀-鿿]", text or "")
    if not pieces:
        return []
    hashes = [0] * 4 + [struct.unpack("<q", struct.pack("<Q", xxhash.xxh64_intdigest(p.encode(), 42)))[0] for p in pieces] + [0] * 4
    pairs = [xx(a, b) for a, b in zip(hashes, hashes[1:])]
    anchors = []
    for a, b, c, d in zip(pairs, pairs[1:], pairs[2:], pairs[3:]):
        if min(a, b, c, d) in (a, d) and murmur(a, c, d) not in anchors:
            anchors.append(murmur(a, c, d))
    least = sorted(anchors)[: P.SIZE]
    return [x for x in anchors if x in least]


def test_fingerprints_against_plain_version(spark):
    docs = odd_documents(spark).where("n_chars is null or length(text) < 10000 or text is null")
    rows = docs.select("text", P.fingerprint("text").alias("f")).collect()
    assert all(r.f == plain(r.text) for r in rows)
    every = odd_documents(spark).select("text", P.fingerprint("text").alias("f"), P.as_text(P.fingerprint("text")).alias("t")).collect()
    assert all(len(r.f) <= P.SIZE and len(r.t) == 8 * len(r.f) and bool(r.f) == bool((r.text or "").strip()) for r in every)
    assert docs.where("false").select(P.fingerprint("text")).collect() == []


def test_likeness_is_the_common_share(spark):
    rng = random.Random(8)
    rows = []
    for i in range(120):
        a, b, c = (make_text(rng, 300, NAMES) for _ in range(3))
        rows.append((a, a, f"{b} {c}", f"{c} {a[: len(a) // 2]}", "New words first. " + a))
    names = ["text", "same", "other", "half", "moved"]
    texts = spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names))
    prints = texts.select(*[P.fingerprint(n).alias(n) for n in names])
    mean = prints.select(*[F.avg(P.likeness("text", n)).alias(f"to_{n}") for n in names]).first()
    assert mean.to_text == mean.to_same == 1
    assert mean.to_other < 0.05 and abs(mean.to_half - 0.4) < 0.06 and mean.to_moved > 0.93


def test_likeness_of_texts_without_anchors(spark):
    empty, some, none = F.array().cast("array<int>"), F.array(F.lit(3), F.lit(5)), F.lit(None).cast("array<int>")
    found = spark.range(1).select(P.likeness(empty, empty), P.likeness(empty, some), P.likeness(some, some), P.likeness(none, some)).first()
    assert tuple(found) == (1, 0, 1, None)
