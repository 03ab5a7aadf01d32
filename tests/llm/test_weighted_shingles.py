"""Slots of weighted shingles estimate the probability Jaccard similarity."""

import random

import numpy as np
import pyarrow as pa

from orderlake.llm import near_duplicates as nd
from orderlake.llm.words import split_words, text_slices


def slots_and_weights(text):
    """The text's slots, and the arrival rate of each of its distinct shingles."""
    words = split_words(next(text_slices(pa.array([text]))))
    hashes, first = nd.shingle_hashes(words)
    owner, shingle, _ = nd.distinct_shingles(nd.with_weights(hashes, first, words), first)
    rate = 1 + nd.FASTER / 15 * (shingle >> np.uint64(44)).astype(float)
    return nd.first_arrivals(owner, shingle, 1)[0], dict(zip(shingle.tolist(), rate.tolist()))


def test_equal_slots_estimate_weighted_similarity():
    rng = random.Random(7)
    short, long = [f"s{i}" for i in range(900)], [f"longestword{i}" for i in range(900)]
    errors = []
    for _ in range(150):
        shared = [rng.choice(short) for _ in range(150)]
        a, b = (" ".join(shared + [rng.choice(long) for _ in range(30)]) for _ in "ab")
        (x, p), (y, q) = slots_and_weights(a), slots_and_weights(b)
        both = sum(p[s] for s in p.keys() & q.keys()) / sum((p | q).values())
        plain = len(p.keys() & q.keys()) / len(p.keys() | q.keys())
        assert plain / (plain + (1 - plain) * (1 + nd.FASTER)) <= both < plain
        errors.append((x == y).mean() - both)
    assert abs(np.mean(errors)) < 0.015 and np.std(errors) < 0.07
    assert 1 < min(p.values()) < 1.15 and max(p.values()) == 1 + nd.FASTER
