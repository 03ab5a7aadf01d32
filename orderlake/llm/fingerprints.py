"""Fingerprints of texts from closed syncmers, with Spark's own functions only.

A text is read as pieces: words cut after every fourth character. Of all runs of five
pieces, those count whose least inner pair of pieces is the first or the last one. Whether
a run counts depends on nothing around it, so two texts agree on the runs of each
passage that they share, wherever it stands. These runs are the text's anchors.

A fingerprint holds the hashes of at most SIZE anchors, the smallest of the whole text, in
the order in which they stand. Two texts are alike as far as they have the same anchors
following each other; phrases that just happen to occur in both say little.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Anchors in a fingerprint.
SIZE = 64
#: Characters beyond the space, in runs of up to four. Scripts without spaces (Thai, Japanese, Chinese) give a piece
#: for each character, so an insertion moves no other piece.
PIECE = r"[\x21-\u0DFF\u0E80-\u303F\uA000-\uFFFF\x{10000}-\x{10FFFF}]{1,4}|[\u0E00-\u0E7F\u3040-\u9FFF]"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _smallest(numbers: Column) -> Column:
    """The greatest of the SIZE smallest numbers; null where there are fewer."""
    return F.get(F.sort_array(numbers), F.lit(SIZE - 1))


def _up_to(numbers: Column, bound: Column) -> Column:
    return F.filter(numbers, lambda x: bound.isNull() | (x <= bound))


def _anchors(pairs: Column) -> Column:
    """Hashes of the runs that count. Pairs i to i + 3 are those of the five pieces from i."""

    def anchor(first: Column, i: Column) -> Column:
        second, third, last = F.get(pairs, i + 1), F.get(pairs, i + 2), F.get(pairs, i + 3)
        return F.when(F.least(first, last) <= F.least(second, third), F.when(last.isNotNull(), F.hash(first, third, last)))

    return F.array_distinct(F.array_compact(F.transform(pairs, anchor)))


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a text, an array of whole numbers.

    It covers the whole text, however long. Equal texts have equal fingerprints. A null, and a text of white space only,
    has no anchors; any other text has at least one, as its ends count as pieces.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    pieces = F.transform(F.regexp_extract_all(text, F.lit(PIECE), F.lit(0)), lambda p: F.xxhash64(p))

    def pairs(p: Column) -> Column:
        return F.transform(F.slice(p, 1, F.size(p) - 1), lambda x, i: F.xxhash64(x, F.get(p, i + 1)))

    def of_pieces(p: Column) -> Column:
        ends = F.array_repeat(F.lit(0).cast("long"), 4)
        found = _let(_let(F.concat(ends, p, ends), pairs), _anchors)
        smallest = _let(found, lambda a: _let(_smallest(a), lambda bound: _up_to(a, bound)))
        return F.when(F.size(p) > 0, smallest).otherwise(F.array().cast("array<int>"))

    return _let(pieces, of_pieces)


def likeness(one: Column | str, other: Column | str) -> Column:
    """How much of two texts is the same, from 0 to 1, by their fingerprints.

    It estimates the share of their anchors that both have and that follow the same anchor in both.
    Two texts without anchors are alike (1); a null fingerprint gives null.
    """
    one, other = (F.col(x) if isinstance(x, str) else x for x in (one, other))

    def followed(a: Column) -> Column:
        return F.transform(a, lambda x, i: F.xxhash64(x, F.get(a, i + 1)))

    def compare(both: Column) -> Column:
        a, b = both["a"], both["b"]
        # Each common anchor with the next common one; the last has none, so it agrees where it is last in both.
        common = F.size(F.array_intersect(_let(F.array_intersect(a, b), followed), _let(F.array_intersect(b, a), followed)))
        return F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(2.0 * common / F.greatest(F.size(a) + F.size(b), F.lit(1)))

    def fair(bound: Column) -> Column:
        # Beyond the SIZE smallest of both together, one of them may have left anchors out.
        return _let(F.struct(_up_to(one, bound).alias("a"), _up_to(other, bound).alias("b")), compare)

    return _let(_smallest(F.array_union(one, other)), fair)


def as_text(numbers: Column | str) -> Column:
    """A fingerprint as text: eight hexadecimal digits for each anchor."""
    numbers = F.col(numbers) if isinstance(numbers, str) else numbers
    return F.array_join(F.transform(numbers, lambda x: F.lpad(F.hex(x.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")
