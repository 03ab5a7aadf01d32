"""Words of whole Arrow text columns as NumPy arrays.

Texts are read in slices of a few megabytes, so memory does not grow with the
number of rows in a batch; one text is never cut. A word is known by a 64-bit
hash of its bytes, equal on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19

_BYTES = np.arange(256)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
AS_IS = _BYTES.astype(np.uint8)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_LETTER = (_BYTES >= 97) & (_BYTES <= 122)
#: Bytes of words made of ASCII letters, digits and all characters beyond ASCII.
LETTERS_DIGITS = (_DIGIT | _LETTER | (_BYTES >= 128))[LOWER]
#: Bytes of words divided by ASCII white space only.
NOT_SPACE = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))

_WEIGHTS = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 1 << 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class TextSlice(NamedTuple):
    """Consecutive texts: their UTF-8 bytes end to end, and len + 1 offsets."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a slice in order. Text i has the words first[i] to first[i + 1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """The column in slices of about ``limit`` bytes; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield TextSlice(data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
        at = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of unsigned 64-bit values (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """One hash for each run of values; the runs lie end to end.

    ``values`` are small whole numbers, such as bytes or code points.
    """
    if not len(lengths):
        return np.zeros(0, np.uint64)
    begins = np.cumsum(lengths) - lengths
    inside = np.arange(len(values)) - np.repeat(begins, lengths)
    weights = _WEIGHTS[inside & 0xFFFF]
    if int(lengths.max()) > len(_WEIGHTS):
        far = np.flatnonzero(inside > 0xFFFF)
        weights[far] = mix(weights[far] + (inside[far] >> 16).astype(np.uint64)) | np.uint64(1)
    weights *= values.astype(np.uint64) + np.uint64(1)
    return mix(np.add.reduceat(weights, begins) + lengths.astype(np.uint64))


def split_words(texts: TextSlice, of: np.ndarray = LETTERS_DIGITS, fold: np.ndarray = LOWER) -> Words:
    """Longest runs of the bytes marked in ``of``; ``fold`` maps bytes before hashing."""
    data, offsets = texts
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = of[data]
    ahead, behind = inside[2:].copy(), inside[:-2].copy()
    full = offsets[1:] > offsets[:-1]
    behind[offsets[:-1][full]] = False
    ahead[offsets[1:][full] - 1] = False
    starts = np.flatnonzero(inside[1:-1] & ~behind)
    ends = np.flatnonzero(inside[1:-1] & ~ahead) + 1
    return Words(run_hashes(fold[data[inside[1:-1]]], ends - starts), starts, ends, np.searchsorted(starts, offsets))


def find(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Index of each hash in the sorted array ``known``, or -1."""
    if not len(known):
        return np.full(len(hashes), -1)
    at = np.searchsorted(known, hashes)
    at[at == len(known)] = 0
    return np.where(known[at] == hashes, at, -1)


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values[first[i]:first[i + 1]]`` for each i, along the first axis."""
    total = np.zeros((len(values) + 1, *values.shape[1:]), np.result_type(values.dtype, np.int64))
    np.cumsum(values, axis=0, out=total[1:])
    return total[first[1:]] - total[first[:-1]]
