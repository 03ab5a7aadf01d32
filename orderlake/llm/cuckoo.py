"""Cuckoo filters: compact sets of hashes that allow removal."""

from __future__ import annotations

import numpy as np

from orderlake.llm.words import mix

SLOTS = 4
MOST_MOVES = 200


class CuckooFilter:
    """A set of 64-bit hashes that keeps 16 bits of each.

    What was added is always found; about one in 8,000 other hashes is found too.
    ``table`` has SLOTS fingerprints a bucket, 0 where free. A hash may be added
    several times and is then found until it was removed as often.
    """

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def of(cls, hashes: np.ndarray, room: int = 0) -> CuckooFilter:
        """A filter of these hashes with room for ``room`` in all, or more where they need it."""
        buckets = 1 << max(4, int(np.ceil(np.log2(max(len(hashes), room, 1) / SLOTS / 0.8))))
        while True:
            made = cls(np.zeros((buckets, SLOTS), np.uint16))
            if made.add(hashes):
                return made
            buckets *= 2

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mark = (hashes >> np.uint64(48)).astype(np.uint16)
        mark[mark == 0] = 1
        first = (hashes & np.uint64(len(self.table) - 1)).astype(np.int64)
        return mark, first, self._other(first, mark)

    def _other(self, bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
        return bucket ^ (mix(mark.astype(np.uint64)) & np.uint64(len(self.table) - 1)).astype(np.int64)

    def __contains__(self, value: int) -> bool:
        return bool(self.has(np.array([value], np.uint64))[0])

    def has(self, hashes: np.ndarray) -> np.ndarray:
        mark, first, second = self._places(hashes)
        return ((self.table[first] == mark[:, None]) | (self.table[second] == mark[:, None])).any(1)

    def add(self, hashes: np.ndarray) -> bool:
        """Adds all hashes. False if they don't fit; the filter is then to be built anew."""
        mark, first, second = self._places(hashes)
        for choice in (first, second):
            todo = np.flatnonzero(mark)
            todo = todo[np.argsort(choice[todo], kind="stable")]
            bucket = choice[todo]
            nth = np.arange(len(bucket)) - np.searchsorted(bucket, bucket)
            free = self.table[bucket] == 0
            fits = nth < free.sum(1)
            slot = (np.cumsum(free, 1) <= nth[:, None]).sum(1)
            self.table[bucket[fits], slot[fits]] = mark[todo[fits]]
            mark[todo[fits]] = 0
        left = np.flatnonzero(mark)
        return all(self._push(m, b) for m, b in zip(mark[left], second[left]))

    def _push(self, mark: np.uint16, bucket: int) -> bool:
        """Puts one fingerprint in, moving others to their other bucket on the way."""
        for move in range(MOST_MOVES):
            free = np.flatnonzero(self.table[bucket] == 0)
            slot = free[0] if len(free) else (move * 7 + int(mark)) % SLOTS
            mark, self.table[bucket, slot] = self.table[bucket, slot], mark
            if len(free):
                return True
            bucket = int(self._other(np.array([bucket]), np.array([mark], np.uint16))[0])
        return False

    def remove(self, hashes: np.ndarray) -> None:
        """Takes out hashes that were added before, each once."""
        for mark, first, second in zip(*self._places(hashes)):
            for bucket in (first, second):
                at = np.flatnonzero(self.table[bucket] == mark)
                if len(at):
                    self.table[bucket, at[0]] = 0
                    break
