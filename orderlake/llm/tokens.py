"""Exact token counts at every prefix of a text.

A byte-level BPE tokenizer first cuts a text into pieces, such as a word with its
space, and never merges across them. So the count at the end of a piece is the
count before it plus the piece's own tokens. These running counts answer how many
tokens a text or any beginning of it has, and where to cut it for a budget,
without encoding anything again. A piece is encoded once and then remembered.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_right
from functools import lru_cache
from itertools import accumulate, pairwise
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import types as T
from tokenizers import Tokenizer

from orderlake.llm.batches import text_function

#: How the byte-level tokenizers of this kind cut a text into pieces.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Pieces remembered in each Python process, and the longest that is.
REMEMBERED, LONGEST = 1_000_000, 64


class PrefixCounts(NamedTuple):
    """``tokens[i]`` is the exact count of the text's first ``characters[i]`` characters; both begin with 0.

    There is an entry for the end of every piece, but for those within white space.
    """

    characters: list[int]
    tokens: list[int]

    def longest_within(self, budget: int) -> int:
        """Characters of the longest beginning, in whole pieces, of at most ``budget`` tokens."""
        return self.characters[bisect_right(self.tokens, budget) - 1]


class PieceCounter:
    """Counts tokens with the vocabulary of a tokenizer file (byte-level BPE, .json)."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            added = [t["content"] for t in json.load(f)["added_tokens"]]
        self.added = regex.compile("|".join(map(regex.escape, sorted(added, key=len, reverse=True)))) if added else None
        self.known: dict[str, int] = {}

    def _pieces(self, text: str) -> list[str]:
        if self.added is None or not self.added.search(text):
            return PIECES.findall(text)
        out, at = [], 0
        for found in self.added.finditer(text):
            out += [*PIECES.findall(text[at : found.start()]), found[0]]
            at = found.end()
        return out + PIECES.findall(text[at:])

    def prefix_counts(self, text: str) -> PrefixCounts:
        pieces = self._pieces(text)
        counts = list(map(self.known.get, pieces))
        if None in counts:
            new = list({p for p, c in zip(pieces, counts) if c is None})
            found = {p: len(e.ids) for p, e in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False))}
            counts = [found[p] if c is None else c for p, c in zip(pieces, counts)]
            if len(self.known) + len(found) > REMEMBERED:
                self.known.clear()
            self.known.update((p, c) for p, c in found.items() if len(p) <= LONGEST)
        characters, tokens = list(accumulate(map(len, pieces), initial=0)), list(accumulate(counts, initial=0))
        # White space before a word is cut in two; a text that ended there would have it whole.
        blank = [i for i, p in enumerate(pieces) if p.isspace()]
        for i in reversed([b for a, b in pairwise(blank) if b == a + 1 and b + 1 < len(pieces)]):
            del characters[i + 1], tokens[i + 1]
        return PrefixCounts(characters, tokens)


@lru_cache(maxsize=2)
def _counter(path: str) -> PieceCounter:
    return PieceCounter(path)


def token_counts(budget: int, file: str = "byte_bpe_50k.json", folder: str | None = None):
    """A column function: struct (n_tokens, within_budget) of a text.

    ``n_tokens`` is what the tokenizer ``file`` gives for the whole text, without
    tokens for its begin and end; strings of special tokens inside the text count as
    these tokens. ``within_budget`` is the number of characters of its longest
    beginning, in whole pieces, that has at most ``budget`` tokens. A null text is
    empty. ``folder`` must be readable on all executors; by default each takes its
    own TOKENIZER_DIR.
    """

    @text_function(T.StructType().add("n_tokens", T.LongType()).add("within_budget", T.LongType()))
    def count(texts: pa.Array) -> pa.Array:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        counter = _counter(os.path.join(folder or os.environ["TOKENIZER_DIR"], file))
        counts, fits = [], []
        for text in texts:
            prefixes = counter.prefix_counts(text.as_py() or "")
            counts.append(prefixes.tokens[-1])
            fits.append(prefixes.longest_within(budget))
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(fits, pa.int64())], ["n_tokens", "within_budget"])

    return count
