"""Repairs conversations: the cheapest edits that give each the order of roles a chat has.

A sound conversation is empty, or has pairs of a user's and an assistant's turn, perhaps after a
system turn. A turn may be kept (K, free), given the other of these roles (R, 1), deleted (D, 2), and an empty
one inserted (I, 5). Blank and repeated turns must go; a truncated turn that stays costs 5 more.

Turns that are alike in role and fault have the same effect on the cost, a min-plus matrix over
what the conversation needs next. Equal neighbours are taken as one run, which applies the matrix's
binary powers, kept from earlier conversations. Walking forward, each turn then takes the first of the
cheapest edits in alphabetical order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from orderlake.llm.batches import bound_batches
from orderlake.llm.lines import SPACE

DELETE, INSERT, REROLE, CUT_OFF = 2, 5, 1, 5
NEVER = 1 << 60

#: What stands before: nothing, a system turn, a user's turn, an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that comes next, by what stands before, if it isn't a system turn at the start.
NEXT = (USER, USER, ASSISTANT, USER)
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
#: Cost of the turns missing at the end.
AT_END = (0, 2 * INSERT, INSERT, 0)

#: Faults of a turn. Its symbol is 3 * role + fault; role 0 is any other role.
SOUND, MUST_GO, TRUNCATED = range(3)

#: Symbols solved at a time while walking forward; costs are kept for each such block only.
BLOCK = 4096


def _edits(symbol: int, before: int) -> list[tuple[str, int, int]]:
    """Edits of a turn in alphabetical order: name, cost, and what then stands before the next turn."""
    role, fault = divmod(symbol, 3)
    edits = [("D", DELETE, before)]
    if fault != MUST_GO:
        extra = CUT_OFF if fault == TRUNCATED else 0
        if role == NEXT[before] or (role == SYSTEM and before == START):
            edits.append(("K", extra, role))
        edits.append(("R", REROLE + extra, NEXT[before]))
    return edits


def _inserted(costs: tuple[int, ...]) -> tuple[int, ...]:
    """Costs where turns may be inserted first; two insertions lead to any role."""
    for _ in range(3):
        costs = tuple(min(costs[b], INSERT + costs[NEXT[b]]) for b in range(4))
    return costs


@lru_cache(maxsize=None)
def _power(symbol: int, k: int) -> tuple[tuple[int, ...], ...]:
    """The min-plus matrix of 2 ** k turns with this symbol: cost by what stands before and after."""
    if k:
        half = _power(symbol, k - 1)
        return tuple(tuple(min(half[b][m] + half[m][a] for m in range(4)) for a in range(4)) for b in range(4))
    columns = []
    for after in range(4):
        one = [min([cost for _, cost, to in _edits(symbol, b) if to == after], default=NEVER) for b in range(4)]
        columns.append(_inserted(tuple(one)))
    return tuple(zip(*columns))


def _ahead(symbol: int, count: int, costs: tuple[int, ...]) -> tuple[int, ...]:
    """Least costs before a run of ``count`` equal turns, from those after it."""
    for k in range(count.bit_length()):
        if count >> k & 1:
            costs = tuple(min(NEVER, *(m + c for m, c in zip(row, costs))) for row in _power(symbol, k))
    return costs


def _walk(block: bytes, before: int, costs: tuple[int, ...], audit: list[str]) -> int:
    """Adds the edits of a block of turns; ``costs`` are those after it."""
    later = [costs]
    for symbol in reversed(block):
        later.append(_ahead(symbol, 1, later[-1]))
    for i, symbol in enumerate(block):
        here, after = later[len(block) - i], later[len(block) - i - 1]
        while True:
            options = [(name, to) for name, cost, to in _edits(symbol, before) if cost + after[to] == here[before]]
            if INSERT + here[NEXT[before]] == here[before] and (not options or options[0][0] > "I"):
                audit.append("I")
                before = NEXT[before]
                continue
            name, before = options[0]
            audit.append(name)
            break
    return before


def cheapest_edits(symbols: bytes) -> tuple[int, str]:
    """The least cost of repairing turns with these symbols, and the first audit that has it."""
    if len(symbols) <= 32:
        return _short_edits(symbols)
    return _solve(symbols)


def _solve(symbols: bytes) -> tuple[int, str]:
    costs, after_block = AT_END, []
    for start in reversed(range(0, len(symbols), BLOCK)):
        after_block.append(costs)
        runs = [(symbol, sum(1 for _ in run)) for symbol, run in groupby(symbols[start : start + BLOCK])]
        for symbol, count in reversed(runs):
            costs = _ahead(symbol, count, costs)
    before, audit = START, []
    for start in range(0, len(symbols), BLOCK):
        before = _walk(symbols[start : start + BLOCK], before, after_block.pop(), audit)
    while AT_END[before]:
        audit.append("I")
        before = NEXT[before]
    return costs[START], "".join(audit)


_short_edits = lru_cache(maxsize=1 << 16)(_solve)


class _Conversation:
    """One conversation: first its turns without texts are added, then their texts repaired in the same order."""

    def __init__(self, key):
        self.key = key
        self.symbols = bytearray()
        self.turns = [None, None, 0]
        self.counts = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
        self.last_initial = None
        self.edits = None

    def add(self, turn, initial: str, fault: str, first: bool, copies: int) -> None:
        """``copies`` equal turns; the first of them repeats no earlier one if ``first``."""
        if turn is not None and turn != self.turns[1]:
            self.turns = [turn if self.turns[0] is None else self.turns[0], turn, self.turns[2] + 1]
        if self.last_initial is not None and self.last_initial + initial not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.counts["illegal"] += copies - 1
        self.last_initial = initial
        role = 3 * INITIALS.get(initial, 0)
        repeats = 0 if fault == "blank" else copies - first
        if fault:
            self.counts[fault] += copies - repeats
        self.counts["duplicate"] += repeats
        if copies > repeats:
            self.symbols += bytes([role + {"": SOUND, "blank": MUST_GO, "truncated": TRUNCATED}[fault]]) * (copies - repeats)
        self.symbols += bytes([role + MUST_GO]) * repeats

    def repair(self, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
        """Role and text of each turn of the repaired conversation."""
        self.cost, self.audit = cheapest_edits(bytes(self.symbols))
        before = START
        for edit in self.audit:
            if edit == "I":
                before = NEXT[before]
                yield ROLE_NAMES[before], ""
                continue
            role, text = next(turns)
            if edit == "K":
                before = INITIALS[role[0]]
                yield role, text
            elif edit == "R":
                before = NEXT[before]
                yield ROLE_NAMES[before], text

    def gaps(self) -> int:
        least, greatest, distinct = self.turns
        return greatest - least + 1 - distinct if distinct else 0


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Conversation, Iterator[tuple[str, str]]]]:
    """Each conversation with its repaired turns, which must be read before the next one."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for key, own in groupby(rows, key=lambda row: row[0]):
        talk = _Conversation(key)
        texts = None
        for _, has_text, turn, role, _, fault, first, copies, text in own:
            if has_text:
                texts = (role, text)
                break
            talk.add(turn, role[:1], fault, first, copies)

        def turns(head=texts, rest=own):
            if head is not None:
                yield head
            for row in rest:
                yield row[3], row[8]

        yield talk, talk.repair(turns())


_REPORT = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_ROWS = 2000


def _report(kind: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conversation", *_REPORT, "audit", "repaired_sha256"]
        types = [kind, *[pa.int64()] * len(_REPORT), pa.string(), pa.string()]
        out = []

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

        for talk, turns in _conversations(batches):
            digest, between = hashlib.sha256(), b""
            for role, text in turns:
                digest.update(between + f"{role}:{text}".encode())
                between = b"\n"
            out.append((talk.key, talk.gaps(), *[talk.counts[c] for c in _REPORT[1:-1]], talk.cost, talk.audit, digest.hexdigest()))
            if len(out) >= _ROWS:
                yield batch()
                out = []
        if out:
            yield batch()

    return run


def _turns(kind: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size = [], 0

        def batch() -> pa.RecordBatch:
            types = [kind, pa.int64(), pa.string(), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], ["conversation", "place", "role", "text"])

        for talk, turns in _conversations(batches):
            for place, (role, text) in enumerate(turns):
                out.append((talk.key, place, role, text))
                size += len(text)
                if len(out) >= _ROWS or size > 1 << 22:
                    yield batch()
                    out, size = [], 0
        if out:
            yield batch()

    return run


def _in_order(talks: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Every turn twice, by conversation: first all without texts but with their faults, then all with texts.

    So a task knows all faults of a conversation before it reads its texts, and keeps one byte for a turn.
    Equal turns are counted before they are dealt out, and texts are compared by their digests.
    """
    some = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    rows = talks.select(F.col(conversation).alias("conversation"), F.col(turn).cast("long").alias("turn"), some(role).alias("role"), some(text).alias("text"))
    rows = rows.withColumn("digest", F.unhex(F.sha2(F.col("text").cast("binary"), 256)))
    words = F.btrim("text", F.lit(SPACE))
    fault = F.when(words == "", "blank").when(~F.right(words, F.lit(1)).isin(*".!?"), "truncated").otherwise("")
    equal = rows.groupBy("conversation", "turn", "role", "digest", fault.alias("fault")).agg(F.count("*").alias("copies"))
    place: Column = F.struct(F.col("turn").isNotNull(), "turn")
    firsts = equal.groupBy(F.col("conversation").alias("c"), F.col("role").alias("r"), F.col("digest").alias("d")).agg(F.min(place).alias("earliest"))
    same = F.col("conversation").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r")) & (F.col("digest") == F.col("d"))
    first = F.col("earliest").eqNullSafe(place).cast("int")
    none = F.lit(None)
    faults = equal.join(firsts, same).select("conversation", F.lit(0).alias("has_text"), "turn", "role", "digest", "fault", first.alias("first"), "copies", none.cast("string").alias("text"))
    texts = rows.select("conversation", F.lit(1), "turn", "role", "digest", none.cast("string"), none.cast("int"), none.cast("long"), "text")
    return faults.union(texts).repartition("conversation").sortWithinPartitions("conversation", "has_text", "turn", "role", "digest")


def _repaired(talks: DataFrame, names: tuple[str, str, str, str], run, columns: str) -> DataFrame:
    bound_batches()
    kind = talks.schema[names[0]].dataType
    schema = T.StructType([T.StructField("conversation", kind)] + T.StructType.fromDDL(columns).fields)
    out = _in_order(talks, *names).mapInArrow(run(to_arrow_type(kind)), schema)
    return out.withColumnRenamed("conversation", names[0])


def audit_conversations(talks: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation: what is wrong with it, and the cheapest repair.

    Columns: gaps (turn numbers missing between the least and the greatest), blank, duplicate, truncated (turns by their
    first fault), illegal (neighbours whose roles can't follow each other), cost, audit (initials of the edits in order) and
    repaired_sha256 (of the repaired ``role:text`` lines).

    Turns are taken by number, null first, then by role and by the text's SHA-256. Null roles and texts are empty; null conversations
    are one conversation. Equal rows are repeated turns. Other columns are not looked at, and an empty table gives
    no rows. As one hash covers a whole conversation, one task reads its texts, but keeps none of them.
    """
    return _repaired(talks, (conversation, turn, role, text), _report, ", ".join(f"{c} long" for c in _REPORT) + ", audit string, repaired_sha256 string")


def repair_conversations(talks: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The turns of the repaired conversations, numbered by ``place`` from 0; odd rows count as in ``audit_conversations``."""
    return _repaired(talks, (conversation, turn, role, text), _turns, "place long, role string, text string")
