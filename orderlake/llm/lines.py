"""Removes lines that many documents repeat, and can take documents back out.

An exact table holds the documents of every line, with a count for each line that
two or more share. Cuckoo filters, one for each shard of the lines, hold the
shared lines in two bytes each: when documents are cleaned, their lines first meet
the filter of their shard, and only the few that pass are looked up in the table.
Cuckoo filters, unlike Bloom filters, forget: when documents are removed and a line
is no longer shared, it leaves the filter, and later documents keep it.
"""

from __future__ import annotations

import hashlib
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.llm.batches import text_function
from orderlake.llm.cuckoo import CuckooFilter
from orderlake.session import ensure_checkpoint_dir

MIN_CHARACTERS = 10
#: Shared lines a shard is meant to hold, and lines tested against its filter in one task.
SHARD_LINES, TESTED_LINES = 1 << 20, 1 << 20
NO_ID = 2**63 - 1

UPPER, LOWER, SPACE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", " \t\n\x0b\x0c\r"
_ASCII_LOWER = bytes(range(65)) + LOWER.encode() + bytes(range(91, 256))


class LineIndex(NamedTuple):
    """``holders``: (line, id), once for each document that has the line. ``shared``: (line,
    documents, first_id) of lines in two documents or more. ``filters``: (shard, filter)."""

    holders: DataFrame
    shared: DataFrame
    filters: DataFrame
    shards: int


def line_key(line: Column) -> Column:
    """What makes lines equal: no white space at the ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(SPACE)), UPPER, LOWER)


def _id(doc_id: str) -> Column:
    return F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID))


def document_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(line, id): the 16-byte hashes of each text's distinct lines of enough characters."""
    keys = F.array_distinct(F.transform(F.split(F.col(text), "\n", -1), line_key))
    rows = docs.select(_id(doc_id).alias("id"), F.explode(F.filter(keys, lambda k: F.length(k) >= MIN_CHARACTERS)).alias("key"))
    return rows.select(F.unhex(F.md5("key")).alias("line"), "id")


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("line"), F.lit(shards)).cast("int")


def _hashes(lines: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(x[:8] for x in lines.to_pylist()), np.uint64)


def _filter_table(shard: int, made: CuckooFilter) -> pa.Table:
    return pa.table({"shard": pa.array([shard], pa.int32()), "filter": pa.array([made.to_bytes()], pa.binary())})


def _new_filter(key: tuple, lines: pa.Table) -> pa.Table:
    return _filter_table(key[0].as_py(), CuckooFilter.of(_hashes(lines["line"])))


def _changed_filter(key: tuple, old: pa.Table, changes: pa.Table) -> pa.Table:
    """The shard's filter after its changes; if they don't fit, it is built again from its lines."""
    made = CuckooFilter.from_bytes(old["filter"][0].as_py()) if len(old) else CuckooFilter.of(np.zeros(0, np.uint64))
    change = changes["change"].to_numpy()
    hashes = _hashes(changes["line"])
    made.remove(hashes[change == -1])
    if not made.add(hashes[change == 1]):
        made = CuckooFilter.of(hashes[change >= 0], room=2 * int((change >= 0).sum()))
    return _filter_table(key[0].as_py(), made)


def _passing(key: tuple, lines: pa.Table, filters: pa.Table) -> pa.Table:
    lines = lines.select(["line", "id"])
    if not len(filters) or not len(lines):
        return lines.slice(0, 0)
    return lines.filter(pa.array(CuckooFilter.from_bytes(filters["filter"][0].as_py()).has(_hashes(lines["line"]))))


def _counts(holders: DataFrame) -> DataFrame:
    counted = holders.groupBy("line").agg(F.count("*").alias("documents"), F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    return counted.where("first_id < last_id").drop("last_id")


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> LineIndex:
    """The index of these documents' lines.

    Rows without an id count as one document that comes last; rows that repeat an
    id count as one. A null text has one empty line.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    holders = document_lines(docs, doc_id, text).checkpoint()
    shared = _counts(holders).checkpoint()
    shards = 1 + shared.count() // SHARD_LINES
    filters = shared.select(_shard(shards).alias("shard"), "line").groupBy("shard").applyInArrow(_new_filter, "shard int, filter binary")
    return LineIndex(holders, shared, filters.checkpoint(), shards)


def update_index(index: LineIndex, added: DataFrame | None = None, removed: DataFrame | None = None, doc_id: str = "doc_id", text: str = "text") -> LineIndex:
    """The index with documents ``added`` and the documents of the ids in ``removed`` taken out."""
    holders = index.holders
    touched = []
    if removed is not None:
        gone = removed.select(_id(doc_id).alias("id")).distinct()
        touched.append(holders.join(gone, "id", "left_semi").select("line"))
        holders = holders.join(gone, "id", "left_anti").select("line", "id")
    if added is not None:
        new = document_lines(added, doc_id, text)
        touched.append(new.select("line"))
        holders = holders.union(new)
    if not touched:
        return index
    holders = holders.distinct().checkpoint()
    lines = (touched[0].union(touched[1]) if len(touched) > 1 else touched[0]).distinct().checkpoint()
    again = _counts(holders.join(lines, "line", "left_semi"))
    shared = index.shared.join(lines, "line", "left_anti").union(again).checkpoint()
    before, after = index.shared.select("line", F.lit(1).alias("was")), shared.select("line", F.lit(1).alias("now"))
    change = F.coalesce("now", F.lit(0)) - F.coalesce("was", F.lit(0))
    changes = before.join(after, "line", "full").select(_shard(index.shards).alias("shard"), "line", change.alias("change"))
    filters = index.filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInArrow(_changed_filter, "shard int, filter binary")
    return LineIndex(holders, shared, filters.checkpoint(), index.shards)


@text_function(T.StructType().add("text", T.StringType()).add("dropped", T.LongType()))
def without_lines(texts: pa.Array, lines: pa.Array) -> pa.Array:
    """The texts without the given lines, and how many went; null where none is given."""
    out = []
    space = SPACE.encode()
    for text, gone in zip(texts, lines):
        if not gone.is_valid or not text.is_valid:
            out.append(None)
            continue
        gone = set(gone.as_py())
        parts = text.as_py().split("\n")
        kept = [x for x in parts if hashlib.md5(x.encode().strip(space).translate(_ASCII_LOWER)).digest() not in gone]
        out.append({"text": "\n".join(kept), "dropped": len(parts) - len(kept)})
    return pa.array(out, pa.struct([("text", pa.string()), ("dropped", pa.int64())]))


def drop_shared_lines(docs: DataFrame, index: LineIndex | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the lines that another document of the index has and that has a smaller id.

    Lines count as equal without the white space at their ends and in either case;
    those of fewer than ten characters stay. The columns ``lines_before`` and
    ``lines_dropped`` are added, in place of any of these names. A null text becomes empty. Without ``index``,
    that of ``docs`` is built; documents should be in the index before they are cleaned.
    """
    if index is None:
        index = build_index(docs, doc_id, text)
        lines = index.holders
    else:
        lines = document_lines(docs, doc_id, text)
    parts = 1 + lines.count() // TESTED_LINES
    lines = lines.select("line", "id", _shard(index.shards).alias("shard"), F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"))
    filters = index.filters.select("shard", "filter", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    passing = lines.groupBy("shard", "part").cogroup(filters.groupBy("shard", "part")).applyInArrow(_passing, "line binary, id long")
    gone = passing.join(index.shared, "line").where("id != first_id").groupBy("id").agg(F.collect_set("line").alias("gone"))
    names = {c: f"c{i}" for i, c in enumerate(docs.columns)}
    rows = docs.toDF(*names.values()).withColumn("id", _id(names[doc_id])).join(gone, "id", "left")
    rows = rows.withColumn("cleaned", without_lines(names[text], "gone"))
    whole = F.coalesce(F.col(names[text]), F.lit(""))
    return rows.select(
        *[F.coalesce("cleaned.text", whole).alias(c) if c == text else F.col(n).alias(c) for c, n in names.items() if c not in ("lines_before", "lines_dropped")],
        F.size(F.split(whole, "\n", -1)).cast("long").alias("lines_before"),
        F.coalesce("cleaned.dropped", F.lit(0)).cast("long").alias("lines_dropped"),
    )
