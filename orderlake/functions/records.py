"""Splitting delimited lines and encoding/decoding JSON records.

Lines are split with regular expressions evaluated by Spark itself, so no
Python runs per line. A field that starts with ``"`` runs to the next quote
that is not doubled (``""`` reads as ``"``), text after the closing quote up
to the next separator is appended, and a quote left open runs to the end of
the line; a quote anywhere else is literal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions.text import _col


def _field_pattern(sep: str) -> str:
    # One field, preceded by the separator: closed quoted field with any
    # trailing text, or a quote left open to the end, or plain text.
    return f'{sep}("(?:[^"]|"")*+"[^{sep}]*|"(?:[^"]|"")*+$|[^{sep}]*)'


def raw_fields(line, sep: str = "\t") -> Column:
    """The fields of ``line`` as written (quotes not yet removed)."""
    return F.regexp_extract_all(F.concat(F.lit(sep), _col(line)), F.lit(_field_pattern(sep)), 1)


def unquote(field: Column) -> Column:
    """Remove a field's enclosing quotes and undouble inner quotes."""
    closed = r'^"((?:[^"]|"")*+)"(.*)$'
    opened = r'^"((?:[^"]|"")*+)$'
    return (
        F.when(
            field.rlike(closed),
            F.concat(
                F.replace(F.regexp_extract(field, closed, 1), F.lit('""'), F.lit('"')),
                F.regexp_extract(field, closed, 2),
            ),
        )
        .when(field.rlike(opened), F.replace(F.regexp_extract(field, opened, 1), F.lit('""'), F.lit('"')))
        .otherwise(field)
    )


def split_record(line, sep: str = "\t") -> Column:
    """The list of field texts of one line; an empty line gives an empty list."""
    line = _col(line)
    fields = F.transform(raw_fields(line, sep), unquote)
    return F.when(line == "", F.array().cast("array<string>")).otherwise(fields)


def field_count(line, sep: str) -> Column:
    """Number of fields of ``line`` split on ``sep`` outside double quotes."""
    return F.size(raw_fields(line, sep))


def strip_carriage_return(line) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(_col(line), "\r$", "")


# A strict JSON array of strings: only string elements, JSON escapes only.
_JSON_STRING = r'"(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+"'
_WS = r"[ \t\n\r]*+"
JSON_STRING_ARRAY = rf"^{_WS}\[{_WS}(?:{_JSON_STRING}{_WS}(?:,{_WS}{_JSON_STRING}{_WS})*+)?\]{_WS}$"


def is_json_string_array(text) -> Column:
    """True when ``text`` is a JSON array whose elements are all strings."""
    return _col(text).rlike(JSON_STRING_ARRAY)


def decode_string_array(text) -> Column:
    """The strings of a JSON string array (escapes resolved), NULL if ``text`` is not one."""
    text = _col(text)
    return F.when(is_json_string_array(text), F.from_json(text, "array<string>"))


def encode_string_array(fields) -> Column:
    """A list of strings as JSON array text."""
    return F.to_json(_col(fields))
