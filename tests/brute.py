"""Plain-Python restatements of the export reading rules, used to check the
Spark readers line by line on small inputs."""

from __future__ import annotations

from orderlake.schema import ORDER_COLUMNS


def split_quoted(line: str, sep: str) -> list[str]:
    """Split one line on ``sep`` outside double quotes.

    A field starting with a quote runs to the next quote that is not
    doubled (``""`` inside reads as one quote); text after the closing
    quote up to the separator is appended; a quote left open runs to the
    end of the line. Quotes elsewhere are literal.
    """
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            i += 1
            buf = []
            while i < n:
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(line[i])
                i += 1
            j = line.find(sep, i)
            j = n if j < 0 else j
            buf.append(line[i:j])
            fields.append("".join(buf))
            i = j
        else:
            j = line.find(sep, i)
            j = n if j < 0 else j
            fields.append(line[i:j])
            i = j
        if i >= n:
            break
        i += 1
        if i == n:
            fields.append("")
            break
    return fields


def scan_lines(lines: list[str], sep: str) -> list[tuple]:
    """Rows of one export file given its lines in order (header first)."""
    lines = [ln[:-1] if ln.endswith("\r") else ln for ln in lines]
    if not lines:
        return []
    header = lines[0]
    out = []
    for ln in lines[1:]:
        if ln == "" or ln == header:
            continue
        f = split_quoted(ln, sep)
        f = (f + [None] * 12)[:12]
        out.append(tuple(None if v == "" else v for v in f))
    return out


def feed_rows(feed_pdf, suffix: str, sep: str) -> list[tuple]:
    rows = []
    for name, grp in feed_pdf[feed_pdf.file_name.str.endswith(suffix)].groupby("file_name"):
        rows += scan_lines(list(grp.sort_values("line_no").line), sep)
    return rows


__all__ = ["ORDER_COLUMNS", "feed_rows", "scan_lines", "split_quoted"]
