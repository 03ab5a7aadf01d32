"""Text clean-up expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space removed from the edges of a value: space, tab, line feed,
# carriage return, form feed and vertical tab.
EDGE_WHITESPACE = " \t\n\r\f\u000b"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edges(c) -> Column:
    """Remove white space from both ends of a string."""
    return F.btrim(_col(c), F.lit(EDGE_WHITESPACE))


def clean_text(c) -> Column:
    """Trim edge white space and turn the empty string into NULL."""
    return F.nullif(strip_edges(c), F.lit(""))


def hyphenate_commas(c) -> Column:
    """Replace every comma with a hyphen; spaces stay."""
    return F.translate(_col(c), ",", "-")


def impute_token(c, token: str = "Nan", value: str = "1") -> Column:
    """Replace each case-sensitive occurrence of ``token`` by ``value``.

    This is substring replacement, so ``NaN`` and ``nan`` are untouched and
    ``2Nan`` becomes ``21``; NULL stays NULL.
    """
    return F.replace(_col(c), F.lit(token), F.lit(value))
