"""Numeric readings of text and NULL/NaN-aware aggregates.

The readings never depend on the session's ANSI flag: malformed text gives
NULL instead of an error whichever way ``spark.sql.ansi.enabled`` is set.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions.text import _col

# Edge white space allowed around a number: space, tab, LF, CR, FF, VT.
_WS = r"[ \t\n\r\f\u000b]*"
# Optional sign, then digits with an optional fraction, or a bare fraction.
_INT_TEXT = rf"^{_WS}[+-]?(\d+(\.\d*)?|\.\d*){_WS}$"
# The same text split into sign and integer digits; the fraction is dropped.
_INT_PARTS = rf"^{_WS}([+-]?)(\d*)(?:\.\d*)?{_WS}$"
# A plain decimal number with an optional exponent.
_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# NaN in any letter case, optionally signed.
_NAN = r"^[+-]?[nN][aA][nN]$"


def lenient_int(c) -> Column:
    """Read text as a 32-bit integer, truncating any fraction toward zero.

    ``2.7`` gives 2, ``-.5`` gives 0 and ``.`` gives 0. Exponents, NaN,
    grouping commas, control characters and values outside the 32-bit range
    give NULL. The fraction is removed as text (``\\0`` below is a literal
    zero digit put before the digits) so no float rounding is involved.
    """
    c = _col(c)
    return F.when(c.rlike(_INT_TEXT), F.regexp_replace(c, _INT_PARTS, r"$1\0$2").try_cast("int"))


def decimal_number(c) -> Column:
    """Read text as a double: a decimal number, optionally with exponent.

    NaN in any case reads as NaN; any other text, such as ``1,299.00``,
    ``Infinity`` or ``3d``, gives NULL. Edge white space is ignored.
    """
    t = F.btrim(_col(c))
    return (
        F.when(t.rlike(_DECIMAL), t.try_cast("double"))
        .when(t.rlike(_NAN), F.lit(float("nan")))
    )


def finite_number(c) -> Column:
    """The value itself when it is a number, NULL when it is NULL or NaN."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def nan_skipping_sum(c) -> Column:
    """Sum of a double column skipping NULL and NaN; NULL when nothing remains."""
    return F.sum(finite_number(c))


def exact_sum6(c) -> Column:
    """Sum each value rounded to six decimals, exactly, returned as a double.

    NULL, NaN and infinite values are skipped and a group without any other
    value sums to NULL. Summing decimals makes the result independent of row
    order and partitioning, unlike a double sum.
    """
    return F.sum(_col(c).try_cast("decimal(28,6)")).cast("double")
