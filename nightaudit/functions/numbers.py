"""Lenient number parsing: plain decimal text becomes a value, anything else null."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from nightaudit.functions.text import _col, trim_ws

# An optional sign, ASCII digits and an optional point with digits, or a point and digits alone.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)$"


def plain_number(c: Column | str) -> Column:
    """The trimmed text as a double when it is a plain decimal number, else null.

    Guards the cast, because Spark would also accept '1d', 'NaN' or 'Infinity'.
    """
    t = trim_ws(c)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def number_or_zero(c: Column | str) -> Column:
    """Like plain_number, but bad or missing values count as 0."""
    return F.coalesce(plain_number(c), F.lit(0.0))


def truncate_int(c: Column | str) -> Column:
    """Truncate toward zero to an int; out of range gives null."""
    return _col(c).try_cast("int")


def truncate_long(c: Column | str) -> Column:
    """Truncate toward zero to a bigint; out of range gives null."""
    return _col(c).try_cast("bigint")


# Every decimal digit of Unicode beyond ASCII, and what it stands for.
_DIGITS = [chr(c) for c in range(0x80, 0x20000) if unicodedata.category(chr(c)) == "Nd"]
_VALUES = "".join(str(unicodedata.digit(c)) for c in _DIGITS)


def ascii_digits(text: Column | str) -> Column:
    """The text with full-width and other non-ASCII decimal digits written as 0-9."""
    return F.translate(text, "".join(_DIGITS), _VALUES)
