"""Display text for figures, as managers and staff see it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nightaudit.functions.text import _col


def fixed2(c: Column | str) -> Column:
    """Exactly two decimals, no sign for positives, no thousands separator.

    Decimals are rendered exactly through a decimal cast; doubles via format_string.
    """
    return _col(c).cast("decimal(38,2)").cast("string")


def percent_text(c: Column | str) -> Column:
    """'82.50%'."""
    return F.concat(fixed2(c), F.lit("%"))


def signed_text(c: Column | str) -> Column:
    """'+12.30' or '-3.00', for points; zero takes '+'."""
    c = _col(c)
    return F.concat(F.when(c >= 0, F.lit("+")).otherwise(F.lit("")), fixed2(c))


def signed_percent_text(c: Column | str) -> Column:
    """'+2.50%' or '-3.00%'; zero takes '+'."""
    return F.concat(signed_text(c), F.lit("%"))


def one_decimal(c: Column | str) -> Column:
    """A double with exactly one decimal and no exponent or separators."""
    return F.format_string("%.1f", _col(c))
