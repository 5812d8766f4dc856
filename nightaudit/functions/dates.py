"""Strict date readers for the formats the exports use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nightaudit.functions.text import _col, trim_ws


def _try_to_date(c: Column, fmt: str) -> Column:
    return F.call_function("try_to_date", c, F.lit(fmt))


def yy_slash_date(c: Column | str) -> Column:
    """Booking export dates: the text before the first space read as yy/mm/dd (year 20yy).

    Month and day take one or two digits; an impossible date gives null.
    """
    head = F.substring_index(_col(c), " ", 1)
    return F.when(head.rlike(r"^[0-9]{2}/[0-9]{1,2}/[0-9]{1,2}$"), _try_to_date(head, "yy/M/d"))


def compact_date(c: Column | str) -> Column:
    """Hotel export dates: exactly six ASCII digits yymmdd, a real date; no trimming."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{6}$"), _try_to_date(c, "yyMMdd"))


def _ymd(head: Column) -> Column:
    ok = head.rlike(r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$|^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$")
    return F.when(ok, _try_to_date(F.translate(head, "-", "/"), "yyyy/M/d"))


def channel_date(c: Column | str) -> Column:
    """Channel export dates: yyyy/mm/dd or yyyy-mm-dd before the first space; a time is ignored."""
    return _ymd(F.substring_index(_col(c), " ", 1))


def roster_date(c: Column | str, default_year: int = 2025) -> Column:
    """Roster dates in mixed formats, read row by row.

    After trimming, text starting with M/D (one or two digits each) is read, before its
    first space, as that day of ``default_year``.  Other text is read as yyyy-mm-dd or
    yyyy/mm/dd with an optional time after a space.  Anything else gives null.
    """
    t = trim_ws(c)
    head = F.substring_index(t, " ", 1)
    month_day = F.when(head.rlike(r"^[0-9]{1,2}/[0-9]{1,2}$"),
                       _try_to_date(F.concat(F.lit(f"{default_year:04d}/"), head), "yyyy/M/d"))
    return F.when(t.rlike(r"^[0-9]{1,2}/[0-9]{1,2}"), month_day).otherwise(_ymd(head))
