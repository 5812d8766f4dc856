"""Column expressions shared by every job: cleaning, lenient parsing and formatting."""

from nightaudit.functions.dates import channel_date, compact_date, roster_date, yy_slash_date
from nightaudit.functions.formatting import fixed2, one_decimal, percent_text, signed_percent_text, signed_text
from nightaudit.functions.numbers import ascii_digits, number_or_zero, plain_number, truncate_int, truncate_long
from nightaudit.functions.text import (
    WHITE_SPACE,
    clean_text,
    digits_only,
    is_blank,
    nfkc,
    strip_id_suffix,
    strip_white_space,
    trim_ws,
)

__all__ = [
    "WHITE_SPACE", "ascii_digits", "channel_date", "clean_text", "compact_date", "digits_only", "fixed2", "is_blank",
    "nfkc", "number_or_zero", "one_decimal", "percent_text", "plain_number", "roster_date",
    "signed_percent_text", "strip_id_suffix", "strip_white_space", "trim_ws", "truncate_int",
    "truncate_long", "yy_slash_date",
]
