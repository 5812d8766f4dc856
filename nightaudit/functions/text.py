"""Text cleaning as Column expressions (JVM-side, no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, as Python's str.isspace() knows it, written as a regex
# character-class body: ASCII space and controls, NEL, NBSP, the U+2000 block,
# line/paragraph separators, narrow NBSP, medium math space, ideographic space,
# and the four information separators U+001C..U+001F.
WHITE_SPACE = (r"\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
               r"\x{1C}-\x{1F}")
# Zero-width space, non-joiner, joiner and the byte-order mark.
ZERO_WIDTH = r"\x{200B}-\x{200D}\x{FEFF}"
# The same white space as literal characters (every character str.isspace() accepts; none
# lies above U+3000), and the zero-width characters, for deleting by set.
WHITE_SPACE_CHARS = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())
ZERO_WIDTH_CHARS = "\u200b\u200c\u200d\ufeff"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (Spark's trim only removes ASCII spaces)."""
    return F.regexp_replace(_col(c), f"^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$", "")


def strip_white_space(c: Column | str) -> Column:
    """Remove every Unicode white space character."""
    return F.translate(_col(c), WHITE_SPACE_CHARS, "")


def is_blank(c: Column | str) -> Column:
    """True for null or for text that is empty after trimming."""
    return _col(c).isNull() | (trim_ws(c) == "")


def nfkc(c: Column | str) -> Column:
    """NFKC normalisation in the JVM, through the ICU library that ships with Spark."""
    return F.call_function("try_reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"),
                           _col(c), F.lit(True))


def clean_text(c: Column | str) -> Column:
    """NFKC, then drop all white space and zero-width characters; case is kept."""
    return F.translate(nfkc(c), WHITE_SPACE_CHARS + ZERO_WIDTH_CHARS, "")


def digits_only(c: Column | str) -> Column:
    """Concatenate every decimal digit of the text; null when there is none."""
    return F.nullif(F.regexp_replace(_col(c), r"(?U)\D", ""), F.lit(""))


def strip_id_suffix(c: Column | str) -> Column:
    """Trim, then drop one trailing upper-case R plus digits ('123R1' -> '123')."""
    return F.regexp_replace(trim_ws(c), r"(?U)R\d+$", "")
