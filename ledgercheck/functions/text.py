"""Text cleaning shared by every rule and parser."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space when a value is stripped: the characters
# Python's str.strip() removes (Unicode White_Space plus the four information
# separators), as a Java regex class: \t \n \v \f \r, U+001C..U+001F, space,
# U+0085, no-break space U+00A0, U+1680, U+2000..U+200A, U+2028, U+2029,
# U+202F, U+205F, U+3000.
WHITESPACE_CLASS = (
    r"[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
# The same characters as a plain set, for trim(): no regular expression runs.
WHITESPACE_CHARS = "".join(
    chr(c)
    for c in [*range(0x9, 0xE), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
              0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)


def strip(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.trim(c, F.lit(WHITESPACE_CHARS))


def clean_text(c: Column) -> Column:
    """Stripped text, with blank text as null."""
    return F.nullif(strip(c.cast("string")), F.lit(""))


def is_blank(c: Column) -> Column:
    """True for null or white-space-only text."""
    return clean_text(c).isNull()
