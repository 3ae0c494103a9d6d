"""Never-failing parsers from raw text to typed values.

Each parser takes stripped, non-blank text (see ``text.clean_text``) and yields
a typed value or null; a null from non-null text marks the value unusable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal number: optional sign, digits with single underscores between them,
# optional fraction and exponent. Hex, grouped thousands and suffixes such as
# '1d' are rejected before the cast, which would otherwise accept some of them.
# The repetition is possessive, so matching a very long number needs no stack.
_DIGITS = r"\d(?:_?\d)*+"
NUMBER_PATTERN = rf"^[+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?$"
INFINITY_PATTERN = r"(?i)^[+-]?(?:inf|infinity)$"

# ISO 8601 date-time in extended form (minute precision allowed, optional
# fraction, optional Z or +-hh:mm offset) and the basic form YYYYMMDDThhmmss[Z].
EXTENDED_TS_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?$"
)
BASIC_TS_PATTERN = r"^(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})(\d{2})(Z)?$"

TRUE_WORDS = ("true", "1")
FALSE_WORDS = ("false", "0")


def parse_double(text: Column) -> Column:
    """Finite or infinite double; NaN, booleans and junk give null."""
    inf = F.when(text.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf")))
    return (
        F.when(text.rlike(INFINITY_PATTERN), inf)
        .when(text.rlike(NUMBER_PATTERN), F.replace(text, F.lit("_"), F.lit("")).try_cast("double"))
    )


def integral_long(d: Column) -> Column:
    """A double with zero fraction as a long; other values give null."""
    finite = d.isNotNull() & (F.abs(d) != F.lit(float("inf")))
    return F.when(finite & ((d % 1) == 0), d.try_cast("long"))


def parse_long(text: Column) -> Column:
    """Integer text such as '22' or '22.0'; '22.5' and junk give null."""
    return integral_long(parse_double(text))


def parse_timestamp(text: Column) -> Column:
    """UTC instant from ISO 8601 text; no zone means UTC; junk gives null.

    One anchored pattern test decides the shape; the canonical form Spark's
    cast reads is then built with plain string functions.
    """
    ext = F.replace(text, F.lit(" "), F.lit("T"))
    has_seconds = F.substring(ext, 17, 1) == ":"
    with_seconds = F.when(has_seconds, ext).otherwise(
        F.concat(F.substring(ext, 1, 16), F.lit(":00"), F.substring(ext, 17, 1000))
    )
    zone = F.regexp_extract(with_seconds, r"(Z|[+-]\d{2}:\d{2})$", 1)
    ext_canon = F.when(zone == "", F.concat(with_seconds, F.lit("+00:00"))).otherwise(with_seconds)
    bas_canon = F.concat(
        F.substring(text, 1, 4), F.lit("-"), F.substring(text, 5, 2), F.lit("-"), F.substring(text, 7, 2),
        F.lit("T"), F.substring(text, 10, 2), F.lit(":"), F.substring(text, 12, 2), F.lit(":"),
        F.substring(text, 14, 2), F.lit("+00:00"),
    )
    return (
        F.when(text.rlike(EXTENDED_TS_PATTERN), ext_canon.try_cast("timestamp"))
        .when(text.rlike(BASIC_TS_PATTERN), bas_canon.try_cast("timestamp"))
    )


def parse_boolean(text: Column) -> Column:
    """true/1 and false/0 in any case; anything else gives null."""
    low = F.lower(text)
    return F.when(low.isin(*TRUE_WORDS), F.lit(True)).when(low.isin(*FALSE_WORDS), F.lit(False))


def nan_to_null(d: Column) -> Column:
    """NaN is a missing number, never a value that compares."""
    return F.when(~F.isnan(d), d)
