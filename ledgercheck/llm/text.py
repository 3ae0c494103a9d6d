"""Helpers shared by the text operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_text(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and nothing else.

    ``lower`` is much faster than ``translate`` and agrees with it on texts
    that are pure ASCII, where characters and bytes are equally many.
    """
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


BROADCAST_ROWS = 200_000


def if_small(frame: DataFrame) -> DataFrame:
    """Broadcast a frame counted to be small; leave others to a shuffled join.

    For frames of a few short columns: the bound is some tens of megabytes.
    """
    return F.broadcast(frame) if frame.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else frame
