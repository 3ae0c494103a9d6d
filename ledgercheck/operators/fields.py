"""Typed views of the twelve transaction fields.

Rules never read input columns directly. They read ``_v_<field>`` columns,
added here once per plan, so that a landed typed table, partner CSV text and
online JSON text all reach the rules in the same form:

* text is stripped of Unicode white space and blank text is missing;
* a NaN double is missing; +Infinity is a number;
* ``_v_invalid`` lists fields whose text was present but unusable;
* ``_r_<field>`` keeps the raw text of the fields whose value a message quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import parse, text

FIELDS = (
    "transaction_id",
    "account_id",
    "amount",
    "currency",
    "transaction_type",
    "timestamp",
    "country_code",
    "merchant_category",
    "account_age_days",
    "daily_tx_count",
    "is_flagged",
    "balance_before",
)

FIELD_TYPES = {
    "transaction_id": "string",
    "account_id": "string",
    "amount": "double",
    "currency": "string",
    "transaction_type": "string",
    "timestamp": "timestamp",
    "country_code": "string",
    "merchant_category": "string",
    "account_age_days": "bigint",
    "daily_tx_count": "bigint",
    "is_flagged": "boolean",
    "balance_before": "double",
}

# Fields whose raw text a schema message quotes when the value is unusable.
QUOTED_FIELDS = ("amount", "timestamp", "account_age_days", "daily_tx_count", "balance_before")

PREFIX = "_v_"
RAW_PREFIX = "_r_"
INVALID = "_v_invalid"
TOTAL = "_v_total"


def v(name: str) -> Column:
    """The typed value of a field."""
    return F.col(PREFIX + name)


def raw(name: str) -> Column:
    """The raw text of a quoted field."""
    return F.col(RAW_PREFIX + name)


def invalid(name: str) -> Column:
    """True where the field's text was present but could not be typed."""
    return F.array_contains(F.col(INVALID), F.lit(name))


def missing(name: str) -> Column:
    """True where the field is absent, null, blank or NaN."""
    return v(name).isNull() & ~invalid(name)


def _typed(columns: set[str], name: str) -> Column:
    kind = FIELD_TYPES[name]
    if name not in columns:
        return F.lit(None).cast(kind)
    c = F.col(name)
    if kind == "string":
        return text.clean_text(c)
    if kind == "double":
        return parse.nan_to_null(c.cast("double"))
    return c.cast(kind)


def with_typed_fields(df: DataFrame) -> DataFrame:
    """Add typed views over an already typed table (Parquet, Delta, ...)."""
    present = set(df.columns)
    cols = {PREFIX + f: _typed(present, f) for f in FIELDS}
    for f in QUOTED_FIELDS:
        cols[RAW_PREFIX + f] = F.col(f).cast("string") if f in present else F.lit(None).cast("string")
    cols[INVALID] = F.array().cast("array<string>")
    return df.withColumns(cols)


def _parse_text(name: str, t: Column) -> Column:
    kind = FIELD_TYPES[name]
    if kind == "string":
        return t
    if kind == "double":
        return parse.parse_double(t)
    if kind == "bigint":
        return parse.parse_long(t)
    if kind == "timestamp":
        return parse.parse_timestamp(t)
    return parse.parse_boolean(t)


TEXT_PREFIX = "_t_"


def with_text_fields(df: DataFrame, source: dict[str, Column] | None = None) -> DataFrame:
    """Add typed views over raw text fields (partner CSV, online JSON).

    ``source`` maps a field to the column holding its text; by default the
    column of the same name, or null when the table lacks it. Stripped text is
    computed once in its own projection and the parsers read that column.
    """
    stripped = {}
    present = set(df.columns)
    for f in FIELDS:
        if source and f in source:
            src = source[f]
        elif f in present:
            src = F.col(f)
        else:
            src = F.lit(None).cast("string")
        stripped[TEXT_PREFIX + f] = text.clean_text(src)
    staged = df.withColumns(stripped)
    typed = {}
    for f in FIELDS:
        t = F.col(TEXT_PREFIX + f)
        typed[PREFIX + f] = _parse_text(f, t)
        if f in QUOTED_FIELDS:
            typed[RAW_PREFIX + f] = t
    staged = staged.withColumns(typed)
    flags = [F.when(F.col(TEXT_PREFIX + f).isNotNull() & F.col(PREFIX + f).isNull(), F.lit(f)) for f in FIELDS]
    return staged.withColumn(INVALID, F.array_compact(F.array(*flags))).drop(*stripped)


def drop_internal(df: DataFrame) -> DataFrame:
    """Remove every helper column added by this package."""
    return df.drop(*[c for c in df.columns if c.startswith(("_v_", "_r_", "_h_", "_g_", "_l_", "_t_"))])
