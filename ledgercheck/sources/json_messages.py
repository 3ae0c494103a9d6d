"""Online JSON transaction messages.

A body is accepted when, stripped of surrounding white space, it is exactly
one complete JSON object; the bare token NaN counts as a number. Each of the
twelve fields becomes text: strings unescaped, numbers and booleans as
written, arrays and objects as JSON text. Decoding is ``from_json`` with an
all-string schema, so it runs in the JVM and works the same on streams.

Completeness is tested by two parses: as the only element of a JSON array and
as the only member of an object. Trailing text, a second document or a stray
closing bracket fails at least one of them. Numbers are put in quotes before
decoding, which keeps their digits; within arrays and objects they are not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip
from ..operators.fields import FIELDS

_OPTIONS = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false", "mode": "PERMISSIVE"}
_SCHEMA = ", ".join(f"`{f}` string" for f in FIELDS)
_TEXT = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
# The next number after texts, words and punctuation.
_UP_TO_NUMBER = rf'\G((?:[^"0-9-]++|{_TEXT})*+)({_NUMBER})'


def _with_parsed(messages: DataFrame) -> DataFrame:
    """Parsed forms of a body, as columns: every field read from them shares one parse."""
    text = F.col("_j_text")
    member_options = {**_OPTIONS, "columnNameOfCorruptRecord": "bad"}
    return messages.withColumn("_j_text", strip(F.col("body"))).withColumns({
        "_j_elements": F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", _OPTIONS),
        "_j_member": F.from_json(F.concat(F.lit('{"d":'), text, F.lit("}")), "d string, bad string", member_options),
        "_j_nested": F.from_json(text, _SCHEMA, _OPTIONS),
        "_j_fields": F.from_json(F.regexp_replace(text, _UP_TO_NUMBER, '$1"$2"'), _SCHEMA, _OPTIONS),
    })


def _body_checks() -> dict[str, Column]:
    """``corrupt`` flag and dead-letter ``reason`` of a parsed body."""
    text = F.col("_j_text")
    # Besides NaN the parser takes tokens for infinity, which no valid document has outside texts.
    infinite = text.rlike("INF|Infinity") & F.regexp_replace(text, _TEXT, "").rlike("INF|Infinity")
    one = (F.coalesce(F.size("_j_elements"), F.lit(-1)) == 1) & F.col("_j_member.bad").isNull() & ~infinite
    is_object = text.startswith("{") & one
    reason = (
        F.when(text == "", F.lit("empty"))
        .when(is_object, F.lit(None).cast("string"))
        .when(one, F.lit("not_object"))
        .otherwise(F.lit("not_json"))
    )
    return {"corrupt": ~is_object, "reason": reason}


def _decoded(name: str) -> Column:
    """The raw text of a field of an accepted body; null for corrupt ones."""
    nested = F.col(f"_j_nested.{name}")
    value = F.when(nested.rlike(r"^[\[{]"), nested).otherwise(F.col(f"_j_fields.{name}"))
    # The token NaN comes back from the string conversion in quotes.
    value = F.when(value == '"NaN"', F.lit("NaN")).otherwise(value)
    return F.when(~F.col("corrupt"), value).alias(name)


def ingest_json(messages: DataFrame) -> DataFrame:
    """msg_id, received_at, supplied total, corrupt flag and the twelve raw fields."""
    flagged = _with_parsed(messages).withColumn("corrupt", _body_checks()["corrupt"])
    return flagged.select("msg_id", "received_at", "daily_accumulated_usd", "corrupt", *map(_decoded, FIELDS))


def corrupt_messages(messages: DataFrame) -> DataFrame:
    """Messages that are not one JSON object, with the reason; works on streams."""
    return _with_parsed(messages).withColumns(_body_checks()).where("corrupt").select("msg_id", "received_at", "reason", "body")
