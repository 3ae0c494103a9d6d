"""User-defined rules.

A custom rule is a ``Rule`` built from Column expressions; it joins the chain
like a built-in one and takes part in the short-circuit by its severity.

``python_rule`` wraps arbitrary Python code that decides per record. The code
runs in an Arrow-batched pandas UDF, for the records that no earlier rule has
ended the chain of; an exception on one record makes that
record violate the rule (action REJECT, no field, the error in the message)
while every other record is judged normally. Built-in rules never use it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ship_code_with_tasks
from .rules import REJECT, Rule

_RESULT = T.StructType(
    [T.StructField("fires", T.BooleanType()), T.StructField("error", T.StringType())]
)


def column_rule(
    rule_id: str, severity: str, action: str, condition: Column, field: str | Column, message: str | Column
) -> Rule:
    """A rule from Column expressions over the typed field views."""
    field_col = F.lit(field) if isinstance(field, str) else field
    message_col = F.lit(message) if isinstance(message, str) else message
    return Rule(rule_id, severity, action, condition, field_col, message_col)


def _evaluator(func: Callable[..., bool]):
    @F.pandas_udf(_RESULT)
    def evaluate(reached: pd.Series, *cols: pd.Series) -> pd.DataFrame:
        fires, errors = [], []
        for asked, *values in zip(reached, *cols):
            if not asked:
                fires.append(False)
                errors.append(None)
                continue
            args = [None if (isinstance(x, float) and x != x) or x is pd.NA else x for x in values]
            try:
                fires.append(bool(func(*args)))
                errors.append(None)
            except Exception as exc:  # the rule's own failure becomes a violation
                fires.append(True)
                errors.append(f"{type(exc).__name__}: {exc}")
        return pd.DataFrame({"fires": fires, "error": errors})

    return evaluate


def python_rule(
    rule_id: str,
    severity: str,
    func: Callable[..., bool],
    inputs: Sequence[str | Column],
    action: str = REJECT,
    field: str | None = None,
    message: str = "custom rule fired",
) -> Rule:
    """A rule decided by ``func(*values)`` for each record.

    ``inputs`` are the columns passed to ``func``, null as ``None``. When the
    function raises, the record fires with action REJECT, a null field and a
    message naming the error.
    """
    ship_code_with_tasks()
    cols = [F.col(c) if isinstance(c, str) else c for c in inputs]
    slot = f"_l_py_{rule_id}"
    result = F.col(slot)
    raised = result["error"].isNotNull()
    rule = Rule(
        rule_id,
        severity,
        action,
        F.coalesce(result["fires"], F.lit(False)),
        F.when(raised, F.lit(None).cast("string")).otherwise(F.lit(field)),
        F.when(raised, F.concat(F.lit("Rule code failed: "), result["error"])).otherwise(F.lit(message)),
    )
    object.__setattr__(rule, "code", (slot, lambda reached: _evaluator(func)(reached, *cols)))
    if action != REJECT:
        object.__setattr__(rule, "reject_when", raised)
    return rule


def raised(rule: Rule) -> Column:
    """True where a python rule's code raised."""
    return F.col(f"_l_py_{rule.rule_id}")["error"].isNotNull()
