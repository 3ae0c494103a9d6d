"""Reference SQL (DuckDB dialect) stating what several jobs return.

``validated_transactions.sql`` derives day totals, rule hits and verdicts from
the ``transactions`` view; the per-job files select from it as
``validated``. Tests run these statements in DuckDB and compare with the Spark
jobs.
"""

from __future__ import annotations

from importlib import resources

_BASE = "validated_transactions"


def names() -> list[str]:
    """Jobs that have a reference statement."""
    return sorted(
        p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql") and p.name[:-4] != _BASE
    )


def _text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """A complete DuckDB statement for job ``name``."""
    body = "\n".join(line for line in _text(name).splitlines() if not line.startswith("--")).strip()
    if "validated" not in body:
        return body
    base = "\n".join(line for line in _text(_BASE).splitlines() if not line.startswith("--")).strip()
    for start in ("WITH RECURSIVE ", "WITH "):
        if body.upper().startswith(start):
            return f"{start}validated AS (\n{base}\n),\n{body[len(start):]}"
    return f"WITH validated AS (\n{base}\n)\n{body}"
