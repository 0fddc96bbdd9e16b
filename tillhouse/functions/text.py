"""String helpers for display labels and SQL literals."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, expr


def label(
    code_col: str, labels: Mapping[str, str], default: str | None = None
) -> Column:
    """Map a code column to display names. Unmapped codes fall back to ``default`` if given, or else pass through."""
    cases = " ".join(
        f"WHEN {sql_text(code)} THEN {sql_text(name)}" for code, name in labels.items()
    )
    return expr(
        f"CASE {code_col} {cases} ELSE {code_col if default is None else sql_text(default)} END"
    )


def has_text(col_name: str) -> Column:
    """Check whether a string column is neither null nor empty."""
    return col(col_name).isNotNull() & (col(col_name) != "")


def sql_text(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_list(values: Iterable[str]) -> str:
    return ", ".join(map(sql_text, values))
