"""Reference definitions of the queries, written in DuckDB SQL over the extracts.

Each package stores its definitions as ``sql/<query name>.sql``. They favor clarity over performance and assume the
default settings. The tests compare the output of the Spark jobs against them.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files


def get_sql_definition(query: Callable) -> str | None:
    """Return a query's full reference SQL, or None if it has none. The SQL reads views named after the extracts."""
    sql_file = (
        files(query.__module__.rpartition(".")[0]) / "sql" / f"{query.__name__}.sql"
    )
    return (
        with_shared_ctes(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def with_shared_ctes(statement: str) -> str:
    """Wrap ``statement`` in a query that defines the CTEs shared by all definitions."""
    shared_ctes = (files("tillhouse.star") / "sql" / "star_relations.sql").read_text(
        encoding="utf-8"
    )
    return f"{shared_ctes}\nSELECT * FROM (\n{statement})"
