"""Load the DuckDB reference SQL that tests compare the named queries against.

A query's SQL is stored at ``sql/<query name>.sql`` in its package. A ``$name`` placeholder expands
to the shared fragment ``operators/sql/<name>.sql``. The jobs themselves never use this SQL.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files


def _file(package: str, name: str):
    return files(package) / "sql" / f"{name}.sql"


def _get_query_sql_path(query: Callable):
    return _file(query.__module__.rpartition(".")[0], query.__name__)


def expand_sql_fragments(sql: str) -> str:
    """Recursively replace ``$name`` placeholders with their shared SQL fragments."""

    def load_fragment(match: re.Match) -> str:
        return expand_sql_fragments(
            _file("tillroll.operators", match[1]).read_text(encoding="utf-8")
        )

    return re.sub(r"\$([a-z_]+)", load_fragment, sql.strip())


def has_sql(query: Callable) -> bool:
    return _get_query_sql_path(query).is_file()


def load_query_sql(query: Callable) -> str:
    """Load a named query's reference SQL, which expects views named after the snapshot tables."""
    return expand_sql_fragments(_get_query_sql_path(query).read_text(encoding="utf-8"))
