"""Reference SQL that defines the expected query results.

Each query that can be expressed in SQL has a DuckDB statement in its package's ``sql`` folder,
named after the function. The statements are written for clarity, not speed. The tests compare
query results against them; the library never runs them.
"""

from collections.abc import Callable
from importlib.resources import files


def sql_for(query: Callable) -> str | None:
    """Return a query function's reference SQL, if any. It reads views named after the tables."""
    package = query.__module__.rpartition(".")[0]
    sql_file = files(package) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
