"""Plain SQL equivalents of the exact queries, used to validate their results on small datasets with DuckDB.

Each statement is named after its query and stored in the adjacent ``sql`` directory. It reads the input tables as
views and may include another statement as a subquery by naming it in double braces.
"""

import re
from pathlib import Path

_SUBQUERY_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def _find_sql_file(name: str) -> Path | None:
    return next(Path(__file__).parent.glob(f"*/sql/{name}.sql"), None)


def has_plain_sql(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return _find_sql_file(name) is not None


def load_plain_sql(name: str) -> str:
    """Load the named SQL statement and recursively expand its subquery placeholders."""
    path = _find_sql_file(name)
    if path is None:
        raise KeyError(f"No SQL statement is named {name}")
    return _SUBQUERY_PATTERN.sub(
        lambda match: f"(\n{load_plain_sql(match[1])})",
        path.read_text(encoding="utf-8"),
    )
