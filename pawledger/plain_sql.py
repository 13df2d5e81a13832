"""Reference implementations of the queries in DuckDB SQL.

Each ``sql/<name>.sql`` file defines a result as simply as possible, without optimizing for scale. The tests
compare the Spark jobs against them. A ``-- uses: a, b`` line declares the other statements it depends on.
"""

from __future__ import annotations

import re
from pathlib import Path

PACKAGE_FOLDER = Path(__file__).parent


def statement(name: str) -> str:
    """Return the self-contained SQL statement for the query ``name``."""
    path = next(PACKAGE_FOLDER.glob(f"*/sql/{name}.sql"), None)
    if path is None:
        raise KeyError(f"There is no SQL statement called {name!r}.")
    return load(path)


def load(path: Path) -> str:
    """Read a SQL statement and prepend its dependencies as CTEs."""
    sql = path.read_text(encoding="utf-8")
    dependencies = [
        name
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE)
        for name in line.split(", ")
    ]
    if not dependencies:
        return sql
    ctes = ",\n".join(f"{name} AS (\n{statement(name)})" for name in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
