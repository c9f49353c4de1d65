"""Independent reference queries in DuckDB SQL, which the tests compare job output against.

Each package keeps them in its ``sql`` directory, one file per result and named after it. A query
reads the source tables as views, and may refer to any other reference query by name. The queries
favour obvious correctness over performance.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8").strip() for file in files}


def list_reference_queries() -> set[str]:
    return set(_load_statements())


def get_reference_sql(name: str, existing_tables: Collection[str] = ()) -> str:
    """Return the named reference query, with CTEs for dependencies not in ``existing_tables``."""
    return with_reference_ctes(_load_statements()[name], existing_tables)


def with_reference_ctes(query: str, existing_tables: Collection[str] = ()) -> str:
    """Prepend the reference queries that ``query`` depends on as common table expressions."""
    statements, dependencies = _load_statements(), []

    def visit(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if (
                name in statements
                and name not in dependencies
                and name not in existing_tables
            ):
                visit(statements[name])
                dependencies.append(name)

    visit(query)
    if not dependencies:
        return query
    ctes = ",\n".join(f"{name} AS (\n{statements[name]}\n)" for name in dependencies)
    with_match = re.match(r"(?:--.*\n)*WITH( RECURSIVE)?\s", query)
    if with_match:
        return f"WITH{with_match[1] or ''} {ctes},\n{query[with_match.end() :]}"
    return f"WITH {ctes}\n{query}"
