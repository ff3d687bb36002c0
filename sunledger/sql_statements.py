"""Reference DuckDB SQL queries that compute each job's expected output from the input tables.

Each query is named after its job and stored in a ``sql/`` directory next to it. The queries favour
clarity over speed and share no code with the jobs, so tests can cross-check the two. A leading
``-- uses: a, b`` line declares the shared subqueries that a query depends on.

Use ``isnan`` to detect NaN. A comparison with NaN would be optimised away, because Parquet
statistics exclude NaN values.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_SQL_DIR = _PACKAGE_DIR / "plans" / "sql" / "shared"


def _resolve_subqueries(sql: str) -> dict[str, str]:
    """Recursively load the shared subqueries that ``sql`` uses, in dependency order."""
    subqueries: dict[str, str] = {}
    uses_match = re.match(r"-- uses: (.+)", sql)
    for name in uses_match[1].split(", ") if uses_match else []:
        subquery = (_SHARED_SQL_DIR / f"{name}.sql").read_text()
        subqueries |= _resolve_subqueries(subquery) | {name: subquery}
    return subqueries


def with_subqueries(sql: str) -> str:
    """Return ``sql`` with its shared subqueries prepended as CTEs."""
    ctes = [
        f"{name} AS (\n{subquery})"
        for name, subquery in _resolve_subqueries(sql).items()
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})" if ctes else sql


def sql_statements() -> dict[str, str]:
    """Return self-contained queries, keyed by job name, for all jobs expressible in SQL."""
    files = sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))
    return {file.stem: with_subqueries(file.read_text()) for file in files}
