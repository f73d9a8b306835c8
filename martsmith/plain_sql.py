"""Independent reference implementations of each query in plain DuckDB SQL over the source tables.

The statements are in ``sql`` folders next to the code, and the tests compare each query with its reference. A
``-- uses: a, b`` line makes the statements in ``a.sql`` and ``b.sql`` available as CTEs.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def _load_with_dependencies(name: str) -> dict[str, str]:
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    statements: dict[str, str] = {}
    for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in dependencies.split(", "):
            statements |= _load_with_dependencies(dependency)
    return statements | {name: sql}


def build_statement(name: str) -> str:
    """Build a self-contained statement from the named ``.sql`` file and its dependencies."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
