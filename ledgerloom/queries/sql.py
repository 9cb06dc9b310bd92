"""Reference SQL for validating query results against another engine.

A statement selects from the extracts and may reference other statements as tables. It declares
these dependencies on its first line as ``-- uses: name, name``.
"""

import re
from collections.abc import Sequence
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def find_sql_files(extra_dirs: Sequence[Path] = ()) -> dict[str, Path]:
    """Map statement names to SQL files in the library and under ``extra_dirs``."""
    return {
        file.stem: file
        for root in (_SQL_DIR, *extra_dirs)
        for file in root.rglob("*.sql")
    }


def build_sql_query(name: str, extra_dirs: Sequence[Path] = ()) -> str:
    """Build a self-contained DuckDB query with all its dependencies inlined as CTEs."""
    files = find_sql_files(extra_dirs)
    sql_by_name = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in sql_by_name:
            sql = files[cte_name].read_text(encoding="utf-8")
            if uses_match := re.match(r"-- uses: (.+)", sql):
                for dependency in uses_match[1].split(", "):
                    add_cte(dependency)
            sql_by_name[cte_name] = sql

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
