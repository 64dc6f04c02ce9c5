"""Reference implementations of the jobs in plain DuckDB SQL.

Each package keeps these statements in its ``sql`` folder. They ignore scalability, which keeps
them short enough to review by hand, and the tests compare the Spark jobs against them. A statement
can reference the data folder's tables by name, and any statements listed in its ``-- uses:`` line.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def list_statement_names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(_find_sql_files())


def load_sql(name: str) -> str:
    """Return a runnable SQL statement with its dependencies inlined as CTEs."""
    sql = _find_sql_files()[name].read_text()
    uses_match = re.search(r"^-- uses: (.+)$", sql, re.MULTILINE)
    if not uses_match:
        return sql
    ctes = ",\n".join(
        f"{dep} AS (\n{load_sql(dep)})" for dep in uses_match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
