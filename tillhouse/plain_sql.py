"""Reference SQL implementations of the queries, in DuckDB's dialect.

Each statement lives in a ``sql`` folder beside the corresponding Spark code. It is written for
clarity, not speed, and lets the tests compute the expected rows independently. A line
``-- uses: a, b`` declares dependencies on other statements, which are prepended as common table expressions.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def find_statement_files(*roots: Path) -> dict[str, Path]:
    """Map statement names to the SQL files in this package and any additional ``roots``."""
    return {
        path.stem: path
        for root in (_PACKAGE_DIR, *roots)
        for path in root.glob("*/sql/*.sql")
    }


def load_statement(name: str, *roots: Path) -> str:
    """Return self-contained SQL for statement ``name``. It expects views named after the source tables."""
    files = find_statement_files(*roots)
    statements: dict[str, str] = {}

    def load_with_dependencies(statement_name: str) -> None:
        sql = files[statement_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                load_with_dependencies(dependency)
        statements.setdefault(statement_name, sql)

    load_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
