"""Reference SQL definitions of the reports, in DuckDB's dialect, over the raw tables.

Each package keeps them in its ``sql`` directory, one file per result. They specify the expected
output without optimising for scale, and the tests compare the Spark jobs against them. A first
line of ``-- uses: a, b`` makes other definitions available as tables with those names.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether a SQL definition exists for ``name``."""
    return name in _SQL_FILES


def build_sql_definition(name: str) -> str:
    """Build a self-contained SQL statement for ``name``, with its dependencies as CTEs."""
    statements: dict[str, str] = {}

    def add_definition(definition_name: str) -> None:
        sql = _SQL_FILES[definition_name].read_text(encoding="utf-8")
        header = re.match(r"-- uses: (.+)", sql)
        for dependency in header[1].split(", ") if header else []:
            add_definition(dependency)
        statements.setdefault(definition_name, sql)

    add_definition(name)
    ctes = ",\n".join(
        f"{table} AS MATERIALIZED (\n{sql})" for table, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
