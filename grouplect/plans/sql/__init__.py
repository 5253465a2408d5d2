"""DuckDB SQL reference implementations of the queries, used to validate their results.

``NAME.sql`` computes the query or intermediate table of that name from the capture's tables. Its
``-- uses:`` header lists its dependencies: the other files that it references as tables.
"""

import re
from graphlib import TopologicalSorter
from html.entities import name2codepoint
from pathlib import Path
from string import Template

from grouplect.functions.tokens import TOKEN_CLASSES

_SQL_DIR = Path(__file__).parent


def _quote_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


_TOKEN_CLASS_CASES = [
    f"WHEN regexp_full_match(token, {_quote_literal(pattern)}) THEN '{name}'"
    for name, pattern in TOKEN_CLASSES.items()
]

# Values substituted for the $PLACEHOLDERS in the SQL templates.
_CONSTANTS = {
    "HTML4_CODE_POINTS": f"MAP {name2codepoint}",
    "TOKEN_PATTERN": _quote_literal("|".join(TOKEN_CLASSES.values())),
    "URL_PATTERN": _quote_literal(TOKEN_CLASSES["url"]),
    "TOKEN_CLASS": f"CASE {' '.join(_TOKEN_CLASS_CASES)} END",
}


def names() -> set[str]:
    """Return the names of all queries and intermediate tables that have a SQL file."""
    return {path.stem for path in _SQL_DIR.glob("*.sql")}


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement with all transitive dependencies as CTEs."""
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        cte_name = pending.pop()
        header = re.match(r"-- uses: (.*)", _source(cte_name))
        dependencies[cte_name] = header[1].split(", ") if header else []
        pending += dependencies[cte_name]
    cte_order = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_source(cte_name)})" for cte_name in cte_order
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _source(name: str) -> str:
    template = Template((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))
    return template.safe_substitute(_CONSTANTS)
