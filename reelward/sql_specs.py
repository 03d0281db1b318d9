"""Reference SQL queries for validating job outputs on small datasets.

Each file in an ``sql`` folder next to the jobs contains one DuckDB query, written for clarity
rather than scale. A ``-- uses: a, b`` directive lists the queries it depends on.
"""

from __future__ import annotations

from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
_USES_DIRECTIVE = "-- uses:"


def list_spec_names() -> list[str]:
    """Return the sorted names of all reference queries."""
    return sorted(_SQL_FILES)


def load_sql_spec(name: str) -> str:
    """Return the named query as one statement over the input tables, with dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        query = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        for line in query.splitlines():
            if line.startswith(_USES_DIRECTIVE):
                for dependency in line.removeprefix(_USES_DIRECTIVE).split(","):
                    add_cte(dependency.strip())
        ctes.setdefault(cte_name, query)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{query})" for cte_name, query in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
