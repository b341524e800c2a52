"""Independent reference implementations of the queries in plain SQL for DuckDB.

Each `.sql` file in the package contains one SELECT and may reference other files' results by name.
`{name}` inlines another file's full statement so that it can run against modified inputs. Tests
compare the Spark jobs' results with these statements; the jobs themselves never run them.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def statements() -> dict[str, str]:
    """Return the contents of every `.sql` file in the package, keyed by file stem."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.rglob("*.sql"))
    }


def plain_sql(name: str) -> str:
    """Build a self-contained query over the input tables, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{statements()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return re.sub(
        r"\{([a-z_]+)\}",
        lambda match: plain_sql(match[1]),
        f"WITH {ctes}\nSELECT * FROM {name}",
    )


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        table
        for table in re.findall(r"(?:FROM|JOIN)\s+(\w+)", statements()[name])
        if table in statements()
    ]
    return list(
        dict.fromkeys(
            [
                *(dep for table in direct_deps for dep in _resolve_dependencies(table)),
                name,
            ]
        )
    )
