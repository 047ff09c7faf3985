"""SQL specifications for the jobs.

A `<name>.sql` file next to a job defines its expected output in plain DuckDB SQL, without regard for scale. The tests
validate each job against its spec. A spec may select from another spec by name.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_specs() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def has_spec(name: str) -> bool:
    return name in _load_specs()


def inline_specs(query: str) -> str:
    """Inline the specs that a query depends on as CTEs, producing a single statement over the source tables."""
    specs = _load_specs()

    def find_referenced_specs(sql: str) -> list[str]:
        return [table for table in _TABLE_NAME_PATTERN.findall(sql) if table in specs]

    dependencies: dict[str, list[str]] = {}
    pending = find_referenced_specs(query)
    while pending:
        name = pending.pop()
        dependencies[name] = find_referenced_specs(specs[name])
        pending += [table for table in dependencies[name] if table not in dependencies]
    ctes = ",\n".join(
        f"{cte_name} AS (\n{specs[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\n{query}"


def spec_sql(name: str) -> str:
    """Return the named spec as a single statement over the source tables."""
    return inline_specs(f"SELECT * FROM {name}")
