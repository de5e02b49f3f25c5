"""Loader for the reference SQL specifications stored alongside the jobs.

Each ``<job>.sql`` file defines a job's expected result in DuckDB SQL, favoring clarity over scalability.
The tests compare job output against these queries. A file may start with a line such as
``-- uses: rain_zones`` to declare dependencies on other specs, which it can then query as tables of those names.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_spec_sql(name: str) -> bool:
    return name in _files()


def spec_sql(name: str) -> str:
    """Build a self-contained query over the input tables, with the spec's dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(spec_name: str) -> None:
        sql = _files()[spec_name].read_text(encoding="utf-8")
        for dependency in re.findall(
            r"\w+", " ".join(re.findall(r"^-- uses:(.*)", sql, re.MULTILINE))
        ):
            add_cte(dependency)
        ctes[spec_name] = sql

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
