"""DuckDB reference queries that define each job's expected output.

Each ``<job>.sql`` file sits next to the job's code. It is written for clarity rather than scale, so
it is an independent check of the Spark plan, and the tests compare the two. A query may read the
results of other queries by declaring them as dependencies on a ``-- uses:`` line.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    files = sorted(Path(__file__).parent.rglob("*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def has_expected_sql(name: str) -> bool:
    return name in _load_statements()


def build_expected_sql(name: str) -> str:
    """Build a self-contained query with dependencies as CTEs. Input tables must exist as views."""
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{_load_statements()[cte]})"
        for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    """Return the distinct transitive dependencies of ``name`` in topological order, then ``name``."""
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_statements()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    upstream
                    for dep in direct_deps
                    for upstream in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )
