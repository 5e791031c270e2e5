"""DuckDB SQL reference implementations of the queries, which tests compare with Spark's results.

The SQL favors readability over performance and shares no code with the Spark jobs. A file can read
other files' results as tables by declaring them as dependencies in a ``-- uses: a, b`` line.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path


def load_sql_statements(*extra_dirs: str) -> dict[str, str]:
    """Return a standalone statement for each ``.sql`` file here or in ``extra_dirs``, by name."""
    sql_dirs = [Path(__file__).parent, *map(Path, extra_dirs)]
    sql_by_name = {
        path.stem: path.read_text("utf-8")
        for d in sql_dirs
        for path in d.rglob("*.sql")
    }
    return {name: _inline_dependencies(name, sql_by_name) for name in sql_by_name}


def _inline_dependencies(name: str, sql_by_name: dict[str, str]) -> str:
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        lines = re.findall(r"^-- uses: (.+)$", sql_by_name[current], re.MULTILINE)
        dependencies[current] = [
            dep.strip() for line in lines for dep in line.split(",")
        ]
        pending += [dep for dep in dependencies[current] if dep not in dependencies]
    ctes = (
        f"{dep} AS (\n{sql_by_name[dep]})"
        for dep in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
