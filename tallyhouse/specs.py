"""Reference SQL implementations of the jobs, which the tests compare results against.

Each package keeps these queries in its `sql` directory, one file per result or shared subquery.
They are written for DuckDB, over views named after the source files, and follow the business rules
step by step with no regard for performance. A `-- uses: a, b` line makes other files available by
name. A file with the same name as a view shadows that view throughout the statement.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        file.stem: file.read_text()
        for file in Path(__file__).parent.glob("*/sql/*.sql")
    }


def exists(name: str) -> bool:
    return name in _load_sql_files()


def build_sql_statement(name: str) -> str:
    """Build runnable SQL for one file, including its transitive dependencies as CTEs."""
    dependencies, pending = {}, [name]
    while pending:
        cte_name = pending.pop()
        directives = re.findall(
            r"^-- uses: (.*)$", _load_sql_files()[cte_name], re.MULTILINE
        )
        dependencies[cte_name] = re.findall(r"\w+", " ".join(directives))
        pending += [dep for dep in dependencies[cte_name] if dep not in dependencies]
    cte_order = sorted(
        TopologicalSorter(dependencies).static_order(),
        key=lambda cte_name: cte_name[:4] != "src_",
    )
    ctes = (
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})" for cte_name in cte_order
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
