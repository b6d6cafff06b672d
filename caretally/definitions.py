"""Reference SQL definitions of each query's expected output.

Every package has one ``sql/<name>.sql`` file per query, written in DuckDB's dialect for the default
dates. The statements work row by row and day by day, and are not optimized for scale. They document
the business rules, and the tests compare the Spark jobs' output against them.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def statements() -> dict[str, str]:
    """Return the SQL of every definition by name. Definitions may reference each other as tables."""
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def build_standalone_sql(name: str) -> str:
    """Build one query over the input tables, with a definition and its dependencies as CTEs.

    A ``-- Uses a as b.`` line in the definition substitutes definition ``a`` for ``b`` throughout.
    """
    sql_by_name = dict(statements())
    for replacement, replaced in re.findall(
        r"-- Uses (\w+) as (\w+)\.", sql_by_name[name]
    ):
        sql_by_name[replaced] = sql_by_name[replacement]
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        if current not in dependencies:
            sources = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql_by_name[current])
            dependencies[current] = [
                source for source in sources if source in sql_by_name
            ]
            pending += dependencies[current]
    sorted_names = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql_by_name[cte_name]})" for cte_name in sorted_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
