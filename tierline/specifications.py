"""Reference DuckDB SQL queries that define each job's expected output from the input tables.

The queries live in the ``sql`` directories next to the jobs, and the tests compare the jobs against
them. They are written for clarity and share no code with the jobs. A query declares its
dependencies on other queries in a first-line header: ``-- uses: a, b``.
"""

import re
from graphlib import TopologicalSorter
from importlib.resources import files


def load_sql_specifications() -> dict[str, str]:
    """Return every query by name, with its dependencies inlined as CTEs."""
    sql_by_name = {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for package in ("tierline.plans", "tierline.streaming")
        for path in files(package).joinpath("sql").iterdir()
    }

    def build_dependency_graph(name: str) -> dict[str, list[str]]:
        header = re.match(r"-- uses: (.+)", sql_by_name[name])
        graph = {name: header[1].split(", ") if header else []}
        for dependency in graph[name]:
            graph |= build_dependency_graph(dependency)
        return graph

    def build_query(name: str) -> str:
        cte_names = TopologicalSorter(build_dependency_graph(name)).static_order()
        ctes = ",\n".join(
            f"{cte_name} AS (\n{sql_by_name[cte_name]})" for cte_name in cte_names
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_query(name) for name in sorted(sql_by_name)}
