"""DuckDB reference queries that the tests compare job results against.

Each query is a ``.sql`` file next to its job. It reads the input tables by name, and may reference
any other query by file name as if it were a view.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

from tallyhouse.catalog import REPORTS

REPORT_LAYOUTS_SQL = " UNION ALL ".join(f"""
    SELECT '{spec.report}' AS report, '{spec.file_name}' AS file_name, '{spec.mode}' AS mode,
        {spec.header_rows} AS header_rows, {spec.footer_rows} AS footer_rows,
        {spec.names} AS names, {[column_type.value for column_type in spec.types.values()]} AS types,
        {list(spec.keys)}::VARCHAR[] AS keys
    """ for spec in REPORTS)


@cache
def _load_sql_sources() -> dict[str, str]:
    files = sorted(Path(__file__).parent.rglob("*.sql"))
    sql_by_name = {file.stem: file.read_text("utf-8") for file in files}
    return {"report_layouts": REPORT_LAYOUTS_SQL, **sql_by_name}


def _resolve_dependencies(name: str) -> list[str]:
    """Return a query's direct and transitive dependencies in topological order."""
    relations = re.findall(r"\b(?:FROM|JOIN) (\w+)", _load_sql_sources()[name])
    direct_deps = [
        relation for relation in relations if relation in _load_sql_sources()
    ]
    return list(
        dict.fromkeys(
            query for dep in direct_deps for query in (*_resolve_dependencies(dep), dep)
        )
    )


def build_query(name: str) -> str:
    """Build the named query with its dependencies as CTEs, so it needs only the input tables."""
    ctes = [
        f"{query} AS (\n{_load_sql_sources()[query]})"
        for query in (*_resolve_dependencies(name), name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
