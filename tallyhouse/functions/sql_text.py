"""Quoting helpers for Spark SQL expressions.

Per-column expressions are built as SQL strings, so a 62-column projection takes one call into
Spark instead of several thousand.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> str:
    return ", ".join(map(quoted, names))


def string_array_sql(names: Iterable[str]) -> str:
    """Build SQL that packs columns into a string array, so different schemas can be unioned."""
    return f"array({', '.join(f'string({quoted(name)})' for name in names)})"


def literal(text: str) -> str:
    """Quote a string as a SQL literal, escaping it to prevent ``${variable}`` substitution."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def literal_list(values: Iterable[str]) -> str:
    return ", ".join(map(literal, values))


def timestamp_literal(timestamp: datetime) -> str:
    """Format a datetime as a ``TIMESTAMP_NTZ`` literal, unaffected by the session time zone."""
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'"
