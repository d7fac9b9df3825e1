"""Quoting helpers for building Spark SQL expression strings.

Every ``Column`` operation is a call from Python into the JVM. An expression over dozens of columns
or tables is much faster to build as a single SQL string.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def name_sql(column: str) -> str:
    """Quote a column name as a Spark SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def to_sql_literals(*values: str) -> str:
    """Format values as escaped, comma-separated SQL string literals."""
    return ", ".join(
        "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'" for v in values
    )


def build_struct(columns: Iterable[str]) -> Column:
    """Build a struct from the named columns."""
    return expr(f"struct({', '.join(map(name_sql, columns))})")
