"""Helpers for comparing Spark results with DuckDB queries over the same Parquet tables."""

from __future__ import annotations

import json
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from caserelay.schema import TABLE_SCHEMAS


def open_tables(
    data_dir: str, table_names: Iterable[str] = TABLE_SCHEMAS
) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each named table in ``data_dir``."""
    connection = duckdb.connect()
    for name in table_names:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list<{_type_name(data_type.value_type)}>"
    if pa.types.is_struct(data_type):
        return ", ".join(
            f"{field.name} {_type_name(field.type)}" for field in data_type
        )
    return str(data_type)


def _normalize_json(text: str) -> str:
    return json.dumps(json.loads(text, parse_int=float), sort_keys=True)


def _normalize_table(table: pa.Table) -> pa.Table:
    """Canonicalize JSON, and round floats to ignore differences caused by summation order."""
    for index, field in enumerate(table.schema):
        if field.name == "record" or pa.types.is_floating(field.type):
            normalize = _normalize_json if field.name == "record" else "{:.11g}".format
            values = [
                None if value is None else normalize(value)
                for value in table[index].to_pylist()
            ]
            table = table.set_column(index, field.name, pa.array(values, pa.string()))
    return table


def assert_matches_sql(
    result_df: DataFrame,
    sql: str,
    data_dir: str,
    table_names: Iterable[str] = TABLE_SCHEMAS,
) -> None:
    """Assert that columns, types and rows match, including duplicates and ignoring row order."""
    connection = open_tables(data_dir, table_names)
    actual = result_df.toArrow()
    expected = pa.table(connection.sql(sql))
    assert _type_name(pa.struct(actual.schema)) == _type_name(
        pa.struct(expected.schema)
    )
    connection.register("actual", _normalize_table(actual))
    connection.register("expected", _normalize_table(expected))
    unexpected = (
        connection.sql("FROM actual EXCEPT ALL FROM expected").limit(3).fetchall()
    )
    missing = connection.sql("FROM expected EXCEPT ALL FROM actual").limit(3).fetchall()
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected}\nmissing: {missing}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in ascending order, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=_nulls_first)


def _nulls_first(value):
    if isinstance(value, (list, tuple)):
        return True, [_nulls_first(element) for element in value]
    return value is not None, value
