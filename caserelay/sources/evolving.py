"""Schema inference and type widening for Parquet files whose schema has evolved."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    FloatType,
    ShortType,
    StructType,
)

from caserelay.schema import BIGINT, DATE, DOUBLE, INT, TIMESTAMP, build_schema

ColumnTypes = Mapping[str, DataType]

# Spark can losslessly read a type as any later type in its chain, so old files need no rewriting.
_TYPE_WIDENING_CHAINS = (
    (ByteType(), ShortType(), INT, BIGINT),
    (ByteType(), ShortType(), INT, DOUBLE),
    (FloatType(), DOUBLE),
    (DATE, TIMESTAMP),
)
_MAX_DECIMAL_PRECISION = 38


class IncompatibleTypeError(TypeError):
    """Raised when a column's incoming type cannot be merged with its existing type."""


def find_wider_type(left: DataType, right: DataType) -> DataType | None:
    """Return a type that both inputs widen to losslessly, or ``None`` if there is none."""
    if left == right:
        return left
    if isinstance(left, DecimalType) and isinstance(right, DecimalType):
        scale = max(left.scale, right.scale)
        precision = scale + max(
            left.precision - left.scale, right.precision - right.scale
        )
        return (
            DecimalType(precision, scale)
            if precision <= _MAX_DECIMAL_PRECISION
            else None
        )
    chains = (
        chain for chain in _TYPE_WIDENING_CHAINS if left in chain and right in chain
    )
    return next((max(left, right, key=chain.index) for chain in chains), None)


def merge_column_types(
    table: str, existing: ColumnTypes, incoming: ColumnTypes
) -> dict[str, DataType]:
    """Merge column types by name. Raise ``IncompatibleTypeError`` if a column has no common type."""
    merged = dict(existing)
    for name, dtype in incoming.items():
        merged[name] = find_wider_type(existing.get(name, dtype), dtype)
        if merged[name] is None:
            raise IncompatibleTypeError(
                f"{table}.{name} is {dtype.simpleString()} but was {existing[name].simpleString()}"
            )
    return merged


def infer_column_types(
    spark: SparkSession, path: str, table: str, columns: Collection[str]
) -> ColumnTypes:
    """Infer a common type across the files at ``path`` for each requested column found in any."""
    merged: ColumnTypes = {}
    for schema in _read_schemas(spark, [path]):
        file_types = {field.name.lower(): field.dataType for field in schema}
        merged = merge_column_types(
            table,
            merged,
            {name: file_types[name] for name in columns if name in file_types},
        )
    return merged


def _read_schemas(spark: SparkSession, paths: list[str]) -> Iterator[StructType]:
    """Yield schemas from Spark's distributed footer merge, bisecting the files on a type conflict."""
    try:
        yield spark.read.parquet(*paths, mergeSchema=True).schema
    except (PySparkException, Py4JJavaError) as error:
        files = sorted(
            spark.read.schema(build_schema(id=BIGINT)).parquet(*paths).inputFiles()
        )
        if "CANNOT_MERGE" not in str(error) or len(files) < 2:
            raise
        for half in (files[: len(files) // 2], files[len(files) // 2 :]):
            yield from _read_schemas(spark, list(map(unquote, half)))
