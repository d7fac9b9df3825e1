"""Serialize values in the receiver's wire format."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import col, convert_timezone, lit, to_json
from pyspark.sql.types import ArrayType, DataType, DecimalType, StructType

from caserelay.functions.quoting import name_sql, build_struct
from caserelay.schema import DATE, TIMESTAMP, STRING, build_schema

# Wire format: explicit nulls, UTC timestamps truncated to milliseconds, and dates as midnight.
WIRE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
    "dateFormat": "yyyy-MM-dd'T00:00:00.000Z'",
}


def to_wire_json(fields: Iterable[str]) -> Column:
    """Serialize the named columns, including nested values, as one line of JSON."""
    return to_json(build_struct(fields), WIRE_OPTIONS)


def text_writer(df: DataFrame, gzip: bool) -> DataFrameWriter:
    """Return a wire text writer. Field names repeat per record, so the fastest gzip suffices."""
    gzip_options = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
    return df.write.options(**gzip_options) if gzip else df.write


def to_wire_values(df: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Cast decimals, including nested ones, to full-scale strings and dates to local midnight.

    Midnight in ``time_zone`` is expressed in UTC. Decimals are sent as strings because a JSON
    number would lose precision at the receiver. Unlike a plain cast, ``try_cast`` never uses
    scientific notation, regardless of the session configuration.
    """
    converted_columns = {}
    for field in df.schema:
        wire_type = _decimals_to_string_type(field.dataType)
        if wire_type.simpleString() != field.dataType.simpleString():
            converted_columns[field.name] = col(name_sql(field.name)).try_cast(
                wire_type
            )
        elif field.dataType == DATE and time_zone != "UTC":
            midnight = col(name_sql(field.name)).cast(TIMESTAMP)
            converted_columns[field.name] = convert_timezone(
                lit(time_zone), lit("UTC"), midnight
            )
    return df.withColumns(converted_columns) if converted_columns else df


def _decimals_to_string_type(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_decimals_to_string_type(data_type.elementType))
    if isinstance(data_type, StructType):
        return build_schema(
            **{
                field.name: _decimals_to_string_type(field.dataType)
                for field in data_type
            }
        )
    return STRING if isinstance(data_type, DecimalType) else data_type
