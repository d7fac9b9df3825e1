"""Strict parsing of JSON from senders that may not follow the wire format.

Spark's casts are lenient: ``"7"`` becomes a number and ``"yes"`` a boolean. These functions take
a variant and return null unless it already has the expected JSON type.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    expr,
    forall,
    get,
    lit,
    regexp_extract,
    schema_of_variant,
    substring_index,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType

from caserelay.functions.quoting import name_sql
from caserelay.schema import BIGINT, BOOLEAN, DATE, INT, TIMESTAMP, STRING

# The only timestamp format allowed on the wire, e.g. 2024-05-06T07:08:09.000Z.
WIRE_TIMESTAMP_PATTERN = r"\A(?!0000)(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3})Z\z"

# Extracting part of a variant copies it, so a parsed object is read in place under this path.
ROOT_OBJECT_PATH = "$[0]"

_VARIANT_TYPES = {BIGINT: "BIGINT", INT: "BIGINT", BOOLEAN: "BOOLEAN", STRING: "STRING"}


def parse_object(text: Column) -> Column:
    """Parse exactly one JSON object into a variant, with the object at ``ROOT_OBJECT_PATH``.

    The variant parser stops after the first value and ignores trailing content. The input is
    therefore wrapped in an array with its own hash appended as a sentinel, which is the second
    element only if the input was one complete value. Any other input returns null.
    """
    sentinel = xxhash64(text)
    wrapped_json = concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    validated = F.filter(
        array(try_parse_json(wrapped_json)),
        lambda parsed: try_variant_get(parsed, "$[1]", "bigint") == sentinel,
    )
    return when(text.rlike(r"\A\s*\{"), get(validated, 0))


def get_field(value: Column, path: str) -> Column:
    """Return the variant at a path, or null if the path does not exist."""
    return try_variant_get(value, path, "variant")


def members(value: Column, path: str = "$") -> Column:
    """Return the object at a path as a map of field names to variants; null for a non-object."""
    return try_variant_get(value, path, "map<string,variant>")


def extract_fields(value: Column, names: Iterable[str]) -> Column:
    """Extract the named fields into a struct of variants in one pass; null for a non-object."""
    fields_ddl = ", ".join(f"{name_sql(name)}: variant" for name in names)
    return try_variant_get(value, "$", f"struct<{fields_ddl}>")


def get_array_elements(value: Column, path: str = "$") -> Column:
    """Return the elements of the array at a path; null for a non-array."""
    return try_variant_get(value, path, "array<variant>")


def json_type(value: Column) -> Column:
    """Return the type: ``null``, ``boolean``, ``string``, ``array``, ``object`` or ``number``."""
    json_type_names = expr(
        "map('VOID', 'null', 'BOOLEAN', 'boolean', 'STRING', 'string',"
        " 'ARRAY', 'array', 'OBJECT', 'object')"
    )
    variant_type = substring_index(schema_of_variant(value), "<", 1)
    return coalesce(try_element_at(json_type_names, variant_type), lit("number"))


def strict_cast(value: Column, data_type: DataType) -> Column:
    """Cast a JSON value to the given type; null if its JSON type differs or it is out of range."""
    if isinstance(data_type, ArrayType):
        typed_elements = transform(
            get_array_elements(value),
            lambda element: strict_cast(element, data_type.elementType),
        )
        return when(
            forall(typed_elements, lambda element: element.isNotNull()), typed_elements
        )
    if data_type in (TIMESTAMP, DATE):
        return (
            regexp_extract(strict_cast(value, STRING), WIRE_TIMESTAMP_PATTERN, 1)
            .try_cast(TIMESTAMP)
            .cast(data_type)
        )
    type_matches = schema_of_variant(value) == _VARIANT_TYPES[data_type]
    return when(type_matches, try_variant_get(value, "$", data_type.simpleString()))


def field(value: Column, name: str, data_type: DataType) -> Column:
    """Extract an object field and strictly cast it to the given type."""
    return strict_cast(get_field(value, f"$['{name}']"), data_type)
