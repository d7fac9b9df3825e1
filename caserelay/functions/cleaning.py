"""Parse and normalize flags, codes and manually entered text."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    expr,
    lit,
    lower,
    nullif,
    trim,
    when,
)

from caserelay.functions.quoting import name_sql


def is_yes(column: str) -> Column:
    """Return true for exactly ``yes`` and false for any other value, including null."""
    return expr(f"{name_sql(column)} <=> 'yes'")


def convert_flags_to_boolean(df: DataFrame, flag_columns: Iterable[str]) -> DataFrame:
    """Convert yes/no string columns to the booleans that the feed sends."""
    return df.withColumns({flag: is_yes(flag) for flag in flag_columns})


def normalize_text(column: str) -> Column:
    """Trim and lowercase a string column."""
    return lower(trim(column))


def parse_yes_no(column: str) -> Column:
    """Normalize a flag and return 1 for yes, 0 for no and null otherwise."""
    normalized = normalize_text(column)
    return when(normalized == "yes", 1).when(normalized == "no", 0)


def normalize_status(column: str = "status") -> Column:
    """Trim and lowercase a case status, defaulting to ``unknown`` if null or blank."""
    return coalesce(nullif(normalize_text(column), lit("")), lit("unknown"))


def is_code(value: Column) -> Column:
    """Check whether an id is set. The source uses both null and 0 for a missing reference."""
    return value.isNotNull() & (value != 0)


def drop_blank_codes(codes: Column) -> Column:
    """Remove null and 0 from an id array, preserving order and duplicates."""
    return F.filter(codes, is_code)


def collect_matching_names(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
