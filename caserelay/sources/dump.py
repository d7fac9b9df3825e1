"""Load a table's CSV dump, quarantining invalid rows rather than repairing or dropping them."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, size, struct, when
from pyspark.sql.types import StructField, StructType

from caserelay.functions.cleaning import collect_matching_names
from caserelay.schema import BIGINT, DATE, INT, TIMESTAMP, STRING, build_schema
from caserelay.sinks.split import ValidationSplit, write_validation_split

# RFC 4180 CSV with a header. An unquoted empty field is null; a quoted one is the empty string.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Expected format per type. A cast alone would accept "2024" as a date or ignore trailing characters.
_TYPE_PATTERNS = {
    BIGINT: r"-?\d+",
    INT: r"-?\d+",
    DATE: r"(?!0000)\d{4}-\d\d-\d\d",
    TIMESTAMP: r"(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?",
}


def load_dump(
    spark: SparkSession, dump_path: str, schema: StructType, destination: str
) -> ValidationSplit:
    """Load CSV files as a typed table and quarantine rows that fail type validation.

    A quarantined row keeps its valid values, lists the invalid columns in ``misfits`` and holds
    the original strings in ``raw``. A row with the wrong number of fields is also quarantined, with
    its full text in ``raw.whole_row``. The load fails if a file's header does not match the schema.
    """
    raw_df = _read_as_text(spark, dump_path, schema)
    cast_failures = {
        field.name: col(field.name).isNotNull() & _try_cast_column(field).isNull()
        for field in schema
        if field.dataType != STRING
    }
    invalid_columns = collect_matching_names(
        {**cast_failures, "whole_row": raw_df.whole_row.isNotNull()}
    )
    is_valid = size("misfits") == 0
    validated_df = raw_df.withColumn("misfits", invalid_columns).select(
        *(_try_cast_column(field).alias(field.name) for field in schema),
        "misfits",
        when(~is_valid, struct(*raw_df.columns)).alias("raw"),
    )
    accepted_df, quarantined_df = write_validation_split(
        validated_df, is_valid, destination
    )
    return ValidationSplit(accepted_df.select(*schema.names), quarantined_df)


def _read_as_text(spark: SparkSession, dump_path: str, schema: StructType) -> DataFrame:
    # By default Spark reads both quoted and unquoted empty fields as null. With a nullValue that
    # never occurs in the data, only unquoted empty fields become null.
    return (
        spark.read.schema(
            build_schema(**dict.fromkeys(schema.names, STRING), whole_row=STRING)
        )
        .options(**CSV_OPTIONS)
        .options(
            multiLine=True,
            enforceSchema=False,
            nullValue=uuid4().hex,
            columnNameOfCorruptRecord="whole_row",
        )
        .csv(dump_path)
    )


def _try_cast_column(field: StructField) -> Column:
    raw_value = col(field.name)
    if field.dataType not in _TYPE_PATTERNS:
        return raw_value.try_cast(field.dataType)
    matches_format = raw_value.rlike(rf"\A{_TYPE_PATTERNS[field.dataType]}\z")
    return when(matches_format, raw_value.try_cast(field.dataType))
