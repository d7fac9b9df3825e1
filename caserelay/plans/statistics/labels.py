"""Resolve report codes to their lookup labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from caserelay.bundle import LABEL_FIELDS, LOOKUP_FIELDS
from caserelay.functions.cleaning import is_code
from caserelay.operators.skew import broadcast_if_small
from caserelay.schema import CODED_COLUMNS
from caserelay.sources.tables import read_tables


def label_codes(reports: DataFrame, lookups: DataFrame) -> DataFrame:
    """Resolve each report's ten codes to labels and count non-blank codes with no lookup row."""
    lookups = broadcast_if_small(lookups)
    labels, unresolved_count = [], lit(0)
    for column, table_name in CODED_COLUMNS.items():
        label_field = next(
            field for field in LABEL_FIELDS if field in LOOKUP_FIELDS[table_name]
        )
        entries = lookups.filter(lookups.table_name == table_name)
        entries = entries.select(
            col("id").alias(column), struct(label_field).alias(table_name)
        )
        reports = reports.join(entries, column, "left")
        labels.append(col(table_name)[label_field].alias(column.removesuffix("_id")))
        unresolved_count += (is_code(col(column)) & col(table_name).isNull()).cast(
            "int"
        )
    return reports.select("id", *labels, unresolved_count.alias("unresolved"))


def resolve_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every report with its codes resolved to lookup labels."""
    return label_codes(
        *read_tables(spark, data_dir, "incident_reports", "lookup_entries")
    )
