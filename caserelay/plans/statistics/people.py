"""Report counts by survivor demographics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
    year,
)

from caserelay.functions.cleaning import normalize_text
from caserelay.operators.skew import broadcast_if_small
from caserelay.schema import MAX_AGE
from caserelay.sources.tables import read_tables


def _explode_age_brackets(lookups: DataFrame) -> DataFrame:
    """Explode each bracket into one row per valid age, turning the range join into an equi-join."""
    min_age = greatest("min", lit(0))
    max_age = least("max", lit(MAX_AGE))
    brackets = lookups.filter(
        (lookups.table_name == "age_brackets") & col("min").isNotNull()
    )
    return brackets.filter(min_age <= max_age).select(
        col("id").alias("bracket_id"),
        explode(sequence(min_age, max_age)).alias("age_estimate"),
    )


def count_by_age_and_gender(
    reports: DataFrame, details: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Count distinct reports per incident year, age bracket and gender. Brackets may overlap."""
    normalized = normalize_text("gender")
    gender = when(normalized.isin("female", "male"), normalized).otherwise(
        "other_or_unknown"
    )
    demographics = (
        details.join(
            broadcast_if_small(_explode_age_brackets(lookups)), "age_estimate", "left"
        )
        .select(col("case_id").alias("id"), "bracket_id", gender.alias("gender"))
        .distinct()
    )
    return (
        demographics.join(
            reports.select("id", year("incident_date").alias("incident_year")), "id"
        )
        .groupBy("incident_year", "bracket_id", "gender")
        .agg(count("*").alias("reports"))
    )


def age_gender_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down all reports by age and gender, using the site's configured age brackets."""
    tables = ("incident_reports", "survivor_details", "lookup_entries")
    return count_by_age_and_gender(*read_tables(spark, data_dir, *tables))
