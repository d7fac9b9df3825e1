"""Validate reports and their survivor details before export."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, size

from caserelay.functions.cleaning import collect_matching_names
from caserelay.functions.times import is_known_date
from caserelay.operators.skew import broadcast_if_small
from caserelay.schema import FLAGS, MAX_AGE
from caserelay.sinks.split import ValidationSplit, write_validation_split
from caserelay.sources.tables import read_tables
from caserelay.storage.scratch import create_scratch_folder


def with_validation_errors(
    reports: DataFrame, details: DataFrame, sub_counties: DataFrame
) -> DataFrame:
    """Add a ``problems`` column listing failed checks. A check that evaluates to null passes."""
    county_lookup = sub_counties.selectExpr(
        "id AS sub_county_id", "county_id AS listed_county_id"
    )
    enriched_details = details.join(
        broadcast_if_small(county_lookup), "sub_county_id", "left"
    )
    detail_checks = enriched_details.groupBy(col("case_id").alias("id")).agg(
        count("*").alias("detail_rows"),
        bool_or(~col("age_estimate").between(0, MAX_AGE)).alias("bad_age"),
        bool_or(col("county_id") != col("listed_county_id")).alias("bad_county"),
    )
    is_after_intake = col("incident_date") > col("created_at").cast("date")
    error_conditions = {
        "no_stamp": col("updated_at").isNull(),
        "stamp_order": col("updated_at") < col("created_at"),
        "incident_date": ~is_known_date("incident_date") | is_after_intake,
        "flag_text": reduce(or_, (~col(flag).isin("yes", "no") for flag in FLAGS)),
        "no_details": col("detail_rows").isNull(),
        "age": col("bad_age"),
        "county": col("bad_county"),
    }
    joined = reports.join(detail_checks, "id", "left")
    return joined.select(
        *reports.columns, collect_matching_names(error_conditions).alias("problems")
    )


def write_validated_reports(
    validated_reports: DataFrame, destination: str
) -> ValidationSplit:
    """Write valid reports to a table and quarantine invalid ones with all columns and errors."""
    return write_validation_split(validated_reports, size("problems") == 0, destination)


def validate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all reports into a new table and a quarantine folder, and return validation results."""
    tables = read_tables(
        spark, data_dir, "incident_reports", "survivor_details", "sub_counties"
    )
    valid, invalid = write_validated_reports(
        with_validation_errors(*tables),
        f"{create_scratch_folder(spark, 'valid')}/reports",
    )
    return valid.union(invalid).select(
        "id", (size("problems") == 0).alias("is_valid"), "problems"
    )
