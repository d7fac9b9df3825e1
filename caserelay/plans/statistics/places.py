"""Report, survivor and service counts by location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    grouping,
    lit,
    try_divide,
    when,
)

from caserelay.schema import SURVIVOR_COLUMNS
from caserelay.sources.tables import read_tables

_LOCATION_COLUMNS = ("county_id", "sub_county_id", "ward_id")


def _select_county_names(counties: DataFrame) -> DataFrame:
    return counties.selectExpr("id AS county_id", "name AS county_name")


def count_by_location(
    reports: DataFrame, details: DataFrame, counties: DataFrame
) -> DataFrame:
    """Count distinct reports and survivors per ward, sub-county and county, plus a grand total."""
    survivors = details.select(col("case_id").alias("id"), *SURVIVOR_COLUMNS).distinct()
    survivors = survivors.join(reports, "id", "left_semi")
    aggregations = count_distinct("id").alias("reports"), count("*").alias("survivors")
    level = (
        when(grouping("ward_id") == 0, "ward")
        .when(grouping("sub_county_id") == 0, "sub_county")
        .otherwise("county")
    )
    by_location = survivors.groupingSets(
        [_LOCATION_COLUMNS, _LOCATION_COLUMNS[:2], _LOCATION_COLUMNS[:1]],
        *_LOCATION_COLUMNS,
    )
    by_location = by_location.agg(level.alias("level"), *aggregations)
    # A rollup returns no total row for empty input, whereas a global aggregate always does.
    grand_total = survivors.agg(lit("total").alias("level"), *aggregations)
    return (
        by_location.join(_select_county_names(counties), "county_id", "left")
        .unionByName(grand_total, allowMissingColumns=True)
        .select("level", *_LOCATION_COLUMNS, "county_name", "reports", "survivors")
    )


def compute_reports_per_center(
    reports: DataFrame, details: DataFrame, counties: DataFrame, centers: DataFrame
) -> DataFrame:
    """Count distinct reports and listed health centers per county and compute their ratio."""
    report_counts = (
        details.select(col("case_id").alias("id"), "county_id")
        .distinct()
        .join(reports, "id", "left_semi")
        .groupBy("county_id")
        .agg(count("*").alias("reports"))
    )
    center_counts = centers.groupBy("county_id").agg(count("*").alias("centers"))
    return (
        _select_county_names(counties)
        .join(report_counts, "county_id", "left")
        .join(center_counts, "county_id", "left")
        .fillna(0, ["reports", "centers"])
        .withColumn("reports_per_center", try_divide("reports", "centers"))
    )


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts at every geographic level across all reports."""
    tables = ("incident_reports", "survivor_details", "counties")
    return count_by_location(*read_tables(spark, data_dir, *tables))


def service_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reports per health center to identify underserved counties."""
    tables = (
        "incident_reports",
        "survivor_details",
        "counties",
        "health_centers_contacts",
    )
    return compute_reports_per_center(*read_tables(spark, data_dir, *tables))
