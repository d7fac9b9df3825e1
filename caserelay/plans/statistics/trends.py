"""Report trends. Window functions run over aggregates, at most one row per key and week or month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    date_sub,
    greatest,
    lit,
    unix_date,
    weekday,
)

from caserelay.functions.times import is_known_date, month_number, month_start
from caserelay.plans.statistics.codes import get_report_counties, get_report_natures
from caserelay.sources.tables import Cases, FolderSource, read_tables

BASELINE_WEEKS = 8
SURGE_FACTOR = 3
MIN_SURGE_COUNT = 5


def count_by_month(cases: Cases) -> DataFrame:
    """Count reports by incident month, county and nature of violence, with prior-year counts."""
    report_months = cases.reports.select(
        "id", month_start("incident_date").alias("incident_month")
    )
    counts = (
        report_months.dropna()
        .join(get_report_counties(cases.details), "id", "left")
        .join(get_report_natures(cases.natures), "id", "left")
        .groupBy("incident_month", "county_id", "nature_of_violence_id")
        .agg(count("*").alias("reports"))
    )
    return with_prior_year_count(counts, "county_id", "nature_of_violence_id")


def with_prior_year_count(counts: DataFrame, *keys: str) -> DataFrame:
    """Add the report count for the same keys twelve months before ``incident_month``, or 0."""
    key_window = Window.partitionBy(*keys)
    prior_year_window = key_window.orderBy(month_number("incident_month")).rangeBetween(
        -12, -12
    )
    prior_year_count = coalesce(F.sum("reports").over(prior_year_window), lit(0))
    return counts.withColumn("reports_year_before", prior_year_count)


def flag_surges(reports: DataFrame, details: DataFrame) -> DataFrame:
    """Count reports by county and week, and flag surges against the prior eight-week average."""
    week_start = date_sub("incident_date", weekday("incident_date"))
    counts = (
        reports.filter(is_known_date("incident_date"))
        .select("id", week_start.alias("week_start"))
        .join(get_report_counties(details), "id")
        .groupBy("county_id", "week_start")
        .agg(count("*").alias("reports"))
    )
    county_window = Window.partitionBy("county_id").orderBy(unix_date("week_start"))
    trailing_sum = F.sum("reports").over(
        county_window.rangeBetween(-7 * BASELINE_WEEKS, -7)
    )
    counts = counts.withColumn(
        "baseline", coalesce(trailing_sum, lit(0)) / BASELINE_WEEKS
    )
    threshold = greatest(counts.baseline * SURGE_FACTOR, lit(MIN_SURGE_COUNT))
    return counts.withColumn("is_surge", counts.reports >= threshold)


def monthly_case_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts for all reports that have an incident date."""
    return count_by_month(FolderSource(spark, data_dir).cases())


def weekly_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly report counts per county, flagging those far above the trailing baseline."""
    return flag_surges(
        *read_tables(spark, data_dir, "incident_reports", "survivor_details")
    )
