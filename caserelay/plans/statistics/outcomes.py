"""Report outcome rates and incident-to-report delays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, when, year

from caserelay.functions.cleaning import parse_yes_no
from caserelay.functions.times import is_known_date
from caserelay.sources.tables import read_table

_GROUP_KEYS = ("created_year", "category_id")
_RATES = {
    "referred_rate": "client_referred",
    "justice_rate": "survivor_access_justice",
    "safe_rate": "client_safe",
}


def compute_rates_by_category(reports: DataFrame) -> DataFrame:
    """Compute the yes rate among valid yes/no answers per year and category; null if there are none."""
    rates = (
        avg(parse_yes_no(flag)).alias(rate_name) for rate_name, flag in _RATES.items()
    )
    reports_with_year = reports.withColumn("created_year", year("created_at"))
    return reports_with_year.groupBy(*_GROUP_KEYS).agg(
        count("*").alias("reports"), *rates
    )


def compute_delays_by_category(reports: DataFrame) -> DataFrame:
    """Compute the exact median, 90th percentile and mean of the days from incident to report.

    Delays are whole days, so percentiles come from a histogram without sorting a group's reports.
    """
    delay_days = datediff(col("created_at").cast("date"), "incident_date")
    histogram = (
        reports.filter(is_known_date("incident_date") & (delay_days >= 0))
        .groupBy(
            year("created_at").alias("created_year"),
            "category_id",
            delay_days.alias("days"),
        )
        .agg(count("*").alias("reports"))
    )
    group_window = Window.partitionBy(*_GROUP_KEYS)
    histogram = histogram.withColumns(
        {
            "so_far": F.sum("reports").over(group_window.orderBy("days")),
            "total": F.sum("reports").over(group_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            when(histogram.so_far * 100 >= histogram.total * percent, histogram.days)
        )

    return histogram.groupBy(*_GROUP_KEYS).agg(
        F.sum("reports").alias("reports"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
        (F.sum(histogram.days * histogram.reports) / F.sum("reports")).alias(
            "mean_days"
        ),
    )


def outcome_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute referral, access-to-justice and safety rates across all reports."""
    return compute_rates_by_category(read_table(spark, data_dir, "incident_reports"))


def reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reporting delay statistics across all reports with valid dates."""
    return compute_delays_by_category(read_table(spark, data_dir, "incident_reports"))
