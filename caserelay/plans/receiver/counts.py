"""Monthly report counts over the data received from all sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode_outer, lit, when

from caserelay.functions.cleaning import is_code
from caserelay.functions.times import month_start
from caserelay.operators.changes import union_by_name
from caserelay.plans.receiver.records import get_latest_records
from caserelay.plans.statistics.trends import with_prior_year_count
from caserelay.sources.tables import read_table
from caserelay.storage.scratch import materialize

_CODE_COLUMNS = ("county_id", "nature_of_violence_id")


def count_across_sites(records: DataFrame) -> DataFrame:
    """Count reports by site, incident month, county and violence type, and by month for all sites.

    ``records`` must contain a single version of each report. Codes are site-specific, so cross-site
    totals are grouped by month only. Each row also includes the prior-year count.
    """
    code_aggs = (
        collect_set(when(is_code(col(column)), col(column))).alias(column)
        for column in _CODE_COLUMNS
    )
    reports = records.groupBy("source", "id").agg(
        F.min(month_start("incident_date")).alias("incident_month"), *code_aggs
    )
    reports = exploded = materialize(
        reports.dropna(subset="incident_month"), "dated-reports"
    )
    for column in _CODE_COLUMNS:
        exploded = exploded.withColumn(column, explode_outer(column))
    by_site = exploded.groupBy(
        lit("site").alias("level"), "source", "incident_month", *_CODE_COLUMNS
    )
    overall = reports.groupBy(lit("all_sites").alias("level"), "incident_month")
    counts = union_by_name(
        grouped.agg(count("*").alias("reports")) for grouped in (by_site, overall)
    )
    return with_prior_year_count(counts, "level", "source", *_CODE_COLUMNS)


def cross_site_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts based on the latest version of each posted report."""
    return count_across_sites(
        get_latest_records(read_table(spark, data_dir, "posted_envelopes"))
    )
