"""Approximate quantiles from mergeable summaries, without sorting."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import percentile_approx, trunc

from caserelay.functions.times import seconds_between
from caserelay.operators.changes import changed_since
from caserelay.operators.timeline import cuts_before, quantile_stamps
from caserelay.plans.feeds.cursors import is_accepted
from caserelay.schema import BIGINT, DATA_START, INT, TIMESTAMP, build_schema
from caserelay.session import create_small_df
from caserelay.sources.tables import read_table

LAG_PERCENTILES = (50, 95, 99)

# The relative rank error of a percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def compute_lag_by_month(delivery_log: DataFrame) -> DataFrame:
    """Compute percentiles of the update-to-acceptance lag in seconds, per feed and month."""
    accepted = delivery_log.filter(is_accepted()).select(
        "feed",
        trunc(delivery_log.sent_at.cast("date"), "month").alias("sent_month"),
        seconds_between(delivery_log.row_updated_at, delivery_log.sent_at).alias("lag"),
    )
    fractions = [percent / 100 for percent in LAG_PERCENTILES]
    monthly_stats = accepted.groupBy("feed", "sent_month").agg(
        F.count("*").alias("row_count"),
        percentile_approx("lag", fractions, QUANTILE_ACCURACY).alias("lags"),
    )
    lag_columns = (
        monthly_stats.lags[i].alias(f"p{p}_seconds")
        for i, p in enumerate(LAG_PERCENTILES)
    )
    return monthly_stats.select("feed", "sent_month", "row_count", *lag_columns)


def compute_cursor_ranges(
    reports: DataFrame, cursor: datetime, parts: int
) -> DataFrame:
    """Split the reports changed since ``cursor`` into roughly equal ranges with exact counts.

    Reports with the same timestamp stay together, so a range can be large and its neighbours empty.
    """
    backlog = changed_since(reports, cursor)
    boundaries = quantile_stamps(backlog, "updated_at", parts)[:-1]
    bucketed = backlog.withColumn("place", cuts_before(backlog.updated_at, boundaries))
    bucket_rows = (
        bucketed.groupBy("place").agg(F.max("updated_at"), F.count("*")).collect()
    )
    stats_by_bucket = {bucket: (end, count) for bucket, end, count in bucket_rows}
    ranges, start = [], cursor
    for bucket in range(parts if stats_by_bucket else 0):
        end, count = stats_by_bucket.get(bucket, (start, 0))
        ranges.append((bucket + 1, start, end, count))
        start = end
    schema = build_schema(
        range_no=INT, cursor_from=TIMESTAMP, cursor_to=TIMESTAMP, reports=BIGINT
    )
    return create_small_df(reports.sparkSession, ranges, schema)


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail delivery lag per feed and month from the full delivery log."""
    return compute_lag_by_month(read_table(spark, data_dir, "delivery_log"))


def approx_backfill_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the data feed's full backlog into 16 cursor ranges that can be loaded in parallel."""
    return compute_cursor_ranges(
        read_table(spark, data_dir, "incident_reports"), DATA_START, parts=16
    )
