"""Erasure requests for reports that the receiver may have stored but should not retain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when

from caserelay.functions.cleaning import is_yes
from caserelay.plans.audits.deliveries import possible_arrivals
from caserelay.plans.privacy.export import CONSENT_COLUMN
from caserelay.sources.tables import read_tables
from caserelay.storage.scratch import create_scratch_folder, write_table


def find_reports_to_erase(
    delivery_log: DataFrame, reports: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return possibly delivered reports that are deleted or lack consent, with the erasure ``reason``."""
    deliveries = possible_arrivals(delivery_log).groupBy("case_id")
    deliveries = deliveries.agg(
        count_distinct("row_updated_at").alias("versions"),
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
    )
    current_consent = reports.select(
        col("id").alias("case_id"), is_yes(CONSENT_COLUMN).alias("consents")
    )
    past_consent = changes.filter(is_yes(CONSENT_COLUMN)).selectExpr(
        "id AS case_id", "true AS consented"
    )
    reason = (
        when(col("consents").isNull(), "deleted")
        .when(col("consented"), "withdrawn")
        .otherwise("no_consent")
    )
    return (
        deliveries.join(current_consent, "case_id", "left")
        .filter("consents IS NOT TRUE")
        .join(past_consent.distinct(), "case_id", "left")
        .select(
            "case_id",
            reason.alias("reason"),
            "versions",
            "first_sent_at",
            "last_sent_at",
        )
    )


def erasure_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the erasure requests for the receiver. They contain no case data."""
    tables = read_tables(
        spark, data_dir, "delivery_log", "incident_reports", "report_changes"
    )
    return write_table(
        find_reports_to_erase(*tables),
        f"{create_scratch_folder(spark, 'erasure')}/requests",
    )
