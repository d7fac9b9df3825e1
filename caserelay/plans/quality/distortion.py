"""Measure distortion introduced by the record format: lossy flag conversion and join fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from caserelay.functions.cleaning import normalize_text, is_yes
from caserelay.plans.feeds.records import count_children
from caserelay.schema import FLAGS
from caserelay.sources.tables import Cases, FolderSource, read_table


def profile_flag_values(reports: DataFrame) -> DataFrame:
    """Count and classify each flag's raw values, marking those the feed wrongly exports as false."""
    normalized = normalize_text("raw_value")
    parsed_value = when(normalized.isin("yes", "no"), normalized).otherwise("unknown")
    return (
        reports.unpivot([], list(FLAGS), "flag_name", "raw_value")
        .groupBy("flag_name", "raw_value")
        .agg(count("*").alias("reports"))
        .withColumns({"exported": is_yes("raw_value"), "meaning": parsed_value})
        .withColumn("distorted", ~col("exported") & (col("meaning") != "no"))
    )


def find_fanout_reports(cases: Cases) -> DataFrame:
    """Find reports that fan out when joined to their child tables, without building the records."""
    count_columns = ("nature_rows", "status_rows", "detail_rows")
    combinations = " * ".join(f"greatest({column}, 1)" for column in count_columns)
    return (
        count_children(cases)
        .selectExpr("id", *count_columns, f"{combinations} AS combinations", "records")
        .filter("combinations > 1")
    )


def flag_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit all reports for flag values distorted by the exact match on ``yes``."""
    return profile_flag_values(read_table(spark, data_dir, "incident_reports"))


def fanout_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports that produce multiple records or inflated arrays in the flat feed."""
    return find_fanout_reports(FolderSource(spark, data_dir).cases())
