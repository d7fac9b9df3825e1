"""Nest child records into one row per report, instead of the flat feed's multiple rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, sort_array, struct

from caserelay.functions.cleaning import drop_blank_codes, convert_flags_to_boolean
from caserelay.operators.changes import union_by_name
from caserelay.operators.nesting import coalesce_to_empty_array, repeat_codes
from caserelay.plans.feeds.records import fill_empty_code_counts, aggregate_code_counts
from caserelay.schema import DATA_START, FLAGS, SURVIVOR_COLUMNS
from caserelay.sources.tables import Cases, FolderSource


def build_case_documents(cases: Cases) -> DataFrame:
    """Return each report with its distinct natures, statuses and survivors as ascending arrays.

    Child rows are aggregated and deduplicated in a single shuffle. Orphaned details are dropped
    first: unlike codes, they can all be distinct and would cause skew on a single placeholder id.
    """
    survivors_df = cases.details.select(
        col("case_id").alias("id"), struct(*SURVIVOR_COLUMNS).alias("survivors")
    )
    children_df = union_by_name(
        [
            cases.natures.selectExpr(
                "case_id AS id", "nature_of_violence_id AS natures"
            ),
            cases.statuses.selectExpr(
                "case_id AS id", "survivor_status_id AS statuses"
            ),
            survivors_df.join(cases.reports, "id", "left_semi"),
        ]
    )
    array_cols = ("natures", "statuses", "survivors")
    nested_df = children_df.groupBy("id").agg(
        *(sort_array(collect_set(c)).alias(c) for c in array_cols)
    )
    return (
        convert_flags_to_boolean(cases.reports, FLAGS)
        .join(nested_df, "id", "left")
        .select(
            *cases.reports.columns,
            drop_blank_codes(coalesce_to_empty_array("natures")).alias(
                "nature_of_violences"
            ),
            drop_blank_codes(coalesce_to_empty_array("statuses")).alias(
                "survivor_statuses"
            ),
            coalesce_to_empty_array("survivors").alias("survivors"),
        )
    )


def build_raw_code_arrays(cases: Cases) -> DataFrame:
    """Return each report's nature and status ids, preserving nulls, zeros and duplicates."""
    natures_df = aggregate_code_counts(
        cases.natures, "nature_of_violence_id", "natures"
    )
    statuses_df = aggregate_code_counts(
        cases.statuses, "survivor_status_id", "statuses"
    )
    code_counts_df = cases.reports.join(natures_df, "id", "left").join(
        statuses_df, "id", "left"
    )
    return code_counts_df.select(
        "id",
        repeat_codes(fill_empty_code_counts("natures")).alias("nature_ids"),
        repeat_codes(fill_empty_code_counts("statuses")).alias("status_ids"),
    )


def one_row_per_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one nested document per report changed since the data feed's start time."""
    return build_case_documents(FolderSource(spark, data_dir).changed_cases(DATA_START))


def agg_raw_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw nature and status id arrays for every report."""
    return build_raw_code_arrays(FolderSource(spark, data_dir).cases())
