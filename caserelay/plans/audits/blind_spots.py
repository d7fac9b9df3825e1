"""Detect changes missed by polling on ``updated_at`` and determine how to recover them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    inline,
    least,
    lit,
    max_by,
    when,
)

from caserelay.bundle import BUNDLE_KEYS
from caserelay.functions.times import timestamp_literal, seconds_between
from caserelay.operators.changes import changed_since
from caserelay.operators.skew import salted_lookup_join
from caserelay.operators.timeline import Timeline, max_before
from caserelay.plans.audits.health import union_row_timestamps
from caserelay.plans.feeds.catch_up import paged_stamps
from caserelay.plans.feeds.cursors import collect_cursors_by_table
from caserelay.plans.feeds.metadata import Cursors
from caserelay.plans.feeds.records import build_records
from caserelay.schema import (
    DATA_START,
    RECORD_CAP,
    RECORD_COLUMNS,
    TIMESTAMP,
    STRING,
    build_schema,
)
from caserelay.session import create_small_df
from caserelay.sources.tables import Cases, FolderSource, Source, read_table
from caserelay.storage.scratch import materialize

LOOKBACK_HOURS = (1, 6, 24, 24 * 7, 24 * 30, 24 * 90, 24 * 365)


def find_late_versions(changes_df: DataFrame) -> DataFrame:
    """Return versions that first arrived after the cursor had already reached their timestamp."""
    timestamped_df = changes_df.filter(changes_df.updated_at.isNotNull())
    arrivals_df = timestamped_df.groupBy("landed_at").agg(
        F.max("updated_at").alias("newest")
    )
    timeline = Timeline.sliced(timestamped_df, "landed_at")
    cursors_df = timeline.look(arrivals_df, cursor_at=max_before(col("newest")))
    versions_df = timestamped_df.groupBy("id", "updated_at").agg(
        F.min("landed_at").alias("landed_at")
    )
    return (
        salted_lookup_join(
            materialize(versions_df, "versions"),
            cursors_df,
            ["landed_at"],
            ["id", "updated_at"],
        )
        .filter("updated_at <= cursor_at")
        .select(
            "id",
            "updated_at",
            col("landed_at").alias("first_landed_at"),
            "cursor_at",
            seconds_between(col("updated_at"), col("cursor_at")).alias(
                "behind_seconds"
            ),
        )
    )


def count_recovered_by_lookback(
    late_df: DataFrame, lookback_hours: Sequence[int] = LOOKBACK_HOURS
) -> DataFrame:
    """Count the late-arriving versions that each lookback window would recover."""
    lookback_sql = ", ".join(
        f"struct({hours} AS overlap_hours, count_if(behind_seconds < {hours * 3600}) AS caught)"
        for hours in lookback_hours
    )
    totals_df = late_df.agg(
        count("*").alias("late"), expr(f"array({lookback_sql})").alias("options")
    )
    return totals_df.select("late", inline("options")).selectExpr(
        "overlap_hours",
        "caught",
        "late - caught AS missed",
        "try_divide(caught, late) AS caught_share",
    )


def compute_page_limit_losses(cases: Cases, page_limit: int = RECORD_CAP) -> DataFrame:
    """Count records lost per page if the cursor advances after truncating at ``page_limit``.

    A truncated page ends on the same timestamp as a page that includes ties, so the loss is the
    number of records by which the latter exceeds the limit.
    """
    pages = paged_stamps(cases, page_limit).groupBy("page_no")
    pages = pages.agg(
        F.max("updated_at").alias("cursor_to"),
        F.sum("records").alias("records"),
        max_by("reports", "updated_at").alias("at_edge"),
    )
    sent_count = least("records", lit(page_limit))
    return pages.select(
        "page_no",
        "cursor_to",
        sent_count.alias("sent"),
        (pages.records - sent_count).alias("lost"),
        when(pages.records > page_limit, pages.at_edge)
        .otherwise(0)
        .alias("reports_to_resend"),
    )


def find_records_with_missed_updates(
    cases: Cases, cursor: datetime = DATA_START
) -> DataFrame:
    """Return all records for reports whose details were updated after the report itself."""
    detail_updates_df = (
        changed_since(cases.details, cursor)
        .groupBy(col("case_id").alias("id"))
        .agg(F.max("updated_at").alias("edited_at"))
    )
    missed_df = cases.reports.join(detail_updates_df, "id").filter(
        "updated_at IS NULL OR updated_at < edited_at"
    )
    records_df = build_records(
        cases.with_reports(materialize(missed_df, "edited-reports")).narrowed()
    )
    return records_df.select(*RECORD_COLUMNS, "edited_at")


def find_at_risk_metadata(source: Source, cursors: Cursors) -> DataFrame:
    """Return pending metadata rows that nesting drops or that a shared cursor would skip."""
    table_cursors = [(key, cursors[key]) for key in BUNDLE_KEYS]
    shared_cursor = max(cursor for _, cursor in table_cursors)
    skip_reason = when(
        col("updated_at") <= timestamp_literal(shared_cursor), "behind_shared_cursor"
    )
    table_cursors = create_small_df(
        source.spark,
        table_cursors,
        build_schema(table_name=STRING, cursor_at=TIMESTAMP),
    )
    top_level_df = union_row_timestamps(source.metadata_tables()).join(
        broadcast(table_cursors), "table_name"
    )

    parents_df = source.table("counties").select(
        col("id").alias("county_id"),
        (col("updated_at") > timestamp_literal(cursors["counties"]))
        .eqNullSafe(True)
        .alias("parent_waits"),
    )
    nested_df = source.table("sub_counties").join(parents_df, "county_id", "left")
    nested_df = nested_df.select(
        lit("sub_counties").alias("table_name"),
        "id",
        "updated_at",
        timestamp_literal(cursors["counties"]).alias("cursor_at"),
        when(nested_df.parent_waits.isNull(), "no_parent")
        .when(~nested_df.parent_waits, "parent_unchanged")
        .otherwise(skip_reason)
        .alias("reason"),
    )
    metadata_df = nested_df.unionByName(top_level_df.withColumn("reason", skip_reason))
    return metadata_df.filter("updated_at > cursor_at AND reason IS NOT NULL")


def late_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arriving versions that a strict cursor skips, with the lookback each requires."""
    return find_late_versions(read_table(spark, data_dir, "report_changes"))


def reread_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-arriving versions that each default lookback window would recover."""
    return count_recovered_by_lookback(late_commits(spark, data_dir))


def page_edge_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data feed records lost at each page boundary under a hard limit of 5,000 records."""
    return compute_page_limit_losses(
        FolderSource(spark, data_dir).changed_cases(DATA_START)
    )


def resync_child_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that need resending because only their survivor details were updated."""
    return find_records_with_missed_updates(FolderSource(spark, data_dir).cases())


def skipped_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metadata rows at risk of being skipped, using the cursors from the delivery log."""
    source = FolderSource(spark, data_dir)
    return find_at_risk_metadata(
        source, collect_cursors_by_table(source.table("delivery_log"))
    )
