"""Run individual feed stages in isolation to debug unexpected records or bundle rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, col

from caserelay.bundle import LOOKUP_FIELDS
from caserelay.functions.cleaning import drop_blank_codes, convert_flags_to_boolean
from caserelay.operators.changes import changed_since
from caserelay.operators.nesting import repeat_codes
from caserelay.operators.skew import salted_left_join
from caserelay.plans.feeds.extracts import MetadataFeed, RecordFeed
from caserelay.plans.feeds.metadata import (
    LOOKUP_COLUMNS,
    get_changed_lookups,
    get_changed_metadata,
    get_changed_rows,
    encode_bundle,
)
from caserelay.plans.feeds.records import group_records
from caserelay.plans.feeds.sync import trial_sync
from caserelay.schema import (
    DATA_START,
    FLAGS,
    META_START,
    REPORT_COLUMNS,
    SURVIVOR_COLUMNS,
)
from caserelay.sources.tables import FolderSource, read_table, require_columns


def filter_changed_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports updated after the data feed's initial cursor."""
    return changed_since(read_table(spark, data_dir, "incident_reports"), DATA_START)


def project_allowlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project landed changes to the columns allowlisted for export."""
    return read_table(spark, data_dir, "report_changes").select(*REPORT_COLUMNS)


def join_left_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join report ids to survivor details, leaving nulls for unmatched reports."""
    cases = FolderSource(spark, data_dir).cases()
    details = cases.details.select(col("case_id").alias("id"), *SURVIVOR_COLUMNS)
    return salted_left_join(cases.reports.select("id"), details, "id")


def join_left_bridges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join report ids to natures and statuses, producing one row per combination."""
    cases = FolderSource(spark, data_dir).cases()
    natures, statuses = (
        bridge_df.withColumnRenamed("case_id", "id")
        for bridge_df in (cases.natures, cases.statuses)
    )
    return salted_left_join(
        salted_left_join(cases.reports.select("id"), natures, "id"), statuses, "id"
    )


def agg_group_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's records with the number of joined rows that each represents."""
    grouped_df = group_records(FolderSource(spark, data_dir).cases())
    return grouped_df.select(
        "id", *SURVIVOR_COLUMNS, "nature_of_violence_id", "combinations"
    )


def agg_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw nature and status arrays, including nulls and zeros."""
    nature = col("nature_of_violence_id")
    return group_records(FolderSource(spark, data_dir).cases()).select(
        "id",
        nature,
        array_repeat(nature, col("combinations").cast("int")).alias(
            "nature_of_violences"
        ),
        repeat_codes(col("statuses"), col("repeats")).alias("survivor_statuses"),
    )


def array_drop_falsy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's nature and status arrays with nulls and zeros removed."""
    array_columns = ("nature_of_violences", "survivor_statuses")
    return agg_array(spark, data_dir).withColumns(
        {c: drop_blank_codes(col(c)) for c in array_columns}
    )


def cast_yes_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each report's seven flags to the booleans sent by the feed."""
    reports = read_table(spark, data_dir, "incident_reports")
    return convert_flags_to_boolean(reports.select("id", *FLAGS), FLAGS)


def project_column_spec(
    spark: SparkSession, data_dir: str, table_name: str = "health_centers_contacts"
) -> DataFrame:
    """Select a contact table's configured columns in the configured order."""
    df = FolderSource(spark, data_dir).as_stored(table_name)
    require_columns(table_name, df, LOOKUP_FIELDS[table_name])
    return df.select(*LOOKUP_FIELDS[table_name])


def scan_incremental(
    spark: SparkSession,
    data_dir: str,
    table_name: str = "health_centers_contacts",
    cursor: datetime = META_START,
    columns: Sequence[str] | None = None,
    cap: int | None = None,
) -> DataFrame:
    """Return a lookup's rows updated after ``cursor``, limited to the oldest ``cap`` if set."""
    return get_changed_rows(
        FolderSource(spark, data_dir).metadata_tables(),
        table_name,
        cursor,
        columns,
        cap,
    )


def scan_lookup_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changed rows from all 34 lookups using a shared cursor, excluding geography."""
    return get_changed_lookups(FolderSource(spark, data_dir).metadata_tables()).select(
        *LOOKUP_COLUMNS
    )


def union_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all bundle rows as JSON records tagged with their table name, ready for framing."""
    return encode_bundle(
        get_changed_metadata(FolderSource(spark, data_dir).metadata_tables())
    )


def sink_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data feed's initial load and read the records back from the delivered envelopes."""
    sync = trial_sync(FolderSource(spark, data_dir), logged=False)
    sync.deliver(RecordFeed())
    return sync.records()


def sink_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the metadata feed's initial load and read the rows back from the delivered envelopes."""
    sync = trial_sync(FolderSource(spark, data_dir), logged=False)
    sync.deliver(MetadataFeed())
    return sync.bundle_rows()
