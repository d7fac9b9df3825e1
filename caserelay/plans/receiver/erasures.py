"""Erasure notices and receipts. The store in ``records`` applies the erasures."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, struct, when

from caserelay.functions.times import timestamp_literal
from caserelay.operators.changes import split_by_time, union_by_name
from caserelay.operators.nesting import coalesce_to_empty_array
from caserelay.operators.skew import salted_lookup_join
from caserelay.plans.receiver.records import (
    ReceivedRecords,
    summarize_reports,
    has_report_key,
)
from caserelay.sources.tables import read_tables
from caserelay.storage.scratch import create_scratch_folder


def build_erasure_notices(
    site: str, requests: DataFrame, received_at: datetime
) -> DataFrame:
    """Convert a site's ``erasure_requests`` output into erasure notices."""
    return requests.select(
        timestamp_literal(received_at).alias("received_at"),
        lit(site).alias("source"),
        "case_id",
        "reason",
    )


def receipts(
    notices: DataFrame, tombstones: DataFrame, lingering: DataFrame
) -> DataFrame:
    """Return each notice's ``outcome`` and ``records_removed``, based on a store's tombstones.

    The notice that created a tombstone is ``erased``, or ``barred`` if the report was not stored.
    It is ``hidden`` while the report is in ``lingering``, meaning it remains in a file that the
    store's owner has yet to delete. The earliest notice creates the tombstone, with ties broken by
    lowest id; the rest are ``repeated``. A notice without a tombstone is ``pending``, and one
    without a site or case id is ``unusable``. Receipts contain no case contents, so they can be
    retained after the erasure.
    """
    report_key = ["source", "case_id"]
    valid_notices = notices.filter(has_report_key())
    arrival_order = struct(isnull("received_at"), "received_at", "notice_id")
    first_notices = valid_notices.groupBy(report_key).agg(
        F.min(arrival_order)["notice_id"].alias("first_notice")
    )
    tombstones = tombstones.join(
        lingering.withColumn("lingers", lit(True)), ["source", "id"], "left"
    )
    applied_erasures = first_notices.join(
        tombstones.withColumnRenamed("id", "case_id"), report_key
    )

    created_tombstone = expr("notice_id <=> first_notice AND received_at <=> erased_at")
    outcome = (
        when(isnull("records_removed"), "pending")
        .when(~created_tombstone, "repeated")
        .when(col("lingers"), "hidden")
        .when(col("records_removed") > 0, "erased")
        .otherwise("barred")
    )
    joined = salted_lookup_join(
        valid_notices,
        applied_erasures,
        report_key,
        ["notice_id", "received_at"],
        "left",
    )
    invalid_notices = notices.filter(~has_report_key()).withColumn(
        "outcome", lit("unusable")
    )
    removed_count = expr(
        "if(outcome IN ('erased', 'hidden'), records_removed, 0) AS records_removed"
    )
    all_notices = union_by_name(
        [joined.withColumn("outcome", outcome), invalid_notices]
    )
    return all_notices.select("notice_id", *report_key, "outcome", removed_count)


def erasure_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a new store, apply all erasure notices and return a receipt for each."""
    envelopes, notices = read_tables(
        spark, data_dir, "posted_envelopes", "erasure_notices"
    )
    store = ReceivedRecords(spark, create_scratch_folder(spark, "received-records"))
    store.merge(envelopes)
    store.erase(notices)
    return receipts(notices, store.barred(), store.lingering())


def apply_erasures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interleave loads and erasures in a new store, replay all envelopes and return its state.

    The result has one row per stored report and one per tombstone.
    """
    envelopes, notices = read_tables(
        spark, data_dir, "posted_envelopes", "erasure_notices"
    )
    first_batch, second_batch = split_by_time(
        envelopes, "received_at", datetime(2023, 1, 1)
    )
    store = ReceivedRecords(spark, create_scratch_folder(spark, "received-records"))
    store.merge(first_batch)
    store.erase(split_by_time(notices, "received_at", datetime(2024, 1, 1))[0])
    store.merge(second_batch)
    store.erase(notices)
    store.merge(envelopes)
    reports = union_by_name([summarize_reports(store.read()), store.barred()])
    return reports.withColumn(
        "nature_ids", coalesce_to_empty_array("nature_ids")
    ).fillna(0, ["records", "records_removed"])
