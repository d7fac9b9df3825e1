"""Registry of report jobs by name. Each job queries a directory of tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from caserelay.plans.audits import blind_spots, deliveries, health
from caserelay.plans.feeds import cursors, documents, metadata, records
from caserelay.plans.history import mirror, statuses, versions
from caserelay.plans.models import categories, forecast, referrals
from caserelay.plans.privacy import erasure, risk
from caserelay.plans.quality import distortion, duplicates, integrity, validation
from caserelay.plans.receiver import counts, drift, envelopes
from caserelay.plans.receiver import metadata as received_metadata
from caserelay.plans.receiver import records as received_records
from caserelay.plans.sketches import distinct, frequent, quantiles, sampling
from caserelay.plans.statistics import (
    cooccurrence,
    labels,
    outcomes,
    people,
    places,
    trends,
)

Report = Callable[[SparkSession, str], DataFrame]

REPORTS: dict[str, Report] = {
    report.__name__: report
    for report in (
        records.denormalize_records,
        records.topk_oldest_changes,
        documents.one_row_per_case,
        documents.agg_raw_arrays,
        metadata.extract_metadata,
        metadata.capped_meta_scan,
        metadata.join_nest_children,
        cursors.cursor_high_water,
        versions.report_history,
        versions.field_change_log,
        statuses.caseload_as_of,
        statuses.status_transitions,
        mirror.snapshot_diff,
        mirror.mirror_checksum_diff,
        envelopes.validate_envelopes,
        received_metadata.merge_received_counties,
        received_records.received_cases,
        counts.cross_site_monthly_counts,
        drift.envelope_schema_drift,
        deliveries.delivery_reconciliation,
        deliveries.incomplete_pages,
        deliveries.duplicate_deliveries,
        deliveries.delivery_outages,
        health.feed_health,
        blind_spots.late_commits,
        blind_spots.reread_overlap,
        blind_spots.page_edge_losses,
        blind_spots.resync_child_edits,
        blind_spots.skipped_metadata,
        validation.validate_reports,
        integrity.orphan_references,
        distortion.flag_value_audit,
        distortion.fanout_profile,
        duplicates.duplicate_case_clusters,
        duplicates.contact_clusters,
        erasure.erasure_requests,
        risk.reidentification_risk,
        risk.anonymous_survivor_counts,
        labels.resolve_labels,
        trends.monthly_case_counts,
        trends.weekly_surges,
        places.geography_rollup,
        places.service_coverage,
        people.age_gender_breakdown,
        outcomes.outcome_rates,
        outcomes.reporting_delay,
        cooccurrence.nature_cooccurrence,
        distinct.approx_column_profile,
        distinct.approx_changed_reports,
        quantiles.approx_delivery_lag,
        quantiles.approx_backfill_ranges,
        frequent.heavy_change_sources,
        sampling.audit_sample,
        referrals.estimate_referrals,
        categories.impute_missing_category,
        forecast.forecast_county_cases,
    )
}
