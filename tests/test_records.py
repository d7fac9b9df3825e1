"""Tests for denormalized records and the metadata bundle against hand-computed results."""

from __future__ import annotations

import pytest

from caserelay.bundle import BUNDLE_KEYS, apply_field_overrides
from caserelay.plans.feeds.cursors import collect_cursors_by_table
from caserelay.plans.feeds.metadata import (
    get_capped_metadata,
    get_changed_lookups,
    get_changed_metadata,
)
from caserelay.plans.feeds.records import (
    build_records,
    count_children,
    denormalize_records,
    get_oldest_records,
)
from caserelay.plans.privacy.export import export_with_consent
from caserelay.schema import DATA_START, META_START
from caserelay.session import session_settings
from caserelay.sources.tables import FolderSource, SourceError
from caserelay.storage.ledger import Ledger
from tests.building import day, get_physical_plan, table, write_tables
from tests.comparing import collect_sorted_rows
from tests.worked_example import CASES, GEOGRAPHY


@pytest.fixture
def source(spark, tmp_path):
    return FolderSource(spark, write_tables(tmp_path / "source", **CASES, **GEOGRAPHY))


def test_join_fan_out_matches_receiver_contract(source):
    records = build_records(source.changed_cases(DATA_START))
    columns = "id", "nature_of_violence_id", "age_estimate", "client_consent_share_data"
    assert collect_sorted_rows(
        records, *columns, "nature_of_violences", "survivor_statuses"
    ) == [
        (1, 10, 30, True, [10, 10], [20, 21]),
        (1, 11, 30, True, [11, 11], [20, 21]),
        (2, None, None, False, [], []),
        (3, None, None, False, [], [22]),
        (3, 0, None, False, [], [22]),
        (4, 12, None, False, [12, 12], [23, 23]),
        (5, 13, 40, False, [13], []),
        (5, 13, 40, False, [13], []),
        (6, 14, 50, False, [14, 14], [24, 24]),
    ]
    record_counts = collect_sorted_rows(
        count_children(source.changed_cases(DATA_START)), "id", "records"
    )
    assert record_counts == [(1, 2), (2, 1), (3, 2), (4, 1), (5, 2), (6, 1)]


def test_salting_and_prefiltering_do_not_change_records(spark, awkward_dir):
    source = FolderSource(spark, awkward_dir)
    cases = source.cases().with_reports(source.table("report_changes").distinct())
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        salted = build_records(cases.narrowed(), versions="change_id", hot_rows=3)
        assert "_details_lane" in get_physical_plan(
            salted
        ) and "_reports_lane" in get_physical_plan(salted)
        assert collect_sorted_rows(salted) == collect_sorted_rows(build_records(cases))


def test_cursor_filter_is_pushed_down_and_reports_are_shuffled_once(spark, small_dir):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(denormalize_records(spark, small_dir))
    assert "GreaterThan(updated_at,2021-01-01" in plan
    # One shuffle for reports and two per child table: one to count duplicates and one to join.
    assert plan.count("Exchange") == 7


def test_hard_cap_can_truncate_a_report(source):
    oldest = get_oldest_records(source.changed_cases(DATA_START), cap=4)
    assert collect_sorted_rows(oldest, "id", "nature_of_violence_id") == (
        [(1, 10), (1, 11), (2, None), (3, None)]
    )


def test_export_counts_withheld_reports(spark, source, tmp_path):
    destination = str(tmp_path / "export")
    # The secret is a dummy value for this test.
    exported = export_with_consent(
        source.changed_cases(DATA_START), destination, "made-up"
    )
    assert collect_sorted_rows(exported, "nature_of_violence_id") == [(10,), (11,)]
    assert Ledger(spark, destination).latest().notes == {"withheld_reports": 5}


def test_changed_county_nests_changed_sub_counties_oldest_first(source):
    bundle = get_changed_metadata(
        source.metadata_tables(), dict.fromkeys(BUNDLE_KEYS, day(0))
    )
    assert collect_sorted_rows(bundle, "id", "subcounties.id") == [
        (1, [11, 10]),
        (3, []),
    ]


def test_metadata_cap_applies_per_table(spark, source):
    entries = [
        {"table_name": table_name, "id": entry_id, "updated_at": day(-(entry_id // 2))}
        for table_name in ("referrals", "health_states")
        for entry_id in range(5)
    ]
    tables = source.metadata_tables() | {
        "lookup_entries": table(spark, "lookup_entries", entries)
    }
    capped_rows = collect_sorted_rows(
        get_capped_metadata(tables, META_START, 1, 2), "table_name", "row_no", "id"
    )
    assert capped_rows[0] in [("counties", None, county) for county in (1, 2, 3)]
    assert capped_rows[1:] == [
        ("health_states", 1, 4),
        ("health_states", 2, 2),
        ("referrals", 1, 4),
        ("referrals", 2, 2),
        ("sub_counties", 1, 12),
    ]


def test_missing_configured_column_or_table_raises(source):
    with pytest.raises(SourceError, match="referrals lacks colour"):
        get_changed_lookups(
            source.metadata_tables(),
            fields={"referrals": apply_field_overrides(["colour"])},
        )
    with pytest.raises(SourceError, match="no table holds"):
        get_changed_lookups({})


def test_incomplete_page_neither_advances_nor_blocks_cursor(spark):
    def make_attempt(page, chunk, status, table_name="incident_reports"):
        feed = "data" if table_name == "incident_reports" else "meta"
        request = {
            "page_id": page,
            "chunk_no": chunk,
            "chunk_count": 2,
            "http_status": status,
        }
        return request | {
            "feed": feed,
            "table_name": table_name,
            "row_updated_at": day(page),
        }

    delivery_log = [
        make_attempt(1, 1, 200),
        *(
            make_attempt(2, chunk, status)
            for chunk, status in [(1, 200), (2, None), (2, 201)]
        ),
        *(make_attempt(3, chunk, 200) for chunk in (1, 1, 3)),
        make_attempt(4, 1, 200, "counties"),
    ]
    cursors = collect_cursors_by_table(table(spark, "delivery_log", delivery_log))
    assert (cursors["incident_reports"], cursors["counties"]) == (day(2), META_START)
