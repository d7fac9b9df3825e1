"""Tests for statistics, audits and checks against hand-computed results on small synthetic data."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from caserelay.plans.audits.blind_spots import skipped_metadata
from caserelay.plans.audits.repairs import resend_skipped_metadata
from tests.building import (
    body,
    day,
    make_posted_envelopes,
    format_wire_timestamp,
    write_tables,
)
from tests.comparing import collect_sorted_rows

MARCH_2021 = date(2021, 3, 1)
MARCH_2022 = date(2022, 3, 1)
HOURS = 3_600


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def record(report_id: int, updated_day: int, month: date, **fields) -> dict:
    incident_date = format_wire_timestamp(datetime(month.year, month.month, 9))
    return {
        "id": report_id,
        "updated_at": format_wire_timestamp(day(updated_day)),
        "incident_date": incident_date,
        **fields,
    }


TABLES = {
    "incident_reports": rows(
        "id incident_date created_at updated_at category_id client_referred",
        (1, date(2021, 3, 2), datetime(2021, 3, 2), day(1), 1, "yes"),
        (2, date(2022, 3, 1), datetime(2022, 3, 3), day(70), 1, " Yes"),
        (3, date(2022, 3, 2), datetime(2022, 3, 12), day(80), 1, "no"),
        (4, date(1970, 1, 1), datetime(2022, 3, 12), None, 9, None),
    ),
    "survivor_details": rows(
        "case_id county_id sub_county_id ward_id age_estimate gender updated_at",
        (1, 7, 70, 700, 17, "female", day(2)),
        (2, 7, 70, 700, 30, " Female", None),
        (2, 7, 70, 700, 30, " Female", None),
        (2, 8, 70, 800, 130, "m", None),
        (3, 7, 70, 701, 18, "male", None),
        (99, 7, 70, 700, 30, "female", None),
    ),
    "case_natures": rows(
        "case_id nature_of_violence_id", (1, 5), (2, 5), (2, 5), (2, 6), (3, 0), (4, 8)
    ),
    "counties": rows("id name updated_at", (7, "Seven", day(1)), (8, "Eight", day(6))),
    "sub_counties": rows(
        "id subcounty county_id updated_at",
        (70, "a", 7, day(9)),
        (80, "b", 8, day(9)),
        (90, "c", 9, day(9)),
    ),
    "health_centers_contacts": rows(
        "id county_id updated_at", (1, 7, day(4)), (2, 7, day(8))
    ),
    "lookup_entries": rows(
        "table_name id name min max",
        ("case_categories", 1, "Physical", None, None),
        ("age_brackets", 1, None, 0, 18),
        ("age_brackets", 2, None, 18, None),
    ),
    "report_changes": rows(
        "change_id id landed_at updated_at status client_consent_share_data",
        (1, 1, day(0), day(0), "open", "yes"),
        (2, 1, day(1), day(1), "Closed ", "yes"),
        (3, 2, day(40), day(40), "open", None),
        (4, 5, day(41), day(39.5), "open", None),
    ),
    "delivery_log": rows(
        "page_id chunk_no chunk_count feed table_name case_id row_updated_at sent_at http_status",
        (1, 1, 1, "data", "incident_reports", 1, day(1), day(1), None),
        (1, 1, 1, "data", "incident_reports", 1, day(1), day(1.5), 200),
        (2, 1, 1, "meta", "counties", None, day(5), day(5), 200),
        (3, 1, 3, "data", "incident_reports", 2, day(40), day(41), 200),
        (3, 2, 3, "data", "incident_reports", 5, day(39.5), day(40.5), None),
    ),
    "posted_envelopes": make_posted_envelopes(
        (
            "data",
            body(
                [
                    record(1, 2, MARCH_2022, county_id=c, nature_of_violences=[6, 5, 5])
                    for c in (7, 0)
                ]
            ),
        ),
        (
            "data",
            body(
                [
                    record(1, 1, MARCH_2021, county_id=8),
                    record(2, 1, MARCH_2021, county_id=7),
                ]
            ),
        ),
        ("data", body([record(1, 1, MARCH_2022)], "other")),
    ),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("by-hand"), **TABLES)


def test_resends_changed_sub_county_nested_in_unchanged_county(spark, data_dir):
    assert collect_sorted_rows(
        resend_skipped_metadata(spark, data_dir), "id", "outcome", "subcounty_ids"
    ) == [
        (1, "resent", None),
        (7, "carrier", [70]),
        (70, "resent", None),
        (90, "set_aside", None),
    ]


def test_skipped_metadata_does_not_scan_reports(spark, data_dir):
    plan = skipped_metadata(spark, data_dir)._jdf.queryExecution().analyzed().toString()
    assert "subcounty" in plan and "client_referred" not in plan
