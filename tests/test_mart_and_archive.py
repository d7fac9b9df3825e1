"""Tests for the receiver's star schema and scrubbed archive. Bodies and API keys are synthetic."""

from __future__ import annotations

import json

import pytest
from hypothesis import given
from hypothesis import strategies as st

from caserelay.plans.receiver import sql
from caserelay.plans.receiver.archive import (
    UnscrubbedArchiveError,
    validate_archive,
    scrub_envelope_archive,
    scrub_body,
    write_archive,
)
from caserelay.plans.receiver.mart import StatisticsMart, build_statistics_mart
from caserelay.plans.receiver.records import get_latest_records
from caserelay.sources.tables import read_table
from tests.building import (
    body,
    day,
    make_posted_envelopes,
    table,
    format_wire_timestamp,
)
from tests.comparing import assert_matches_sql, collect_sorted_rows

JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text('[]{},:"\\ é\n'),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(st.text('a"}'), inner, max_size=3),
)


def item(item_id, on: int, **fields) -> dict:
    return {"id": item_id, "updated_at": format_wire_timestamp(day(on)), **fields}


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_mart_and_archive_match_reference_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    members = build_statistics_mart(spark, data_dir)
    assert_matches_sql(members.drop("member_key"), sql.MART_MEMBERS_SQL, data_dir)
    archive = scrub_envelope_archive(spark, data_dir)
    assert_matches_sql(archive.drop("body"), sql.SCRUBBED_COUNTS_SQL, data_dir)


def test_late_arriving_dimension_fills_placeholder_and_stale_links_are_removed(
    spark, tmp_path
):
    statuses = {"survivor_status_id": 3, "survivor_statuses": [3, 3, 0]}
    first_batch = make_posted_envelopes(
        ("data", body([item(1, 5, **statuses), item(2, 1, county_id=9)]))
    )
    second_batch = make_posted_envelopes(
        ("meta", body({"survivor_statuses": [item(3, 1, name="safe")]})),
        ("meta", body({"survivor_statuses": [item(3, 1, name="other")]}, "elsewhere")),
        ("data", body([item(1, 4, category_id=8), item(2, 2)])),
        first_id=2,
    )
    mart = StatisticsMart(spark, str(tmp_path))
    mart.load(table(spark, "posted_envelopes", first_batch), 1)
    initial_keys = collect_sorted_rows(mart.members(), "code", "member_key")
    initial_links = collect_sorted_rows(mart.links())
    for _ in range(2):
        mart.load(table(spark, "posted_envelopes", second_batch), 2)
    assert collect_sorted_rows(mart.reports_by_member().drop("member_key")) == [
        ("elsewhere", "survivor_statuses", 3, "other", 2, "known", 0),
        ("site", "counties", 9, None, 1, "placeholder", 0),
        ("site", "survivor_statuses", 3, "safe", 1, "filled", 1),
    ]
    assert (
        collect_sorted_rows(
            mart.members().filter("source = 'site'"), "code", "member_key"
        )
        == initial_keys
    )
    assert collect_sorted_rows(mart.links()) == initial_links[:2]
    assert collect_sorted_rows(mart.facts(), "id", "updated_at") == [
        (1, day(5)),
        (2, day(2)),
    ]


def test_archive_is_replayable_without_secrets_or_erased_reports(spark, tmp_path):
    retained_items = [
        item(2, 1, apiKey="a field"),
        item("01", 1),
        item(1.5, 1),
        None,
        [item(1, 1)],
    ]
    envelopes = make_posted_envelopes(
        ("data", body([item(1, 1), *retained_items, item("1", 1), {"id": 1}])),
        ("data", body([item(1, 1)], "elsewhere")),
        ("meta", body({"referrals": [item(1, 1)]})),
        ("data", body([item(1, 1)])[:-1]),
        (
            "data",
            f'{{"data": [{{"id": 1}}], "api\\u004bey": "made-up-key", {body([])[1:]}',
        ),
    )
    raw = table(spark, "posted_envelopes", envelopes)
    notices = table(
        spark, "erasure_notices", [{"source": "site", "case_id": 1}] * 2 + [{}]
    )
    archive = write_archive(raw, notices, str(tmp_path / "posted_envelopes.parquet"))

    rows = archive.orderBy("envelope_id").collect()
    expected_counts = [(3, 5), (0, 1), (0, 1), (None, None), (0, 0)]
    assert [(row.removed, row.kept) for row in rows] == expected_counts
    assert json.loads(rows[0].body) == {"name": "site", "data": retained_items}
    assert (rows[3].body, rows[4].body) == (None, '{"data": [],"name": "site"}')
    assert "made-up-key" not in repr(rows)
    replayed = get_latest_records(read_table(spark, str(tmp_path), "posted_envelopes"))
    assert collect_sorted_rows(replayed, "source", "id") == [
        ("elsewhere", 1),
        ("site", 2),
    ]

    new_notices = table(
        spark, "erasure_notices", [{"source": "elsewhere", "case_id": 1}]
    )
    for unscrubbed in (raw.filter("envelope_id = 3"), archive):
        with pytest.raises(UnscrubbedArchiveError):
            validate_archive(unscrubbed, new_notices)


@given(
    st.lists(JSON_VALUES),
    st.sets(st.integers(0, 5)),
    JSON_VALUES,
    st.sampled_from([None, 2]),
)
def test_scrub_body_preserves_remaining_json_values(
    items, erased_indices, extra, indent
):
    envelope = {"extra": extra, "data": items, "apiKey": "made-up-key"}
    retained_items = [
        value for index, value in enumerate(items) if index not in erased_indices
    ]
    scrubbed = scrub_body(json.dumps(envelope, indent=indent), erased_indices)
    assert json.loads(scrubbed) == {"extra": extra, "data": retained_items}
