"""Tests for how the receiver handles invalid envelopes and out-of-order versions.

All request bodies, including the malformed ones, are synthetic.
"""

from __future__ import annotations

import pyarrow.parquet as pq

from caserelay.plans.receiver.envelopes import (
    check_envelopes,
    write_validated_envelopes,
)
from caserelay.plans.receiver.erasures import build_erasure_notices
from caserelay.plans.receiver.metadata import ReceivedLookups, build_received_geography
from caserelay.plans.receiver.records import ReceivedRecords, ingest_records
from tests.building import (
    body,
    day,
    get_physical_plan,
    make_posted_envelopes,
    table,
    format_wire_timestamp,
)
from tests.comparing import collect_sorted_rows


def item(item_id, on: int, **fields) -> dict:
    return {"id": item_id, "updated_at": format_wire_timestamp(day(on)), **fields}


def envelopes(spark, *pairs, first_id=1):
    return table(
        spark, "posted_envelopes", make_posted_envelopes(*pairs, first_id=first_id)
    )


def test_rejected_envelopes_are_quarantined_with_their_body(spark, tmp_path):
    invalid_bodies = ["<html>", body([]) + "}", body([], name=7), body({})]
    duplicate_key_body = '{"name": 7, "name": "site", "data": [null]}'
    received = envelopes(
        spark, *(("data", text) for text in [*invalid_bodies, duplicate_key_body])
    )
    accepted, rejected = write_validated_envelopes(received, str(tmp_path / "out"))
    assert collect_sorted_rows(accepted, "source", "usable", "unusable", "body") == [
        ("site", 0, 1, None)
    ]
    verdicts = ["malformed", "malformed", "bad_name", "bad_data"]
    expected = list(zip([1, 2, 3, 4], verdicts, invalid_bodies))
    assert collect_sorted_rows(rejected, "envelope_id", "verdict", "body") == expected


def test_valid_json_exceeding_primary_parser_limits_is_accepted(spark):
    valid_values = [
        "9" * 5_001,
        "0." + "1" * 1_001,
        "[" * 50_000 + "]" * 50_000,
        f'"{"x" * 20_000_001}"',
        f'{{"{"k" * 50_001}": 1}}',
    ]
    malformed_values = [
        "[" * 1_001 + "," + "]" * 1_001,
        "[" * 1_001,
        "NaN",
        "0" + "9" * 1_001,
    ]
    template = body([item(1, 1, extra="VALUE"), item(2, 1)])
    original_conf = spark.conf.getAll
    checked = check_envelopes(
        envelopes(
            spark,
            *(
                ("data", template.replace('"VALUE"', v))
                for v in valid_values + malformed_values
            ),
        )
    )
    expected = [("ok", 2)] * len(valid_values) + [("malformed", None)] * len(
        malformed_values
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(checked, "envelope_id", "verdict", "usable")
    ] == expected
    assert (
        spark.conf.getAll == original_conf
        and "spark.sql.variant.allowDuplicateKeys" not in original_conf
    )


def test_erased_report_is_purged_from_files_and_not_reingested(spark, tmp_path):
    store = ReceivedRecords(spark, str(tmp_path))
    store.merge(
        envelopes(
            spark,
            ("data", body([item(1, 1), item(2, 1)])),
            ("data", body([item(1, 1)], "other")),
        )
    )
    store.merge(envelopes(spark, ("data", body([item(1, 2)] * 2)), first_id=3))
    requests = spark.sql(
        "VALUES (1L, 'withdrawn'), (3L, 'deleted'), (NULL, NULL) AS t(case_id, reason)"
    )
    for received_at in (day(6), day(5)):
        assert store.erase(build_erasure_notices("site", requests, received_at)) == []
    store.merge(envelopes(spark, ("data", body([item(1, 9), item(3, 9)])), first_id=4))

    files = tmp_path.glob("files/*/*/*.parquet")
    keys_on_disk = sorted(
        (row["source"], row["id"])
        for file in files
        for row in pq.ParquetFile(file).read().to_pylist()
    )
    assert (
        collect_sorted_rows(store.read(), "source", "id")
        == keys_on_disk
        == [("other", 1), ("site", 2)]
    )
    assert collect_sorted_rows(store.barred()) == [
        ("site", 1, day(5), 2),
        ("site", 3, day(5), 0),
    ]
    assert store.quarantined_notices().count() == 2


def test_erase_returns_paths_from_earlier_runs_without_deleting_them(spark, tmp_path):
    ReceivedRecords(spark, str(tmp_path)).merge(
        envelopes(spark, ("data", body([item(1, 1)])))
    )
    reopened = ReceivedRecords(spark, str(tmp_path))
    [stale_dir] = reopened.erase(
        table(spark, "erasure_notices", [{"source": "site", "case_id": 1}])
    )
    assert reopened.read().count() == 0 and spark.read.parquet(stale_dir).count() == 1


def test_ingest_nulls_invalid_fields_and_quarantines_only_invalid_items(
    spark, tmp_path
):
    items = [
        None,
        item(1, 1, client_safe="yes", age_estimate=30),
        {"id": "2"},
        item(3, 1),
    ]
    records, quarantined = ingest_records(
        envelopes(spark, ("data", body(items))), str(tmp_path / "out")
    )
    assert collect_sorted_rows(
        records, "item_no", "id", "client_safe", "age_estimate"
    ) == ([(2, 1, None, 30), (4, 3, None, None)])
    assert collect_sorted_rows(quarantined) == [(1, 1, "null"), (1, 3, '{"id":"2"}')]


def test_merge_keeps_newer_version_with_fewer_records_regardless_of_arrival_order(
    spark, tmp_path
):
    old_body = body([item(1, 1, nature_of_violence_id=nature) for nature in (1, 2, 3)])
    new_body = body([item(1, 2, nature_of_violence_id=9)] * 2)
    store = ReceivedRecords(spark, str(tmp_path))
    store.merge(envelopes(spark, ("data", new_body), ("data", new_body)))
    store.merge(
        envelopes(
            spark, ("data", old_body), ("data", body([item(1, 1)], "other")), first_id=3
        )
    )
    assert collect_sorted_rows(
        store.read(), "source", "envelope_id", "nature_of_violence_id"
    ) == ([("other", 4, None), ("site", 2, 9), ("site", 2, 9)])


def test_lookup_read_prunes_partitions_and_unknown_keys_use_fallback_partition(
    spark, tmp_path
):
    unknown_key = "../" + "x" * 300
    bundle = {
        "referrals": [item(1, 1, name="a"), item(1, 1, name="b")],
        unknown_key: [item(2, 1)],
    }
    store = ReceivedLookups(spark, str(tmp_path))
    store.merge(envelopes(spark, ("meta", body(bundle))))
    assert collect_sorted_rows(store.read("referrals"), "id", "label") == [(1, "b")]
    assert "PartitionFilters: [isnotnull(lookup" in get_physical_plan(
        store.read("referrals")
    )
    assert collect_sorted_rows(store.read(unknown_key), "id") == [(2,)]
    assert {path.name for path in tmp_path.glob("files/*/*/lookup=*")} == (
        {"lookup=referrals", "lookup=other"}
    )


def test_county_retains_omitted_sub_counties_and_drops_reassigned_ones(spark):
    old_bundle = {"counties": [item(1, 1, subcounties=[item(10, 1), item(11, 1)])]}
    new_bundle = {
        "counties": [item(1, 2, subcounties=[]), item(2, 2, subcounties=[item(11, 2)])]
    }
    geography = build_received_geography(
        envelopes(spark, ("meta", body(new_bundle)), ("meta", body(old_bundle)))
    )
    assert collect_sorted_rows(geography, "id", "updated_at", "subcounties.id") == (
        [(1, day(2), [10]), (2, day(2), [11])]
    )
