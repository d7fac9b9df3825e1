"""Tests for erasure notice receipts and streaming erasure. All payloads are synthetic."""

from __future__ import annotations

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from caserelay.plans.receiver.erasures import receipts
from caserelay.streaming.erasure import ErasingStore
from tests.building import (
    body,
    day,
    write_landing_file,
    make_posted_envelopes,
    table,
    format_wire_timestamp,
)
from tests.comparing import collect_sorted_rows


def make_notice(
    notice_id: int, case_id: int | None, received_day: int | None, source: str = "site"
) -> dict:
    return {
        "notice_id": notice_id,
        "case_id": case_id,
        "received_at": received_day and day(received_day),
        "source": source,
    }


def make_envelope(envelope_id: int, *case_ids: int) -> list[dict]:
    items = [
        {"id": case_id, "updated_at": format_wire_timestamp(day(envelope_id))}
        for case_id in case_ids
    ]
    return make_posted_envelopes(("data", body(items)), first_id=envelope_id)


def test_removed_records_are_attributed_only_to_notice_that_created_tombstone(spark):
    cases = [
        (make_notice(1, 1, None), "repeated", 0),
        (make_notice(2, 1, 5), "erased", 3),
        (make_notice(3, 1, 5), "repeated", 0),
        (make_notice(4, 2, None), "barred", 0),
        (make_notice(5, 3, 9), "repeated", 0),
        (make_notice(6, 1, 5, "other"), "pending", 0),
        (make_notice(7, None, 5), "unusable", 0),
        (make_notice(8, 1, 5, ""), "unusable", 0),
        (make_notice(9, 4, 5), "hidden", 1),
    ]
    tombstones = spark.createDataFrame(
        [
            ("site", *row)
            for row in ((1, day(5), 3), (2, None, 0), (3, day(1), 2), (4, day(5), 1))
        ],
        "source string, id long, erased_at timestamp_ntz, records_removed long",
    )
    notices = table(spark, "erasure_notices", [case[0] for case in cases])
    receipts_df = receipts(
        notices,
        tombstones,
        lingering=tombstones.select("source", "id").filter("id = 4"),
    )
    assert collect_sorted_rows(
        receipts_df, "notice_id", "outcome", "records_removed"
    ) == ([(notice["notice_id"], *expected) for notice, *expected in cases])


def test_stream_erases_in_either_arrival_order_and_recovers_from_failure(
    spark, tmp_path, caplog
):
    landing = tmp_path / "landing"
    destination = str(tmp_path / "store")
    write_landing_file(landing, "posted_envelopes", make_envelope(1, 1, 1, 2))
    write_landing_file(landing, "erasure_notices", [make_notice(1, 3, 1)])
    ErasingStore(spark, str(landing), destination).run()

    def fail_publish(*_, **__) -> None:
        raise OSError("staged failure")

    write_landing_file(landing, "posted_envelopes", make_envelope(2, 1, 3, 4))
    write_landing_file(
        landing, "erasure_notices", [make_notice(2, 1, 2), make_notice(3, 3, 2)]
    )
    failing, resumed = (
        ErasingStore(spark, str(landing), destination) for _ in range(2)
    )
    failing.ledger.publish = fail_publish
    with pytest.raises(Exception, match="staged failure"):
        failing.run()
    resumed.run()

    assert collect_sorted_rows(resumed.read(), "id") == [(2,), (4,)]
    assert collect_sorted_rows(
        resumed.receipts(), "notice_id", "outcome", "records_removed"
    ) == ([(1, "barred", 0), (2, "hidden", 2), (3, "repeated", 0)])

    def read_ids_on_disk() -> set[int]:
        files = Path(destination, "records", "files").rglob("*.parquet")
        return {
            case_id
            for file in files
            for case_id in pq.read_table(file)["id"].to_pylist()
        }

    assert read_ids_on_disk() == {1, 2, 4}
    for stale_dir in {
        r.args[0] for r in caplog.records if "may still hold erased" in r.msg
    }:
        shutil.rmtree(stale_dir)
    assert read_ids_on_disk() == {2, 4}
    assert collect_sorted_rows(
        resumed.receipts().filter("notice_id = 2"), "outcome"
    ) == [("erased",)]
