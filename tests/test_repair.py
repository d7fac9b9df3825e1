"""Tests for set reconciliation against exact differences and mirror repair on hand-built cases."""

from __future__ import annotations

import pytest

from caserelay.operators.reconciliation import (
    SketchLayout,
    decode,
    find_differing_ids,
    build_sketch,
)
from caserelay.plans.history.mirror import ReportMirror
from caserelay.schema import REPORT_COLUMNS
from caserelay.sources.tables import FolderSource
from caserelay.storage.ledger import StagedWrite
from tests.building import day, table, write_tables
from tests.comparing import collect_sorted_rows


def make_diff_inputs(spark, num_rows: int, num_differing: int):
    """Return left and right DataFrames and the IDs on which they differ.

    The first `num_differing` rows are split evenly into left-only, right-only and modified.
    """
    base = spark.range(num_rows).selectExpr(
        "id AS n", "xxhash64(id) AS id", "7L AS fingerprint"
    )
    left, right = (
        base.filter(f"n >= {num_differing} OR n % 3 != {remainder}")
        for remainder in (0, 1)
    )
    right = right.selectExpr(
        "id", f"if(n < {num_differing}, 8L, fingerprint) AS fingerprint"
    )
    return left.drop("n"), right, base.filter(f"n < {num_differing}").select("id")


@pytest.mark.parametrize(("differing", "attempts"), [(0, 1), (300, 1), (30_000, 2)])
def test_sketches_scale_with_diff_size_and_recover_exact_ids(
    spark, differing, attempts
):
    left, right, expected = make_diff_inputs(spark, 200_000, differing)
    result = find_differing_ids(left, right)
    assert collect_sorted_rows(result.ids) == collect_sorted_rows(expected)
    assert len(result.attempts) == attempts
    assert build_sketch(left, result.attempts[-1]).count() <= max(1_024, 4 * differing)


def test_undersized_sketch_reports_decode_failure_and_estimates_diff_size(spark):
    left, right, _ = make_diff_inputs(spark, 20_000, 6_000)
    layout = SketchLayout(1_024)
    [shard] = decode(
        build_sketch(left, layout), build_sketch(right, layout), layout
    ).collect()
    assert shard.is_stuck and shard.estimate == pytest.approx(8_000, rel=0.2)


def test_repair_is_overridden_only_by_newer_changes(spark, tmp_path, monkeypatch):
    def make_changes(landed_day: int, *rows: dict):
        landing_metadata = (
            {"change_id": 100 * landed_day + n, "landed_at": day(landed_day)}
            for n in range(99)
        )
        return table(
            spark,
            "report_changes",
            [row | metadata for row, metadata in zip(rows, landing_metadata)],
        )

    def make_report(report_id: int, updated_day: int | None, **fields) -> dict:
        return {
            "id": report_id,
            "updated_at": updated_day and day(updated_day),
            **fields,
        }

    unchanged = make_report(1, 1)
    deleted = make_report(2, 1, status="secret")
    newer_than_source = make_report(4, 8)
    initial_changes = make_changes(
        9, unchanged, deleted, make_report(3, 1, category_id=5), newer_than_source
    )
    source_reports = [
        unchanged,
        make_report(3, 1, sub_category_id=5),
        make_report(4, 2),
        make_report(0, None),
    ]
    source = FolderSource(
        spark, write_tables(tmp_path / "source", incident_reports=source_reports)
    )
    mirror = ReportMirror(spark, str(tmp_path / "mirror"))
    mirror.merge(initial_changes)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(StagedWrite, "commit", lambda *_, **__: 1 / 0)
        mirror.repair(source, day(10))
    assert collect_sorted_rows(mirror.read()) == collect_sorted_rows(
        initial_changes.drop("landed_at")
    )

    assert mirror.repair(source, day(10)) == {
        "deleted": 1,
        "inserted": 1,
        "replaced": 2,
    }
    reopened = ReportMirror(spark, str(tmp_path / "mirror"))
    reopened.merge(
        initial_changes.union(make_changes(10, make_report(7, 9))).union(
            make_changes(11, deleted)
        )
    )
    assert reopened.repair(source, day(10)) == {}
    assert collect_sorted_rows(reopened.read(), *REPORT_COLUMNS) == collect_sorted_rows(
        source.table("incident_reports")
    )
    assert collect_sorted_rows(reopened.actions().filter("id = 2")) == [
        (2, *[None] * 24, "deleted")
    ]

    reopened.merge(
        make_changes(
            12, make_report(2, 12, status="back"), make_report(3, 12, status="later")
        )
    )
    assert collect_sorted_rows(reopened.read().dropna(subset="status"), "id") == [
        (2,),
        (3,),
    ]
