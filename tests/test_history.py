"""Tests for history with a hot-key report whose versions are partitioned into time slices."""

from __future__ import annotations

import re

import pytest

from caserelay.plans.history.sql import (
    FIELD_CHANGES_SQL,
    STATUS_TRANSITIONS_SQL,
    VALIDITY_PERIODS_SQL,
)
from caserelay.plans.history.statuses import status_moves
from caserelay.plans.history.versions import field_changes, validity_periods
from caserelay.sources.tables import read_table
from tests.building import day, get_physical_plan, table
from tests.comparing import assert_matches_sql, open_tables, collect_sorted_rows


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (validity_periods, VALIDITY_PERIODS_SQL),
        (field_changes, FIELD_CHANGES_SQL),
        (status_moves, STATUS_TRANSITIONS_SQL),
    ],
    ids=["periods", "fields", "moves"],
)
def test_time_slicing_hot_keys_preserves_results(spark, small_dir, job, sql):
    sliced = job(read_table(spark, small_dir, "report_changes"), hot_rows=5)
    assert "_slice" in get_physical_plan(sliced)
    assert_matches_sql(
        sliced.select(open_tables(small_dir).sql(sql).columns), sql, small_dir
    )


def test_new_period_starts_on_reverted_state_but_not_on_noop_update(spark):
    updates = [
        (day(1), "open"),
        (day(2), "open"),
        (day(3), "lost"),
        (day(3), None),
        (day(4), "open"),
    ]
    changes = [
        {"change_id": change_id, "id": 1, "updated_at": updated_at, "status": status}
        for change_id, (updated_at, status) in enumerate([*updates, (None, "closed")])
    ]
    periods = validity_periods(table(spark, "report_changes", changes))
    assert collect_sorted_rows(
        periods, "version_no", "status", "valid_from", "valid_to"
    ) == [
        (1, "open", day(1), day(3)),
        (2, None, day(3), day(4)),
        (3, "open", day(4), None),
    ]


def make_alternating_saves(count: int, reports: int) -> list[dict]:
    """Build change records distributed round-robin across reports, each with a new status."""
    return [
        {"change_id": n, "id": n % reports, "updated_at": day(n), "status": str(n)}
        for n in range(count)
    ]


def test_field_changes_partition_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr("caserelay.session.ROWS_PER_TASK", 2)
    num_tasks = spark.sparkContext.defaultParallelism + 9
    change_log = field_changes(
        table(spark, "report_changes", make_alternating_saves(2 * num_tasks, num_tasks))
    )
    assert re.search(
        rf"hashpartitioning\(id#\d+L, {num_tasks}\)", get_physical_plan(change_log)
    )
    assert collect_sorted_rows(change_log, "id", "old_value", "new_value") == (
        [(n, str(n), str(n + num_tasks)) for n in range(num_tasks)]
    )


def test_hot_key_partition_count_scales_with_history_length(spark, monkeypatch):
    monkeypatch.setattr("caserelay.session.ROWS_PER_TASK", 2)
    num_tasks = spark.sparkContext.defaultParallelism + 9
    changes = table(
        spark, "report_changes", make_alternating_saves(2 * num_tasks, reports=1)
    )
    periods = validity_periods(changes, hot_rows=5)
    assert re.search(
        rf"hashpartitioning\(id#\d+L, time_slice#\d+, {num_tasks}\)",
        get_physical_plan(periods),
    )
    start_times = [day(n) for n in range(2 * num_tasks)]
    assert collect_sorted_rows(periods, "version_no", "valid_from", "valid_to") == (
        list(zip(range(1, 2 * num_tasks + 1), start_times, [*start_times[1:], None]))
    )
