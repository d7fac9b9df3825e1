"""Test sketch-based estimates against exact results."""

from __future__ import annotations

from math import ceil, floor

import pytest

from caserelay.plans.history.sql import seconds_between
from caserelay.plans.sketches.distinct import (
    DailyActivity,
    approx_changed_reports,
    approx_column_profile,
)
from caserelay.plans.sketches.frequent import find_frequent_values, heavy_change_sources
from caserelay.plans.sketches.quantiles import (
    approx_backfill_ranges,
    approx_delivery_lag,
)
from caserelay.schema import DATA_START
from tests.building import day, table, write_tables
from tests.comparing import open_tables, collect_sorted_rows


@pytest.fixture
def empty_dir(tmp_path) -> str:
    return write_tables(tmp_path)


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_column_profile(spark, data_dir):
    profile = approx_column_profile(spark, data_dir).collect()
    tables = open_tables(data_dir)
    assert len(profile) == 37
    for table_name, column, row_count, null_count, estimate in profile:
        count_exprs = f"count(*), count(*) - count({column}), count(DISTINCT {column})"
        *exact, distinct_count = tables.sql(
            f"SELECT {count_exprs} FROM {table_name}"
        ).fetchall()[0]
        assert [row_count, null_count] == exact and is_close(estimate, distinct_count)


def test_changed_reports(spark, data_dir):
    exact = open_tables(data_dir).sql(
        """SELECT grain, date_trunc(grain, updated_at)::DATE, count(*), count(DISTINCT id)
           FROM report_changes, unnest(['day', 'month', 'year']) g(grain)
           WHERE updated_at IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    )
    estimates = collect_sorted_rows(approx_changed_reports(spark, data_dir))
    for approx_row, exact_row in zip(estimates, exact.fetchall(), strict=True):
        assert approx_row[:3] == exact_row[:3] and is_close(approx_row[3], exact_row[3])


def test_incremental_load_merges_into_existing_day(spark, tmp_path):
    activity = DailyActivity(spark, str(tmp_path))
    for ids in ([1, 2], [2, 3]):
        activity.add(
            table(
                spark, "report_changes", [{"id": n, "updated_at": day(0)} for n in ids]
            )
        )
    assert set(
        collect_sorted_rows(activity.by_period(), "row_count", "reports_estimate")
    ) == {(4, 3)}


def test_delivery_lag(spark, data_dir):
    exact = open_tables(data_dir).sql(
        f"""SELECT feed, date_trunc('month', sent_at)::DATE,
                   list_sort(list({seconds_between("row_updated_at", "sent_at")}))
            FROM delivery_log WHERE http_status BETWEEN 200 AND 299 GROUP BY ALL ORDER BY ALL"""
    )
    estimates = collect_sorted_rows(approx_delivery_lag(spark, data_dir))
    for approx_row, (feed, month, lags) in zip(
        estimates, exact.fetchall(), strict=True
    ):
        count = len(lags)
        assert approx_row[:3] == (feed, month, count)
        for quantile, estimate in zip((0.5, 0.95, 0.99), approx_row[3:], strict=True):
            min_rank = floor((quantile - 0.005) * count)
            max_rank = ceil((quantile + 0.005) * count)
            assert (
                lags[max(min_rank, 1) - 1] <= estimate <= lags[min(max_rank, count) - 1]
            )


def test_backfill_ranges(spark, data_dir):
    query = "SELECT updated_at FROM incident_reports WHERE updated_at > '2021-01-01' ORDER BY 1"
    timestamps = [ts for (ts,) in open_tables(data_dir).sql(query).fetchall()]
    ranges = collect_sorted_rows(approx_backfill_ranges(spark, data_dir))
    start = DATA_START
    assert [row[0] for row in ranges] == (list(range(1, 17)) if timestamps else [])
    for range_number, cursor_from, cursor_to, report_count in ranges:
        assert cursor_from == start <= cursor_to
        assert report_count == sum(cursor_from < ts <= cursor_to for ts in timestamps)
        ranks = [rank for rank, ts in enumerate(timestamps, 1) if ts == cursor_to]
        rank_error = min(
            abs(rank - range_number * len(timestamps) / 16) for rank in ranks
        )
        assert rank_error <= 0.005 * len(timestamps) + 1
        start = cursor_to
    assert sum(row[3] for row in ranges) == len(timestamps)


def test_heavy_change_sources(spark, data_dir):
    tables = open_tables(data_dir)
    (total,) = tables.sql("SELECT count(*) FROM report_changes").fetchall()[0]
    query = "SELECT name, value, count(*) FROM (UNPIVOT report_changes ON id, tlc_id) GROUP BY ALL"
    exact = {
        (name, value): count for name, value, count in tables.sql(query).fetchall()
    }
    estimates = {
        (name, value): n
        for name, value, n in heavy_change_sources(spark, data_dir).collect()
    }
    assert {
        key for key, count in exact.items() if count >= 0.01 * total
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert (
            exact[key] >= 0.008 * total and abs(estimate - exact[key]) <= 0.002 * total
        )


def test_finds_value_at_threshold_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(500_000).selectExpr(
        "CASE WHEN id % 100 = 0 THEN 0 WHEN id % 130 = 1 THEN 1 WHEN id % 3 > 0 THEN id END AS key"
    )
    [(_, value, estimate)] = find_frequent_values(df, ["key"], 0.01).collect()
    assert value == 0 and abs(estimate - 5_000) <= 1_000
