"""Tests that evaluate the models on held-out reports."""

from __future__ import annotations

from datetime import datetime
from statistics import mean

import numpy as np
import pytest

from caserelay.plans.models.categories import impute_missing_category
from caserelay.plans.models.forecast import forecast_county_cases, forecast_totals
from caserelay.plans.models.referrals import estimate_referrals
from tests.building import day, write_tables
from tests.comparing import open_tables, collect_sorted_rows

LATER = datetime(2024, 6, 1)


def test_referral_model_beats_base_rate(spark, medium_dir):
    query = """SELECT avg(CASE lower(trim(client_referred)) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END)
               FROM incident_reports WHERE created_at < '2024-01-01'"""
    (base_rate,) = open_tables(medium_dir).sql(query).fetchall()[0]
    scored = estimate_referrals(spark, medium_dir).filter("label IS NOT NULL").collect()
    brier_score = mean((row.probability - row.label) ** 2 for row in scored)
    assert len(scored) >= 500 and brier_score <= 0.85 * mean(
        (base_rate - row.label) ** 2 for row in scored
    )


def test_unseen_and_null_features_are_scored_after_single_class_training(
    spark, tmp_path
):
    reports = [
        {"id": 1, "created_at": day(0), "client_referred": " Yes", "category_id": 1},
        {"id": 2, "created_at": LATER, "client_referred": "yes", "category_id": 99},
        {"id": 3, "created_at": None, "client_referred": "no", "category_id": 99},
        {"id": 4, "created_at": day(0)},
    ]
    scored = collect_sorted_rows(
        estimate_referrals(spark, write_tables(tmp_path, incident_reports=reports))
    )
    assert [row[:2] for row in scored] == [(2, 1), (3, 0), (4, None)]
    assert scored[0][2] == scored[1][2] and all(0 < row[2] < 1 for row in scored)


def test_category_model_beats_majority_class_baseline(spark, medium_dir):
    query = (
        "SELECT mode(category_id) FROM incident_reports WHERE created_at < '2024-01-01'"
    )
    (majority_class,) = open_tables(medium_dir).sql(query).fetchall()[0]
    labeled_rows = (
        impute_missing_category(spark, medium_dir)
        .filter("known_category IS NOT NULL")
        .collect()
    )
    accuracy = mean(
        row.predicted_category == row.known_category for row in labeled_rows
    )
    assert len(labeled_rows) >= 500
    assert accuracy >= 0.3 + mean(
        row.known_category == majority_class for row in labeled_rows
    )


def test_predicted_categories_come_from_training_labels(spark, tmp_path):
    reports = [
        (1, day(0), 2**62),
        (2, day(0), -4),
        (3, LATER, 5),
        (4, day(0), 77),
        (5, None, None),
    ]
    natures = [(1, 10), (2, 20), (3, 10), (3, 10), (3, 0), (4, 10), (4, None), (5, 999)]
    data_dir = write_tables(
        tmp_path,
        incident_reports=[
            dict(zip(("id", "created_at", "category_id"), row)) for row in reports
        ],
        case_natures=[
            dict(zip(("case_id", "nature_of_violence_id"), row)) for row in natures
        ],
        lookup_entries=[
            {"table_name": "case_categories", "id": n} for n in (2**62, -4, 5)
        ],
    )
    report_3, report_4, report_5 = collect_sorted_rows(
        impute_missing_category(spark, data_dir)
    )
    assert report_3[:3] == (3, 5, 2**62) and report_4 == (4, None, *report_3[2:])
    assert report_5[2] in (2**62, -4) and 0 <= report_5[3] <= 1


def test_forecast_beats_county_mean_baseline(spark, medium_dir):
    query = """SELECT county_id, count(DISTINCT id) / 66
               FROM incident_reports r JOIN survivor_details ON case_id = id
               WHERE r.created_at >= '2019-01-01' AND r.created_at < '2024-07-01' GROUP BY 1"""
    county_means = dict(open_tables(medium_dir).sql(query).fetchall())
    rows = forecast_county_cases(spark, medium_dir).collect()
    assert len(rows) == 6 * 90 and sum(row.actual for row in rows) >= 500
    squared_error = sum((row.forecast - row.actual) ** 2 for row in rows)
    assert squared_error < sum(
        (county_means.get(row.county_id, 0) - row.actual) ** 2 for row in rows
    )


def test_holdout_reports_count_as_actuals_without_affecting_forecast(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        counties=[{"id": 0}],
        incident_reports=[{"id": 1, "created_at": datetime(2024, 7, 1)}, {"id": 2}],
        survivor_details=[{"case_id": n, "county_id": 0} for n in (1, 1, 2, None)],
    )
    forecast = collect_sorted_rows(
        forecast_county_cases(spark, data_dir), "forecast_month", "actual", "forecast"
    )
    assert [row[1:] for row in forecast] == [(1, 0.0)] + [(0, 0.0)] * 5


def test_forecast_extrapolates_trend_and_seasonality_and_is_non_negative():
    months = np.arange(72)
    series = (1000 + 20 * months) * (1 + 0.2 * np.sin(months * np.pi / 6))
    assert forecast_totals(series[:66], 6) == pytest.approx(series[66:], rel=0.01)
    assert forecast_totals(np.arange(24.0)[::-1], 6).min() == 0
