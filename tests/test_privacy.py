"""Tests for generalization and suppression in the k-anonymous release."""

from __future__ import annotations

from collections import defaultdict
from datetime import date

import pytest

from caserelay.plans.feeds.sql import CHANGED_REPORTS_SQL
from caserelay.plans.privacy.risk import (
    anonymous_survivor_counts,
    generalize_rare_profiles,
)
from tests.building import table
from tests.comparing import open_tables, collect_sorted_rows

PEOPLE_SQL = f"""
SELECT DISTINCT case_id, county_id, sub_county_id, ward_id,
       if(age_estimate BETWEEN 0 AND 120, age_estimate, NULL), lower(trim(gender)),
       year(incident_date)
FROM survivor_details JOIN ({CHANGED_REPORTS_SQL}) ON id = case_id"""


def generalize_profile(
    level: int, county, sub_county, ward, age, gender, year
) -> tuple:
    width = [1, 5, 5, 20, 20][level]
    age_range = (
        (None, None)
        if age is None
        else (age - age % width, age - age % width + width - 1)
    )
    location = [
        code if level < suppression_level else None
        for code, suppression_level in ((county, 4), (sub_county, 2), (ward, 1))
    ]
    return *location, *age_range, gender, year


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_survivors_are_counted_once_and_unsuppressed_groups_have_at_least_five_reports(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    groups = anonymous_survivor_counts(spark, data_dir).collect()
    people = open_tables(data_dir).sql(PEOPLE_SQL).fetchall()
    assert sum(group.survivors for group in groups) == len(people)
    for level in range(5):
        people_by_profile = defaultdict(list)
        for person in people:
            people_by_profile[generalize_profile(level, *person[1:])].append(person)
        for group in (group for group in groups if group.blurring == level):
            members = people_by_profile.pop(group[:7])
            assert (
                len(members) == group.survivors
                and len({person[0] for person in members}) >= 5
            )
        people = [
            person for remaining in people_by_profile.values() for person in remaining
        ]
    assert all(set(group[:7]) == {None} for group in groups if group.blurring == 5)


def test_duplicate_entries_for_one_person_do_not_satisfy_k_anonymity(spark):
    survivor = {
        "case_id": 1,
        "county_id": 7,
        "ward_id": 1,
        "age_estimate": 14,
        "gender": "female",
    }
    spelling_variants = [
        survivor | {"gender": text}
        for text in ("female", "Female", "FEMALE", " female", "female ")
    ]
    ward_variants = [survivor | {"case_id": 2, "ward_id": ward} for ward in range(5)]
    reports = table(spark, "incident_reports", [{"id": 1}, {"id": 2}])
    generalized = generalize_rare_profiles(
        reports, table(spark, "survivor_details", spelling_variants + ward_variants)
    )
    assert collect_sorted_rows(generalized) == [(*[None] * 7, 6, 5)]


def test_only_rare_profiles_are_generalized(spark):
    people = [(1, 30), (1, 30), (1, 31), (2, 34), (1, 41), (1, 59), (1, 999)]
    common_fields = {"county_id": 7, "sub_county_id": 70, "gender": " Female"}
    details = [
        common_fields | {"case_id": report_id, "ward_id": ward, "age_estimate": age}
        for report_id, (ward, age) in enumerate(people)
    ]
    reports = [
        {"id": report_id, "incident_date": date(2022, 5, 1)}
        for report_id in range(len(people))
    ]
    generalized = generalize_rare_profiles(
        table(spark, "incident_reports", reports),
        table(spark, "survivor_details", details * 2),
        2,
    )
    assert collect_sorted_rows(generalized) == [
        (None, None, None, None, None, None, None, 1, 5),
        (7, None, None, 40, 59, "female", 2022, 2, 3),
        (7, 70, None, 30, 34, "female", 2022, 2, 1),
        (7, 70, 1, 30, 30, "female", 2022, 2, 0),
    ]
