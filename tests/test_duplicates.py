"""Tests for duplicate clustering against a brute-force pairwise comparison."""

from __future__ import annotations

import re
from datetime import date, timedelta
from itertools import combinations
from random import Random

import pytest

from caserelay.plans.quality.duplicates import contact_clusters, duplicate_case_clusters
from tests.brute_force import find_connected_components
from tests.building import write_tables
from tests.comparing import open_tables, collect_sorted_rows


@pytest.fixture
def crowded_dir(tmp_path) -> str:
    """Write reports with dates and survivor profiles similar enough to match transitively."""
    rng = Random(7)
    dates = [None, *(date(1969, 12, 30) + timedelta(n) for n in range(25))]
    reports = [{"id": n, "incident_date": rng.choice(dates)} for n in range(-3, 120)]
    details = [
        {
            "case_id": rng.choice([None, *range(-3, 125)]),
            "ward_id": rng.choice([None, 0, 1, 1, 1, 2]),
            "age_estimate": rng.choice([None, 0, 20, 20, 20]),
            "gender": rng.choice([None, " ", "female", " Female", "FEMALE ", "male"]),
        }
        for _ in range(350)
    ]
    return write_tables(
        tmp_path, incident_reports=reports, survivor_details=details * 2
    )


@pytest.mark.parametrize("tables", ["small_dir", "crowded_dir"])
def test_case_clusters(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    survivors = open_tables(data_dir).sql(
        """SELECT id, incident_date, (ward_id, age_estimate, lower(trim(gender, ' ')))
           FROM incident_reports JOIN survivor_details ON case_id = id
           WHERE incident_date > '1970-01-01' AND ward_id <> 0 AND age_estimate IS NOT NULL
             AND trim(gender, ' ') <> ''"""
    )
    clusters = find_connected_components(
        (a, b)
        for (a, date_a, profile_a), (b, date_b, profile_b) in combinations(
            survivors.fetchall(), 2
        )
        if a != b and profile_a == profile_b and abs((date_a - date_b).days) <= 1
    )
    expected = sorted((member, ids[0], len(ids)) for ids in clusters for member in ids)
    assert (
        expected
        and collect_sorted_rows(duplicate_case_clusters(spark, data_dir)) == expected
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_contact_clusters(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    contacts = {}
    for name in ("gbvrc_contacts", "health_centers_contacts"):
        query = f"SELECT id, email_address, phone_number_1, phone_number_2 FROM {name}"
        for contact_id, email, *phones in open_tables(data_dir).sql(query).fetchall():
            normalized_phones = (re.sub("[^0-9]", "", phone or "") for phone in phones)
            contacts[name, contact_id] = {
                phone for phone in normalized_phones if len(phone) >= 7
            }
            if "@" in (email or ""):
                contacts[name, contact_id].add(email.strip(" ").lower())
    edges = [(a, b) for a, b in combinations(contacts, 2) if contacts[a] & contacts[b]]
    clusters = find_connected_components([*zip(contacts, contacts), *edges])
    expected = sorted(
        (*entry, *group[0], len(group)) for group in clusters for entry in group
    )
    assert edges and collect_sorted_rows(contact_clusters(spark, data_dir)) == expected


def test_returns_no_clusters_without_matching_pairs(spark, tmp_path):
    assert duplicate_case_clusters(spark, write_tables(tmp_path)).count() == 0
