"""Synthetic case and geography test data; each example illustrates one feed rule."""

from __future__ import annotations

from caserelay.schema import DATA_START
from tests.building import day


def _rows(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


# Produces nine feed records. Report 1 has two natures of violence; 2 has no child rows; 3 has zero
# and null codes; 4 has a duplicate nature and the same updated_at as 3; 5 has detail rows differing
# only in updated_at; 6 has duplicate detail rows; updated_at is DATA_START for 7 and null for 8.
CASES = {
    "incident_reports": _rows(
        "id updated_at created_at client_consent_share_data",
        (1, day(1), day(0), "yes"),
        (2, day(2), day(0), "no"),
        (3, day(3), day(-1), "Yes"),
        (4, day(3), day(-1), None),
        (5, day(4), None, "yes "),
        (6, day(5), None, ""),
        (7, DATA_START, None, "yes"),
        (8, None, None, "yes"),
    ),
    "case_natures": _rows(
        "case_id nature_of_violence_id",
        *[
            (1, 10),
            (1, 11),
            (3, 0),
            (3, None),
            (4, 12),
            (4, 12),
            (5, 13),
            (6, 14),
            (99, 10),
        ],
    ),
    "case_statuses": _rows(
        "case_id survivor_status_id",
        (1, 21),
        (1, 20),
        (3, 0),
        (3, 22),
        (4, 23),
        (6, 24),
    ),
    "survivor_details": _rows(
        "case_id age_estimate updated_at",
        *[
            (1, 30, day(0)),
            (5, 40, day(0)),
            (5, 40, day(1)),
            (6, 50, day(0)),
            (6, 50, day(0)),
        ],
    ),
}

# With the cursor at day 0: sub-county 12 is unchanged, 20 has an unchanged county, 30 has no county.
GEOGRAPHY = {
    "counties": _rows(
        "id name updated_at",
        (1, "North", day(1)),
        (2, "South", day(-9)),
        (3, "East", day(2)),
    ),
    "sub_counties": _rows(
        "id county_id updated_at",
        *[
            (10, 1, day(5)),
            (11, 1, day(4)),
            (12, 1, day(-9)),
            (20, 2, day(6)),
            (30, None, day(7)),
        ],
    ),
}
