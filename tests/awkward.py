"""Random test tables sampled from small pools of edge-case values to force ties and collisions.

All names, numbers, addresses and malformed payloads here are synthetic.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

from caserelay.schema import (
    BIGINT,
    BOOLEAN,
    CODED_COLUMNS,
    DATE,
    DOUBLE,
    FLAGS,
    INT,
    RECORD_TYPES,
    TIMESTAMP,
    TABLE_SCHEMAS,
    STRING,
)
from tests.building import body, format_wire_timestamp

TICK = timedelta(microseconds=1)

# Covers both feeds' start times, month and hour boundaries, 30-minute and 24-hour gaps at
# microsecond precision, and times skipped or repeated by New York's DST transitions.
TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 999_500),
    datetime(2000, 1, 1),
    datetime(2000, 1, 1) + TICK,
    datetime(2019, 2, 1),
    datetime(2021, 1, 1),
    datetime(2021, 1, 1) + TICK,
    datetime(2022, 11, 6, 1, 30),
    datetime(2023, 1, 1),
    datetime(2023, 3, 12, 2, 0),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 3, 12, 3, 0),
    datetime(2023, 3, 12, 3, 30) + TICK,
    datetime(2023, 3, 13, 3, 30) + TICK,
    datetime(2023, 3, 14, 3, 30) + 2 * TICK,
    datetime(2024, 1, 1),
    datetime(2025, 1, 1) - TICK,
    datetime(2025, 1, 1),
]
DATES = [
    date(1969, 12, 31),
    date(1970, 1, 1),
    date(1970, 1, 2),
    *(date(2022, 3, 12) + timedelta(days) for days in (0, 1, 2, 4, 56, 63, 365, 366)),
    date(2030, 1, 1),
]
TEXTS = [
    "",
    " ",
    "NULL",
    '"',
    '\0"b", c',
    "a\\b\\",
    "two\r\nlines\n",
    "é📞\t\x01\u2028",
    "#x",
]
IDS = [*range(-2, 38), 2**62]

_VALUES_BY_TYPE = {
    BIGINT: [0, 1, 1, 2, 3, -1],
    INT: [-1, 0, 17, 17, 18, 120, 121],
    DOUBLE: [0.0, -1.25, 1e-7, 36.123456789],
    DATE: DATES,
    TIMESTAMP: TIMESTAMPS,
    STRING: TEXTS,
}
_PHONES = [
    "",
    "n/a",
    "0000",
    "123 456",
    "１２３４５６７８",
    *(f"+999 (0) 10-00{n}" for n in range(25)),
]
_VALUES_BY_COLUMN = {
    **dict.fromkeys(
        FLAGS, ["yes"] * 5 + ["no"] * 3 + ["Yes", " NO ", "yes\t", "ｙｅｓ", ""]
    ),
    "status": ["open", "Open ", "closed", "unknown", "", " ", "\topen"],
    "gender": ["female", " Female", "male", "F", "", "é", "📞", "ｚ"],
    "case_id": [*IDS[:25], IDS[-1], 999],
    "phone_number_1": _PHONES,
    "phone_number_2": _PHONES,
    "email_address": ["", "none", "a@x.example", " A@X.example ", "b@x.example"],
    "http_status": [200, 200, 200, 204, 299, 199, 300, 500],
}
_LOOKUPS = [
    *CODED_COLUMNS.values(),
    "age_brackets",
    "not_configured",
    "counties",
    "gbvrc_contacts",
]
_SENT_TABLES = [
    *[("data", "incident_reports")] * 6,
    *(
        ("meta", name)
        for name in ("counties", "age_brackets", "gbvrc_contacts", "health_states")
    ),
    ("meta", "incident_reports"),
    ("Data", "incident_reports"),
]
_INVALID_SCALARS = [None, "7", "yes", 1.0, 1.5, True, 2**31, 2**63]
_INVALID_JSON_VALUES = [*_INVALID_SCALARS, [], [1, None], [1.0], ["1"], {"a": 1}]
_INVALID_TIMESTAMPS = [
    "2023-02-30T00:00:00.000Z",
    "2023-01-01T00:00:00Z",
    "2023-01-01T00:00:00.000Z\n",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table, enforcing only key and not-null constraints."""
    rng = Random(seed)

    def make_row(name: str, **overrides) -> dict:
        pools = {
            c.name: _VALUES_BY_COLUMN.get(c.name, _VALUES_BY_TYPE[c.dataType])
            for c in TABLE_SCHEMAS[name]
        }
        return {
            column: rng.choice([None, *pool]) for column, pool in pools.items()
        } | overrides

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.choices(rows, k=len(rows) // 3)

    tables = {
        name: [make_row(name, id=row_id) for row_id in IDS[:row_count]]
        for name, row_count in {
            "incident_reports": len(IDS),
            "counties": 5,
            "sub_counties": 30,
            "gbvrc_contacts": 12,
            "health_centers_contacts": 15,
        }.items()
    }
    for name in ("survivor_details", "case_natures", "case_statuses"):
        tables[name] = add_duplicates([make_row(name) for _ in range(60)])
    sampled_details = rng.sample(tables["survivor_details"], 8)
    tables["survivor_details"] += [
        detail | {"updated_at": TIMESTAMPS[-1]} for detail in sampled_details
    ]
    tables["lookup_entries"] = [
        make_row("lookup_entries", table_name=name, id=row_id)
        for name in _LOOKUPS
        for row_id in rng.sample(range(12), 9)
    ]

    changes = []
    for change_id in range(160):
        report = rng.choice([*tables["incident_reports"][:30], {"id": 999}])
        new_values = make_row("incident_reports")
        changed_columns = rng.sample(
            ["updated_at", "status", "incident_date"], rng.randrange(4)
        )
        metadata = {"change_id": change_id, "landed_at": rng.choice(TIMESTAMPS[4:])}
        changes.append(
            metadata
            | report
            | {column: new_values[column] for column in changed_columns}
        )
    tables["report_changes"] = add_duplicates(changes)

    def make_delivery_attempt() -> dict:
        feed, name = rng.choice(_SENT_TABLES)
        return make_row(
            "delivery_log",
            page_id=rng.randrange(90),
            chunk_no=rng.choice([0, 1, 1, 1, 1, 2, 5]),
            chunk_count=rng.choice([0, 1, 1, 1, 1, 1, 2, 3]),
            feed=feed,
            table_name=name,
            row_updated_at=rng.choice(TIMESTAMPS[3:9]),
            sent_at=rng.choice(TIMESTAMPS[4:])
            + timedelta(days=rng.choice([0] * 9 + [5])),
        )

    tables["delivery_log"] = add_duplicates(
        [make_delivery_attempt() for _ in range(200)]
    )
    tables["posted_envelopes"] = _generate_envelopes(rng)
    tables["erasure_notices"] = [
        make_row(
            "erasure_notices",
            notice_id=notice_id,
            received_at=rng.choice(TIMESTAMPS[11:]),
            source=rng.choice(
                [None, "", "north", "north", " south", " south", "south"]
            ),
            case_id=rng.choice([None, 0, 1, 2, 999]),
        )
        for notice_id in range(25)
    ]
    return tables


def _generate_envelopes(rng: Random) -> list[dict]:
    def make_value(data_type):
        if rng.random() < 0.1:
            return rng.choice(_INVALID_JSON_VALUES + _INVALID_TIMESTAMPS)
        if data_type in (TIMESTAMP, DATE):
            return format_wire_timestamp(rng.choice(TIMESTAMPS[6:10]))
        pools = {
            BIGINT: [0, 1, 2, -1],
            INT: [17, 18],
            BOOLEAN: [True, False],
            STRING: TEXTS,
        }
        return rng.choice(pools.get(data_type, [[], [2, 0, 2]]))

    def make_records(schema: dict, count_bound: int = 5) -> list:
        records = [
            {
                name: make_value(data_type)
                for name, data_type in schema.items()
                if rng.random() < 0.95
            }
            for _ in range(rng.randrange(count_bound))
        ]
        return records + rng.sample([None, 7, [], *records], rng.randrange(3))

    lookup_schema = {"id": BIGINT, "name": STRING, "updated_at": TIMESTAMP}

    def make_meta_bundle() -> dict:
        counties = [
            (
                county
                | {
                    "subcounties": rng.choice(
                        [None, *[make_records(lookup_schema)] * 5]
                    )
                }
                if isinstance(county, dict)
                else county
            )
            for county in make_records(lookup_schema)
        ]
        lookups = {
            key: make_records(lookup_schema | {"gbv_name": STRING})
            for key in ("referrals", "odd/key", "")
        }
        return {"counties": counties, **lookups, "not_an_array": {"id": 1}}

    sites = ["north", "North", " south"]
    valid_body = body([])
    record_schema = RECORD_TYPES | {"ID": INT}
    empty_payloads = [], {}, None, "[]"
    bodies = [
        *(
            ("data", body(make_records(record_schema), rng.choice(sites)))
            for _ in range(25)
        ),
        *(("meta", body(make_meta_bundle(), rng.choice(sites))) for _ in range(25)),
        *(
            ("data", text)
            for text in (
                None,
                "",
                "null",
                "7",
                valid_body[:-1],
                f"[{valid_body}]",
                f"{valid_body} x",
            )
        ),
        *(
            ("data", text)
            for text in (
                f"{valid_body},{valid_body}",
                f"{valid_body}]",
                f"\n {valid_body} \n",
                "{'a': 1}",
            )
        ),
        *(("data", body([], name)) for name in ("", 7, None, ["site"])),
        *(
            (feed, body(data))
            for feed in ("data", "meta", "other")
            for data in empty_payloads
        ),
    ]
    bodies += rng.sample(bodies, 10)
    return [
        {
            "envelope_id": envelope_id,
            "received_at": rng.choice(TIMESTAMPS[4:]),
            "feed": feed,
            "body": text,
        }
        for envelope_id, (feed, text) in enumerate(bodies)
    ]
