"""Tests for column expressions and the bundle's column configuration."""

from __future__ import annotations

import json
from datetime import date, datetime
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, parse_json
from pyspark.sql.types import ArrayType

from caserelay.bundle import (
    BUNDLE_KEYS,
    DEFAULT_FIELDS,
    LOOKUP_FIELDS,
    apply_field_overrides,
)
from caserelay.functions.cleaning import parse_yes_no, drop_blank_codes, is_yes
from caserelay.functions.quoting import name_sql, to_sql_literals
from caserelay.functions.secrets import pseudonymize
from caserelay.functions.strict_json import json_type, parse_object, strict_cast
from caserelay.functions.times import (
    hour_start,
    parse_cursor,
    timestamp_literal,
    seconds_between,
)
from caserelay.functions.wire import to_wire_json
from caserelay.schema import BIGINT, BOOLEAN, DATE, INT, TIMESTAMP, STRING, build_schema
from caserelay.session import create_small_df


def apply(spark, expr, values, data_type=STRING) -> list:
    """Evaluate an expression over a ``value`` column of the given values and collect the results."""
    df = create_small_df(
        spark, [[value] for value in values], build_schema(value=data_type)
    )
    return [row[0] for row in df.select(expr).collect()]


def test_is_yes_requires_exact_match_and_parse_yes_no_maps_blanks_to_null(spark):
    values = ["yes", "Yes", "yes ", " NO", "", None]
    assert apply(spark, is_yes("value"), values) == [True] + [False] * 5
    assert apply(spark, parse_yes_no("value"), values) == [1, 1, 1, 0, None, None]


def test_drop_blank_codes_preserves_order_and_duplicates(spark):
    cleaned_once = drop_blank_codes(col("value"))
    for cleaned in (cleaned_once, drop_blank_codes(cleaned_once)):
        arrays = [[3, 0, None, -1, 3], [None], []]
        assert apply(spark, cleaned, arrays, ArrayType(BIGINT)) == [[3, -1, 3], [], []]


def test_wire_json_matches_exact_serialization_format(spark):
    schema = build_schema(
        at=TIMESTAMP, on=DATE, text=STRING, none=INT, ids=ArrayType(BIGINT)
    )
    row = (
        datetime(2023, 3, 12, 2, 30, 0, 999_999),
        date(2024, 5, 6),
        '"\\/\n\x01é📞',
        None,
        [],
    )
    assert create_small_df(spark, [row], schema).select(
        to_wire_json(schema.names)
    ).first()[0] == (
        '{"at":"2023-03-12T02:30:00.999Z","on":"2024-05-06T00:00:00.000Z",'
        '"text":"\\"\\\\/\\n\\u0001é📞","none":null,"ids":[]}'
    )


def test_timestamps_are_unaffected_by_dst_transition(spark):
    dst_gap = datetime(2023, 3, 12, 2, 30)
    assert apply(spark, hour_start("value"), [dst_gap], TIMESTAMP) == [
        datetime(2023, 3, 12, 2)
    ]
    end_times = [
        datetime(2023, 3, 12, 3, 30, 0, 999_999),
        datetime(2023, 3, 12, 2, 29, 59, 999_999),
    ]
    assert apply(
        spark,
        seconds_between(timestamp_literal(dst_gap), col("value")),
        end_times,
        TIMESTAMP,
    ) == [3600, -1]


def test_cursors_are_parsed_as_utc():
    assert parse_cursor("2024-05-06T07:08:09.000Z") == datetime(2024, 5, 6, 7, 8, 9)
    assert parse_cursor("2024-05-06T10:00:00.000001+03:00") == datetime(
        2024, 5, 6, 7, 0, 0, 1
    )


@pytest.mark.parametrize("cursor", ["", "yesterday", "2024-02-30", None, 0])
def test_malformed_cursors_are_rejected(cursor):
    with pytest.raises(ValueError, match="malformed cursor"):
        parse_cursor(cursor)


def test_parse_object_accepts_only_a_single_complete_json_object(spark):
    valid = ['{"a": 1}', " \r\n\t{} \n"]
    malformed = [
        None,
        "",
        "{} x",
        "{},{}",
        "{}]",
        "{},1] x",
        '{"a": 1',
        '{"a": 1,}',
        '{"a": NaN}',
    ]
    invalid = [*malformed, "[]", "7", '"{}"']
    is_parsed = parse_object(col("value")).isNotNull()
    assert apply(spark, is_parsed, valid + invalid) == [True] * len(valid) + [
        False
    ] * len(invalid)


@pytest.mark.parametrize(
    ("kind", "good", "expected", "bad"),
    [
        (
            BIGINT,
            "-9223372036854775808",
            -(2**63),
            ['"7"', "7.0", "1e2", str(2**63), "true"],
        ),
        (INT, "7", 7, [str(2**31), "null"]),
        (BOOLEAN, "false", False, ['"yes"', '"true"', "1"]),
        (STRING, '"\\u00e9 \\n"', "é \n", ["7", "{}", "null"]),
        (
            ArrayType(BIGINT),
            "[2,0,2]",
            [2, 0, 2],
            ["[1,null]", '["1"]', "[1.0]", '"[1]"', "[[1]]"],
        ),
        (DATE, '"2024-05-06T23:59:59.999Z"', date(2024, 5, 6), ['"2024-05-06"']),
        (
            TIMESTAMP,
            '"2023-03-12T02:30:00.001Z"',
            datetime(2023, 3, 12, 2, 30, 0, 1000),
            [
                json.dumps(text)
                for text in (
                    "2023-02-29T00:00:00.000Z",
                    "2023-01-01T24:00:00.000Z",
                    "0000-01-01T00:00:00.000Z",
                    "2023-01-01T00:00:00Z",
                    "2023-01-01T00:00:00.000Z\n",
                )
            ],
        ),
    ],
    ids=lambda value: value.simpleString() if hasattr(value, "simpleString") else "",
)
def test_strict_cast_returns_null_on_type_mismatch(spark, kind, good, expected, bad):
    cast_expr = strict_cast(parse_json("value"), kind)
    assert apply(spark, cast_expr, [good, *bad]) == [expected] + [None] * len(bad)


def test_json_types(spark):
    texts = ["null", "true", "1", "1.5", "1e99", '"1"', "[{}]", '{"a":[]}']
    assert apply(spark, json_type(parse_json("value")), texts) == (
        ["null", "boolean", "number", "number", "number", "string", "array", "object"]
    )


def test_pseudonymize_does_not_leak_secret_in_query_plan(spark):
    secret = "made-up-secret"  # Dummy secret for this test.
    pseudonyms = spark.range(1).select(pseudonymize(spark, secret, col("id")))
    assert pseudonyms.collect()[0][0] == sha256(f"{secret}:0".encode()).hexdigest()
    assert secret not in pseudonyms._jdf.queryExecution().toString()


def test_quoted_sql_literals_and_identifiers_round_trip(spark):
    text = "it's \\' `odd`"
    row = spark.sql(f"SELECT {to_sql_literals(text)} AS {name_sql(text)}").first()
    assert row.asDict() == {text: text}


def test_field_overrides_apply_in_order():
    assert apply_field_overrides(["-absent"]) == DEFAULT_FIELDS
    assert apply_field_overrides(["-name", "name"]) == (
        "id",
        "created_at",
        "updated_at",
        "name",
    )
    assert LOOKUP_FIELDS["age_brackets"] == (
        "id",
        "created_at",
        "updated_at",
        "min",
        "max",
    )
    assert len(BUNDLE_KEYS) == 35


@given(st.lists(st.sampled_from(["name", "-name", "extra", "-extra", "-id"])))
def test_last_override_of_a_column_takes_precedence(overrides):
    fields = apply_field_overrides(overrides)
    last_specs = {
        spec.removeprefix("-"): spec for spec in (*DEFAULT_FIELDS, *overrides)
    }
    assert sorted(fields) == sorted(
        column for column, spec in last_specs.items() if spec == column
    )
