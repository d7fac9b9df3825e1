"""Test database and CSV dump sources. The database is embedded in Spark's JVM and opens no port."""

from __future__ import annotations
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col
from caserelay.plans.feeds.sql import (
    CHANGED_RECORDS_SQL,
    CHANGED_REPORTS_SQL,
    CHANGED_WIRE_RECORDS_SQL,
    DELIVERED_BUNDLE_SQL,
)
from caserelay.schema import (
    BIGINT,
    DATA_START,
    DATE,
    REPORT_COLUMNS,
    TIMESTAMP,
    TABLE_SCHEMAS,
    STRING,
    build_schema,
)
from caserelay.sources.dump import CSV_OPTIONS, load_dump
from caserelay.sources.tables import read_table
from tests.building import table
from tests.comparing import assert_matches_sql, collect_sorted_rows


def test_dump_round_trip_is_lossless(spark, awkward_dir, tmp_path):
    reports_df = read_table(spark, awkward_dir, "incident_reports")
    string_df = reports_df.select(
        *(col(column).cast("string") for column in REPORT_COLUMNS)
    )
    string_df.write.options(**CSV_OPTIONS).csv(str(tmp_path / "dump"))
    schema = TABLE_SCHEMAS["incident_reports"]
    loaded_df, _ = load_dump(
        spark, str(tmp_path / "dump"), schema, str(tmp_path / "out")
    )
    assert_matches_sql(loaded_df, "FROM incident_reports", awkward_dir)


DUMP_SCHEMA = build_schema(id=BIGINT, on=DATE, at=TIMESTAMP, note=STRING)


def test_malformed_rows_are_quarantined_with_raw_values(spark, tmp_path):
    # The malformed rows are synthetic test data.
    (tmp_path / "dump.csv").write_text(
        "id,on,at,note\n"
        '1,2024-05-06,2024-05-06 07:08:09.000001,""\n'
        "2,0000-00-00,,NULL\n"
        "3.5,2024,2024-05-06 25:00:00,\n"
        "4,,\n"
        "5,,,a,b\n"
    )
    loaded_df, quarantined_df = load_dump(
        spark, str(tmp_path / "dump.csv"), DUMP_SCHEMA, str(tmp_path / "out")
    )
    assert collect_sorted_rows(loaded_df) == [
        (1, date(2024, 5, 6), datetime(2024, 5, 6, 7, 8, 9, 1), "")
    ]
    assert collect_sorted_rows(quarantined_df, "raw.id", "raw.on", "misfits") == [
        ("2", "0000-00-00", ["on"]),
        ("3.5", "2024", ["id", "on", "at"]),
        ("4", None, ["whole_row"]),
        ("5", None, ["whole_row"]),
    ]


def test_load_fails_on_header_mismatch(spark, tmp_path):
    (tmp_path / "dump.csv").write_text("id,at,on,note\n1,,,\n")
    with pytest.raises(Exception, match="header does not conform"):
        load_dump(spark, str(tmp_path / "dump.csv"), DUMP_SCHEMA, str(tmp_path / "out"))
