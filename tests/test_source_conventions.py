"""Test source conventions (local times, decimals, case-insensitive text) with hand-computed values."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal

import pytest
from caserelay.functions.wire import to_wire_json, to_wire_values
from caserelay.session import session_settings
from caserelay.sources.local_time import LocalTimeSource
from caserelay.sources.tables import FolderSource
from tests.building import day, write_tables


def dst_end_time(clock: str) -> datetime:
    """Return the given time on the date DST ends in Berlin (03:00 becomes 02:00 at 01:00 UTC)."""
    return datetime.fromisoformat(f"2024-10-27 {clock}")


def make_saved_rows(*times: str) -> list[dict]:
    return [
        {"id": row_id, "updated_at": dst_end_time(time)}
        for row_id, time in enumerate(times, 1)
    ]


def make_berlin_source(spark, tmp_path, **tables) -> LocalTimeSource:
    source = FolderSource(spark, write_tables(tmp_path / "source", **tables))
    return LocalTimeSource(source, "Europe/Berlin")


def test_validates_time_zone_and_handles_half_hour_or_no_dst_overlap(spark, tmp_path):
    source = FolderSource(spark, str(tmp_path))
    with pytest.raises(ValueError, match="unknown time zone"):
        LocalTimeSource(source, "Europe/Atlantis")
    assert (
        LocalTimeSource(source, "Africa/Nairobi").repeated_since(dst_end_time("00:30"))
        is None
    )
    lord_howe = LocalTimeSource(source, "Australia/Lord_Howe")
    start = datetime(2024, 4, 6, 14, 30)
    times = [start.replace(minute=29), start, start.replace(hour=15, minute=29), day(0)]
    assert list(map(lord_howe.repeated_since, times)) == [None, start, start, None]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_decimals_serialize_as_strings_preserving_scale(spark, ansi):
    values = [Decimal("-33.5"), Decimal(0), Decimal("1e-7"), None]
    schema = "top decimal(10, 7), nested array<struct<id: int, at: decimal(10, 7)>>, plain double"
    df = spark.createDataFrame([(values[1], list(enumerate(values)), 0.5)], schema)
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        payload = json.loads(
            to_wire_values(df).select(to_wire_json(df.columns)).first()[0]
        )
    expected_strings = ["-33.5000000", "0.0000000", "0.0000001", None]
    expected_nested = [
        {"id": index, "at": text} for index, text in enumerate(expected_strings)
    ]
    assert payload == {"top": "0.0000000", "nested": expected_nested, "plain": 0.5}
