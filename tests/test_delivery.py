"""Tests for delivery to a directory: envelopes, cursors, pagination and state after a failure."""

from __future__ import annotations

import gzip
import json
import logging
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from caserelay.plans.feeds.records import (
    build_records,
    encode_json_records,
    write_json_lines,
)
from caserelay.plans.feeds.stages import scan_incremental
from caserelay.schema import DATA_START
from caserelay.sources.tables import FolderSource
from tests.building import day, write_tables
from tests.comparing import collect_sorted_rows
from tests.worked_example import CASES, GEOGRAPHY

SECRET = 'made-up "secret"'  # Dummy secret for tests.


@pytest.fixture
def source(spark, tmp_path):
    return FolderSource(spark, write_tables(tmp_path / "source", **CASES, **GEOGRAPHY))


def read_envelopes(directory: str) -> list[dict]:
    files = Path(directory).glob("part-*")
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def test_gzip_bulk_export_matches_uncompressed_json_lines(spark, source, tmp_path):
    write_json_lines(
        build_records(source.changed_cases(DATA_START)), str(tmp_path / "plain")
    )
    uncompressed = b"".join(
        file.read_bytes() for file in (tmp_path / "plain").glob("part-*")
    )
    exported = encode_json_records(spark, source.folder)
    compressed = b"".join(
        Path(urlsplit(file).path).read_bytes() for file in exported.inputFiles()
    )
    lines = sorted(row.record.encode() for row in exported.collect())
    assert len(lines) == 9
    assert (
        sorted(gzip.decompress(compressed).splitlines())
        == sorted(uncompressed.splitlines())
        == lines
    )


def test_incremental_scan_supports_any_lookup_and_cursor_with_optional_limit(
    spark, tmp_path
):
    entries = [
        {"table_name": name, "id": entry_id, "updated_at": day(entry_id / 1_000)}
        for name, count in (("referrals", 60_000), ("health_states", 5))
        for entry_id in range(count)
    ]
    data_dir = write_tables(tmp_path, lookup_entries=entries)
    assert scan_incremental(spark, data_dir, "referrals").count() == 60_000
    assert collect_sorted_rows(
        scan_incremental(spark, data_dir, "referrals", day(7), ["id"], cap=2)
    ) == [(7_001,), (7_002,)]
