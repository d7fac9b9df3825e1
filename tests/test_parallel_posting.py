"""Tests for posting batches of pages in parallel, using a fake transport with no network access."""

from __future__ import annotations

import json
import os
import re
import time
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from caserelay.schema import DATA_START
from caserelay.sinks.envelopes import stage_envelopes
from tests.building import day


def make_timestamp(day_offset: int):
    return day(day_offset) + timedelta(microseconds=7)


def test_large_payloads_are_staged_in_small_row_groups(spark):
    payloads = [os.urandom(1 << 19).hex() for _ in range(8)]
    envelopes = spark.createDataFrame(pa.table({"lane": [0] * 8, "payload": payloads}))
    staged = stage_envelopes(envelopes.coalesce(1), "envelopes", "lane")
    assert pq.read_metadata(*staged.inputFiles()).num_row_groups >= 4
    assert sorted(row.payload for row in staged.collect()) == sorted(payloads)
