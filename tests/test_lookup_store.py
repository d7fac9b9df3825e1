"""Tests for lookup schema evolution: added, dropped, widened and incompatible columns."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import DecimalType, TimestampType

from caserelay.plans.feeds.lookup_store import LookupStore
from caserelay.schema import BIGINT, DOUBLE, INT, TIMESTAMP, STRING
from caserelay.sources.evolving import IncompatibleTypeError, find_wider_type
from caserelay.sources.tables import SourceError
from tests.building import day
from tests.comparing import collect_sorted_rows

FIELDS = {
    "fees": ("id", "updated_at", "least", "price", "share", "opened", "name"),
    "desks": ("id", "updated_at", "name"),
}


def write_lookup_row(
    data_dir: Path, table: str, row_id: int, on: int = 1, **columns
) -> str:
    (data_dir / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
    arrow_table = pa.table({**columns, "updated_at": [day(on)], "id": [row_id]})
    pq.write_table(
        arrow_table, data_dir / f"{table}.parquet" / f"{uuid4().hex}.parquet"
    )
    return str(data_dir)


def test_schema_evolution_preserves_existing_rows(spark, tmp_path):
    first_dir = tmp_path / "load 1"
    second_dir = tmp_path / "load 2"
    narrow_columns = {
        "least": pa.array([5], pa.int32()),
        "share": pa.array([0.5], pa.float32()),
    }
    write_lookup_row(
        first_dir,
        "fees",
        1,
        price=[Decimal("12.5")],
        opened=[date(2022, 1, 1)],
        **narrow_columns,
    )
    write_lookup_row(
        first_dir,
        "lookup_entries",
        1,
        9,
        table_name=["desks"],
        name=["newer"],
        least=narrow_columns["least"],
    )
    write_lookup_row(
        second_dir,
        "fees",
        2,
        least=[2**40],
        share=[0.1],
        NAME=["added"],
        note=["unconfigured"],
    )
    write_lookup_row(
        second_dir,
        "fees",
        3,
        least=narrow_columns["least"],
        price=[Decimal("0.125")],
        note=[False],
    )
    write_lookup_row(second_dir, "fees", 4, opened=[day(0.5)])
    write_lookup_row(
        second_dir, "lookup_entries", 1, 2, table_name=["desks"], name=["older"]
    )
    write_lookup_row(second_dir, "lookup_entries", 1, 2, table_name=["unknown"])

    for generation, data_dir in ((1, first_dir), (2, second_dir), (1, first_dir)):
        LookupStore(spark, str(tmp_path / "store"), FIELDS).load(
            str(data_dir), generation
        )
    store = LookupStore(spark, str(tmp_path / "store"), FIELDS)
    assert collect_sorted_rows(store.read("fees").drop("updated_at")) == [
        (1, 5, Decimal("12.5"), 0.5, day(0), None, 1),
        (2, 2**40, None, 0.1, None, "added", 2),
        (3, 5, Decimal("0.125"), None, None, None, 2),
        (4, None, None, None, day(0.5), None, 2),
    ]
    assert collect_sorted_rows(
        store.read().filter("table_name != 'fees'"), "name", "least"
    ) == [("newer", None)]
    files = list((tmp_path / "store").rglob("*.parquet"))
    assert files and not any("note" in pq.read_schema(file).names for file in files)


def test_invalid_load_reports_column_and_leaves_store_unchanged(spark, tmp_path):
    store = LookupStore(spark, str(tmp_path / "store"), FIELDS)
    store.load(write_lookup_row(tmp_path / "good", "desks", 1, name=["front"]), 1)
    write_lookup_row(tmp_path / "bad", "fees", 7, least=[1])
    with pytest.raises(
        IncompatibleTypeError, match="desks.name is boolean but was string"
    ):
        store.load(write_lookup_row(tmp_path / "bad", "desks", 1, 5, name=[True]), 2)
    write_lookup_row(tmp_path / "mixed", "fees", 1, least=[1])
    with pytest.raises(IncompatibleTypeError, match="fees.least"):
        store.load(write_lookup_row(tmp_path / "mixed", "fees", 2, least=["one"]), 2)
    pq.write_table(pa.table({"id": [1]}), tmp_path / "desks.parquet")
    with pytest.raises(SourceError, match="desks lacks updated_at"):
        store.load(str(tmp_path), 2)
    assert collect_sorted_rows(store.read("desks")) == [(1, day(1), "front", 1)]
    assert "least" not in store.types()


def test_only_lossless_widenings_are_allowed():
    assert (
        find_wider_type(DOUBLE, INT) == DOUBLE
        and find_wider_type(INT, BIGINT) == BIGINT
    )
    assert find_wider_type(DecimalType(5, 0), DecimalType(4, 3)) == DecimalType(8, 3)
    lossy_pairs = [(BIGINT, DOUBLE), (INT, STRING), (TIMESTAMP, TimestampType())]
    for left_type, right_type in [
        *lossy_pairs,
        (DecimalType(38, 0), DecimalType(2, 1)),
    ]:
        assert find_wider_type(left_type, right_type) is None
