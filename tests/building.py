"""Helpers for building small test tables. Columns omitted from a row default to null."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from caserelay.schema import TABLE_SCHEMAS


def day(offset: float) -> datetime:
    """Return the timestamp ``offset`` days after 2022-01-01, well after both feeds started."""
    return datetime(2022, 1, 1) + timedelta(days=offset)


def format_wire_timestamp(timestamp: datetime) -> str:
    """Serialize a timestamp in the wire format: ISO 8601 with milliseconds and a ``Z`` suffix."""
    return timestamp.isoformat(timespec="milliseconds") + "Z"


def _to_arrow_table(name: str, rows: Sequence[dict]) -> pa.Table:
    unknown_columns = {column for row in rows for column in row} - set(
        TABLE_SCHEMAS[name].names
    )
    assert not unknown_columns, f"{name} has no column {unknown_columns}"
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[name]))


def table(spark: SparkSession, name: str, rows: Sequence[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the named table's schema."""
    return spark.createDataFrame(_to_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write the given tables to ``data_dir`` as Parquet, and create any missing ones as empty."""
    data_dir.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        path = data_dir / f"{name}.parquet"
        if name in tables or not path.exists():
            pq.write_table(_to_arrow_table(name, tables.get(name, [])), path)
    return str(data_dir)


def write_landing_file(landing_dir: Path, name: str, rows: Sequence[dict]) -> None:
    """Write ``rows`` as a new Parquet file in the table's landing directory."""
    (landing_dir / name).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(name, rows), landing_dir / name / f"{uuid4().hex}.parquet"
    )


def body(data, name="site") -> str:
    """Return the JSON body of an envelope, with a dummy API key."""
    return json.dumps({"apiKey": "made-up-key", "name": name, "data": data})


def make_posted_envelopes(
    *envelopes: tuple[str, str | None], first_id: int = 1
) -> list[dict]:
    """Build ``posted_envelopes`` rows from ``(feed, body)`` pairs."""
    return [
        {
            "envelope_id": envelope_id,
            "received_at": day(envelope_id),
            "feed": feed,
            "body": text,
        }
        for envelope_id, (feed, text) in enumerate(envelopes, first_id)
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def capture_write_plans(monkeypatch) -> list[str]:
    """Return a list that collects the physical plan of every subsequent DataFrame write."""
    plans = []
    original_init = DataFrameWriter.__init__

    def patched_init(writer: DataFrameWriter, df: DataFrame) -> None:
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", patched_init)
    return plans
