"""Helpers for generating synthetic text and small test DataFrames."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "en": "the ing wh sh ly ed ou th ea st".split(),
    "de": "sch ung keit ä ü pf tz ein ge ber".split(),
    "ru": "ст но ова ки при ый ть ра же ль".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r ",
    "\n\n",
    "x",
    "😀 \u00a0 \u0301\x00 é",
    "12 34 !!",
]


def words(seed: int, count: int, lang: str = "en") -> list[str]:
    """Generate synthetic words, deterministically for a given seed."""
    rng = Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_prose(seed: int, count: int, lang: str = "en") -> str:
    """Generate a single line of space-separated synthetic words."""
    return " ".join(words(seed, count, lang))


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(
    spark: SparkSession, rows: Iterable[tuple], columns: str = "doc_id text"
) -> DataFrame:
    """Build a DataFrame with up to 3 partitions. ``*_id`` columns are longs, the rest strings."""
    schema = pa.schema(
        (name, pa.int64() if name.endswith("_id") else pa.string())
        for name in columns.split()
    )
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(3)


def with_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    common = "row result found doc version edits holders a.b"
    return df.select(
        "*", *(lit("mine").alias(name) for name in f"{common} {names}".split())
    )
