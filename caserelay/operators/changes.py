"""Select rows by change time for incremental processing."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import reduce
from heapq import nlargest
from itertools import batched, chain, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, expr, row_number

from caserelay.functions.times import timestamp_literal


def changed_since(
    df: DataFrame, cursor: datetime, until: datetime | None = None
) -> DataFrame:
    """Return rows with ``updated_at`` in ``(cursor, until]``. Null timestamps are excluded."""
    changed = df.filter(col("updated_at") > timestamp_literal(cursor))
    return (
        changed
        if until is None
        else changed.filter(col("updated_at") <= timestamp_literal(until))
    )


def split_by_time(df: DataFrame, column: str, *boundaries: datetime) -> list[DataFrame]:
    """Split rows into half-open time intervals before, between and after ascending boundaries."""
    ts = col(column)
    inner_periods = [
        (ts >= timestamp_literal(start)) & (ts < timestamp_literal(end))
        for start, end in pairwise(boundaries)
    ]
    return [
        df.filter(period)
        for period in (
            ts < timestamp_literal(boundaries[0]),
            *inner_periods,
            ts >= timestamp_literal(boundaries[-1]),
        )
    ]


def get_oldest_changes(
    df: DataFrame, limit: int, tiebreakers: Sequence[str | Column] = ("id",)
) -> DataFrame:
    """Return the ``limit`` least recently updated rows. Each task keeps at most ``limit`` rows."""
    return df.orderBy("updated_at", *tiebreakers).limit(limit)


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
    keep_ties: bool = False,
) -> DataFrame:
    """Return the latest row per key by ``version_cols`` (nulls lowest), optionally keeping ties.

    Spark applies the rank limit in each map task before the shuffle, so even for a hot key only
    each task's top-ranked rows reach the reducer.
    """
    newest_first = Window.partitionBy(*keys).orderBy(
        *map(desc_nulls_last, version_cols)
    )
    rank = F.rank() if keep_ties else row_number()
    return (
        df.withColumn("_rank", rank.over(newest_first))
        .filter("_rank = 1")
        .drop("_rank")
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def key_stats(key: str) -> tuple[Column, Column, Column]:
    """Return aggregate expressions for the row count and the minimum and maximum key."""
    return F.count("*"), F.min(key), F.max(key)


def filter_by_key_ranges(
    df: DataFrame, key: str, ranges: Iterable[tuple[int, int]]
) -> DataFrame:
    """Filter to rows whose key is in any of the inclusive ranges, allowing predicate pushdown."""
    predicates = [f"{key} BETWEEN {low} AND {high}" for low, high in ranges]
    return df.filter(" OR ".join(predicates) or "false")


def compute_covering_ranges(
    df: DataFrame, key: str, max_ranges: int = 16, extent: Sequence[int] | None = None
) -> tuple[int, list[tuple[int, int]]]:
    """Return the row count and up to ``max_ranges`` inclusive ranges covering an integer key.

    Keys are grouped into about 1,000 buckets, and the ranges exclude the widest gaps between them.
    Pass precomputed ``key_stats`` values as ``extent`` to save a scan.
    """
    count, min_key, max_key = extent or df.agg(*key_stats(key)).first()
    if min_key is None:
        return count, []
    buckets = df.dropna(subset=key).groupBy(
        expr(f"{key} div {(max_key - min_key) // 1_000 + 1}")
    )
    buckets = sorted(
        bucket[1:] for bucket in buckets.agg(F.min(key), F.max(key)).collect()
    )
    gaps = [
        (end, start) for (_, end), (start, _) in pairwise(buckets) if start - end > 1
    ]
    widest_gaps = sorted(
        nlargest(max_ranges - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    return count, list(batched(chain([min_key], *widest_gaps, [max_key]), 2))
