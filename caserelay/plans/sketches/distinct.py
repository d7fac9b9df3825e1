"""Approximate distinct counts from HyperLogLog sketches."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
)

from caserelay.functions.quoting import name_sql, to_sql_literals
from caserelay.operators.changes import union_by_name
from caserelay.operators.skew import group_by_shard
from caserelay.schema import CASE_TABLES, STRING, build_schema
from caserelay.session import create_small_df
from caserelay.sources.tables import read_table, read_tables
from caserelay.storage.keyed_table import KeyedTable
from caserelay.storage.scratch import create_scratch_folder

# 2^14 registers: at most 16 kB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row and null counts and approximate distinct counts in one scan per table."""
    summaries = union_by_name(
        _summarize_columns(df).withColumn("table_name", lit(name))
        for name, df in tables.items()
    )
    totals = summaries.groupBy("table_name", "column_name").agg(
        F.sum("rows").alias("row_count"),
        F.sum("nulls").alias("null_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
    )
    columns_df = create_small_df(
        totals.sparkSession,
        [(name, column) for name, df in tables.items() for column in df.columns],
        build_schema(table_name=STRING, column_name=STRING),
    )
    return columns_df.join(totals, columns_df.columns, "left").fillna(0)


def _summarize_columns(df: DataFrame) -> DataFrame:
    def build_summary_sql(column: str) -> str:
        # Hash the values because the sketch supports neither dates nor empty strings.
        column_sql = name_sql(column)
        sketch_sql = f"hll_sketch_agg(nvl2({column_sql}, xxhash64({column_sql}), NULL), {SKETCH_BITS})"
        return (
            f"struct({to_sql_literals(column)} AS column_name, count(*) AS rows,"
            f" count(*) - count({column_sql}) AS nulls, {sketch_sql} AS sketch)"
        )

    summaries = expr(
        f"array({', '.join(map(build_summary_sql, df.columns))}) AS columns"
    )
    return group_by_shard(df).agg(summaries).select(inline("columns"))


class DailyActivity:
    """Store of daily HyperLogLog sketches of changed report ids."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._days = KeyedTable(spark, path, ["day"], ranged_by="year(day)")

    def add(self, changes: DataFrame) -> None:
        """Merge newly landed changes into the daily sketches by ``updated_at`` date."""
        daily_summaries = (
            changes.filter(changes.updated_at.isNotNull())
            .groupBy(changes.updated_at.cast("date").alias("day"))
            .agg(
                count("*").alias("rows"),
                hll_sketch_agg("id", SKETCH_BITS).alias("sketch"),
            )
        )
        self._days.merge(
            daily_summaries, lambda combined: _merge_summaries(combined, "day")
        )

    def by_period(self) -> DataFrame:
        """Roll up stored sketches into change counts and report estimates by day, month and year."""
        periods = self._days.read().selectExpr(
            "stack(3, 'day', day, 'month', trunc(day, 'month'), 'year', trunc(day, 'year'))"
            " AS (grain, period_start)",
            "rows",
            "sketch",
        )
        return _merge_summaries(periods, "grain", "period_start").select(
            "grain",
            "period_start",
            col("rows").alias("row_count"),
            hll_sketch_estimate("sketch").alias("reports_estimate"),
        )


def _merge_summaries(summaries: DataFrame, *keys: str) -> DataFrame:
    aggregations = F.sum("rows").alias("rows"), hll_union_agg("sketch").alias("sketch")
    return summaries.groupBy(*keys).agg(*aggregations)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the four case tables."""
    return profile_columns(
        dict(zip(CASE_TABLES, read_tables(spark, data_dir, *CASE_TABLES)))
    )


def approx_changed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily sketches of the landed changes in a new store and roll them up by period."""
    activity = DailyActivity(spark, create_scratch_folder(spark, "daily-activity"))
    activity.add(read_table(spark, data_dir, "report_changes"))
    return activity.by_period()
