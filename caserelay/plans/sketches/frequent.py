"""Heavy-hitter detection with frequent-items sketches."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline

from caserelay.operators.skew import group_by_shard
from caserelay.sources.tables import read_table


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Find all non-null values with relative frequency at least ``min_support``, and none far below.

    A single pass builds a frequent-items sketch per column, so the long tail is never shuffled.
    The sketch is sized for an error below 5% of ``min_support``, and the threshold is lowered by
    10% to compensate.
    """
    top_k = ceil(2 / min_support)
    max_tracked = ceil(100 / min_support)
    sketch_sql = f"approx_top_k_accumulate(value, {max_tracked})"
    estimate_sql = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
    )
    return (
        group_by_shard(
            df.unpivot([], list(columns), "column_name", "value"), "column_name"
        )
        .agg(count("*").alias("rows"), expr(sketch_sql).alias("sketch"))
        .groupBy("column_name")
        .agg(F.sum("rows").alias("total"), expr(estimate_sql).alias("top"))
        .select("total", "column_name", inline("top"))
        .filter(
            col("item").isNotNull() & (col("count") >= col("total") * 0.9 * min_support)
        )
        .selectExpr("column_name", "item AS key_value", "count AS rows_estimate")
    )


def heavy_change_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the reports and intake desks that each account for at least 1% of landed changes."""
    return find_frequent_values(
        read_table(spark, data_dir, "report_changes"), ["id", "tlc_id"], 0.01
    )
