"""Derive the cursor (high-water mark) for each feed and table from the delivery log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from caserelay.bundle import FEED_TABLES
from caserelay.schema import FEED_STARTS, TIMESTAMP, STRING, build_schema
from caserelay.session import create_small_df
from caserelay.sources.tables import read_table


def is_accepted() -> Column:
    """Return a predicate for delivery attempts with a 2xx response. Timeouts evaluate to false."""
    return coalesce(col("http_status").between(200, 299), lit(False))


def get_chunk_states(log_df: DataFrame) -> DataFrame:
    """Return each logged chunk, whether it was ever ``accepted`` and its page's ``chunk_count``."""
    chunks_df = log_df.groupBy("page_id", "chunk_no").agg(
        F.max(is_accepted()).alias("accepted")
    )
    pages_df = log_df.groupBy("page_id").agg(F.max("chunk_count").alias("chunk_count"))
    is_required = col("chunk_no").between(1, col("chunk_count"))
    return chunks_df.join(pages_df, "page_id").withColumn("needed", is_required)


def find_incomplete_pages(log_df: DataFrame) -> DataFrame:
    """Return pages with at least one required chunk that was never accepted."""
    return (
        get_chunk_states(log_df)
        .groupBy("page_id", "chunk_count")
        .agg(count_if(col("needed") & col("accepted")).alias("accepted"))
        .filter(col("accepted") < col("chunk_count"))
        .select("page_id", "chunk_count")
    )


def get_delivered_cursors(log_df: DataFrame) -> DataFrame:
    """Return the latest row timestamp in a fully accepted page per configured feed and table.

    Tables with no such page default to the feed's start time. Cursors are tracked per table because
    a frequently updated table could advance a shared cursor past another table's unsent rows.
    """
    delivered_df = (
        log_df.filter(is_accepted())
        .groupBy("page_id", "feed", "table_name")
        .agg(F.max("row_updated_at").alias("newest"))
        .join(find_incomplete_pages(log_df), "page_id", "left_anti")
        .groupBy("feed", "table_name")
        .agg(F.max("newest").alias("newest"))
    )
    configured_df = create_small_df(
        log_df.sparkSession,
        [
            (feed, table, FEED_STARTS[feed])
            for feed in FEED_TABLES
            for table in FEED_TABLES[feed]
        ],
        build_schema(feed=STRING, table_name=STRING, start=TIMESTAMP),
    )
    return configured_df.join(delivered_df, ["feed", "table_name"], "left").select(
        "feed",
        "table_name",
        coalesce("newest", "start").alias("cursor_at"),
        col("newest").isNull().alias("is_start"),
    )


def collect_cursors_by_table(log_df: DataFrame) -> dict[str, datetime]:
    """Collect delivered cursors to the driver: one per configured table, regardless of log size."""
    return dict(
        get_delivered_cursors(log_df).select("table_name", "cursor_at").collect()
    )


def cursor_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cursor that each feed and table resumes from, based on the delivery log."""
    return get_delivered_cursors(read_table(spark, data_dir, "delivery_log"))
