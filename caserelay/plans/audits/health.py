"""Feed health metrics: cursor position, last successful delivery and backlog."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, lit, when

from caserelay.operators.changes import union_by_name
from caserelay.plans.feeds.cursors import get_delivered_cursors, is_accepted
from caserelay.sources.tables import FolderSource, Source
from caserelay.storage.scratch import materialize


def union_row_timestamps(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the ``table_name``, ``id`` and ``updated_at`` of all rows in the named tables."""
    standalone_names = [name for name in tables if name != "lookup_entries"]
    tagged_dfs = [
        tables[name].withColumn("table_name", lit(name)) for name in standalone_names
    ]
    if "lookup_entries" in tables:
        tagged_dfs.append(
            tables["lookup_entries"].filter(~col("table_name").isin(standalone_names))
        )
    return union_by_name(
        df.select("table_name", "id", "updated_at") for df in tagged_dfs
    )


def summarize_backlog_by_table(source: Source, log_df: DataFrame) -> DataFrame:
    """Return the cursor, backlog and last accepted delivery for each configured feed and table."""
    cursors_df = materialize(get_delivered_cursors(log_df).drop("is_start"), "cursors")
    pending_updated_at = when(col("updated_at") > col("cursor_at"), col("updated_at"))
    count_cols = ("source_rows", "backlog_rows", "unstamped_rows")
    tables = {
        "incident_reports": source.table("incident_reports"),
        **source.metadata_tables(),
    }
    # There is one cursor per configured table, so the broadcast does not grow with the data.
    backlog_df = (
        union_row_timestamps(tables)
        .join(broadcast(cursors_df), "table_name")
        .groupBy("feed", "table_name")
        .agg(
            count("*").alias("source_rows"),
            count(pending_updated_at).alias("backlog_rows"),
            count_if(col("updated_at").isNull()).alias("unstamped_rows"),
            F.min(pending_updated_at).alias("oldest_waiting"),
            F.max(pending_updated_at).alias("newest_waiting"),
        )
    )
    join_keys = ["feed", "table_name"]
    accepted_df = (
        log_df.filter(is_accepted())
        .groupBy(join_keys)
        .agg(F.max("sent_at").alias("last_accepted_at"))
    )
    return (
        cursors_df.join(backlog_df, join_keys, "left")
        .join(accepted_df, join_keys, "left")
        .fillna(0, list(count_cols))
    )


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute health metrics for both feeds from the delivery log and source tables."""
    source = FolderSource(spark, data_dir)
    return summarize_backlog_by_table(source, source.table("delivery_log"))
