"""Caseload snapshots and status transitions over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    lag,
    lead,
    lit,
    months_between,
    sequence,
    struct,
)

from caserelay.functions.cleaning import normalize_status
from caserelay.functions.times import month_start, seconds_between
from caserelay.operators.changes import get_latest_per_key
from caserelay.operators.skew import HOT_KEY_ROWS
from caserelay.operators.timeline import Timeline, along_histories, following, previous
from caserelay.plans.history.versions import deduplicate_versions
from caserelay.schema import CHANGE_ORDER
from caserelay.sources.tables import read_table


def _statuses(changes: DataFrame) -> DataFrame:
    timestamped = changes.filter(changes.updated_at.isNotNull())
    return timestamped.select("id", *CHANGE_ORDER, normalize_status().alias("status"))


def compute_monthly_caseload(
    changes: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count reports by status at the start of each month from ``first_month`` to ``last_month``.

    To avoid exploding every report across all months, each is reduced to at most one state per
    month. Its transitions become +1 and -1 deltas, whose running totals give the caseload.
    """
    effective_month = greatest(
        add_months(month_start("updated_at"), 1), lit(first_month)
    )
    states = (
        _statuses(changes)
        .withColumn("as_of", effective_month)
        .filter(col("as_of") <= last_month)
    )
    states = get_latest_per_key(states, ["id", "as_of"], CHANGE_ORDER)
    previous_status = lag("status").over(Window.partitionBy("id").orderBy("as_of"))
    deltas = states.withColumn("left", previous_status).selectExpr(
        "as_of", "stack(2, status, 1, left, -1) AS (status, step)"
    )
    status_window = Window.partitionBy("status").orderBy("as_of")
    valid_until = coalesce(
        add_months(lead("as_of").over(status_window), -1), lit(last_month)
    )
    running_totals = (
        deltas.filter(deltas.status.isNotNull())
        .groupBy("status", "as_of")
        .agg(F.sum("step").alias("step"))
        .withColumns(
            {"reports": F.sum("step").over(status_window), "until": valid_until}
        )
        .filter("reports > 0")
    )
    month_offsets = sequence(lit(0), months_between("until", "as_of").cast("int"))
    return running_totals.withColumn("month", explode(month_offsets)).select(
        add_months("as_of", "month").alias("as_of"), "status", "reports"
    )


def status_moves(changes: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Count transitions between each pair of statuses and measure time spent in the prior status."""

    def build_status_periods(changes: DataFrame, timeline: Timeline) -> DataFrame:
        versions = timeline.look(
            deduplicate_versions(changes), before=previous(col("status"))
        )
        status_changes = versions.filter("NOT status <=> before")
        return timeline.look(
            status_changes, then=following(struct("status", "updated_at"))
        )

    periods = along_histories(
        _statuses(changes), "id", "updated_at", build_status_periods, hot_rows
    )
    duration_seconds = seconds_between(col("updated_at"), col("then.updated_at"))
    return (
        periods.filter(col("then").isNotNull())
        .groupBy(
            col("status").alias("from_status"), col("then.status").alias("to_status")
        )
        .agg(
            count("*").alias("moves"),
            count_distinct("id").alias("reports"),
            avg(duration_seconds).alias("mean_seconds"),
            F.max(duration_seconds).alias("max_seconds"),
        )
    )


def caseload_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the caseload by status on the first of each month from February 2019 to January 2025."""
    changes = read_table(spark, data_dir, "report_changes")
    return compute_monthly_caseload(changes, date(2019, 2, 1), date(2025, 1, 1))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize status transitions across all ingested changes."""
    return status_moves(read_table(spark, data_dir, "report_changes"))
