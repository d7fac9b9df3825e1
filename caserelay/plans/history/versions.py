"""Report version history, rebuilt from ingested changes because the source does not retain it.

A catch-all report can be a hot key with a large share of all changes. To avoid skew, windows run
through ``along_histories``, which partitions such a report's versions by time range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, expr, inline, lit

from caserelay.functions.quoting import build_struct
from caserelay.operators.changes import get_latest_per_key
from caserelay.operators.skew import HOT_KEY_ROWS
from caserelay.operators.timeline import (
    Timeline,
    along_histories,
    following,
    previous,
    sum_before,
)
from caserelay.schema import REPORT_COLUMNS
from caserelay.sources.tables import read_table
from caserelay.storage.scratch import create_scratch_folder, write_table

_STATE_COLUMNS = tuple(
    column for column in REPORT_COLUMNS if column not in ("id", "updated_at")
)
AUDITED_COLUMNS = tuple(column for column in _STATE_COLUMNS if column != "created_at")


def deduplicate_versions(changes: DataFrame) -> DataFrame:
    """Keep the row with the highest ``change_id`` per report and timestamp, dropping null timestamps."""
    timestamped = changes.filter(changes.updated_at.isNotNull())
    return get_latest_per_key(timestamped, ["id", "updated_at"], ["change_id"])


def validity_periods(changes: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Build SCD Type 2 validity periods for each report. No-op updates do not start a new period."""
    state = build_struct(_STATE_COLUMNS)

    def build_periods(changes: DataFrame, timeline: Timeline) -> DataFrame:
        versions = timeline.look(deduplicate_versions(changes), before=previous(state))
        state_changes = versions.filter(~state.eqNullSafe(col("before"))).drop("before")
        next_updated_at = following(col("updated_at"))
        return timeline.look(
            state_changes, valid_to=next_updated_at, earlier=sum_before(lit(1))
        )

    return along_histories(
        changes, "id", "updated_at", build_periods, hot_rows
    ).selectExpr(
        "change_id",
        *REPORT_COLUMNS,
        "int(earlier + 1) AS version_no",
        "updated_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def field_changes(changes: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Return one row per field changed between consecutive versions, with values cast to strings."""

    def with_previous_values(changes: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.look(
            deduplicate_versions(changes),
            before=previous(build_struct(AUDITED_COLUMNS)),
        )

    versions = along_histories(
        changes, "id", "updated_at", with_previous_values, hot_rows
    )
    differences = [
        expr(
            f"IF(before.{name} <=> {name}, NULL, named_struct('column_name', '{name}',"
            f" 'old_value', string(before.{name}), 'new_value', string({name})))"
        )
        for name in AUDITED_COLUMNS
    ]
    return versions.filter(col("before").isNotNull()).select(
        "id",
        col("updated_at").alias("changed_at"),
        inline(array_compact(array(*differences))),
    )


def report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report history to a new table and return its validity periods."""
    periods = validity_periods(read_table(spark, data_dir, "report_changes"))
    return write_table(
        periods, f"{create_scratch_folder(spark, 'history')}/reports"
    ).select(
        "id",
        "version_no",
        "change_id",
        "status",
        "client_consent_share_data",
        "valid_from",
        "valid_to",
        "is_current",
    )


def field_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-level audit trail with each change's timestamp and old and new values."""
    return field_changes(read_table(spark, data_dir, "report_changes"))
