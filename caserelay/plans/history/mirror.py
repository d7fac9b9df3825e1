"""Mirror tables of reports and their records, updated incrementally from ingested changes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, struct, when

from caserelay.functions.cleaning import collect_matching_names
from caserelay.functions.quoting import build_struct
from caserelay.functions.times import parse_cursor, timestamp_literal, utc_now
from caserelay.operators.changes import get_latest_per_key, split_by_time, union_by_name
from caserelay.operators.reconciliation import find_differing_ids
from caserelay.plans.feeds.records import build_records
from caserelay.schema import CHANGE_ORDER, REPORT_COLUMNS
from caserelay.sources.tables import FolderSource, Source, read_table, read_tables
from caserelay.storage.keyed_table import KeyedTable
from caserelay.storage.scratch import create_scratch_folder, materialize, scratch_scope

CHECKSUM_RANGE_WIDTH = 32

# xxhash64 skips nulls, so include null flags to detect a value that moved to an adjacent column.
_ROW_HASH = (
    f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in REPORT_COLUMNS)})"
)
_IS_PRESENT = "repair IS DISTINCT FROM 'deleted'"
_MAX_CHANGE_ID = (1 << 63) - 1


def _select_versions(changes: DataFrame) -> DataFrame:
    return changes.selectExpr("change_id", *REPORT_COLUMNS)


def _with_repair_column(df: DataFrame) -> DataFrame:
    """Add the ``repair`` action column if it is missing. It is null for ingested changes."""
    return (
        df if "repair" in df.columns else df.selectExpr("*", "string(NULL) AS repair")
    )


class ReportMirror:
    """A table with one row per report. Merges are idempotent and order-independent."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(spark, path, ["id"])

    def merge(self, changes: DataFrame) -> None:
        """Upsert a batch of changes, replacing the full row when the batch has a newer version.

        Changes ingested at or before the last repair are ignored because the repair supersedes them.
        """
        metadata = self._notes()
        if "repaired_at" in metadata:
            changes = changes.filter(
                changes.landed_at
                > timestamp_literal(parse_cursor(metadata["repaired_at"]))
            )
        self._table.upsert(
            _with_repair_column(_select_versions(changes)), CHANGE_ORDER, **metadata
        )

    def repair(self, source: Source, as_of: datetime) -> dict[str, int]:
        """Reconcile the mirror with a source snapshot taken at ``as_of`` and return counts by action.

        This covers changes that cursor-based ingestion misses: hard deletes (``deleted``), reports
        that were never ingested (``inserted``) and undetected edits (``replaced``). Each side is
        scanned once for row hashes, only summaries proportional to the diff size are compared, and
        full rows are fetched only for differing ids. All repairs are written in one commit. A
        deleted id keeps a tombstone with no case data and is restored only by a later timestamp.
        """
        with scratch_scope(source.spark):
            snapshots = source.table("incident_reports"), self.read()
            fingerprints = (
                df.selectExpr("id", f"{_ROW_HASH} AS fingerprint") for df in snapshots
            )
            differing_ids = find_differing_ids(
                *(materialize(df, "fingerprints") for df in fingerprints)
            ).ids
            source_rows = materialize(source.reports_among(differing_ids), "fetched")
            mirror_rows = _with_repair_column(
                self._table.stored_for(differing_ids)
            ).filter(_IS_PRESENT)

            upserts = source_rows.join(
                mirror_rows.selectExpr("id", "'replaced' AS repair"), "id", "left"
            )
            tombstones = mirror_rows.join(source_rows, "id", "left_anti").selectExpr(
                f"{_MAX_CHANGE_ID} AS change_id",
                "id",
                "updated_at",
                "'deleted' AS repair",
            )
            repairs = union_by_name(
                [upserts.fillna({"repair": "inserted"}), tombstones]
            )
            repairs = materialize(
                repairs.select("change_id", *REPORT_COLUMNS, "repair"), "repairs"
            )
            counts = dict(repairs.groupBy("repair").count().collect())
            repaired_at = max(
                as_of, parse_cursor(self._notes().get("repaired_at", as_of))
            )
            self._table.replace(repairs, repaired_at=repaired_at.isoformat())
        return counts

    def read(self) -> DataFrame:
        """Return the current reports. Rows copied from the source by a repair have a null ``change_id``."""
        return self._rows().filter(_IS_PRESENT).drop("repair")

    def actions(self) -> DataFrame:
        """Return all reports and tombstones with their last repair ``action``, or ``kept`` if none."""
        df = self._rows().withColumn(
            "updated_at", expr(f"if({_IS_PRESENT}, updated_at, NULL)")
        )
        return df.selectExpr(*REPORT_COLUMNS, "coalesce(repair, 'kept') AS action")

    def _rows(self) -> DataFrame:
        return _with_repair_column(self._table.read())

    def _notes(self) -> dict:
        latest_commit = self._table.ledger.latest()
        return latest_commit.notes if latest_commit else {}


class RecordMirror:
    """A table of flattened records. All records for a report come from the same change."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(spark, path, ["id"])

    def refresh(self, changes: DataFrame, source: Source) -> None:
        """Rebuild records only for reports that have a newer change in the batch."""

        def expand_to_records(latest_changes: DataFrame) -> DataFrame:
            return build_records(
                source.children_of(materialize(latest_changes, "winners"))
            )

        self._table.upsert(
            _select_versions(changes), CHANGE_ORDER, expand=expand_to_records
        )

    def read(self) -> DataFrame:
        """Return the current records."""
        return self._table.read()


def compare_with_source(reports: DataFrame, mirror: DataFrame) -> DataFrame:
    """Find reports that differ between the source and the mirror, and classify each difference."""
    value_columns = [column for column in REPORT_COLUMNS if column != "id"]
    joined = reports.select("id", build_struct(value_columns).alias("source")).join(
        mirror.select("id", build_struct(value_columns).alias("copy")), "id", "full"
    )
    source_row = joined["source"]
    mirror_row = joined["copy"]
    # Wrap the timestamps in structs so that null compares as the smallest value.
    source_ts, mirror_ts = (
        struct(row.updated_at.alias("at")) for row in (source_row, mirror_row)
    )
    diff_kind = (
        when(source_row.isNull(), "deleted")
        .when(mirror_row.isNull(), "missing")
        .when(source_ts > mirror_ts, "stale")
        .when(source_ts < mirror_ts, "ahead")
        .otherwise("silent_edit")
    )
    changed_columns = collect_matching_names(
        {name: expr(f"NOT source.{name} <=> copy.{name}") for name in value_columns}
    )
    in_both = source_row.isNotNull() & mirror_row.isNotNull()
    return joined.filter(~source_row.eqNullSafe(mirror_row)).select(
        "id",
        diff_kind.alias("kind"),
        source_row.updated_at.alias("source_updated_at"),
        mirror_row.updated_at.alias("copy_updated_at"),
        when(in_both, changed_columns).otherwise(array()).alias("changed_columns"),
    )


def compute_range_checksums(
    reports: DataFrame, width: int = CHECKSUM_RANGE_WIDTH
) -> DataFrame:
    """Compute a row count and an order-independent checksum for each range of ``width`` ids.

    Each side of a comparison can compute these locally. The output contains no case data.
    """
    return reports.groupBy(expr(f"id - pmod(id, {width}) AS first_id")).agg(
        count("*").alias("reports"), expr(f"bit_xor({_ROW_HASH}) AS digest")
    )


def find_mismatched_ranges(
    source_checksums: DataFrame, mirror_checksums: DataFrame
) -> DataFrame:
    """Return the id ranges whose checksums differ. Only these need a row-level comparison."""
    source = source_checksums.toDF("first_id", "source_reports", "source_digest")
    mirror = mirror_checksums.toDF("first_id", "copy_reports", "copy_digest")
    ranges = source.join(mirror, "first_id", "full").filter(
        "NOT source_digest <=> copy_digest"
    )
    return ranges.select("first_id", "source_reports", "copy_reports").fillna(0)


def upsert_report_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new mirror from three batches split by ingestion year, then replay the second batch."""
    changes = read_table(spark, data_dir, "report_changes")
    early, middle, late = split_by_time(
        changes, "landed_at", datetime(2023, 1, 1), datetime(2024, 1, 1)
    )
    mirror = ReportMirror(spark, create_scratch_folder(spark, "report-mirror"))
    for batch in (early, middle, late, middle):
        mirror.merge(batch)
    return mirror.read()


def repair_report_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new mirror, reconcile it with the source, then replay all changes."""
    source = FolderSource(spark, data_dir)
    path = create_scratch_folder(spark, "report-mirror")
    changes = source.table("report_changes")
    mirror = ReportMirror(spark, path)
    mirror.merge(changes)
    mirror.repair(source, as_of=changes.agg(F.max("landed_at")).first()[0] or utc_now())
    reopened = ReportMirror(spark, path)
    reopened.merge(changes)
    return reopened.actions()


def refresh_record_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new record table from two batches split at 2024-01-01, then replay the second batch."""
    source = FolderSource(spark, data_dir)
    early, late = split_by_time(
        source.table("report_changes"), "landed_at", datetime(2024, 1, 1)
    )
    table = RecordMirror(spark, create_scratch_folder(spark, "record-mirror"))
    for batch in (early, late, late):
        table.refresh(batch, source)
    return table.read()


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the source against ingested changes to find deletes, missed changes and silent edits."""
    reports, changes = read_tables(
        spark, data_dir, "incident_reports", "report_changes"
    )
    return compare_with_source(
        reports, get_latest_per_key(changes, ["id"], CHANGE_ORDER)
    )


def mirror_checksum_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find id ranges where the source and the ingested changes differ, using only checksums."""
    reports, changes = read_tables(
        spark, data_dir, "incident_reports", "report_changes"
    )
    mirror = get_latest_per_key(changes, ["id"], CHANGE_ORDER)
    return find_mismatched_ranges(
        compute_range_checksums(reports), compute_range_checksums(mirror)
    )
