"""Streaming assembly of records from reports and child rows that arrive independently."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    size,
    sort_array,
    struct,
)

from caserelay.operators.changes import get_latest_per_key, union_by_name
from caserelay.operators.nesting import coalesce_to_empty_array
from caserelay.operators.skew import HotKeySalter, salted_lookup_join
from caserelay.plans.feeds.records import build_records
from caserelay.schema import CASE_TABLES, CHANGE_ORDER, REPORT_COLUMNS
from caserelay.session import ROWS_PER_TASK
from caserelay.sources.tables import Cases
from caserelay.storage.keyed_table import SLOT_COLUMN, KeyedTable
from caserelay.storage.scratch import materialize
from caserelay.streaming.job import ONCE, Schedule, StreamJob

_CHILD_TABLES = CASE_TABLES[1:]


class CaseAssembly(StreamJob):
    """Keeps each report's records up to date, regardless of the order its four tables arrive in.

    A state table holds each id's latest report and its distinct child rows, counted in ``copies``,
    so child rows that arrive before their report are buffered indefinitely. Each batch is merged
    into that table, and records are then rebuilt only for the ids in the batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        destination: str,
        schedule: Schedule = ONCE,
    ) -> None:
        super().__init__(spark, landing, destination, schedule)
        self._parts = KeyedTable(spark, f"{destination}/parts", ["id"])
        self._records = KeyedTable(spark, f"{destination}/records", ["id"])
        self.ledger = self._records.ledger

    def stream(self) -> DataFrame:
        report = struct("change_id", *REPORT_COLUMNS).alias("report")
        children = (
            self.landed(table).select(
                col("case_id").alias("id"), struct("*").alias(table)
            )
            for table in _CHILD_TABLES
        )
        case_rows = union_by_name(
            [self.landed("report_changes").select("id", report), *children]
        )
        return case_rows.filter("id IS NOT NULL").withColumn(
            "copies", lit(1).cast("long")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        affected_ids = materialize(batch.groupBy("id").count(), "touched-ids")
        case_rows = self._merge(batch, affected_ids, batch_id)
        merged_reports = case_rows.filter("report IS NOT NULL").select("report.*")
        # Force a sort-merge join: ids are so small on disk that Spark would broadcast millions.
        report_ids = merged_reports.select("id").hint("merge")
        reports = merged_reports.join(
            affected_ids.hint("merge"), "id", "left_semi"
        ).select(merged_reports.columns)

        def extract_child_rows(table: str) -> DataFrame:
            df = case_rows.filter(col(table).isNotNull())
            df = salted_lookup_join(
                df, report_ids, ["id"], [table], "semi", ROWS_PER_TASK
            )
            df = df.selectExpr("id", table, "explode(sequence(1, copies))")
            # Reuse the join key as ``case_id`` to avoid another shuffle when building records.
            return (
                df.select("id", f"{table}.*")
                .withColumn("case_id", col("id"))
                .drop("id")
            )

        self._records.replace(
            build_records(Cases(reports, *map(extract_child_rows, _CHILD_TABLES))),
            batch_id=batch_id,
        )

    def _merge(
        self, batch: DataFrame, affected_ids: DataFrame, batch_id: int
    ) -> DataFrame:
        """Merge a batch unless it is a replay; return all state for at least the affected ids."""
        if self._parts.ledger.has_batch(batch_id):
            return materialize(self._parts.stored_for(affected_ids), "touched-parts")
        if salter := HotKeySalter.counted(affected_ids, ["id"], "count"):
            batch = union_by_name(
                [
                    batch.filter(~salter.is_hot()),
                    _merge_case_rows(batch.filter(salter.is_hot())),
                ]
            )
        combine = partial(_merge_case_rows, keys=(SLOT_COLUMN, "id"))
        return self._parts.merge_in_slots(
            batch, affected_ids, combine, _CHILD_TABLES, batch_id=batch_id
        )

    def read(self) -> DataFrame:
        """Return the current records, each with the ``change_id`` of its report."""
        return self._records.read()

    def progress(self) -> DataFrame:
        """Summarize the records for each id, or count its ``waiting_rows`` if it has no report."""
        record_stats = (
            self.read()
            .groupBy("id", "change_id", "updated_at")
            .agg(
                count("*").alias("records"),
                F.sum(size("survivor_statuses")).alias("status_elements"),
                sort_array(collect_list("nature_of_violence_id")).alias("nature_ids"),
                sort_array(collect_list("county_id")).alias("county_ids"),
            )
        )
        row_counts = self._parts.read().groupBy("id").agg(F.sum("copies").alias("rows"))
        return row_counts.join(record_stats, "id", "left").select(
            "id",
            "change_id",
            "updated_at",
            expr("IF(records IS NULL, rows, 0) AS waiting_rows"),
            *(
                coalesce(column, lit(0)).alias(column)
                for column in ("records", "status_elements")
            ),
            *(
                coalesce_to_empty_array(column).alias(column)
                for column in ("nature_ids", "county_ids")
            ),
        )


def _merge_case_rows(parts: DataFrame, keys: tuple[str, ...] = ("id",)) -> DataFrame:
    """Keep the latest report for each id and deduplicate child rows, summing their ``copies``."""
    order_by = [f"report.{column}" for column in CHANGE_ORDER]
    reports = get_latest_per_key(parts.filter("report IS NOT NULL"), keys, order_by)
    children = parts.filter("report IS NULL").groupBy(*keys, *_CHILD_TABLES)
    return union_by_name([reports, children.agg(F.sum("copies").alias("copies"))])
