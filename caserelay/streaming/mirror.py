"""Streaming materialized views of the latest state of each report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct

from caserelay.functions.cleaning import normalize_status
from caserelay.operators.changes import get_latest_per_key, union_by_name
from caserelay.plans.statistics.codes import get_report_counties
from caserelay.schema import CHANGE_ORDER, REPORT_COLUMNS
from caserelay.sources.tables import Source
from caserelay.storage.keyed_table import KeyedTable
from caserelay.storage.ledger import Ledger
from caserelay.streaming.job import ONCE, Schedule, StreamJob, cached


class LiveMirror(StreamJob):
    """Upserts one row per report, with its latest change and its first and last landing times."""

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        destination: str,
        schedule: Schedule = ONCE,
    ) -> None:
        super().__init__(spark, landing, destination, schedule)
        self._table = KeyedTable(spark, destination, ["id"])
        self.ledger = self._table.ledger

    def stream(self) -> DataFrame:
        return self.landed("report_changes").selectExpr(
            "change_id",
            *REPORT_COLUMNS,
            "landed_at first_landed_at",
            "landed_at last_landed_at",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.merge(batch_df, _get_latest_with_landing_times, batch_id=batch_id)

    def read(self) -> DataFrame:
        return self._table.read().select(
            "change_id", *REPORT_COLUMNS, "first_landed_at", "last_landed_at"
        )


def _get_latest_with_landing_times(rows: DataFrame) -> DataFrame:
    reports_df = rows.groupBy("id").agg(
        max_by(struct("change_id", *REPORT_COLUMNS), struct(*CHANGE_ORDER)).alias(
            "newest"
        ),
        F.min("first_landed_at").alias("first_landed_at"),
        F.max("last_landed_at").alias("last_landed_at"),
    )
    return reports_df.select("newest.*", "first_landed_at", "last_landed_at")


class LiveCaseload(StreamJob):
    """Publishes report counts by county and status after every micro-batch.

    Each report's current status is stored so the counts can be updated incrementally: a batch
    increments the new status of each affected report and decrements the old one. The cost scales
    with the batch size rather than the total caseload. The survivor details in ``source`` must not
    change while the counts are in use.
    """

    def __init__(
        self, source: Source, landing: str, destination: str, schedule: Schedule = ONCE
    ) -> None:
        super().__init__(source.spark, landing, destination, schedule)
        self._source = source
        self._counts = Ledger(source.spark, f"{destination}/counts")
        self._statuses = KeyedTable(source.spark, f"{destination}/statuses", ["id"])
        self.ledger = self._statuses.ledger

    def stream(self) -> DataFrame:
        changes_df = self.landed("report_changes")
        return changes_df.select(
            "id", *CHANGE_ORDER, normalize_status().alias("status")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        stored_df = self._statuses.stored_for(batch_df)
        old_df = batch_df.limit(0) if stored_df is None else stored_df
        with cached(
            get_latest_per_key(batch_df.unionByName(old_df), ["id"], CHANGE_ORDER)
        ) as new_df:
            # Commit the counts first: they depend on the old statuses, including on a replay.
            if not self._counts.has_batch(batch_id):
                self._counts.publish(
                    self._recount(old_df, new_df), replaces=True, batch_id=batch_id
                )
            self._statuses.replace(new_df, batch_id=batch_id)

    def _recount(self, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        details_df = self._source.children_of(new_df).details
        deltas_df = new_df.selectExpr("id", "status", "1L AS reports").union(
            old_df.selectExpr("id", "status", "-1L")
        )
        dfs = [deltas_df.join(get_report_counties(details_df), "id", "left")]
        if self._counts.latest():
            dfs.append(self._counts.read())
        counts_df = (
            union_by_name(dfs)
            .groupBy("county_id", "status")
            .agg(F.sum("reports").alias("reports"))
        )
        return counts_df.filter("reports <> 0")

    def read(self) -> DataFrame:
        return self._counts.read()
