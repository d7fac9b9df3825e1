"""Change stream monitoring: hourly volume, sessionization and overdue delivery alerts.

Each job maintains an aggregate table, and each micro-batch upserts only the groups it affects.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable
from datetime import datetime
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, expr, lag, lit, max_by

from caserelay.functions.times import hour_start, timestamp_literal
from caserelay.operators.changes import changed_since
from caserelay.plans.audits.deliveries import report_attempts
from caserelay.plans.feeds.cursors import is_accepted
from caserelay.schema import DATA_START, RECORD_CAP
from caserelay.storage.keyed_table import ID_RANGES, KeyedTable
from caserelay.storage.ledger import Ledger
from caserelay.storage.scratch import materialize
from caserelay.streaming.job import ONCE, ChangeJob, Schedule, StreamJob

BURST_GAP_MINUTES = 30
DELIVERY_DEADLINE = "INTERVAL 24 HOURS"


class _ChangeSummary(ChangeJob):
    """Base class for jobs that incrementally aggregate changes by ``keys``.

    ``stream`` must emit each change as a single-row partial aggregate.
    """

    keys: tuple[str, ...]
    ranged_by = ID_RANGES

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        destination: str,
        schedule: Schedule = ONCE,
    ) -> None:
        super().__init__(spark, landing, destination, schedule)
        self._groups = KeyedTable(
            spark, f"{destination}/groups", self.keys, self.ranged_by
        )
        self.ledger = self._groups.ledger

    @abstractmethod
    def totals(self) -> list[Column]:
        """Return the expressions that merge partial aggregates."""

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        def aggregate(partials_df: DataFrame) -> DataFrame:
            return partials_df.groupBy(*self.keys).agg(*self.totals())

        self._groups.merge(
            materialize(aggregate(batch_df), "summaries"), aggregate, batch_id=batch_id
        )

    def _stamped_changes(self) -> DataFrame:
        changes_df = self.landed("report_changes").filter("updated_at IS NOT NULL")
        return changes_df.withColumns(
            {"hour_start": hour_start("updated_at"), "changes": lit(1)}
        )


class HourlyVolume(_ChangeSummary):
    """Counts changes per event-time hour, and how many landed after that hour ended."""

    keys = ("hour_start",)
    ranged_by = "year(hour_start)"

    def stream(self) -> DataFrame:
        return self._stamped_changes().selectExpr(
            "change_id",
            "hour_start",
            "changes",
            "if(landed_at > hour_start + INTERVAL 1 HOUR, 1, 0) AS late_changes",
            "landed_at AS last_landed_at",
        )

    def totals(self) -> list[Column]:
        return [
            F.sum("changes").alias("changes"),
            F.sum("late_changes").alias("late_changes"),
            F.max("last_landed_at").alias("last_landed_at"),
        ]

    def read(self) -> DataFrame:
        """Return the hourly counts, with ``over_cap`` flagging hours that exceed one page."""
        return self._groups.read().withColumn("over_cap", col("changes") > RECORD_CAP)


class ChangeSessionizer(_ChangeSummary):
    """Groups each report's changes into sessions (bursts) using a 30-minute inactivity gap.

    A late change can merge two sessions, so no session is ever final. The job instead stores a
    partial aggregate per report and half-hour slot, whose changes always share a session. These
    aggregates only grow, spread a hot report across many keys, and are limited to one per half
    hour for each report.
    """

    keys = ("id", "hour_start", "slot")

    def stream(self) -> DataFrame:
        return self._stamped_changes().selectExpr(
            "change_id",
            "id",
            "hour_start",
            f"minute(updated_at) div {BURST_GAP_MINUTES} AS slot",
            "updated_at AS earliest",
            "struct(updated_at, change_id) AS latest",
            "changes",
        )

    def totals(self) -> list[Column]:
        return [
            F.min("earliest").alias("earliest"),
            F.max("latest").alias("latest"),
            F.sum("changes").alias("changes"),
        ]

    def read(self) -> DataFrame:
        """Return all sessions so far, each with the ``change_id`` of the version to deliver."""
        report_window = Window.partitionBy("id").orderBy("earliest")
        gap = col("earliest") - lag("latest.updated_at").over(report_window)
        is_new_session = gap > expr(f"INTERVAL {BURST_GAP_MINUTES} MINUTES")
        return (
            self._groups.read()
            .withColumn("breaks", is_new_session)
            .withColumn("burst", count_if("breaks").over(report_window))
            .groupBy("id", "burst")
            .agg(
                F.min("earliest").alias("burst_start"),
                F.max("latest.updated_at").alias("burst_end"),
                F.sum("changes").alias("changes"),
                max_by("latest.change_id", "earliest").alias("change_id"),
            )
            .drop("burst")
        )


class OverdueChanges(StreamJob):
    """Finds report versions that were not accepted within 24 hours of their ``updated_at``.

    A stream-stream outer join would require a watermark and drop late rows. The two streams are
    instead unioned and aggregated into flags per version, so arrival order does not matter.
    If ``clock`` is set, alerts are published as of its time after every batch. No files arrive
    during an outage, so ``run`` also publishes every ``check_seconds`` and when the query ends.
    """

    output_mode = "update"
    keys = ("id", "updated_at")

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        destination: str,
        schedule: Schedule = ONCE,
        clock: Callable[[], datetime] | None = None,
        check_seconds: float = 900,
    ) -> None:
        super().__init__(spark, landing, destination, schedule)
        self._groups = KeyedTable(spark, f"{destination}/groups", self.keys)
        self.ledger = self._groups.ledger
        self.alerts = Ledger(spark, f"{destination}/alerts")
        self._clock = clock
        self._check_seconds = check_seconds
        self._publishing = Lock()

    def run(self) -> None:
        query = self.start()
        while not query.awaitTermination(self._check_seconds):
            self._check_deadlines()
        self._check_deadlines()

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._groups.replace(batch_df, batch_id=batch_id)
        self._check_deadlines()

    def _check_deadlines(self) -> None:
        if self._clock and self.ledger.latest():
            with self._publishing:
                self.publish_alerts(self._clock())

    def stream(self) -> DataFrame:
        changes_df = changed_since(self.landed("report_changes"), DATA_START)
        accepted_df = report_attempts(self.landed("delivery_log")).filter(is_accepted())
        on_time_df = accepted_df.filter(
            f"sent_at <= row_updated_at + {DELIVERY_DEADLINE}"
        )
        flags_df = changes_df.selectExpr(
            "id", "updated_at", "true AS landed", "false AS on_time"
        ).union(on_time_df.selectExpr("case_id", "row_updated_at", "false", "true"))
        return flags_df.groupBy(*self.keys).agg(
            bool_or("landed").alias("landed"), bool_or("on_time").alias("on_time")
        )

    def read(self) -> DataFrame:
        """Return landed versions with no on-time acceptance yet, along with their deadlines."""
        pending_df = self._groups.read().filter("landed AND NOT on_time")
        return pending_df.selectExpr(
            "id", "updated_at", f"updated_at + {DELIVERY_DEADLINE} AS due_at"
        )

    def publish_alerts(self, now: datetime | None = None) -> DataFrame:
        """Overwrite ``alerts`` with versions overdue at ``now``, or all pending ones if omitted."""
        overdue_df = (
            self.read()
            if now is None
            else self.read().filter(col("due_at") < timestamp_literal(now))
        )
        self.alerts.publish(overdue_df, replaces=True)
        return self.alerts.read()
