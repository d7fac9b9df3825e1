"""Streaming envelope ingestion at the receiver, with resume cursors for each site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from caserelay.functions.times import timestamp_literal
from caserelay.plans.receiver.envelopes import check_envelopes, is_valid_envelope
from caserelay.schema import DATA_START, META_START
from caserelay.storage.ledger import Ledger
from caserelay.streaming.job import ONCE, Schedule, StreamJob, cached


class EnvelopeIntake(StreamJob):
    """Quarantines invalid envelopes and tracks a cursor and totals for each site and feed."""

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        destination: str,
        schedule: Schedule = ONCE,
    ) -> None:
        super().__init__(spark, landing, destination, schedule)
        self.ledger = Ledger(spark, f"{destination}/cursors")
        self._quarantine = Ledger(spark, f"{destination}/quarantine")

    def stream(self) -> DataFrame:
        return self.landed("posted_envelopes")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(check_envelopes(batch)) as checked:
            if not self._quarantine.has_batch(batch_id):
                rejected = checked.filter(~is_valid_envelope()).select(
                    *batch.columns, "verdict"
                )
                self._quarantine.publish(rejected, batch_id=batch_id)
            self.ledger.publish(self._totals(checked), replaces=True, batch_id=batch_id)

    def _totals(self, checked: DataFrame) -> DataFrame:
        envelope_stats = checked.filter(is_valid_envelope()).selectExpr(
            "source",
            "feed",
            "newest",
            "1L AS envelopes",
            "usable",
            "received_at last_received_at",
        )
        if self.ledger.latest():
            envelope_stats = envelope_stats.unionByName(self.ledger.read())
        return envelope_stats.groupBy("source", "feed").agg(
            F.max("newest").alias("newest"),
            F.sum("envelopes").alias("envelopes"),
            F.sum("usable").alias("usable"),
            F.max("last_received_at").alias("last_received_at"),
        )

    def read(self) -> DataFrame:
        """Return the resume cursor and totals for each site and feed."""
        default_cursor = when(
            col("feed") == "data", timestamp_literal(DATA_START)
        ).otherwise(timestamp_literal(META_START))
        totals = self.ledger.read().withColumn(
            "newest", coalesce("newest", default_cursor)
        )
        return totals.withColumnRenamed("newest", "cursor_at")

    def quarantined(self) -> DataFrame:
        """Return the rejected envelopes, with the rejection reason in ``verdict``."""
        return self._quarantine.read()
