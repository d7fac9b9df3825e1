"""The receiver's record store, updated as envelopes and erasure notices arrive."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from caserelay.operators.changes import union_by_name
from caserelay.plans.receiver.erasures import receipts
from caserelay.plans.receiver.records import ReceivedRecords
from caserelay.storage.ledger import Ledger
from caserelay.storage.scratch import materialize
from caserelay.streaming.job import ONCE, Schedule, StreamJob

_log = logging.getLogger(__name__)


class ErasingStore(StreamJob):
    """Stores each report's latest records and applies erasure notices, in any arrival order.

    Both tables feed one stream, so the store has a single writer. Each batch applies its notices
    first, so the records they block are never stored. Folders from earlier runs that may still
    contain erased records are logged as warnings for the store's owner to delete.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        destination: str,
        schedule: Schedule = ONCE,
    ) -> None:
        super().__init__(spark, landing, destination, schedule)
        self.ledger = Ledger(spark, f"{destination}/notices")
        self._records = ReceivedRecords(spark, f"{destination}/records")

    def stream(self) -> DataFrame:
        envelopes = self.landed("posted_envelopes").select(
            struct("*").alias("envelope")
        )
        notices = self.landed("erasure_notices").select(struct("*").alias("notice"))
        return union_by_name([envelopes, notices])

    def store(self, batch: DataFrame, batch_id: int) -> None:
        notices = materialize(
            batch.filter("notice IS NOT NULL").select("notice.*"), "notices"
        )
        for folder in self._records.erase(notices):
            _log.warning("%s is superseded and may still hold erased records", folder)
        self._records.merge(batch.filter("envelope IS NOT NULL").select("envelope.*"))
        self.ledger.publish(notices, batch_id=batch_id)

    def read(self) -> DataFrame:
        """Return the records of reports that have no erasure notice."""
        return self._records.read()

    def receipts(self) -> DataFrame:
        """Return the current status of each erasure notice."""
        return receipts(
            self.ledger.read(), self._records.barred(), self._records.lingering()
        )
