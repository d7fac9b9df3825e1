"""The record and lookup feeds, driven by file arrival instead of a cursor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get_json_object

from caserelay.bundle import LOOKUP_FIELDS
from caserelay.operators.changes import changed_since
from caserelay.plans.feeds.metadata import get_changed_lookups, encode_bundle
from caserelay.plans.feeds.records import build_records
from caserelay.schema import CONTACT_TABLES, DATA_START
from caserelay.sources.tables import Source
from caserelay.storage.ledger import Ledger
from caserelay.streaming.job import ONCE, ChangeJob, Schedule, StreamJob, cached


class RecordStream(ChangeJob):
    """Delivers the records for each change exactly once, even if it is duplicated or late.

    The child tables are re-read from ``source`` for every batch. No row limit is applied, because
    the checkpoint advances past the entire batch.
    """

    def __init__(
        self, source: Source, landing: str, destination: str, schedule: Schedule = ONCE
    ) -> None:
        super().__init__(source.spark, landing, destination, schedule)
        self.ledger = Ledger(source.spark, destination)
        self._source = source

    def stream(self) -> DataFrame:
        return changed_since(self.landed("report_changes"), DATA_START).drop(
            "landed_at"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as changes:
            records = build_records(
                self._source.children_of(changes), versions="change_id"
            )
            self.ledger.publish(records, batch_id=batch_id)

    def read(self) -> DataFrame:
        return self.ledger.read()


class LookupStream(StreamJob):
    """Delivers each version of a lookup or contact row once, as JSON, partitioned by table."""

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        destination: str,
        schedule: Schedule = ONCE,
    ) -> None:
        super().__init__(spark, landing, destination, schedule)
        self.ledger = Ledger(spark, destination)

    def stream(self) -> DataFrame:
        tables = {
            name: self.landed(name) for name in ("lookup_entries", *CONTACT_TABLES)
        }
        encoded = encode_bundle(get_changed_lookups(tables), LOOKUP_FIELDS)
        return encoded.dropDuplicates(["table_name", "id", "updated_at"])

    def store(self, batch: DataFrame, batch_id: int) -> None:
        staged = self.ledger.begin()
        staged.write(batch, partition_by=["table_name"])
        staged.commit(batch_id=batch_id)

    def read(self) -> DataFrame:
        """Return the delivered rows, with ``updated_at`` as serialized in the JSON record."""
        serialized_updated_at = get_json_object("record", "$.updated_at")
        return self.ledger.read().withColumn("updated_at", serialized_updated_at)
