"""Parse posted records into a typed table and store the latest version of each report."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    flatten,
    lit,
    min_by,
    sort_array,
    to_json,
    when,
)

from caserelay.functions.cleaning import drop_blank_codes
from caserelay.functions.quoting import build_struct
from caserelay.functions.strict_json import extract_fields, strict_cast
from caserelay.operators.changes import get_latest_per_key, split_by_time, union_by_name
from caserelay.plans.receiver.envelopes import explode_record_items, usable_stamp
from caserelay.schema import (
    RECORD_TYPES,
    REPORT_COLUMNS,
    SURVIVOR_COLUMNS,
    TABLE_SCHEMAS,
)
from caserelay.sinks.split import ValidationSplit, write_validation_split
from caserelay.sources.tables import read_table
from caserelay.storage.keyed_table import KeyedTable
from caserelay.storage.ledger import Ledger
from caserelay.storage.scratch import create_scratch_folder, materialize, scratch_scope

_REPORT_KEY = ("source", "id")
_VERSION_ORDER = ("updated_at", "envelope_id")
_CODE_ARRAYS = ("nature_of_violences", "survivor_statuses")

# A report without survivor details is sent with all survivor columns null.
_HAS_SURVIVOR = " OR ".join(f"{column} IS NOT NULL" for column in SURVIVOR_COLUMNS)


def _cast_record_fields(items: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Extract and cast each item's record fields, returning null on a type mismatch."""
    items = items.withColumn("fields", extract_fields(items.item, RECORD_TYPES))
    typed_columns = (
        strict_cast(items.fields[name], dtype).alias(name)
        for name, dtype in RECORD_TYPES.items()
    )
    return items.select(
        "envelope_id", "item_no", "source", *typed_columns, *passthrough_columns
    )


def extract_valid_records(envelopes: DataFrame) -> DataFrame:
    """Return typed records for the posted items that have a valid id and timestamp."""
    items = explode_record_items(envelopes)
    return _cast_record_fields(items.filter(usable_stamp(items.item).isNotNull()))


def ingest_records(envelopes: DataFrame, destination: str) -> ValidationSplit:
    """Write valid records as a typed table and quarantine invalid items as JSON text."""
    items = explode_record_items(envelopes)
    invalid_json = when(usable_stamp(items.item).isNull(), to_json("item"))
    records = _cast_record_fields(
        items.withColumn("item_json", invalid_json), "item_json"
    )
    valid, invalid = write_validation_split(
        records, records.item_json.isNull(), destination
    )
    return ValidationSplit(
        valid.drop("item_json"), invalid.select("envelope_id", "item_no", "item_json")
    )


def get_latest_records(envelopes: DataFrame) -> DataFrame:
    """Return the records of the latest version per site and report, as the store would hold them."""
    return get_latest_per_key(
        extract_valid_records(envelopes), _REPORT_KEY, _VERSION_ORDER, keep_ties=True
    )


def has_report_key() -> Column:
    """Return a predicate matching erasure notices that have both a source and a case id."""
    return expr("(case_id IS NOT NULL AND source <> '') IS TRUE")


class ReceivedRecords:
    """Store of report records from all sites. A newer version replaces all of a report's records.

    An erased report gets a permanent tombstone, which holds its site and id but no case data.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._table = KeyedTable(spark, path, _REPORT_KEY)
        self._bars = KeyedTable(spark, f"{path}/barred", _REPORT_KEY)
        self._quarantine = Ledger(spark, f"{path}/quarantined-notices")

    def merge(self, envelopes: DataFrame) -> None:
        """Upsert records from a batch of envelopes. Idempotent and independent of batch order."""
        with scratch_scope(self._spark):
            records = materialize(extract_valid_records(envelopes), "received")
            records = _exclude_tombstoned(records, self._bars.stored_for(records))
            self._table.upsert(records, _VERSION_ORDER, keep_ties=True)

    def erase(self, notices: DataFrame) -> list[str]:
        """Tombstone the reports in ``notices`` and rewrite their key ranges without them.

        Notices without a ``source`` or ``case_id`` are quarantined. A report is hidden from readers
        atomically when its tombstone is committed; a run that fails after that is safe to retry.
        Obsolete files are deleted if this instance wrote them. The folders of any other obsolete
        files are returned: they may still contain erased records, so the erasure is complete only
        when the owner of the store has deleted them.
        """
        is_valid = has_report_key()
        self._quarantine.publish(
            notices.filter(~is_valid).to(TABLE_SCHEMAS["erasure_notices"])
        )
        erasures = notices.filter(is_valid).groupBy(
            "source", col("case_id").alias("id")
        )
        with scratch_scope(self._spark):
            erasures = materialize(
                erasures.agg(F.min("received_at").alias("erased_at")), "erased"
            )
            tombstones = [erasures.withColumn("records_removed", lit(0))]
            if (existing := self._table.stored_for(erasures)) is not None:
                existing = _exclude_tombstoned(
                    existing, self._bars.stored_for(erasures)
                )
                tombstones.append(
                    existing.select(*_REPORT_KEY, lit(1).alias("records_removed"))
                )
            self._bars.merge(union_by_name(tombstones), _merge_tombstones)
            self._table.remove(erasures)
        return self._table.delete_own_obsolete_folders()

    def read(self) -> DataFrame:
        """Return the stored records, excluding tombstoned reports."""
        return _exclude_tombstoned(
            self._table.read(), self.barred() if self._bars.ledger.latest() else None
        )

    def barred(self) -> DataFrame:
        """Return the tombstones, each with its earliest notice time and removed record count."""
        return self._bars.read()

    def lingering(self) -> DataFrame:
        """Return the keys of tombstoned reports still present in any current or obsolete file."""
        ledger = self._table.ledger
        erased_keys = self.barred().select(*_REPORT_KEY)
        keys_on_disk = ledger.read_writes(
            ledger.past_writes(), erased_keys.schema
        ).select(*_REPORT_KEY)
        return keys_on_disk.distinct().join(erased_keys, list(_REPORT_KEY), "left_semi")

    def quarantined_notices(self) -> DataFrame:
        """Return the notices quarantined for a missing source or case id."""
        return self._quarantine.read()


def _exclude_tombstoned(records: DataFrame, tombstones: DataFrame | None) -> DataFrame:
    if tombstones is None:
        return records
    return records.join(tombstones, list(_REPORT_KEY), "left_anti").select(
        records.columns
    )


def _merge_tombstones(tombstones: DataFrame) -> DataFrame:
    return tombstones.groupBy(*_REPORT_KEY).agg(
        F.min("erased_at").alias("erased_at"),
        F.sum("records_removed").alias("records_removed"),
    )


def summarize_reports(records: DataFrame) -> DataFrame:
    """Return each stored report's version, record count and nature-of-violence ids."""
    return records.groupBy(*_REPORT_KEY, *_VERSION_ORDER).agg(
        count("*").alias("records"),
        sort_array(collect_list("nature_of_violence_id")).alias("nature_ids"),
    )


def unflatten_records(records: DataFrame) -> DataFrame:
    """Nest flat records into one row per report, with distinct natures, statuses and survivors.

    Counting flat records counts a case once per nature and survivor. The input must contain a
    single version of each report, as in the store, so a group is never larger than an envelope.
    """

    def collect_distinct_codes(column: str) -> Column:
        return sort_array(array_distinct(flatten(collect_set(array_distinct(column)))))

    survivor = when(expr(_HAS_SURVIVOR), build_struct(SURVIVOR_COLUMNS))
    cases = records.groupBy(*_REPORT_KEY).agg(
        min_by(build_struct(REPORT_COLUMNS), "item_no").alias("report"),
        *(
            drop_blank_codes(collect_distinct_codes(column)).alias(column)
            for column in _CODE_ARRAYS
        ),
        sort_array(collect_set(survivor)).alias("survivors"),
    )
    return cases.select("source", "report.*", *_CODE_ARRAYS, "survivors")


def ingest_data_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid posted records into a new typed table and return it."""
    envelopes = read_table(spark, data_dir, "posted_envelopes")
    return ingest_records(
        envelopes, f"{create_scratch_folder(spark, 'ingested')}/records"
    ).accepted


def upsert_received_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert two batches into a new store, replay the first, and summarize each stored report."""
    envelopes = read_table(spark, data_dir, "posted_envelopes")
    first_batch, second_batch = split_by_time(
        envelopes, "received_at", datetime(2023, 1, 1)
    )
    store = ReceivedRecords(spark, create_scratch_folder(spark, "received-records"))
    for batch in (first_batch, second_batch, first_batch):
        store.merge(batch)
    return summarize_reports(store.read())


def received_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version per site and report as one nested row, suitable for counting."""
    return unflatten_records(
        get_latest_records(read_table(spark, data_dir, "posted_envelopes"))
    )
