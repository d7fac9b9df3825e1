"""Reconstruct each site's lookups and geography from incremental metadata bundles."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    posexplode,
    struct,
    to_json,
    transform,
    when,
)

from caserelay.bundle import LABEL_FIELDS, LOOKUPS
from caserelay.functions.strict_json import get_array_elements, field
from caserelay.operators.changes import get_latest_per_key, split_by_time
from caserelay.operators.nesting import nest_children
from caserelay.plans.receiver.envelopes import explode_bundle_items
from caserelay.schema import BIGINT, TIMESTAMP, STRING
from caserelay.sources.tables import read_table
from caserelay.storage.keyed_table import KeyedTable
from caserelay.storage.scratch import create_scratch_folder, materialize, write_table

_LOOKUP_KEY = ("source", "table_name", "id")
_VERSION_ORDER = ("updated_at", "envelope_id", "item_no")


def _filter_valid_items(items: DataFrame, *extra_columns: str | Column) -> DataFrame:
    parsed = items.select(
        field(items.item, "id", BIGINT).alias("id"),
        field(items.item, "updated_at", TIMESTAMP).alias("updated_at"),
        *extra_columns,
    )
    return parsed.dropna(subset=["id", "updated_at"])


def extract_lookup_versions(envelopes: DataFrame) -> DataFrame:
    """Return every valid posted lookup row, with its ``label`` and its JSON as ``record``."""
    items = explode_bundle_items(envelopes).filter("table_name <> 'counties'")
    return _filter_valid_items(
        items,
        "source",
        "table_name",
        "envelope_id",
        "item_no",
        coalesce(*(field(items.item, name, STRING) for name in LABEL_FIELDS)).alias(
            "label"
        ),
        to_json("item").alias("record"),
    )


class ReceivedLookups:
    """A store of each site's latest lookup rows. Rows absent from a bundle are not deleted.

    Each known lookup has its own partition. Unknown table names share a single partition, so
    senders cannot control which directories are created.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(spark, path, _LOOKUP_KEY, partition_by=["lookup"])

    def merge(self, envelopes: DataFrame) -> None:
        """Upsert a batch's lookup rows. Merges are idempotent and order-independent."""
        table_name = col("table_name")
        partition = when(table_name.isin(*LOOKUPS), table_name).otherwise("other")
        entries = extract_lookup_versions(envelopes).withColumn("lookup", partition)
        self._table.upsert(materialize(entries, "received"), _VERSION_ORDER)

    def read(self, table_name: str | None = None) -> DataFrame:
        """Return the stored rows of all lookups, or of ``table_name`` using partition pruning."""
        df = self._table.read()
        if table_name is not None:
            partition = table_name if table_name in LOOKUPS else "other"
            df = df.filter((df.lookup == partition) & (df.table_name == table_name))
        return df.select(*_LOOKUP_KEY, "updated_at", "envelope_id", "label", "record")


def extract_geography_versions(envelopes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return all valid county versions, and all valid sub-county versions with their ``county``."""
    items = explode_bundle_items(envelopes).filter("table_name = 'counties'")
    children = transform(get_array_elements(items.item, "$.subcounties"), _place)
    counties = _filter_valid_items(
        items,
        "source",
        "envelope_id",
        "item_no",
        field(items.item, "name", STRING).alias("name"),
        children.alias("children"),
    )
    counties = materialize(counties, "posted-counties")
    sub_counties = (
        counties.select("*", posexplode("children").alias("child_no", "child"))
        .selectExpr(
            "source", "envelope_id", "item_no", "child_no", "id AS county", "child.*"
        )
        .dropna(subset=["id", "updated_at"])
    )
    return counties, sub_counties


def build_received_geography(envelopes: DataFrame) -> DataFrame:
    """Return each site's counties with all of their sub-counties nested.

    A posted county includes only its changed sub-counties, so each sub-county is deduplicated
    independently and assigned to the parent county of its latest version.
    """
    counties, sub_counties = extract_geography_versions(envelopes)
    return nest_children(
        get_latest_per_key(counties, ["source", "id"], _VERSION_ORDER).select(
            "source", "id", "name", "updated_at"
        ),
        get_latest_per_key(
            sub_counties, ["source", "id"], [*_VERSION_ORDER, "child_no"]
        ),
        link={"source": "source", "id": "county"},
        name="subcounties",
        fields=["id", "name", "updated_at"],
        order=["id"],
    )


def _place(item: Column) -> Column:
    field_types = {"id": BIGINT, "name": STRING, "updated_at": TIMESTAMP}
    return struct(
        *(
            field(item, name, data_type).alias(name)
            for name, data_type in field_types.items()
        )
    )


def upsert_received_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a new lookup store in two batches, split at 2023-01-01, and return its rows."""
    envelopes = read_table(spark, data_dir, "posted_envelopes")
    store = ReceivedLookups(spark, create_scratch_folder(spark, "received-lookups"))
    for batch in split_by_time(envelopes, "received_at", datetime(2023, 1, 1)):
        store.merge(batch)
    return store.read()


def merge_received_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every site's merged geography as a new table and return it."""
    geography = build_received_geography(
        read_table(spark, data_dir, "posted_envelopes")
    )
    return write_table(
        geography, f"{create_scratch_folder(spark, 'received-geography')}/counties"
    )
