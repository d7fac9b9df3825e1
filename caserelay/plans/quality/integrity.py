"""Referential integrity checks for foreign keys that the source database does not enforce."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lit, when

from caserelay.operators.changes import union_by_name
from caserelay.schema import CODED_COLUMNS, TABLE_SCHEMAS, STRING, build_schema
from caserelay.session import create_small_df
from caserelay.sources.tables import FolderSource, Source


class ForeignKey(NamedTuple):
    """A column that references the ids of ``target``, which is a table or a lookup."""

    table_name: str
    column_name: str
    target: str


FOREIGN_KEYS = (
    *(
        ForeignKey("incident_reports", column, lookup)
        for column, lookup in CODED_COLUMNS.items()
    ),
    ForeignKey("survivor_details", "case_id", "incident_reports"),
    ForeignKey("survivor_details", "county_id", "counties"),
    ForeignKey("survivor_details", "sub_county_id", "sub_counties"),
    ForeignKey("case_natures", "case_id", "incident_reports"),
    ForeignKey("case_statuses", "case_id", "incident_reports"),
    ForeignKey("case_statuses", "survivor_status_id", "survivor_statuses"),
    ForeignKey("sub_counties", "county_id", "counties"),
    ForeignKey("health_centers_contacts", "county_id", "counties"),
)

_FOREIGN_KEY_FIELDS = ["table_name", "column_name"]


def check_referential_integrity(
    source: Source, foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Count the null, matched, placeholder (0) and orphaned rows for each foreign key.

    Each table is scanned once and reduced to distinct values, then a single join checks all keys.
    """
    foreign_keys_df = create_small_df(
        source.spark,
        foreign_keys,
        build_schema(**dict.fromkeys(ForeignKey._fields, STRING)),
    )
    value_counts = _count_values(source, foreign_keys).join(
        broadcast(foreign_keys_df), _FOREIGN_KEY_FIELDS
    )
    joined = value_counts.join(
        _get_target_ids(source, foreign_keys), ["target", "value"], "left"
    )
    is_unmatched = joined.found.isNull()
    conditions = {
        "nulls": joined.value.isNull(),
        "matched": joined.found,
        "zeros": is_unmatched & (joined.value == 0),
        "orphans": is_unmatched & (joined.value != 0),
    }
    totals = joined.groupBy(_FOREIGN_KEY_FIELDS).agg(
        *(
            F.sum(when(condition, col("count"))).alias(name)
            for name, condition in conditions.items()
        ),
        count_if(conditions["orphans"]).alias("orphan_ids"),
    )
    return (
        foreign_keys_df.select(_FOREIGN_KEY_FIELDS)
        .join(totals, _FOREIGN_KEY_FIELDS, "left")
        .fillna(0)
    )


def _count_values(source: Source, foreign_keys: Sequence[ForeignKey]) -> DataFrame:
    def unpivot_foreign_keys(table: str) -> DataFrame:
        columns = [fk.column_name for fk in foreign_keys if fk.table_name == table]
        values = source.table(table).unpivot([], columns, "column_name", "value")
        return values.withColumn("table_name", lit(table))

    tables = dict.fromkeys(fk.table_name for fk in foreign_keys)
    return (
        union_by_name(map(unpivot_foreign_keys, tables))
        .groupBy(*_FOREIGN_KEY_FIELDS, "value")
        .count()
    )


def _get_target_ids(source: Source, foreign_keys: Sequence[ForeignKey]) -> DataFrame:
    targets = sorted({fk.target for fk in foreign_keys})
    lookup_names = [target for target in targets if target not in TABLE_SCHEMAS]
    lookup_entries = source.table("lookup_entries").filter(
        col("table_name").isin(lookup_names)
    )
    tables = [
        source.table(target).withColumn("table_name", lit(target))
        for target in targets
        if target in TABLE_SCHEMAS
    ]
    return union_by_name(
        df.selectExpr("table_name AS target", "id AS value", "true AS found")
        for df in (lookup_entries, *tables)
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check all 18 foreign keys between the case, geography and lookup tables."""
    return check_referential_integrity(FolderSource(spark, data_dir))
