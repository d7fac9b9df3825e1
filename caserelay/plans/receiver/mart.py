"""Incrementally load the receiver's data and metadata feeds into a star schema."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count_distinct,
    expr,
    flatten,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    when,
    xxhash64,
)

from caserelay.functions.cleaning import is_code
from caserelay.functions.quoting import build_struct
from caserelay.operators.changes import split_by_time, union_by_name
from caserelay.plans.receiver.metadata import (
    extract_geography_versions,
    extract_lookup_versions,
)
from caserelay.plans.receiver.records import get_latest_records
from caserelay.schema import CODED_COLUMNS, FLAGS
from caserelay.sources.tables import read_table
from caserelay.storage.keyed_table import KeyedTable
from caserelay.storage.scratch import create_scratch_folder, materialize, scratch_scope

# The dimension for each scalar code column, and the array column that holds multiple codes.
CODE_DIMENSIONS = {
    **CODED_COLUMNS,
    "county_id": "counties",
    "sub_county_id": "sub_counties",
}
CODE_ARRAY = "survivor_statuses"

_REPORT_KEY = ("source", "id")
_VERSION_ORDER = ("updated_at", "envelope_id")
_MEMBER_NATURAL_KEY = ("source", "dimension", "code")
_FACT_COLUMNS = ("incident_date", "created_at", *FLAGS, "status")


class ReferentialIntegrityError(RuntimeError):
    """Raised when a member key matches no dimension member, or more than one."""


class StatisticsMart:
    """A data mart for all sites, with facts, dimension members and a bridge table linking them.

    The two feeds arrive independently, so a report may reference a code before its lookup row
    arrives. Such late-arriving members get a placeholder, which the lookup row later fills in.
    A member's surrogate key is a stable hash of its site, dimension and code. Bridge rows compute
    it directly, avoiding a join to the members that a few common codes would skew.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._facts = KeyedTable(spark, f"{path}/facts", _REPORT_KEY)
        self._links = KeyedTable(spark, f"{path}/links", _REPORT_KEY)
        self._members = KeyedTable(
            spark, f"{path}/members", _MEMBER_NATURAL_KEY, "code div 100000"
        )

    def load(self, envelopes: DataFrame, batch_number: int) -> None:
        """Load a batch and check referential integrity. An interrupted load is safe to retry."""
        with scratch_scope(self._spark):
            reports = materialize(
                _aggregate_reports(get_latest_records(envelopes)), "reports"
            )
            self._facts.upsert(reports.drop("codes"), _VERSION_ORDER)
            # A version superseded by a stored one must not create bridge rows or placeholders.
            current_reports = reports.join(
                self._facts.stored_for(reports),
                [*_REPORT_KEY, *_VERSION_ORDER],
                "left_semi",
            )
            # A report without codes keeps one null row, which replaces its previous bridge rows.
            bridge = materialize(
                current_reports.select(*_REPORT_KEY, inline_outer("codes")), "links"
            )

            known_members = _extract_member_versions(envelopes).withColumn(
                "known_load", lit(batch_number)
            )
            members = union_by_name(
                [known_members, bridge.select(*_MEMBER_NATURAL_KEY).dropna().distinct()]
            )
            members = _deduplicate_members(
                members.withColumn("first_load", lit(batch_number))
            )
            self._members.merge(materialize(members, "members"), _deduplicate_members)
            keyed_bridge = bridge.select(
                *_REPORT_KEY, "column_name", _member_key().alias("member_key")
            )
            self._links.replace(keyed_bridge)
        self.check()

    def check(self) -> None:
        """Raise ``ReferentialIntegrityError`` on duplicate member keys or orphaned bridge rows."""
        key_counts = self._members.read().groupBy("member_key").count()
        referenced_keys = self.links().select("member_key").distinct()
        if (
            not referenced_keys.join(key_counts, "member_key", "full")
            .filter("NOT count <=> 1")
            .isEmpty()
        ):
            raise ReferentialIntegrityError(
                "a member key is missing or belongs to several members"
            )

    def facts(self) -> DataFrame:
        """Return the latest dates, flags and status, with one row per site and report."""
        return self._facts.read()

    def links(self) -> DataFrame:
        """Return the bridge rows: each report's ``member_key`` values and their ``column_name``."""
        return self._links.read().dropna(subset="member_key")

    def members(self) -> DataFrame:
        """Return each dimension member with its key, label, first load and ``state``.

        The state is ``placeholder``, ``filled`` (placeholder resolved by a later load) or ``known``.
        """
        state = (
            when(isnull("known_load"), "placeholder")
            .when(col("known_load") > col("first_load"), "filled")
            .otherwise("known")
        )
        df = self._members.read()
        return df.select(
            *_MEMBER_NATURAL_KEY,
            "member_key",
            "label",
            "first_load",
            state.alias("state"),
        )

    def reports_by_member(self) -> DataFrame:
        """Return each member with the number of distinct ``reports`` that reference it."""
        report_counts = (
            self.links()
            .groupBy("member_key")
            .agg(count_distinct("id").alias("reports"))
        )
        members = self.members()
        members_with_counts = members.join(report_counts, "member_key", "left").fillna(
            0, ["reports"]
        )
        return members_with_counts.select(*members.columns, "reports")


def _member_key() -> Column:
    return when(isnotnull("code"), xxhash64(*_MEMBER_NATURAL_KEY))


def _aggregate_reports(records: DataFrame) -> DataFrame:
    """Aggregate each report version's records into one row with their distinct ``codes``."""

    def build_code_struct_sql(column: str, dimension: str, code_expr: str) -> str:
        return f"struct('{column}' AS column_name, '{dimension}' AS dimension, {code_expr} AS code)"

    scalar_codes_sql = ", ".join(
        build_code_struct_sql(column, lookup, column)
        for column, lookup in CODE_DIMENSIONS.items()
    )
    array_codes_sql = f"transform(nvl({CODE_ARRAY}, array()), c -> {build_code_struct_sql(CODE_ARRAY, CODE_ARRAY, 'c')})"
    codes = F.filter(
        expr(f"array({scalar_codes_sql}) || {array_codes_sql}"),
        lambda x: is_code(x["code"]),
    )
    reports = records.groupBy(*_REPORT_KEY, *_VERSION_ORDER).agg(
        min_by(build_struct(_FACT_COLUMNS), "item_no").alias("fact"),
        array_distinct(flatten(collect_list(array_distinct(codes)))).alias("codes"),
    )
    return reports.select(*_REPORT_KEY, *_VERSION_ORDER, "fact.*", "codes")


def _extract_member_versions(envelopes: DataFrame) -> DataFrame:
    """Return every posted version of each dimension member, with its ``label``."""
    lookups = extract_lookup_versions(envelopes).filter(
        col("table_name").isin(*CODED_COLUMNS.values())
    )
    geography_tables = (
        df.withColumn("table_name", lit(name)).withColumnRenamed("name", "label")
        for name, df in zip(
            ("counties", "sub_counties"), extract_geography_versions(envelopes)
        )
    )
    return union_by_name([lookups, *geography_tables]).selectExpr(
        "source",
        "table_name AS dimension",
        "id AS code",
        "label",
        "struct(updated_at, envelope_id, item_no, child_no) AS version",
    )


def _deduplicate_members(members: DataFrame) -> DataFrame:
    merged = members.groupBy(*_MEMBER_NATURAL_KEY).agg(
        max_by("label", "version").alias("label"),
        F.max("version").alias("version"),
        F.min("first_load").alias("first_load"),
        F.min("known_load").alias("known_load"),
    )
    return merged.withColumn("member_key", _member_key())


def build_statistics_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new mart in two batches, split at 2023-01-01, and count reports per member."""
    envelopes = read_table(spark, data_dir, "posted_envelopes")
    mart = StatisticsMart(spark, create_scratch_folder(spark, "mart"))
    for batch_number, batch in enumerate(
        split_by_time(envelopes, "received_at", datetime(2023, 1, 1)), 1
    ):
        mart.load(batch, batch_number)
    return mart.reports_by_member()
