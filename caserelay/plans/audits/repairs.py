"""Backfill metadata rows skipped by the incremental feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, from_json, lit, when

from caserelay.functions.wire import to_wire_json
from caserelay.operators.changes import union_by_name
from caserelay.plans.audits.blind_spots import find_at_risk_metadata
from caserelay.plans.feeds.extracts import MetadataFeed
from caserelay.plans.feeds.metadata import (
    get_changed_lookups,
    encode_bundle,
    build_geography_rows,
)
from caserelay.plans.feeds.sync import FolderSync, describe_bundle_rows, trial_sync
from caserelay.sources.tables import FolderSource, Source
from caserelay.storage.scratch import create_scratch_folder, materialize, write_table


def resend_metadata(
    source: Source, sync: FolderSync, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Resend the rows at risk under the sync's current cursors, without advancing the cursors.

    Sub-counties are nested in their parent county, which is sent even if unchanged. Orphaned
    sub-counties are written to a new folder at ``quarantine_path``. Returns the at-risk rows and
    the quarantined rows.
    """
    tables = source.metadata_tables()
    cursors = sync.cursors(MetadataFeed())
    at_risk_df = materialize(find_at_risk_metadata(source, cursors), "at-risk")

    def get_at_risk_rows(table_name: str) -> DataFrame:
        return at_risk_df.filter(at_risk_df.table_name == table_name).select(
            "id", "reason"
        )

    sub_counties_df = tables["sub_counties"].join(
        get_at_risk_rows("sub_counties"), "id"
    )
    orphans_df = write_table(
        sub_counties_df.filter("reason = 'no_parent'"), quarantine_path
    )
    sub_counties_df = sub_counties_df.filter("reason <> 'no_parent'")
    county_ids_df = (
        get_at_risk_rows("counties")
        .select("id")
        .union(sub_counties_df.select("county_id"))
        .distinct()
    )
    geography_df = build_geography_rows(
        tables["counties"].join(county_ids_df, "id", "left_semi"), sub_counties_df
    )
    lookups_df = get_changed_lookups(tables, cursors).join(
        at_risk_df, ["table_name", "id"], "left_semi"
    )
    sync.resend_bundle(encode_bundle(union_by_name([lookups_df, geography_df])))
    return at_risk_df, orphans_df


def resend_skipped_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resend to a new destination and return each delivered or quarantined row with its outcome."""
    source = FolderSource(spark, data_dir)
    sync = trial_sync(source)
    at_risk_df, orphans_df = resend_metadata(
        source, sync, f"{create_scratch_folder(spark, 'orphans')}/sub_counties"
    )

    delivered_df = sync.bundle_rows()
    sub_county_records = from_json("record", "subcounties array<string>")["subcounties"]
    table_name_col = lit("sub_counties").alias("table_name")
    records_df = union_by_name(
        [
            delivered_df,
            delivered_df.filter("table_name = 'counties'").select(
                table_name_col, explode(sub_county_records).alias("record")
            ),
            orphans_df.withColumnRenamed("subcounty", "name").select(
                table_name_col,
                to_wire_json(["id", "name", "updated_at"]).alias("record"),
            ),
        ]
    )
    reasons_df = at_risk_df.select("table_name", "id", "reason")
    is_quarantined = col("reason").eqNullSafe("no_parent")
    outcome = when(is_quarantined, "set_aside").otherwise(
        expr("nvl2(reason, 'resent', 'carrier')")
    )
    audit_df = describe_bundle_rows(records_df).join(
        reasons_df, ["table_name", "id"], "left"
    )
    return audit_df.select(
        "table_name",
        "id",
        outcome.alias("outcome"),
        "label",
        "updated_at",
        "subcounty_ids",
        when(~is_quarantined, col("record")).alias("record"),
    )
