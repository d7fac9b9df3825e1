"""Entity resolution for rows that describe the same incident or centre under different ids."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    date_add,
    explode,
    length,
    lit,
    regexp_replace,
    struct,
    substring_index,
    when,
)

from caserelay.functions.cleaning import normalize_text, is_code
from caserelay.functions.times import is_known_date
from caserelay.operators.changes import union_by_name
from caserelay.operators.components import connected_components, link_by_shared_values
from caserelay.operators.skew import salted_lookup_join
from caserelay.schema import CONTACT_TABLES
from caserelay.sources.tables import read_table, read_tables

MIN_PHONE_DIGITS = 7


def _with_cluster(members: DataFrame, member_key: Column) -> DataFrame:
    """Add each component's minimum ``member_key`` as ``first`` and its size as ``cluster_size``."""
    clusters = members.groupBy("component").agg(
        F.min(member_key).alias("first"), count("*").alias("cluster_size")
    )
    return salted_lookup_join(members, clusters, ["component"], scatter_by=["node"])


def cluster_reports(reports: DataFrame, details: DataFrame) -> DataFrame:
    """Cluster reports that match on survivor ward, age and gender, with incident dates within a day.

    Each survivor profile produces match keys for the incident date and the next day. Reports with
    the same profile then share a key if and only if their dates are at most one day apart.
    """
    dated_reports = reports.filter(is_known_date("incident_date")).selectExpr(
        "id AS node", "incident_date"
    )
    profiles = details.select(
        col("case_id").alias("node"),
        "ward_id",
        "age_estimate",
        normalize_text("gender").alias("gender"),
    )
    profiles = profiles.filter(
        is_code(profiles.ward_id)
        & profiles.age_estimate.isNotNull()
        & (profiles.gender != "")
    )
    match_dates = array("incident_date", date_add("incident_date", 1))
    match_keys = (
        profiles.distinct()
        .join(dated_reports, "node")
        .withColumn("day", explode(match_dates))
    )
    edges = link_by_shared_values(
        match_keys, ["ward_id", "age_estimate", "gender", "day"]
    )
    clustered = _with_cluster(connected_components(edges), col("node"))
    return clustered.selectExpr("node AS id", "first AS cluster_id", "cluster_size")


def cluster_contacts(directories: Mapping[str, DataFrame]) -> DataFrame:
    """Cluster directory entries that share a phone number or an email address."""
    entries = union_by_name(
        df.select(
            concat_ws(":", lit(name), "id").alias("node"),
            array(
                _normalize_phone("phone_number_1"),
                _normalize_phone("phone_number_2"),
                _normalize_email(),
            ).alias("contacts"),
        )
        for name, df in directories.items()
    )
    match_keys = entries.select("node", explode("contacts").alias("contact")).dropna()
    entry_key = struct(
        regexp_replace("node", r":[^:]*\z", "").alias("table_name"),
        substring_index("node", ":", -1).cast("bigint").alias("id"),
    )
    edges = link_by_shared_values(match_keys, ["contact"])
    clustered = _with_cluster(connected_components(edges), entry_key)
    cluster_key = coalesce("first", entry_key)
    return entries.join(clustered, "node", "left").select(
        entry_key.table_name.alias("table_name"),
        entry_key.id.alias("id"),
        cluster_key.table_name.alias("cluster_table"),
        cluster_key.id.alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def _normalize_phone(column: str) -> Column:
    digits = regexp_replace(column, "[^0-9]", "")
    return when(length(digits) >= MIN_PHONE_DIGITS, digits)


def _normalize_email() -> Column:
    return when(col("email_address").contains("@"), normalize_text("email_address"))


def duplicate_case_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clusters of reports that likely describe the same incident."""
    return cluster_reports(
        *read_tables(spark, data_dir, "incident_reports", "survivor_details")
    )


def contact_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cluster assignment for every entry in the two contact directories."""
    return cluster_contacts(
        {name: read_table(spark, data_dir, name) for name in CONTACT_TABLES}
    )
