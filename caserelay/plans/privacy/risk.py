"""Re-identification risk metrics and k-anonymous counts for exported survivors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from caserelay.functions.cleaning import normalize_text
from caserelay.operators.changes import union_by_name
from caserelay.operators.skew import join_with_summary
from caserelay.schema import DATA_START, MAX_AGE, SURVIVOR_COLUMNS
from caserelay.sources.tables import FolderSource
from caserelay.storage.scratch import materialize

MIN_GROUP_SIZE = 5

_QUASI_IDENTIFIERS = (
    "county_id sub_county_id ward_id age_from age_to gender incident_year".split()
)

# Applied cumulatively, in order, to profiles below the minimum group size.
GENERALIZATION_STEPS = (
    {
        "ward_id": "NULL",
        "age_from": "age_from div 5 * 5",
        "age_to": "age_from div 5 * 5 + 4",
    },
    {"sub_county_id": "NULL"},
    {"age_from": "age_from div 20 * 20", "age_to": "age_from div 20 * 20 + 19"},
    {"county_id": "NULL"},
    {"age_from": "NULL", "age_to": "NULL", "gender": "NULL", "incident_year": "NULL"},
)


def _get_survivor_profiles(reports: DataFrame, details: DataFrame) -> DataFrame:
    years = reports.selectExpr("id AS case_id", "year(incident_date) AS incident_year")
    return (
        details.select("case_id", *SURVIVOR_COLUMNS).distinct().join(years, "case_id")
    )


def count_rare_profiles(
    reports: DataFrame, details: DataFrame, min_group_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Count reports per county whose location, age, gender and year group is below ``min_group_size``."""
    profiles = _get_survivor_profiles(reports, details).groupBy(
        *SURVIVOR_COLUMNS, "incident_year"
    )
    profiles = profiles.agg(count("*").alias("reports"))
    group_size = profiles.reports
    county_stats = profiles.groupBy("county_id").agg(
        count("*").alias("profiles"),
        F.sum(group_size).alias("entries"),
        count_if(group_size == 1).alias("unique_entries"),
        F.sum(when(group_size < min_group_size, group_size).otherwise(0)).alias(
            "rare_entries"
        ),
    )
    return county_stats.withColumn(
        "rare_share", county_stats.rare_entries / county_stats.entries
    )


def generalize_rare_profiles(
    reports: DataFrame, details: DataFrame, min_group_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Count survivors by profile, generalizing each until at least ``min_group_size`` reports share it.

    Only rare profiles are generalized and regrouped at each step, so common profiles stay exact.
    ``blurring`` is the number of steps applied. A report's rows are deduplicated after
    normalization. Since its remaining rows may still describe the same person, a report counts at
    most once towards a group's threshold. Profiles that reach the last step are counted with all
    quasi-identifiers suppressed.
    """
    valid_age = when(col("age_estimate").between(0, MAX_AGE), col("age_estimate"))
    cleaned = details.withColumns(
        {"age_estimate": valid_age, "gender": normalize_text("gender")}
    )
    age_bounds = dict.fromkeys(("age_from", "age_to"), col("age_estimate"))
    remaining = _get_survivor_profiles(reports, cleaned).withColumns(age_bounds)
    counts_by_level = []
    for step in GENERALIZATION_STEPS:
        remaining = materialize(
            remaining.select("case_id", struct(*_QUASI_IDENTIFIERS).alias("profile")),
            "rare",
        )
        meets_threshold = (count_distinct("case_id") >= min_group_size).alias("is_safe")
        groups = remaining.groupBy("profile").agg(
            count("*").alias("holders"), meets_threshold
        )
        groups = materialize(groups, "profiles")
        counts_by_level.append(
            groups.filter("is_safe").selectExpr("profile.*", "holders AS survivors")
        )
        rare = join_with_summary(remaining, groups, "profile", ["case_id"]).filter(
            "NOT is_safe"
        )
        rare = rare.select("case_id", "profile.*")
        generalized_columns = {
            name: expr(sql).cast(rare.schema[name].dataType)
            for name, sql in step.items()
        }
        remaining = rare.withColumns(generalized_columns)
    counts_by_level.append(
        remaining.groupBy(*_QUASI_IDENTIFIERS).agg(count("*").alias("survivors"))
    )
    return union_by_name(
        df.withColumn("blurring", lit(level))
        for level, df in enumerate(counts_by_level)
    )


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute re-identification risk by county for the reports exported by the data feed."""
    cases = FolderSource(spark, data_dir).changed_cases(DATA_START)
    return count_rare_profiles(cases.reports, cases.details)


def anonymous_survivor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exported survivors by profile. Groups have at least five reports unless fully suppressed."""
    cases = FolderSource(spark, data_dir).changed_cases(DATA_START)
    return generalize_rare_profiles(cases.reports, cases.details)
