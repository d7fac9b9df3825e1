"""Deduplicated county and nature-of-violence codes for each report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, collect_set, sort_array

from caserelay.functions.cleaning import is_code


def _get_distinct_codes(child_df: DataFrame, column: str) -> DataFrame:
    valid_df = child_df.filter(is_code(col(column)))
    return valid_df.select(col("case_id").alias("id"), column).distinct()


def get_report_counties(details: DataFrame) -> DataFrame:
    """Return distinct report ``id`` and ``county_id`` pairs, excluding null and 0 codes."""
    return _get_distinct_codes(details, "county_id")


def get_report_natures(natures: DataFrame) -> DataFrame:
    """Distinct pairs of report ``id`` and ``nature_of_violence_id``, without null and 0."""
    return _get_distinct_codes(natures, "nature_of_violence_id")


def with_nature_sets(reports: DataFrame, natures: DataFrame) -> DataFrame:
    """Add ``natures``, a sorted and possibly empty array of each report's distinct nature codes."""
    nature_id = col("nature_of_violence_id")
    nature_sets = (
        natures.filter(is_code(nature_id))
        .groupBy(col("case_id").alias("id"))
        .agg(sort_array(collect_set(nature_id)).alias("natures"))
    )
    return reports.join(nature_sets, "id", "left").withColumn(
        "natures", coalesce("natures", array())
    )
