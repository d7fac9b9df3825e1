"""Co-occurrence of nature-of-violence codes within reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, posexplode, size

from caserelay.plans.statistics.codes import with_nature_sets
from caserelay.sources.tables import read_tables
from caserelay.storage.scratch import materialize


def compute_nature_lift(reports: DataFrame, natures: DataFrame) -> DataFrame:
    """Compute the co-occurrence count and lift for each pair of natures that share a report.

    Reports are first aggregated to a count per distinct set of natures. Pairs are generated from
    those sets, so their number scales with the code list rather than the number of reports.
    """
    itemsets = with_nature_sets(reports.select("id"), natures).filter(
        "size(natures) > 0"
    )
    itemsets = materialize(
        itemsets.groupBy("natures").agg(count("*").alias("reports")), "nature-sets"
    )
    exploded = itemsets.select("*", posexplode("natures").alias("place", "nature_a"))
    nature_counts = exploded.groupBy("nature_a").agg(
        F.sum("reports").alias("reports_a")
    )
    subsequent_natures = F.slice("natures", exploded.place + 2, size("natures"))
    pair_counts = (
        exploded.select(
            "nature_a", explode(subsequent_natures).alias("nature_b"), "reports"
        )
        .groupBy("nature_a", "nature_b")
        .agg(F.sum("reports").alias("together"))
    )
    total = itemsets.agg(F.sum("reports").cast("double")).scalar()
    lift = (
        col("together") * total / (col("reports_a").cast("double") * col("reports_b"))
    )
    return (
        pair_counts.join(nature_counts, "nature_a")
        .join(nature_counts.toDF("nature_b", "reports_b"), "nature_b")
        .select(
            "nature_a",
            "nature_b",
            "together",
            "reports_a",
            "reports_b",
            lift.alias("lift"),
        )
    )


def nature_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift of each co-occurring pair of natures across all reports."""
    return compute_nature_lift(
        *read_tables(spark, data_dir, "incident_reports", "case_natures")
    )
