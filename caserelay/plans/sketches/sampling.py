"""Deterministic sampling for manual audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, concat, count, least, lit, row_number, sha2

from caserelay.operators.changes import changed_since
from caserelay.schema import DATA_START
from caserelay.sources.tables import read_table


def stratified_sample(
    df: DataFrame, stratum_column: str, size: int, salt: str
) -> DataFrame:
    """Select the ``size`` rows with the lowest salted id hash per stratum and add a ``weight``.

    Null is its own stratum. For sizes up to 1,000, Spark applies the limit within each map task
    before the shuffle, so a large stratum is not sent in full to a single task.
    """
    id_hash = sha2(concat(lit(f"{salt}:"), col("id").cast("string")), 256)
    sample_rank = row_number().over(Window.partitionBy(stratum_column).orderBy(id_hash))
    sampled = df.withColumn("_draw", sample_rank).filter(col("_draw") <= size)
    stratum_counts = df.groupBy(col(stratum_column).alias("_stratum")).agg(
        count("*").alias("_rows")
    )
    weight = col("_rows") / least("_rows", lit(size))
    with_counts = sampled.join(
        stratum_counts, col(stratum_column).eqNullSafe(col("_stratum"))
    )
    return with_counts.select(*df.columns, weight.alias("weight"))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 50 changed reports per category to compare against the receiver's data."""
    changed = changed_since(read_table(spark, data_dir, "incident_reports"), DATA_START)
    reports = changed.select("id", "category_id", "updated_at")
    return stratified_sample(reports, "category_id", size=50, salt="audit")
