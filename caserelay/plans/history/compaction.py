"""Remove the duplicates that hourly polling introduces into landed changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from caserelay.schema import REPORT_COLUMNS
from caserelay.sources.tables import read_table
from caserelay.storage.ledger import Ledger
from caserelay.storage.scratch import create_scratch_folder


def compact_changes(changes: DataFrame, path: str) -> DataFrame:
    """Deduplicate report versions and overwrite the table at ``path`` with the result."""
    versions = changes.groupBy(*REPORT_COLUMNS).agg(
        F.min("change_id").alias("change_id"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        count("*").alias("copies"),
    )
    table = Ledger(changes.sparkSession, path)
    table.publish(versions, replaces=True)
    return table.read()


def compact_landed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact landed changes into a new table and return the distinct report versions."""
    changes = read_table(spark, data_dir, "report_changes")
    return compact_changes(changes, create_scratch_folder(spark, "compacted")).select(
        "change_id",
        "id",
        "updated_at",
        "status",
        "first_landed_at",
        "last_landed_at",
        "copies",
    )
