"""Write accepted and quarantined rows to separate partitions in a single pass over the input."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when

from caserelay.storage.scratch import write_table


class ValidationSplit(NamedTuple):
    """The rows that passed and failed validation, read back from storage."""

    accepted: DataFrame
    quarantined: DataFrame


def write_validation_split(
    df: DataFrame, is_accepted: Column, destination: str
) -> ValidationSplit:
    """Write the Parquet tables ``outcome=accepted`` and ``outcome=quarantined`` in a new folder."""
    outcome = when(is_accepted, "accepted").otherwise("quarantined")
    written_df = write_table(
        df.withColumn("outcome", outcome), destination, ["outcome"]
    )
    return ValidationSplit(
        *(
            written_df.filter(written_df.outcome == name).drop("outcome")
            for name in ValidationSplit._fields
        )
    )
