"""Time-based split that keeps scored reports from leaking into the training set."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from caserelay.functions.times import timestamp_literal

TRAINING_END = datetime(2024, 1, 1)


def split_for_training(
    reports: DataFrame, label_column: str, cutoff: datetime = TRAINING_END
) -> tuple[DataFrame, DataFrame]:
    """Split reports into a training set (labelled and created before ``cutoff``) and the remainder."""
    is_training = (
        col(label_column).isNotNull() & (col("created_at") < timestamp_literal(cutoff))
    ).eqNullSafe(True)
    return reports.filter(is_training), reports.filter(~is_training)
