"""Use secrets in queries without exposing them in query plans or logs."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import concat, sha2

from caserelay.schema import STRING, build_schema
from caserelay.session import create_small_df


def secret_column(spark: SparkSession, secret: str) -> Column:
    """Return a secret as a scalar subquery. A literal would appear in plans and event logs."""
    return create_small_df(spark, [(secret,)], build_schema(hidden=STRING)).scalar()


def pseudonymize(spark: SparkSession, secret: str, identifier: Column) -> Column:
    """Return a deterministic pseudonym for an id: the SHA-256 hex digest of ``secret:id``."""
    if not secret:
        raise ValueError("a pseudonym needs a secret")
    return sha2(
        concat(secret_column(spark, f"{secret}:"), identifier.cast("string")), 256
    )
