"""Map source database collations to Spark collations for consistent string comparison."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql.functions import collate, lit

# MySQL collations and their Spark equivalents. RTRIM ignores trailing spaces.
MYSQL_COLLATIONS = {
    "utf8mb4_0900_ai_ci": "UNICODE_CI_AI",
    "utf8mb4_0900_as_ci": "UNICODE_CI",
    "utf8mb4_0900_as_cs": "UNICODE",
    "utf8mb4_0900_bin": "UTF8_BINARY",
    "utf8mb4_bin": "UTF8_BINARY_RTRIM",
    "utf8mb4_unicode_ci": "UNICODE_CI_AI_RTRIM",
}


def resolve_spark_collation(spark: SparkSession, name: str) -> str:
    """Resolve a MySQL or Spark collation to its Spark name; raise ``ValueError`` if unknown."""
    spark_collation = MYSQL_COLLATIONS.get(name.lower(), name)
    try:
        [field] = spark.range(0).select(collate(lit(""), spark_collation)).schema
    except (PySparkException, Py4JJavaError):
        raise ValueError(f"unknown collation: {name!r}") from None
    return field.dataType.collation
