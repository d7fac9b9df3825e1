"""Detect schema drift by profiling the fields and JSON types that each site sends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    count,
    explode,
    lit,
    map_keys,
    transform_values,
)

from caserelay.functions.strict_json import json_type, members
from caserelay.plans.receiver.envelopes import explode_record_items
from caserelay.schema import RECORD_COLUMNS
from caserelay.sources.tables import read_table


def profile_field_types(envelopes: DataFrame) -> DataFrame:
    """Return the record count and first and last seen times per site, field and JSON type.

    An expected field that is absent from an object is counted under the type ``missing``.
    """
    items = explode_record_items(envelopes)
    field_types = transform_values(
        members(items.item), lambda _name, value: json_type(value)
    )
    record_schemas = items.select("source", "received_at", field_types.alias("types"))
    field_names = array_union(map_keys("types"), lit(list(RECORD_COLUMNS)))
    fields = record_schemas.withColumn("field_name", explode(field_names))
    observed_type = coalesce(fields.types[fields.field_name], lit("missing"))
    return (
        fields.groupBy("source", "field_name", observed_type.alias("json_type"))
        .agg(
            count("*").alias("records"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        .withColumn("expected", col("field_name").isin(*RECORD_COLUMNS))
    )


def envelope_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile fields and types in all posted records to find sites that deviate from the schema."""
    return profile_field_types(read_table(spark, data_dir, "posted_envelopes"))
