"""Parse posted envelopes and validate them against the wire format.

Each body is parsed into a variant once, in the task that reads it, with no shuffle. Only bodies
that fail to parse are retried in Python, since they may still be valid JSON. A variant is limited
to 128 MiB, so larger bodies are treated as malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_size,
    coalesce,
    col,
    explode,
    flatten,
    lit,
    map_values,
    posexplode,
    transform,
    when,
)

from caserelay.functions.json_mending import respelled
from caserelay.functions.strict_json import (
    ROOT_OBJECT_PATH,
    get_array_elements,
    field,
    get_field,
    members,
    parse_object,
    strict_cast,
)
from caserelay.schema import BIGINT, TIMESTAMP, STRING
from caserelay.session import ensure_min_partitions
from caserelay.shipping import ship_library
from caserelay.sinks.split import ValidationSplit, write_validation_split
from caserelay.sources.tables import read_table
from caserelay.storage.scratch import create_scratch_folder


def parse_envelopes(envelopes: DataFrame) -> DataFrame:
    """Add each envelope's ``verdict``, ``records`` or ``bundle`` and, if valid, ``source``."""
    parsed = with_documents(ensure_min_partitions(envelopes))
    document = parsed.document
    data_path = f"{ROOT_OBJECT_PATH}.data"
    extracted = parsed.select(
        *envelopes.columns,
        strict_cast(get_field(document, f"{ROOT_OBJECT_PATH}.name"), STRING).alias(
            "name"
        ),
        when(parsed.feed == "data", get_array_elements(document, data_path)).alias(
            "records"
        ),
        when(parsed.feed == "meta", members(document, data_path)).alias("bundle"),
        document.isNull().alias("is_malformed"),
    )
    verdict = (
        when(extracted.is_malformed, "malformed")
        .when(coalesce("name", lit("")) == "", "bad_name")
        .when(extracted.records.isNull() & extracted.bundle.isNull(), "bad_data")
        .otherwise("ok")
    )
    validated = extracted.withColumn("verdict", verdict)
    return validated.withColumn(
        "source", when(is_valid_envelope(), extracted["name"])
    ).drop("name", "is_malformed")


def with_documents(envelopes: DataFrame) -> DataFrame:
    """Parse each body into a ``document`` column, null unless it is a single valid JSON object."""
    ship_library(envelopes.sparkSession)
    # Exploding prevents the optimizer from re-parsing the body for every reference to the document.
    df = envelopes.withColumn("parsed", explode(array(parse_object(envelopes.body))))
    df = df.withColumn("respelled", respelled(when(df.parsed.isNull(), df.body)))
    document = coalesce(df.parsed, parse_object(df.respelled))
    return df.withColumn("document", explode(array(document)))


def is_valid_envelope() -> Column:
    """Return whether a parsed envelope passed validation."""
    return col("verdict") == "ok"


def envelope_items() -> Column:
    """Return a parsed envelope's records or the rows of all its tables; null if it is invalid."""
    tables = transform(map_values("bundle"), lambda rows: get_array_elements(rows))
    return when(
        is_valid_envelope(), coalesce("records", flatten(array_compact(tables)))
    )


def usable_stamp(item: Column) -> Column:
    """Return an item's ``updated_at``, or null if it lacks a valid timestamp or an integer id."""
    return when(
        field(item, "id", BIGINT).isNotNull(), field(item, "updated_at", TIMESTAMP)
    )


def _explode_items(
    df: DataFrame, items: Column, *passthrough_columns: str
) -> DataFrame:
    exploded = df.select(
        *passthrough_columns, posexplode(items).alias("item_no", "item")
    )
    return exploded.withColumn("item_no", col("item_no") + 1)


def explode_record_items(envelopes: DataFrame) -> DataFrame:
    """Explode valid data envelopes into one row per ``item``, numbered from 1 per envelope."""
    parsed = parse_envelopes(envelopes.filter(envelopes.feed == "data"))
    records = when(is_valid_envelope(), parsed.records)
    return _explode_items(parsed, records, "envelope_id", "received_at", "source")


def explode_bundle_items(envelopes: DataFrame) -> DataFrame:
    """Explode valid metadata envelopes into one row per ``item``, numbered from 1 per table."""
    parsed = parse_envelopes(envelopes.filter(envelopes.feed == "meta"))
    bundle = when(is_valid_envelope(), parsed.bundle)
    tables = parsed.select(
        "envelope_id", "source", explode(bundle).alias("table_name", "rows")
    )
    return _explode_items(
        tables, get_array_elements(tables.rows), "envelope_id", "source", "table_name"
    )


def check_envelopes(envelopes: DataFrame) -> DataFrame:
    """Return each envelope's verdict, item counts and latest timestamp (``newest``).

    The body is retained only for invalid envelopes.
    """
    parsed = parse_envelopes(envelopes)
    usable_count = array_size(array_compact("stamps")).cast("bigint")
    return parsed.withColumn(
        "stamps", transform(envelope_items(), usable_stamp)
    ).select(
        "envelope_id",
        "received_at",
        "feed",
        "verdict",
        "source",
        usable_count.alias("usable"),
        (array_size("stamps") - usable_count).alias("unusable"),
        array_max("stamps").alias("newest"),
        when(~is_valid_envelope(), col("body")).alias("body"),
    )


def write_validated_envelopes(
    envelopes: DataFrame, destination: str
) -> ValidationSplit:
    """Write results for valid envelopes and quarantine invalid ones with their body and verdict."""
    return write_validation_split(
        check_envelopes(envelopes), is_valid_envelope(), destination
    )


def validate_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation results for all envelopes and quarantine invalid ones in a new folder."""
    envelopes = read_table(spark, data_dir, "posted_envelopes")
    valid, invalid = write_validated_envelopes(
        envelopes, f"{create_scratch_folder(spark, 'envelopes')}/checked"
    )
    return valid.union(invalid).select(
        "envelope_id", "verdict", "source", "usable", "unusable"
    )
