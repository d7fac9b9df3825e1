"""Serialize rows as ``{"apiKey", "name", "data"}`` envelopes and read them back.

The payload is the ``data`` field. It contains no secret, so it can be staged and inspected; the
secret and site name are added on delivery. Each row becomes one text fragment of its payload, so
envelopes are assembled row by row and Spark never has to aggregate a whole one.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    inline,
    lag,
    lead,
    lit,
    row_number,
    sort_array,
    struct,
    substr,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StructType

from caserelay.functions.quoting import to_sql_literals
from caserelay.functions.secrets import secret_column
from caserelay.functions.wire import text_writer
from caserelay.schema import (
    BOOLEAN,
    DATE,
    INT,
    RECORD_TYPES,
    TIMESTAMP,
    STRING,
    build_schema,
)
from caserelay.session import create_small_df
from caserelay.storage.scratch import materialize

WIRE_RECORD = build_schema(
    **{
        name: STRING if dtype in (DATE, TIMESTAMP) else dtype
        for name, dtype in RECORD_TYPES.items()
    }
)

# Payloads are megabytes in size. By default, Arrow and Parquet would buffer many before flushing.
PAYLOAD_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(1 << 20)}
_PAYLOAD_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(2 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary#payload": "false",
}


def build_envelope_prefix(site: str, secret: str) -> str:
    """Return the JSON preceding the payload. The caller appends the payload and a closing brace."""
    return f'{{"apiKey":{json.dumps(secret)},"name":{json.dumps(site)},"data":'


def build_payload_fragments(
    batched_df: DataFrame,
    record: Column,
    empty_payload: str,
    table_offsets: Mapping[str, int],
) -> DataFrame:
    """Convert the rows of each batch (``parcel``) to payload fragments numbered by ``piece_no``.

    A payload is the ``empty_payload`` template with each table's rows inserted at that table's
    offset. A fragment is a row's ``record`` prefixed with the text between it and the previous
    row. The fragment marked ``is_last`` also includes the rest of the template.
    """
    map_entries = ", ".join(
        f"{to_sql_literals(table)}, {offset}" for table, offset in table_offsets.items()
    )
    batch_window = Window.partitionBy("lane", "parcel").orderBy("opening", "place")
    full_batch_window = batch_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    indexed_df = batched_df.withColumn(
        "opening", expr(f"map({map_entries})[table_name]")
    ).withColumns(
        {
            "piece_no": row_number().over(batch_window),
            "written": lag("opening", default=0).over(batch_window),
            "is_last": lead("opening").over(batch_window).isNull(),
            "parcel_place": F.min("place").over(full_batch_window),
        }
    )
    template = lit(empty_payload)
    offset = indexed_df.opening
    prev_offset = indexed_df.written
    prefix = when(
        offset > prev_offset, template.substr(prev_offset + 1, offset - prev_offset)
    ).otherwise(",")
    suffix = when(indexed_df.is_last, substr(template, offset + 1)).otherwise("")
    output_columns = (
        "lane",
        "parcel_place",
        "piece_no",
        "is_last",
        "table_name",
        "id",
        "updated_at",
    )
    sorted_df = indexed_df.sortWithinPartitions("lane", "parcel", "opening", "place")
    return sorted_df.select(
        *output_columns, concat(prefix, record, suffix).alias("piece")
    )


def concat_payload_fragments() -> Column:
    """Return an aggregate expression that concatenates a batch's fragments into its ``payload``."""
    sorted_fragments = sort_array(collect_list(struct("piece_no", "piece")))["piece"]
    return array_join(sorted_fragments, "").alias("payload")


def stage_envelopes(
    envelopes: DataFrame, label: str, partition_column: str
) -> DataFrame:
    """Stage complete payloads by ``partition_column``, in small row groups to limit buffering."""
    return materialize(envelopes, label, [partition_column], _PAYLOAD_ROW_GROUP_OPTIONS)


def payload_bytes() -> Column:
    """Cast ``payload`` to UTF-8 bytes so that tasks can send it without decoding and re-encoding."""
    return col("payload").cast("binary").alias("payload")


def build_empty_payload_fragment(spark: SparkSession, payload: str) -> DataFrame:
    """Wrap a payload that has no rows as a single fragment for ``write_envelopes``."""
    schema = build_schema(parcel_place=INT, piece_no=INT, is_last=BOOLEAN, piece=STRING)
    return create_small_df(spark, [(0, 1, True, payload)], schema)


def write_envelopes(
    fragments: DataFrame, folder: str, site: str, secret: str, gzip: bool = False
) -> None:
    """Write one envelope per line, and one file per ``lane``, to a new folder."""
    envelope_prefix = secret_column(
        fragments.sparkSession, build_envelope_prefix(site, secret)
    )
    line_break = when(fragments.parcel_place > 0, "\n")
    prefix = when(fragments.piece_no == 1, concat_ws("", line_break, envelope_prefix))
    # Spark appends a separator to every row, so use a brace that closes the record or envelope.
    unclosed_fragment = expr("IF(is_last, piece, left(piece, length(piece) - 1))")
    writer = text_writer(
        fragments.select(concat_ws("", prefix, unclosed_fragment)), gzip
    )
    writer.options(lineSep="}", maxRecordsPerFile=0).text(folder)


def write_payloads(
    payloads: DataFrame, folder: str, site: str, secret: str, gzip: bool = False
) -> None:
    """Wrap each complete ``payload`` in an envelope and write one per line to a new folder."""
    envelope_prefix = secret_column(
        payloads.sparkSession, build_envelope_prefix(site, secret)
    )
    text_writer(
        payloads.select(concat(envelope_prefix, "payload", lit("}"))), gzip
    ).text(folder)


def read_record_envelopes(
    spark: SparkSession,
    folders: Sequence[str],
    fields: Sequence[str] = tuple(RECORD_TYPES),
) -> DataFrame:
    """Read records from envelope files, leaving dates and timestamps as strings.

    Spark parses every field in ``fields``, even if a later step selects only a few.
    """
    record_schema = StructType([WIRE_RECORD[name] for name in fields])
    reader = spark.read.schema(build_schema(data=ArrayType(record_schema)))
    return reader.json(list(folders), mode="FAILFAST").select(inline("data"))


def read_bundle_envelopes(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Read multi-table bundles, returning each row's ``table_name`` and its JSON in ``record``."""
    reader = spark.read.schema(build_schema(data=MapType(STRING, ArrayType(STRING))))
    return (
        reader.json(list(folders), mode="FAILFAST")
        .select(explode("data").alias("table_name", "records"))
        .select("table_name", explode("records").alias("record"))
    )
