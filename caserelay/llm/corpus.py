"""Corpus table schemas and DataFrame transformations shared across operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, shiftrightunsigned, struct, xxhash64

from caserelay.llm.arrays import counts_to_offsets, run_start_mask
from caserelay.operators.skew import broadcast_keys_if_small
from caserelay.session import session_settings
from caserelay.shipping import ship_library
from caserelay.storage.scratch import (
    create_scratch_folder,
    materialize,
    scratch_scope,
    write_table,
)

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<double>",
}
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

SLICE_BYTES = 256 << 10
_ROW_BYTES = 64
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Each text batch is copied several times off-heap, into buffers that are not released.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20)}


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named corpus table from ``data_dir``."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{data_dir.rstrip('/')}/{name}.parquet"
    )


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame in shared scratch storage with shuffle file cleanup enabled."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, label)


def materialize_step(
    spark: SparkSession, step: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize a step's result and delete the intermediate tables it wrote."""
    path = f"{create_scratch_folder(spark, label)}/rows"
    with scratch_scope(spark), session_settings(spark, _SMALL_ARROW_BATCH_CONF):
        result_df = step()
        with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
            return write_table(result_df, path)


def iter_batch_slices(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield row slices with about ``target_bytes`` of text each. Texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES
    slice_starts = np.flatnonzero(
        run_start_mask(counts_to_offsets(sizes)[:-1] // target_bytes)
    )
    return (
        slice(start, end)
        for start, end in pairwise([*slice_starts.tolist(), len(texts)])
    )


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, target_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` in slices sized by its first (text) column."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slices = iter_batch_slices(columns[0], target_bytes)
        return pa.concat_arrays(
            [func(*(column[row_slice] for column in columns)) for row_slice in slices]
        )

    ship_library(SparkSession.active())
    # Mark as nondeterministic so a filter on the result does not evaluate the UDF a second time.
    return arrow_udf(apply_in_slices, return_type).asNondeterministic()


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    target_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Flat-map ``func`` over a DataFrame with a ``text`` column, in slices of bounded size."""

    def apply_in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_batch_slices(batch["text"], target_bytes):
                yield func(batch[row_slice])

    ship_library(df.sparkSession)
    return df.mapInArrow(apply_in_slices, schema)


def uniform(*columns: str | Column) -> Column:
    """Hash columns to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def get_versioned_texts(docs_df: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``version`` and ``text`` for rows with a non-null id and text.

    The version is a hash of the text. It prevents offsets found in one text from being applied to
    a different text with the same id.
    """
    non_null_df = docs_df.select("doc_id", "text").dropna()
    return non_null_df.select(
        col("doc_id").cast("long"), xxhash64("text").alias("version"), "text"
    )


def apply_edits(
    docs_df: DataFrame, edits_df: DataFrame, edit_func: Callable[..., Column]
) -> DataFrame:
    """Add the fields of ``edit_func(text, edits)`` as columns, replacing any with the same name.

    ``edits_df`` has one row per ``doc_id`` and ``version``; unmatched documents get null edits.
    The edits are the build side of the hash join, so the texts are shuffled once and never sorted.
    """
    join_condition = (col("doc.doc_id") == col("found.doc_id")) & (
        xxhash64("doc.text") == col("found.version")
    )
    joined_df = docs_df.alias("doc").join(
        edits_df.hint("shuffle_hash").alias("found"), join_condition, "left"
    )
    return with_fields(joined_df, edit_func("doc.text", "found.edits"), "doc.*")


def with_fields(df: DataFrame, struct_col: Column, columns: str = "*") -> DataFrame:
    """Select ``columns`` plus the fields of a struct, which replace columns of the same name."""
    nested_df = df.select(struct(columns).alias("row"), struct_col.alias("result"))
    new_cols = {name.lower() for name in nested_df.schema["result"].dataType.names}
    passthrough_cols = [
        name
        for name in nested_df.schema["row"].dataType.names
        if name.lower() not in new_cols
    ]
    return nested_df.select(
        *(col("row")[name].alias(name) for name in passthrough_cols), "result.*"
    )


def filter_by_ids(docs_df: DataFrame, filter_df: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on ``doc_id``, broadcasting the ids if their count is small enough."""
    ids_df = store(filter_df.select("doc_id").distinct(), "ids")
    broadcast_df = broadcast_keys_if_small(ids_df, ["doc_id"])
    ids_df = ids_df.hint("shuffle_hash") if broadcast_df is None else broadcast_df
    return docs_df.join(ids_df, docs_df["doc_id"] == ids_df["doc_id"], how)
