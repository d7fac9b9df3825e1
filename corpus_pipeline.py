"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)``, processes the previous stage's full output, and is
materialized as Parquet in the shared directory before the next starts. Losing an executor therefore
costs at most part of one stage. All stages but the last return the ``documents`` columns. No stage
truncates text, ties are broken by lowest id, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=hdfs:///tmp/corpus corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from caserelay.llm.corpus import (
    DOCUMENT_COLUMNS,
    filter_by_ids,
    read_corpus,
    materialize_step,
)
from caserelay.llm.decontamination import Decontaminator
from caserelay.llm.language import LanguageModel
from caserelay.llm.line_dedup import LineDeduplicator, find_original_documents
from caserelay.llm.near_dedup import NearDuplicateDetector
from caserelay.llm.packing import BestFitPacker, assemble_sequences, chunk_with_defaults
from caserelay.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and set ``lang`` to its prediction.

    Documents are dropped if their text is null, has no letters or is not clearly in one language.
    If none is labelled, there is no training data and all are kept. Duplicate rows are left for
    later stages, and extra columns are dropped.
    """
    model = LanguageModel.fit(docs)
    docs = docs.select(*DOCUMENT_COLUMNS)
    if not model.languages:
        return docs
    return (
        model.keep(docs).withColumn("lang", col("lang_pred")).select(*DOCUMENT_COLUMNS)
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove blocks of lines found in an earlier document, and drop documents this leaves blank.

    ``n_chars`` is recomputed. Rows with null or empty text, a null id or a duplicate id pass
    through unchanged, and extra columns are dropped.
    """
    deduped_df = LineDeduplicator().remove(docs.select(*DOCUMENT_COLUMNS))
    filtered_df = deduped_df.filter(
        (col("n_removed_lines") == 0) | col("text").rlike(r"\S")
    )
    return filtered_df.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (5-word shingles, similarity >= 0.8).

    Line deduplication reduces a near duplicate to only the lines that differ, so documents are
    compared twice: on their current text and on their original text in the ``documents`` table.
    Rows with null or empty text or a null id never match and are kept. Rows that share an id are
    kept or dropped together, and extra columns are dropped.
    """

    def find_duplicates(df: DataFrame) -> DataFrame:
        return NearDuplicateDetector().groups(df).filter("NOT kept")

    docs, originals_df = docs.select(*DOCUMENT_COLUMNS), read_corpus(
        spark, data_dir, "documents"
    )
    original_dups_df = materialize_step(
        spark,
        lambda: find_duplicates(find_original_documents(docs, originals_df)),
        "copies",
    )
    current_dups_df = materialize_step(spark, lambda: find_duplicates(docs), "copies")
    return filter_by_ids(docs, original_dups_df.union(current_dups_df), "left_anti")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents containing an exact or lightly edited passage from the ``benchmark`` table.

    Rows with null or empty text or a null id are kept. Rows that share an id are kept or dropped
    together, and extra columns are dropped.
    """
    benchmark_df = read_corpus(spark, data_dir, "benchmark")
    return Decontaminator().drop(docs.select(*DOCUMENT_COLUMNS), benchmark_df)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence.

    A sequence has at most 4096 tokens. Every row is packed, including duplicates; null or empty
    text becomes a single end-of-document token. Extra columns are dropped.
    """
    return BestFitPacker().pack(chunk_with_defaults(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir``. An empty table yields no rows."""
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_step(spark, partial(stage, spark, docs, data_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the packed sequences")
    arguments = parser.parse_args()
    pieces = run(build_session("corpus-pipeline"), arguments.tables)
    assemble_sequences(pieces).write.parquet(arguments.output)
