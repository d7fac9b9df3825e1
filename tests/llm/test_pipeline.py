"""Test the pipeline stages in sequence on a corpus with a test case for each stage."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from caserelay.llm.corpus import DOCUMENT_COLUMNS, read_corpus, store
from caserelay.llm.line_dedup import find_original_documents
from tests.llm.texts import generate_prose, table, with_conflicting_columns

LEAK = generate_prose(900, 30)
LICENCE = generate_prose(901, 12)
CLEAN_DOCS = [
    (n, generate_prose(n, 200, lang), lang, "web")
    for n, lang in enumerate(["en", "de"] * 10)
]
CHAPTERS = [generate_prose(910 + n, 60) for n in range(4)]
DIRTY_DOCS = [
    (30, None, "en", None),
    (31, "1234 5678", "en", "web"),
    (32, CLEAN_DOCS[0][1], "en", "web"),
    (33, f"{generate_prose(33, 80)}\n{LICENCE}", None, None),
    (34, f"{generate_prose(34, 80)}\n{LICENCE}", "en", "web"),
    (35, f"{CLEAN_DOCS[2][1]} thing", "en", "web"),
    (36, f"{generate_prose(36, 80)} {LEAK}", "en", "web"),
    (37, generate_prose(37, 20_000, "de"), "de", "web"),
    (40, "\n".join(CHAPTERS), "en", "web"),
    (41, "\n".join([f"{CHAPTERS[0]} thing", *CHAPTERS[1:]]), "en", "web"),
    (None, generate_prose(38, 80), "en", "web"),
    CLEAN_DOCS[5],
]


def write_corpus(spark, data_dir: Path, rows: list[tuple]) -> str:
    docs = table(spark, rows, "doc_id text lang source").withColumn(
        "n_chars", length("text").cast("long")
    )
    docs.write.parquet(str(data_dir / "documents.parquet"))
    table(spark, [(1, LEAK)], "item_id text").write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, CLEAN_DOCS + DIRTY_DOCS)
    docs, expected_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), {
        row[0] for row in CLEAN_DOCS + DIRTY_DOCS
    }
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{30, 31}, {32}, {35, 41}, {36}]
    ):
        docs = store(
            stage(spark, with_conflicting_columns(docs, "kept score"), data_dir), name
        )
        rows_by_id = {row.doc_id: row for row in docs.collect()}
        expected_ids -= dropped_ids
        assert (
            tuple(docs.columns) == DOCUMENT_COLUMNS and set(rows_by_id) == expected_ids
        )
    assert rows_by_id[33].lang == "en" and rows_by_id[33].text.endswith(LICENCE)
    assert (rows_by_id[34].text, rows_by_id[34].n_chars) == (
        generate_prose(34, 80),
        len(generate_prose(34, 80)),
    )
    packed_df = corpus_pipeline.pack_sequences(
        spark, with_conflicting_columns(docs, "piece length ids"), data_dir
    )
    assert packed_df.filter("piece = 0").count() == len(expected_ids) + 1


def test_keeps_unlabeled_corpus_and_does_not_match_originals_by_id_alone(
    spark, tmp_path
):
    data_dir = write_corpus(
        spark, tmp_path, [(1, "one\ntwo", None, None), (2, "six", None, None)]
    )
    docs = read_corpus(spark, data_dir, "documents")
    assert corpus_pipeline.keep_known_languages(spark, docs, data_dir).count() == 2
    assert find_original_documents(table(spark, [(1, "two"), (2, "ten")]), docs).select(
        "doc_id"
    ).collect() == [(1,)]


@pytest.mark.parametrize("rows", [[], CLEAN_DOCS + DIRTY_DOCS[:3]])
def test_end_to_end_run_packs_clean_documents(spark, tmp_path, rows):
    packed_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows))
    assert sorted(row.doc_id for row in packed_df.collect()) == [
        row[0] for row in rows[: len(CLEAN_DOCS)]
    ]
