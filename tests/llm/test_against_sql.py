"""Test the corpus jobs against DuckDB reference queries on realistic documents."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import btrim, col, explode, length, lit, split

from caserelay.llm import sql
from caserelay.llm.corpus import read_corpus
from caserelay.llm.line_dedup import remove_shared_lines
from caserelay.llm.near_dedup import near_duplicate_groups
from caserelay.llm.passage_dedup import remove_repeated_passages
from caserelay.llm.quality import judge_quality
from tests.comparing import assert_matches_sql


def test_keeps_long_lines_only_in_first_document(spark, medium_dir):
    deduped_df = remove_shared_lines(spark, medium_dir)
    lines_df = deduped_df.select("doc_id", explode(split("text", "\n")).alias("line"))
    lines_df = lines_df.withColumn("line", btrim("line", lit(" \t\v\f\r")))
    actual_df = lines_df.filter("length(line) >= 20").distinct()
    assert_matches_sql(
        actual_df, sql.LONG_LINE_FIRST_OCCURRENCES_SQL, medium_dir, ["documents"]
    )


def test_keeps_short_boilerplate_lines_only_in_first_document(spark, medium_dir):
    def get_short_lines(docs):
        lines_df = docs.select("doc_id", explode(split("text", "\n")).alias("line"))
        lines_df = lines_df.withColumn("line", btrim("line", lit(" \t\v\f\r")))
        return lines_df.filter(
            (length("line") < 20) & col("line").rlike(r"[\pL\pN]")
        ).distinct()

    doc_counts_df = (
        get_short_lines(read_corpus(spark, medium_dir, "documents"))
        .groupBy("line")
        .count()
    )
    actual_df = get_short_lines(remove_shared_lines(spark, medium_dir))
    actual_df = actual_df.join(
        doc_counts_df.filter("length(line) * count >= 40"), "line"
    ).select("doc_id", "line")
    assert not actual_df.isEmpty()
    assert_matches_sql(
        actual_df, sql.SHORT_BOILERPLATE_LINES_SQL, medium_dir, ["documents"]
    )
