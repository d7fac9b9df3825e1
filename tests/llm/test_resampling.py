"""Test importance resampling against a pure-Python reference that enumerates every n-gram."""

from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256
from math import floor, log
from zlib import crc32

import pytest

from caserelay.llm import sql
from caserelay.llm.resampling import ImportanceResampler, resample_towards_benchmark
from caserelay.session import session_settings
from tests.building import get_physical_plan
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    generate_prose,
    table,
    with_conflicting_columns,
)

TARGET = [(n, generate_prose(n, 60, "de")) for n in range(20)] + [(None, None)]
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def brute_force_resample(
    sampler: ImportanceResampler, docs: list[tuple], target: list[tuple]
) -> list:
    def tokenize(text: str | None) -> list[str]:
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)

    def hash_ngrams(text: str | None) -> list[int]:
        tokens = tokenize(text)
        sizes = range(1, sampler.max_words + 1)
        ngrams = (
            tokens[i : i + size]
            for size in sizes
            for i in range(len(tokens) - size + 1)
        )
        return [crc32(" ".join(ngram).encode()) % sampler.buckets for ngram in ngrams]

    raw_counts, target_counts = (
        Counter(b for _, text in rows for b in hash_ngrams(text))
        for rows in (docs, target)
    )
    raw_total = raw_counts.total() + sampler.buckets
    target_total = target_counts.total() + sampler.buckets
    log_ratios = {
        b: floor(
            1000
            * log(
                (target_counts[b] + 1)
                * raw_total
                / ((raw_counts[b] + 1) * target_total)
            )
        )
        for b in raw_counts
    }
    rows, candidates = [], []
    for doc_id, text in docs:
        weight = sum(map(log_ratios.get, hash_ngrams(text)))
        id_hash = int(sha256(f"{sampler.seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        score = (
            None
            if doc_id is None
            else weight + floor(-1000 * log(-log((id_hash + 0.5) / 2**32)))
        )
        rows.append([doc_id, len(hash_ngrams(text)), weight, score, None])
        if doc_id is not None and len(tokenize(text)) >= sampler.min_words:
            candidates.append(rows[-1])
    candidates.sort(key=lambda row: (-row[3], row[0]))
    for rank, row in enumerate(
        candidates[: len(candidates) * sampler.percent // 100], 1
    ):
        row[4] = rank
    return sorted(map(tuple, rows), key=repr)


@pytest.mark.parametrize(
    "sampler",
    [
        ImportanceResampler(max_words=1),
        ImportanceResampler(max_words=3, buckets=97, percent=55, seed=7),
        ImportanceResampler(min_words=0, percent=100),
    ],
)
def test_resampling_matches_brute_force(spark, sampler):
    texts = [
        generate_prose(n, 15 + n % 30, ["en", "de", "ru"][n % 3]) for n in range(200)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a".join(map(chr, range(300))),
        "ÄB äb Ab_c",
        generate_prose(0, 100_000, "de"),
    ]
    docs = [
        *enumerate(texts, -50),
        (None, generate_prose(1, 50, "de")),
        *[(900, TARGET[0][1])] * 40,
    ]
    docs_df = with_conflicting_columns(
        table(spark, docs), "weight score rank range row_no"
    )
    with session_settings(spark, NO_COALESCE_CONF):
        results_df = sampler.draw(docs_df, table(spark, TARGET, "item_id text"))
    assert sorted(collect_sorted_rows(results_df), key=repr) == brute_force_resample(
        sampler, docs, TARGET
    )
    assert "SinglePartition" not in get_physical_plan(results_df)


def test_breaks_score_ties_by_lowest_doc_id(spark):
    sampler = ImportanceResampler(min_words=1, percent=50)
    docs = [(n, "x") for n in range(3_000)]
    expected = brute_force_resample(sampler, docs, TARGET)
    with session_settings(spark, NO_COALESCE_CONF):
        results_df = sampler.draw(table(spark, docs), table(spark, TARGET))
    assert len({score for *_, score, _ in expected}) < 2_500
    assert sorted(collect_sorted_rows(results_df), key=repr) == expected


@pytest.mark.parametrize(
    "docs", [[], [(1, None)], [(n, generate_prose(n, 30)) for n in range(12)]]
)
@pytest.mark.parametrize("target", [[], TARGET])
def test_handles_empty_documents_or_target(spark, docs, target):
    results_df = ImportanceResampler().draw(table(spark, docs), table(spark, target))
    assert sorted(collect_sorted_rows(results_df), key=repr) == brute_force_resample(
        ImportanceResampler(), docs, target
    )


def test_sampled_documents_match_target_language(spark):
    languages = ["de", "en", "ru", "en"] * 50
    docs = [
        (n, generate_prose(100 + n, 60, lang), lang) for n, lang in enumerate(languages)
    ]
    target = table(spark, [(n, generate_prose(n, 600, "de")) for n in range(50)])
    sampled_df = ImportanceResampler().keep(
        table(spark, docs, "doc_id text lang"), target
    )
    assert collect_sorted_rows(sampled_df, "lang") == [("de",)] * 20


def test_job_matches_reference_sql_on_realistic_corpus(spark, medium_dir):
    results_df = resample_towards_benchmark(spark, medium_dir)
    tables = ["documents", "benchmark"]
    assert_matches_sql(results_df, sql.SAMPLE_BY_WORD_WEIGHTS_SQL, medium_dir, tables)
