"""Test the q-gram filter against brute-force edit distances for every window and document."""

from __future__ import annotations

import re
from itertools import product
from random import Random

import numpy as np
import pytest

from caserelay.llm import decontamination
from caserelay.llm.corpus import read_corpus
from caserelay.llm.decontamination import Decontaminator, find_benchmark_leaks
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    generate_prose,
    table,
    with_conflicting_columns,
)

BENCHMARK_ITEMS = [
    (1, generate_prose(1, 25)),
    (2, generate_prose(2, 14, "ru")),
    (3, generate_prose(3, 7)),
    (4, "too short"),
    (5, None),
]


def normalize_text(text: str | None) -> str:
    return " ".join(re.findall(r"[^\W_]+", (text or "").lower()))


def min_edit_distance(window: str, text: str) -> int:
    chars = np.array(list(text))
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in window:
        costs = np.append(
            costs[0] + 1, np.minimum(costs[1:] + 1, costs[:-1] + (chars != char))
        )
        costs = np.minimum.accumulate(costs - offsets) + offsets
    return costs.min()


def changed_words(item_words: list[str], text: str) -> list[int]:
    lengths = []
    for pos, n_deleted, inserted in product(
        range(len(item_words) + 1), (0, 1), ([], [r"(\S+)"])
    ):
        prefix = item_words[:pos]
        suffix = item_words[pos + n_deleted :]
        if len(" ".join(prefix + suffix)) > 40:
            for match in re.finditer(
                f"(?= {' '.join(prefix + inserted + suffix)} )", text
            ):
                lengths.append(
                    max(
                        map(
                            len,
                            ["", *item_words[pos : pos + n_deleted], *match.groups()],
                        )
                    )
                )
    return lengths


def brute_force_alignments(rows: list[tuple]) -> list[tuple]:
    alignments = []
    for item_id, item in (
        (item_id, normalize_text(text)) for item_id, text in BENCHMARK_ITEMS
    ):
        size, words = min(len(item), 80), item.split()
        windows = [
            item[start : start + size]
            for start in {*range(0, len(item) - size, 20), len(item) - size}
        ]
        windows += [
            item,
            *(" ".join(words[start : start + 13]) for start in range(len(words) - 12)),
        ]
        for doc_id, text in (
            (doc_id, f" {normalize_text(text)} ") for doc_id, text in rows
        ):
            distances = (
                (len(window), min_edit_distance(window, text)) for window in windows
            )
            match_edits = [
                edits
                for n, edits in distances
                if edits <= min(n * 75 // 1_000, n // 10 - 2)
            ]
            if match_edits := match_edits or changed_words(words, text):
                alignments.append((doc_id, item_id, min(match_edits)))
    return sorted(alignments)


def make_corrupted_copies() -> list[tuple]:
    """Generate synthetic leaks, deliberately corrupted with up to twice the allowed edits."""
    rng, texts = Random(3), list(EDGE_CASE_TEXTS)
    for i in range(150):
        chars = list(BENCHMARK_ITEMS[i % 3][1])
        for _ in range(rng.randint(0, len(chars) // 6)):
            pos = rng.randrange(len(chars))
            chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", "q", "z"])
        prefix, suffix = (
            generate_prose(100 + i + seed_offset, rng.randint(0, 6), "de")
            for seed_offset in (0, 500)
        )
        texts.append(f"{prefix} {''.join(chars)} {suffix}".strip())
    return list(enumerate(texts))


@pytest.mark.parametrize("shard_chars", [100, 1_000_000])
def test_leaks_match_brute_force_alignments(spark, shard_chars):
    rows = make_corrupted_copies()
    benchmark = table(spark, BENCHMARK_ITEMS, "item_id text")
    leaks = Decontaminator(shard_chars=shard_chars).leaks(table(spark, rows), benchmark)
    expected = brute_force_alignments(rows)
    assert 40 < len(expected) < 140
    assert sorted(leaks.select("doc_id", "item_id", "edits").collect()) == expected


@pytest.mark.parametrize("held_bytes", [1, 1 << 20])
def test_sharded_search_scans_once_and_builds_no_index_on_driver(
    spark, monkeypatch, held_bytes
):
    items = [(n, generate_prose(n, 40)[:149]) for n in range(20)]
    rows = [
        (n, f"{generate_prose(n, 5_000, 'de')} {items[n % 20][1]}") for n in range(60)
    ]
    docs = table(spark, [*rows, *enumerate(EDGE_CASE_TEXTS)])
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    monkeypatch.setattr(decontamination._QGramIndex, "__init__", None)
    leaks = Decontaminator(shard_chars=300, held_bytes=held_bytes).leaks(
        docs.mapInArrow(count_rows, docs.schema), table(spark, items, "item_id text")
    )
    assert sorted(leaks.select("doc_id", "item_id").collect()) == [
        (n, n % 20) for n in range(60)
    ]
    assert rows_scanned.value == len(rows) + len(EDGE_CASE_TEXTS)


def test_job_finds_all_verbatim_leaks_in_realistic_corpus(spark, small_dir):
    docs, items = (
        {
            row[0]: normalize_text(row.text)
            for row in read_corpus(spark, small_dir, name).collect()
        }
        for name in ("documents", "benchmark")
    )
    exact_matches = {
        (d, i) for d, i in product(docs, items) if items[i][19:] and items[i] in docs[d]
    }
    report = find_benchmark_leaks(spark, small_dir).collect()
    assert sorted(row.doc_id for row in report) == sorted(docs)
    assert exact_matches and exact_matches <= {
        (row.doc_id, leak.item_id) for row in report for leak in row.leaks
    }


def test_locates_leak_at_end_of_long_text_ignoring_case_and_punctuation(spark):
    prefix = f"😀 {generate_prose(9, 100_000, 'de')} "
    leak = BENCHMARK_ITEMS[0][1].upper().replace(" ", "!! ")
    docs = table(
        spark,
        [
            (1, f"{prefix}{leak}."),
            (2, prefix),
            (3, f"{BENCHMARK_ITEMS[0][1]} " * 6_000),
        ],
    )
    report = sorted(
        Decontaminator()
        .report(docs, table(spark, BENCHMARK_ITEMS, "item_id text"))
        .collect()
    )
    assert report[:2] == [
        (1, True, [(1, len(prefix), len(prefix + leak), 0)]),
        (2, False, []),
    ]
    assert [match.item_id for match in report[2].leaks] == [1]


def test_detects_every_13_gram_regardless_of_word_length(spark):
    words = [word[:4] for word in generate_prose(6, 40).split()]
    rows = [(i, f"он {' '.join(words[i : i + 13])} да") for i in range(28)]
    benchmark = table(spark, [(1, " ".join(words))], "item_id text")
    leaks = Decontaminator().leaks(
        table(spark, [*rows, (99, " ".join(words[:9]))]), benchmark
    )
    leaks = sorted(leaks.collect())
    assert [(leak.doc_id, leak.edits) for leak in leaks] == [(i, 0) for i, _ in rows]
    # Check containment: an adjacent window may also match and widen the span by its edits.
    assert all(
        " ".join(words[i : i + 13]) in rows[i][1][start:end]
        for i, _, start, end, _ in leaks
    )


def test_detects_short_item_with_one_word_changed(spark):
    # A synthetic question and deliberately modified copies of it.
    question = (
        "which of the rivers named in the old {} atlas flows north into the frozen sea"
    )
    replacements = [
        "school",
        "",
        "x" * 500,
        "intercontinental hydrographical",
        "very small and torn",
    ]
    rows = [
        (n, f"so {question.format(word)} then") for n, word in enumerate(replacements)
    ]
    benchmark = table(spark, [(1, question.format("intercontinental"))], "item_id text")
    leaks = (
        Decontaminator()
        .leaks(table(spark, rows), benchmark)
        .select("doc_id", "start", "end")
    )
    assert sorted(leaks.collect()) == [(n, 3, len(text) - 5) for n, text in rows[:4]]


def test_full_item_match_has_separate_edit_budget(spark):
    # A synthetic item without spaces, with 7 or 8 substitutions placed so every window contains them.
    item = generate_prose(7, 40).replace(" ", "")[:100]
    docs = table(spark, [(n, f"{item[:45]}{'z' * n}{item[45 + n :]}") for n in (7, 8)])
    leaks = Decontaminator().leaks(docs, table(spark, [(1, item)], "item_id text"))
    assert leaks.collect() == [(7, 1, 0, 100, 7)]


def test_short_items_are_reported_and_matched_verbatim_when_enabled(spark, caplog):
    docs = table(
        spark, [(1, "Far TOO, short!"), (2, "too shorter too"), (3, "short"), (4, None)]
    )
    benchmark = table(spark, BENCHMARK_ITEMS, "item_id text")
    assert (
        sorted(Decontaminator().short_items(benchmark).collect()) == BENCHMARK_ITEMS[3:]
    )
    assert (
        Decontaminator().leaks(docs, benchmark).isEmpty() and "too short" in caplog.text
    )
    decontaminator = Decontaminator(verbatim_short_items=True)
    assert decontaminator.leaks(docs, benchmark).collect() == [(1, 4, 4, 14, 0)]


def test_does_not_match_across_document_boundaries(spark):
    item = BENCHMARK_ITEMS[0][1][:100]
    docs = table(spark, [(1, item[:50]), (2, item[50:])]).coalesce(1)
    assert (
        Decontaminator()
        .leaks(docs, table(spark, [(1, item)], "item_id text"))
        .collect()
        == []
    )


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    leak = BENCHMARK_ITEMS[0][1]
    docs = table(
        spark, [(None, leak), (1, leak), (1, leak), (2, None), (3, "fine"), (3, "fine")]
    )
    docs = with_conflicting_columns(docs, "item_id leaks")
    clean_df = Decontaminator().drop(
        docs, table(spark, [(None, leak)] * 2, "item_id text")
    )
    assert clean_df.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in clean_df.collect()) == [0, 2, 3, 3]


@pytest.mark.parametrize("items", [[], BENCHMARK_ITEMS[3:]])
def test_handles_empty_input(spark, items):
    docs = table(spark, [(1, "too short")])
    benchmark = table(spark, items, "item_id text")
    assert Decontaminator().report(docs, benchmark).collect() == [(1, False, [])]
    assert Decontaminator().report(table(spark, []), benchmark).collect() == []
