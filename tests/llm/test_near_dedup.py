"""Test near-duplicate groups against a brute-force pairwise comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pytest

from caserelay.llm.near_dedup import NearDuplicateDetector, union_sketch_overlap
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    generate_prose,
    table,
    with_conflicting_columns,
    words,
    split_words,
)


def brute_force_near_dedup(rows: list[tuple], shingle_size: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        tokens = split_words(text and text.encode().lower().decode())
        shingles[doc_id] = {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size, 0) + 1)
        } - {()}
    component_ids = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = {
                doc_id: low if label == high else label
                for doc_id, label in component_ids.items()
            }
    return sorted(
        (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in shingles
    )


def make_near_duplicates() -> list[tuple]:
    """Generate copies around the threshold, a transitive chain, and unrelated texts sharing a passage."""
    rng = Random(1)
    texts = [*EDGE_CASE_TEXTS, "X", "Été b", "été b", "ÉTÉ B", "one two", "ONE\ttwo "]
    for seed, (length, n_copies) in enumerate(
        [(30, 8), (120, 60), (900, 25), (20_000, 2)]
    ):
        for _ in range(n_copies):
            edited_words = words(seed, length)
            for _ in range(rng.randint(0, length // 25)):
                edited_words[rng.randrange(length)] = str(rng.random())
            texts.append(" ".join(edited_words))
    texts += [
        " ".join(words(7, 400)[start : start + 150]) for start in range(0, 240, 12)
    ]
    texts += [
        f"{generate_prose(8, 70)} {generate_prose(100 + n_extra, n_extra)}"
        for n_extra in range(30)
    ]
    texts += [generate_prose(9, 80)] * 40 + [
        generate_prose(9, 80).upper(),
        generate_prose(10, 43),
        generate_prose(10, 53),
        generate_prose(10, 34),
    ]
    return list(zip(rng.sample(range(-50, 1_000), len(texts)), texts))


@pytest.mark.parametrize(
    "operator", [NearDuplicateDetector(4), NearDuplicateDetector(5, tile_documents=8)]
)
def test_groups_match_brute_force(spark, operator):
    rows = make_near_duplicates()
    assert sorted(
        operator.groups(table(spark, rows)).collect()
    ) == brute_force_near_dedup(rows, operator.shingle_words)


def test_prunes_templated_page_candidates_without_missing_duplicates(
    spark, monkeypatch
):
    original_links = NearDuplicateDetector._links
    candidate_counts = []

    def spy_on_links(detector, tiled_df, shingle_sets):
        candidate_counts.append(tiled_df.count())
        return original_links(detector, tiled_df, shingle_sets)

    monkeypatch.setattr(NearDuplicateDetector, "_links", spy_on_links)
    pages = [
        f"{generate_prose(0, 124)} {' '.join(f'{n}-{i}' for i in range(20))}"
        for n in range(2_000)
    ]
    rows = [*enumerate(pages), *((2_000 + n, f"{pages[n]} edited") for n in range(10))]
    duplicates_df = (
        NearDuplicateDetector().groups(table(spark, rows)).filter("NOT kept")
    )
    assert sorted(duplicates_df.select("doc_id", "component_id").collect()) == (
        [(2_000 + n, n) for n in range(10)]
    )
    assert candidate_counts[1] < len(rows) / 4


def test_sketch_overlap_counts_shared_values_in_bottom_k_of_union():
    rng = np.random.default_rng(0)
    sketch, *others = (np.sort(rng.choice(40, 16, replace=False)) for _ in range(30))
    expected = [
        len(set(np.union1d(sketch, other)[:16]) & set(sketch) & set(other))
        for other in others
    ]
    assert union_sketch_overlap(sketch, np.array(others)).tolist() == expected


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    text = generate_prose(1, 60)
    docs = table(
        spark,
        [
            (None, text),
            (1, text),
            (1, text),
            (2, text),
            (2, text),
            (3, None),
            (4, None),
        ],
    )
    docs = with_conflicting_columns(docs, "kept component_id pivot")
    deduped_df = NearDuplicateDetector().drop(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in deduped_df.collect()) == [0, 1, 1, 3, 4]


def test_handles_empty_input(spark):
    assert NearDuplicateDetector().groups(table(spark, [])).collect() == []
