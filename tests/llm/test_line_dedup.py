"""Test patience diff and the removal of duplicate line blocks."""

from __future__ import annotations

from collections import Counter
from itertools import chain, combinations, pairwise
from random import Random

from hypothesis import given
from hypothesis import strategies as st

from caserelay.llm.line_dedup import LineDeduplicator, patience_diff, find_shared_blocks
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    generate_prose,
    table,
    with_conflicting_columns,
)

PUNCTUATION = str.maketrans("01", ".:")


def make_text_from_outline(outline: str) -> str:
    """Expand each character to a line: prose for a letter, blank for ``_``, otherwise unchanged."""
    return "\n".join(
        generate_prose(ord(char), 9) if char.isalpha() else char.strip("_")
        for char in outline
    )


def longest_common_length(a: list, b: list) -> int:
    lengths = [0] * (len(b) + 1)
    for line in a:
        previous = lengths[:]
        for j, other in enumerate(b):
            lengths[j + 1] = (
                previous[j] + 1 if line == other else max(previous[j + 1], lengths[j])
            )
    return lengths[-1]


@given(
    st.lists(st.integers(0, 6), max_size=25), st.lists(st.integers(0, 6), max_size=25)
)
def test_diff_blocks_match_and_are_ordered(a, b):
    blocks = patience_diff(a, b)
    assert all(a[i : i + size] == b[j : j + size] for i, j, size in blocks)
    assert all(
        i + size <= k and j + size <= m for (i, j, size), (k, m, _) in pairwise(blocks)
    )


@given(
    st.lists(st.integers(0, 20), unique=True), st.lists(st.integers(0, 20), unique=True)
)
def test_unique_lines_align_as_a_longest_common_subsequence(a, b):
    assert sum(size for *_, size in patience_diff(a, b)) == longest_common_length(a, b)


def test_diff_prefers_unique_lines_over_longer_run_of_duplicates():
    assert patience_diff("xU}}}y", "z}}}Uw") == [(1, 4, 1)]


@given(
    st.lists(st.integers(0, 9), max_size=25), st.lists(st.integers(0, 12), max_size=25)
)
def test_aligned_and_moved_blocks_cover_each_shared_line_once(a, b):
    blocks = find_shared_blocks(a, b)
    assert all(a[i : i + size] == b[j : j + size] for i, j, size in blocks)
    covered = sorted(pos for _, j, size in blocks for pos in range(j, j + size))
    assert covered == [pos for pos, line in enumerate(b) if line in a]


def test_moved_block_is_detected_as_single_block():
    assert find_shared_blocks("abcdefg", "defgxabc") == [(3, 0, 4), (0, 5, 3)]


def test_removes_duplicate_blocks_from_later_document(spark):
    cases = {
        1: ("abc}_def", "abc}_def", []),
        2: ("gbc}_dh", "gh", [1]),
        3: ("i}j", "i}j", []),
        4: ("abc}_def", "", [1]),
        5: ("efkgl", "kl", [1, 2]),
        6: ("defmab", "m", [1]),
        7: ("nn", "nn", []),
        8: ("onpnq", "opq", [7]),
    }
    docs = table(
        spark,
        [
            (doc_id, make_text_from_outline(case[0]))
            for doc_id, case in reversed(cases.items())
        ],
    )
    assert sorted(LineDeduplicator().remove(docs).collect()) == [
        (doc_id, make_text_from_outline(after), len(before) - len(after), aligned_ids)
        for doc_id, (before, after, aligned_ids) in cases.items()
    ]


def test_line_shared_by_all_documents_aligns_with_first_occurrence(spark):
    rows = [
        (n, f"{generate_prose(n, 12)}\n  all rights reserved by the author\r")
        for n in range(6_000)
    ]
    deduped_df = (
        LineDeduplicator()
        .remove(table(spark, rows))
        .select("doc_id", "text", "aligned_with")
    )
    expected_later_rows = ((n, generate_prose(n, 12), [0]) for n in range(1, 6_000))
    assert sorted(deduped_df.collect()) == [(*rows[0], []), *expected_later_rows]


def test_removes_short_boilerplate_but_keeps_braces_and_coincidental_matches(spark):
    def make_text(n: int, footer: str) -> str:
        heading = "Summary\n" if n < 20 else "else:\n" if n < 24 else ""
        return f"{heading}{generate_prose(n, 12)}\n}}\n{generate_prose(n + 10_000, 12)}{footer * (n % 100 == 0)}"

    rows = [(n, make_text(n, "\nShare this")) for n in range(10_000)]
    deduped_df = LineDeduplicator().remove(table(spark, rows)).select("doc_id", "text")
    assert sorted(deduped_df.collect()) == [
        rows[0],
        *((n, make_text(n, "")) for n in range(1, 10_000)),
    ]


def test_removes_short_lines_only_when_aligned_as_one_block(spark):
    first, second, third = (char * 12 for char in "-=*")
    texts = [
        f"{first}\n{second}\n{third}",
        f"before\n\n{first}\n\n{second}\nafter",
        f"{second}\n{first}",
        f"{first}\n{third}",
    ]
    deduped_df = LineDeduplicator().remove(table(spark, enumerate(texts)))
    assert [row.n_removed_lines for row in sorted(deduped_df.collect())] == [0, 3, 0, 0]


def test_deduplicated_texts_match_brute_force(spark):
    rng = Random(5)
    line_pool = ["-" * (n % 9) + f"{n:b}".translate(PUNCTUATION) for n in range(60)]
    docs = []
    for _ in range(80):
        blocks = (
            line_pool[start : start + rng.randint(1, 4)]
            for start in rng.sample(range(60), 4)
        )
        docs.append(list(dict.fromkeys(chain(*blocks))))

    def remove_shared_blocks(doc_id: int, lines: list[str]) -> str:
        first_doc_ids = {
            min(n for n, other in enumerate(docs) if line in other) for line in lines
        }
        texts = [" ".join(["", *docs[n], ""]) for n in first_doc_ids - {doc_id}]
        spans = (
            lines[start:end] for start, end in combinations(range(len(lines) + 1), 2)
        )
        long_spans = (span for span in spans if sum(map(len, span)) >= 20)
        duplicate_lines = {
            *chain(
                *(
                    s
                    for s in long_spans
                    if any(f" {' '.join(s)} " in text for text in texts)
                )
            )
        }
        return "\n".join(line for line in lines if line not in duplicate_lines)

    deduped_df = LineDeduplicator().remove(
        table(spark, enumerate(map("\n".join, docs)))
    )
    expected = [remove_shared_blocks(*doc) for doc in enumerate(docs)]
    assert [row.text for row in sorted(deduped_df.collect())] == expected
    assert (
        10 < sum(text != "\n".join(lines) for text, lines in zip(expected, docs)) < 80
    )


def test_handles_edge_case_rows_long_texts_and_conflicting_columns(spark):
    long_text = "\n".join(f"line number {n}" for n in range(20_000))
    unchanged_rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (None, long_text),
        (50, long_text),
        (50, long_text),
        (51, "other"),
    ]
    docs = table(
        spark, [*unchanged_rows, (51, f"new\n{long_text}"), (51, f"new\n{long_text}")]
    )
    actual = (
        LineDeduplicator()
        .remove(with_conflicting_columns(docs, "lines partner n_removed_lines"))
        .collect()
    )
    expected = [*((*row, 0) for row in unchanged_rows), *[(51, "new", 20_000)] * 2]
    assert Counter(
        (row.doc_id, row.text, row.n_removed_lines) for row in actual
    ) == Counter(expected)
    assert {row.lines for row in actual} == {"mine"}


def test_handles_empty_input(spark):
    assert LineDeduplicator().remove(table(spark, [])).collect() == []
