"""Test text statistics against a pure-Python reference, and adaptive cutoffs per language and source."""

from __future__ import annotations

from collections import Counter, defaultdict
from math import ceil, inf, log, nextafter
from random import Random

import numpy as np
import pytest

from caserelay.llm.corpus import read_corpus
from caserelay.llm.quality import (
    QUALITY_RULES,
    AdaptiveQualityFilter,
    QualityRule,
    judge_quality,
    compute_text_stats,
    merge_sketches,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    generate_prose,
    table,
    with_conflicting_columns,
    words,
    split_words,
)

COLUMNS = "doc_id text lang source"


def reference_counts(text: str | None) -> tuple:
    tokens = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(tokens) < 50 or 2 * len(repeated_positions) > len(tokens)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def reference_signals(text: str) -> list[float]:
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, _ = reference_counts(
        text
    )
    n_lines = sum(bool(split_words(line)) for line in text.split("\n"))
    n_uppercase, n_digits = (
        sum(low <= char <= high for char in text) for low, high in ("AZ", "09")
    )
    ratios = (
        word_chars / n_words,
        n_symbols / n_words,
        n_dup_lines / n_lines,
        n_repeat_words / n_words,
    )
    return [*ratios, n_uppercase / word_chars, n_digits / word_chars]


def reference_cutoff(
    source_values: list[float],
    lang_values: list[float],
    min_spread: float,
    levels: list[float],
) -> float:
    def approximate_quantile(values: list[float], level: float) -> float:
        exact = next(
            x for n, x in enumerate(sorted(values), 1) if n / len(values) >= level
        )
        return 0.99 * (1.01 / 0.99) ** ceil(log(max(exact, 1e-6), 1.01 / 0.99))

    weight = min(len(source_values) / 30, 1)
    median, quartile, *tail_quantiles = (
        weight * approximate_quantile(source_values, level)
        + (1 - weight) * approximate_quantile(lang_values, level)
        for level in (0.5, *levels)
    )
    margin = 3 * (abs(quartile - median) + min_spread)
    for tail in tail_quantiles:
        if abs(tail - quartile) > margin:
            break
        margin = 3 * (abs(tail - median) + min_spread)
    return quartile + margin if levels[0] > 0.5 else quartile - margin


def make_hashtag_text(seed: int) -> str:
    return " ".join(
        f"#{word}" if i % 3 == 0 else word for i, word in enumerate(words(seed, 90))
    )


def test_text_stats_match_python_reference(spark):
    rng = Random(4)
    fragments = [
        "a",
        "b",
        "é😀",
        "#",
        "<>",
        "a-very-long-word-indeed",
        " ",
        " ",
        "\t",
        "\n",
        "\r\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 49),
        generate_prose(1, 50),
        generate_prose(1, 100_000),
        *texts[:5],
    ]
    stats_df = compute_text_stats(
        table(spark, [(n, text, "en", "web") for n, text in enumerate(texts)], COLUMNS)
    )
    column_names = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    assert sorted(stats_df.select(column_names).collect()) == [
        (n, *reference_counts(text)) for n, text in enumerate(texts)
    ]


def test_same_text_passes_only_in_groups_where_it_is_typical(spark):
    rows = [(n, generate_prose(n, 90), "en", "news") for n in range(200)]
    rows += [(n, make_hashtag_text(n), "en", "forum") for n in range(200, 240)]
    rows += [(n, make_hashtag_text(n), None, None) for n in range(300, 340)]
    rows += [
        (-1, make_hashtag_text(200), "en", "news"),
        (-2, make_hashtag_text(200), "en", "tiny"),
    ]
    rows += [
        (-3, generate_prose(1, 90).upper(), "en", "news"),
        (-4, None, "en", "news"),
        (-5, "", "xx", "yy"),
    ]
    results = AdaptiveQualityFilter().judge(table(spark, rows, COLUMNS)).collect()
    assert len(results) == len(rows)
    failed_rules = {row.doc_id: row.failed_rules for row in results if not row.kept}
    assert failed_rules == {
        -1: ["symbols"],
        -2: ["symbols"],
        -3: ["capitals"],
        -4: [],
        -5: [],
    }


def test_sketches_merge_exactly_and_estimate_quartiles_within_error_bound(spark):
    lengths = [Random(n).randint(1, 400) for n in range(300)]
    stats_df = compute_text_stats(
        table(
            spark,
            [(n, "x" * size, "en", "web") for n, size in enumerate(lengths)],
            COLUMNS,
        )
    )
    quality_filter = AdaptiveQualityFilter(reach=0)
    merged = merge_sketches(
        *(
            quality_filter.sketch(stats_df.filter(f"doc_id % 2 = {parity}"))
            for parity in (0, 1)
        )
    )
    assert sorted(merged.collect()) == sorted(quality_filter.sketch(stats_df).collect())
    actual = (
        quality_filter.cutoffs(merged)
        .filter("rule = 'word_length'")
        .select("low", "high")
        .first()
    )
    assert list(actual) == pytest.approx(
        np.quantile(lengths, [0.25, 0.75], method="inverted_cdf"), rel=0.0101
    )


def test_cutoff_interpolates_linearly_from_language_to_source_by_sample_size(spark):
    rows = [(0, "x" * 10, "en", "large")] * 1_000
    rows += [
        (0, "x" * 40, "en", str(size))
        for size in (1, 15, 29, 30, 60)
        for _ in range(size)
    ]
    quality_filter = AdaptiveQualityFilter(reach=0)
    cutoffs = quality_filter.cutoffs(
        quality_filter.sketch(compute_text_stats(table(spark, rows, COLUMNS)))
    )
    actual = dict(
        cutoffs.filter("rule = 'word_length'").select("source", "high").collect()
    )
    expected = {"large": 10, "1": 11, "15": 25, "29": 39, "30": 40, "60": 40}
    assert actual == pytest.approx(expected, rel=0.0101)


def test_job_results_match_reference_cutoffs(spark, medium_dir):
    docs = read_corpus(spark, medium_dir, "documents").collect()
    signals = {
        doc: reference_signals(doc.text) for doc in docs if split_words(doc.text)
    }
    failed_rules = defaultdict(list)
    for i, rule in enumerate(QUALITY_RULES):
        for lang, source in {(doc.lang, doc.source) for doc in signals}:
            lang_signals = {
                doc: values[i] for doc, values in signals.items() if doc.lang == lang
            }
            source_signals = {
                doc: value
                for doc, value in lang_signals.items()
                if doc.source == source
            }
            low, high = (
                reference_cutoff(
                    list(source_signals.values()),
                    list(lang_signals.values()),
                    rule.grain,
                    levels,
                )
                for levels in ([0.25, 0.1, 0.05, 0.02], [0.75, 0.9, 0.95, 0.98])
            )
            for doc, value in source_signals.items():
                if value > high or (rule.also_low and value < low):
                    failed_rules[doc].append(rule.name)
    assert 0.02 < len(failed_rules) / len(docs) < 0.2
    results_df = judge_quality(spark, medium_dir).select(
        "doc_id", "failed_rules", "kept"
    )
    assert sorted(results_df.collect()) == sorted(
        (
            doc.doc_id,
            failed_rules[doc],
            not failed_rules[doc] and not reference_counts(doc.text)[-1],
        )
        for doc in docs
    )


def test_long_tail_widens_margin_but_extreme_outliers_do_not(spark):
    typical_lengths = [9, 10, 11] * 28
    tails = {
        "short": [11] * 16,
        "long": [13] * 8 + [16] * 4 + [24] * 4,
        "junk": [90] * 16,
    }
    rows = [
        (0, "x" * size, "en", source)
        for source, tail in tails.items()
        for size in typical_lengths + tail
    ]
    quality_filter = AdaptiveQualityFilter()
    cutoffs = quality_filter.cutoffs(
        quality_filter.sketch(compute_text_stats(table(spark, rows, COLUMNS)))
    )
    actual = dict(
        cutoffs.filter("rule = 'word_length'").select("source", "high").collect()
    )
    assert actual == pytest.approx(
        {"short": 14.3, "long": 53.3, "junk": 14.3}, rel=0.05
    )


def test_upper_cutoff_is_inclusive(spark):
    def make_filter(first: float, second: float) -> AdaptiveQualityFilter:
        signal = (
            f"CASE doc_id WHEN 0 THEN {first!r}D WHEN 1 THEN {second!r}D ELSE 1D END"
        )
        return AdaptiveQualityFilter([QualityRule("given", signal, 0.5)])

    docs = table(spark, [(n, "x", "en", "web") for n in range(200)], COLUMNS)
    high = (
        make_filter(9, 9)
        .cutoffs(make_filter(9, 9).sketch(compute_text_stats(docs)))
        .first()
        .high
    )
    results = make_filter(high, nextafter(high, inf)).judge(docs).collect()
    assert [row.doc_id for row in results if row.failed_rules] == [1]


def test_handles_duplicate_rows_and_conflicting_columns(spark):
    rows = [(1, generate_prose(1, 90), "en", "web")] * 2 + [
        (2, "short", "en", "web"),
        (None, None, None, None),
    ]
    docs = with_conflicting_columns(table(spark, rows, COLUMNS), "kept n_words group")
    filtered_df = AdaptiveQualityFilter().drop(docs)
    assert filtered_df.columns == docs.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [1, 1]


def test_handles_empty_input(spark):
    assert AdaptiveQualityFilter().judge(table(spark, [], COLUMNS)).collect() == []
