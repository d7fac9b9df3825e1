"""Tests for URL rules, Markov model scores against a reference formula, and holdout accuracy."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from math import exp, log
from random import Random
from urllib.parse import urlsplit
from zlib import crc32

import numpy as np
import pytest

from caserelay.llm.corpus import read_corpus, uniform
from caserelay.llm.url_filter import (
    SITE_RULES,
    UNWANTED_WORDS,
    UrlModel,
    UrlRule,
    apply_rules,
    filter_urls,
    judge_urls,
    build_seed_examples,
)
from tests.llm.texts import table, with_conflicting_columns

# Keywords used to build synthetic host names.
TOPICS = {
    "allow": "library museum physics garden recipes".split(),
    "block": "casino jackpot pills xxx bet777".split(),
}


def generate_labeled_urls(seed: int, count: int) -> list[tuple]:
    rng = Random(seed)
    return [
        (
            f"https://{'-'.join(rng.sample(TOPICS[verdict], 2))}.test/{rng.randrange(999)}",
            verdict,
        )
        for verdict in rng.choices(list(TOPICS), k=count)
    ]


def reference_log_likelihood(training_urls: list[str], url: str, order: int) -> float:
    def extract_transitions(text: str) -> list[tuple[list[str], str]]:
        padded = f"\x02{text}\x03"
        return [
            ([padded[i - n : i] for n in range(min(order, i) + 1)], padded[i])
            for i in range(1, len(padded))
        ]

    transition_counts = defaultdict(Counter)
    for contexts, symbol in (
        pair for text in training_urls for pair in extract_transitions(text)
    ):
        for context in contexts:
            transition_counts[context][symbol] += 1
    total = 0
    for contexts, symbol in extract_transitions(url):
        prob = 1 / 256
        for counts in filter(None, map(transition_counts.get, contexts)):
            prob = (counts[symbol] + len(counts) * prob) / (
                counts.total() + len(counts)
            )
        total += log(prob)
    return total / (len(url) + 1)


def pruned_log_likelihoods(training_urls: list[str], urls: list[str]) -> np.ndarray:
    """Apply the reference formula, pruning singleton n-grams and moving their mass to backoff."""

    def extract_ngrams(url: str) -> list[list[str]]:
        padded = f"\x02{url}\x03"
        positions = range(1, len(padded))
        return [
            [padded[i - n : i + 1] for n in range(min(5, i) + 1)] for i in positions
        ]

    counts = Counter(
        gram for url in training_urls for grams in extract_ngrams(url) for gram in grams
    )
    transition_counts = defaultdict(Counter)
    for gram, count in counts.items():
        if count > 1:
            transition_counts[gram[:-1]][gram] = count

    def log_prob(grams: list[str]) -> float:
        prob = 1 / 256
        for gram in grams:
            if retained := transition_counts[gram[:-1]]:
                total = (counts[gram[:-1]] or retained.total()) + len(retained)
                prob = (retained[gram] + (total - retained.total()) * prob) / total
        return log(prob)

    return np.array([np.mean(list(map(log_prob, extract_ngrams(url)))) for url in urls])


def plain_ruling(url: str) -> tuple[str | None, str]:
    """Return the matching rule, if any, and the training label for a well-formed URL."""
    host = urlsplit(url).netloc.lower()
    path = urlsplit(url).path
    matches = [
        (rule.host + rule.path, rule.verdict)
        for rule in SITE_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    keyword_label = (
        "block" if set(re.findall("[a-z]+", host)) & set(UNWANTED_WORDS) else "allow"
    )
    return max(matches, key=lambda match: len(match[0]), default=(None, keyword_label))


def test_end_to_end_job_matches_reference_counts_and_calibration(spark, medium_dir):
    pages = read_corpus(spark, medium_dir, "pages").orderBy("page_id")
    urls, held_out = zip(*pages.select("url", uniform("url") < 0.2).collect())
    rules, labels = zip(*map(plain_ruling, urls))
    urls, held_out, blocked = (
        np.array(urls),
        np.array(held_out),
        np.array(labels) == "block",
    )
    block_scores, allow_scores = (
        pruned_log_likelihoods(urls[mask & ~held_out], urls)
        for mask in (blocked, ~blocked)
    )
    log_ratio = block_scores - allow_scores
    scored = sorted(judge_urls(spark, medium_dir).collect())

    # Fit Platt scaling by gradient descent, with scores rounded to the histogram bin width.
    features = np.column_stack([np.round(log_ratio * 200) / 200, np.ones(len(urls))])[
        held_out
    ]
    counts = Counter(blocked[held_out])
    target = np.where(
        blocked[held_out], 1 - 1 / (counts[True] + 2), 1 / (counts[False] + 2)
    )
    coef = np.zeros(2)
    for _ in range(20_000):
        coef -= (
            2 * features.T @ (1 / (1 + np.exp(-features @ coef)) - target) / len(target)
        )
    expected_probs = 1 / (1 + np.exp(-coef[0] * log_ratio - coef[1]))

    assert [row.block_probability for row in scored] == pytest.approx(
        expected_probs, abs=1e-6
    )
    assert [(row.rule, row.verdict) for row in scored] == [
        (rule, label if rule else "block" if prob >= 0.9 else "allow")
        for rule, label, prob in zip(rules, labels, expected_probs)
    ]


def test_precision_and_recall_on_held_out_hosts(spark):
    train, holdout = [], []
    for example in generate_labeled_urls(10, 3_000):
        (train if crc32(urlsplit(example[0]).netloc.encode()) % 4 else holdout).append(
            example
        )
    model = UrlModel.fit(table(spark, train, "url verdict"), min_count=2)
    scored = filter_urls(table(spark, holdout, "url truth"), [], model).collect()
    true_positives = sum(row.verdict == row.truth == "block" for row in scored)
    assert true_positives / sum(row.verdict == "block" for row in scored) >= 0.99
    assert true_positives / sum(row.truth == "block" for row in scored) >= 0.9


def test_first_rule_takes_precedence_on_equal_length(spark):
    rules = [UrlRule("a.test", "/", "allow"), UrlRule("test", "/b/", "block")]
    pages = table(spark, [("http://a.test/b/",)], "url")
    verdicts = [
        apply_rules(pages, rule_list).first().verdict
        for rule_list in (rules, rules[::-1])
    ]
    assert verdicts == ["allow", "block"]


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "HTTP://Blog.Example.NET/en/1?x=/#y": (
            "blog.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "x://net/?u=http://a.org/fr/": ("net", "/", "net/", "block"),
        "http://É.example.com/de/\n2": (
            "É.example.com",
            "/de/\n2",
            "example.com/de/",
            "block",
        ),
        "://a.org/fr/": ("a.org", "/fr/", "org/fr/", "allow"),
        "http://a.net?q=/": ("a.net", "", None),
        "http://a.net:80/": ("a.net:80", "/", None),
        "http://internet/": ("internet", "/", None),
        "a.net/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
        f"http://a.test/{'x' * 300_000}": ("a.test", f"/{'x' * 300_000}", None),
    }
    pages = table(spark, [(None, url) for url in expected] * 2, "page_id url")
    scored = filter_urls(
        with_conflicting_columns(pages, "host verdict text"), SITE_RULES
    ).collect()
    assert len(scored) == 2 * len(expected)
    for row in scored:
        expected_row = expected[row.url]
        assert (row.host, row.path, row.rule, row.verdict)[
            : len(expected_row)
        ] == expected_row
        assert row.verdict in ("allow", "block") and row.text == "mine"


def test_log_likelihoods_match_smoothing_formula(spark):
    examples = generate_labeled_urls(1, 60)
    model = UrlModel.fit(table(spark, examples, "url verdict"), order=3, held_out=0)
    urls = ["", "é", examples[0][0], "https://casino-garden.test/5"]
    training_urls = [url for url, verdict in examples if verdict == "block"]
    expected = [reference_log_likelihood(training_urls, url, 3) for url in urls]
    assert model.rejected.log_likelihoods(urls) == pytest.approx(expected)


def test_pruned_model_classifies_unseen_urls_and_calibrates_to_label_noise(spark):
    rng = Random(9)
    flipped_label = {"allow": "block", "block": "allow"}
    noisy_examples = [
        (url, flipped_label[verdict] if rng.random() < 0.2 else verdict)
        for url, verdict in generate_labeled_urls(2, 4_000)
    ]
    model = UrlModel.fit(table(spark, noisy_examples, "url verdict"), max_grams=1_000)
    assert len(model.accepted.direct) + len(model.rejected.direct) <= 1_000
    scored = filter_urls(
        table(spark, generate_labeled_urls(3, 200), "url truth"),
        [],
        model,
        block_from=0.5,
    ).collect()
    assert all(row.verdict == row.truth for row in scored)
    block_probs = [row.block_probability for row in scored if row.truth == "block"]
    assert sum(block_probs) / len(block_probs) == pytest.approx(0.8, abs=0.06)


def test_scores_match_above_and_below_broadcast_threshold(spark):
    examples = table(spark, generate_labeled_urls(6, 300), "url verdict")
    urls = [
        *generate_labeled_urls(7, 30),
        (None, None),
        ("", None),
        ("é" * 300_000, None),
    ] * 2
    pages = table(spark, [(n, url) for n, (url, _) in enumerate(urls)], "page_id url")
    pages = with_conflicting_columns(pages, "page text ratio block_probability")
    models = [
        UrlModel.fit(examples, broadcast_grams=threshold) for threshold in (50, 500_000)
    ]
    joined, broadcast = (
        filter_urls(pages, [], model).orderBy("page_id") for model in models
    )
    assert joined.columns == broadcast.columns
    assert [row.block_probability for row in joined.collect()] == pytest.approx(
        [row.block_probability for row in broadcast.collect()]
    )
    assert filter_urls(pages.limit(0), [], models[0]).collect() == []


def test_rare_host_retains_high_order_ngrams_in_large_vocabulary(spark):
    # Synthetic URLs of random characters, with about 600,000 distinct n-grams.
    rng = Random(8)
    alphabet = [chr(0x4E00 + n) for n in range(2_000)]
    allowed = ["".join(rng.choices(alphabet, k=100)) for _ in range(1_200)]
    rare = "https://bet777.test/"
    examples = table(
        spark, [*((url, "allow") for url in allowed), (rare, "block")], "url verdict"
    )
    model = UrlModel.fit(examples, held_out=0)
    [row] = filter_urls(table(spark, [(rare,)], "url"), [], model).collect()
    log_ratio = reference_log_likelihood([rare], rare, 5) - reference_log_likelihood(
        allowed, rare, 5
    )
    assert row.block_probability / (1 - row.block_probability) == pytest.approx(
        exp(log_ratio)
    )


def test_seed_examples_are_labeled_by_rule_then_by_whole_word_host_match(spark):
    expected = {
        "http://casino.example.net/en/": "allow",
        "http://museum.example.com/de/": "block",
        "http://Big-Casino24.test/": "block",
        "http://alphabet.test/": "allow",
        "http://museum.test/poker": "allow",
    }
    pages = table(spark, [(url,) for url in [*expected, None, "xxx"]], "url")
    rule_results = apply_rules(pages, SITE_RULES)
    assert dict(build_seed_examples(rule_results).collect()) == expected
    assert (
        build_seed_examples(rule_results, []).filter("verdict = 'block'").count() == 1
    )


def test_blocks_unwanted_hosts_and_path_rule_does_not_block_whole_domain(spark):
    rng = Random(4)
    rows = [
        (url.replace(".test/", f".example.{rng.choice(['com', 'org'])}/en/"), verdict)
        for url, verdict in generate_labeled_urls(5, 4_000)
    ]
    rows += [
        (f"https://{TOPICS['allow'][n % 5]}.example.com/de/{n}", "block")
        for n in range(60)
    ]
    rows += [
        (f"https://{name}.example.com/en/1", None)
        for name in ("casinopills", "gardenmuseum")
    ]
    scored = filter_urls(table(spark, rows, "url truth"), SITE_RULES)
    misclassified = Counter(
        row.truth for row in scored.filter("verdict != truth").collect()
    )
    assert misclassified["allow"] == 0
    assert misclassified["block"] <= 0.01 * sum(label == "block" for _, label in rows)
    # Concatenated words match no keyword list, so only the character models can distinguish these.
    unwanted, benign = scored.filter("truth IS NULL").orderBy("url").collect()
    assert unwanted.block_probability > 0.5 > benign.block_probability


def test_allows_unmatched_urls_without_training_examples(spark):
    assert filter_urls(table(spark, [], "url"), SITE_RULES).collect() == []
    [row] = filter_urls(
        table(spark, [("http://a.test/",)], "url"), SITE_RULES
    ).collect()
    assert (row.verdict, row.block_probability) == ("allow", 0.5)
