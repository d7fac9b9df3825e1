"""Classify URLs as allowed or blocked by rule, falling back to a model when no rule matches.

Two character-level Markov models are trained, one on accepted URLs and one on rejected URLs. Each
interpolates its longest known context with the shorter ones using Witten-Bell smoothing. The
per-character log-likelihood ratio is converted to a probability by Platt scaling, fitted on
held-out URLs.

Small models are broadcast. Large models are stored in a table, and each batch of URLs is joined to
the entries it needs. Both strategies produce the same scores.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    desc,
    exp,
    length,
    lit,
    pmod,
    regexp_extract,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from caserelay.llm.arrays import (
    as_strings,
    mix_hash64,
    counts_to_offsets,
    expand_ranges,
)
from caserelay.llm.corpus import (
    map_texts,
    read_corpus,
    store,
    make_text_udf,
    uniform,
    with_fields,
)
from caserelay.shipping import ship_library

ALLOW, BLOCK = "allow", "block"

# Sentinels outside the Unicode range delimit each URL. Unseen characters back off to 1 / _ALPHABET.
_BEGIN, _END, _ALPHABET = 0x110000, 0x110001, 256
_EMPTY_CONTEXT_HASH = 1
_SCORE_STEP = 0.005
_BATCH_CHARS = 256 << 10


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks URLs on ``host`` or its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


SITE_RULES = (
    UrlRule("net", "/", BLOCK),
    UrlRule("example.net", "/en/", ALLOW),
    UrlRule("example.com", "/de/", BLOCK),
    UrlRule("org", "/fr/", ALLOW),
)
# Hostname keywords, one category per line: gambling, adult, pharmacy, piracy and advertising.
UNWANTED_WORDS = tuple(
    """bet bets betting casino casinos gambling jackpot poker roulette slots
    adult escort escorts porn porno xxx
    cialis pills viagra
    keygen torrent torrents warez
    ads adserver clickbait popunder spam""".split()
)


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host``, ``path``, the longest matching ``rule`` and its ``verdict`` to every row.

    A URL that is null or has no ``://`` gets an empty host and path. Ties in length are broken by
    rule order. If no rule matches, ``rule`` and ``verdict`` are null.
    """
    parts = (regexp_extract("url", r"://([^/?#]*)([^?#]*)", group) for group in (1, 2))
    host, path = (coalesce(part, lit("")) for part in parts)
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed_df = with_fields(pages, struct(host.alias("host"), path.alias("path")))

    def match_rule(rule: UrlRule) -> Column:
        host_matches = concat(lit("."), "host").endswith(f".{rule.host}")
        result = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        return when(host_matches & col("path").startswith(rule.path), result)

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    no_match = lit(None).cast("struct<rule: string, verdict: string>")
    return with_fields(parsed_df, coalesce(*map(match_rule, longest_first), no_match))


def build_seed_examples(
    rule_results_df: DataFrame, unwanted_words: Sequence[str] = UNWANTED_WORDS
) -> DataFrame:
    """Build (``url``, ``verdict``) training examples from ``apply_rules`` rows that have a host.

    A URL is labeled with its rule's verdict. If no rule matched, it is blocked when its host
    contains an unwanted word delimited by non-letters, and allowed otherwise. Training on rule
    matches alone would bias the model: with one blocked section under ``.com`` and no allowed one,
    it would learn to block all of ``.com``.
    """
    keywords = lit(list(unwanted_words)).cast("array<string>")
    keyword_verdict = when(
        arrays_overlap(split("host", r"\P{L}+"), keywords), BLOCK
    ).otherwise(ALLOW)
    return rule_results_df.where("host != ''").select(
        "url", coalesce("verdict", keyword_verdict).alias("verdict")
    )


@dataclass(frozen=True)
class MarkovModel:
    """A variable-order Markov model stored as two lookup tables keyed by n-gram hash.

    ``direct`` is an n-gram's discounted probability given its context. ``backoff`` is the
    probability mass a context reserves for the next shorter one, which is 1 for an unseen context.
    """

    order: int
    direct: pd.Series
    backoff: pd.Series

    @classmethod
    def from_shares(cls, order: int, weights_pdf: pd.DataFrame) -> MarkovModel:
        """Build a model from a table of n-gram probabilities and context backoff weights."""
        weights = weights_pdf.set_index("key")["share"]
        is_context = weights_pdf["is_context"].to_numpy()
        return cls(order, weights[~is_context], weights[is_context])

    def log_likelihoods(self, urls: list[str]) -> np.ndarray:
        """Return each URL's mean log-probability per character, including the end sentinel."""
        offsets = counts_to_offsets([len(url) + 1 for url in urls])
        probs = np.full(offsets[-1], 1 / _ALPHABET)
        for has_context, contexts, ngrams in _iter_ngram_hashes(urls, self.order):
            backoff = self.backoff.reindex(contexts, fill_value=1.0).to_numpy()
            direct = self.direct.reindex(ngrams, fill_value=0.0).to_numpy()
            probs[has_context] = direct + backoff * probs[has_context]
        return np.add.reduceat(np.log(probs), offsets[:-1]) / np.diff(offsets)


@dataclass(frozen=True)
class UrlModel:
    """A calibrated URL classifier built from Markov models of accepted and rejected URLs.

    Models too large to broadcast keep their entries in ``stored`` instead of in memory.
    """

    accepted: MarkovModel
    rejected: MarkovModel
    slope: float = 0.0
    intercept: float = 0.0
    stored: DataFrame | None = None

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        order: int = 5,
        max_grams: int | None = None,
        held_out: float = 0.2,
        min_count: int = 1,
        broadcast_grams: int = 500_000,
    ) -> UrlModel:
        """Train on all rows with a non-null ``url`` and ``verdict``.

        Contexts have up to ``order`` characters. The models keep every n-gram seen at least
        ``min_count`` times, limited to the ``max_grams`` most frequent if set, which improves
        robustness to label noise. Models with more than ``broadcast_grams`` n-grams stay in shared
        storage and are joined to the URLs. A ``held_out`` fraction of the URLs is reserved for
        calibration. If either class has no examples, every predicted probability is 0.5.
        """
        examples = examples.select(
            col("url").alias("text"), (col("verdict") == BLOCK).alias("blocked")
        )
        examples = store(examples.dropna(), "url-examples")
        is_held_out = uniform("text") < held_out
        counts = _count_ngrams(examples.where(~is_held_out), order, min_count)
        if max_grams is not None:
            counts = _prune_ngrams(counts, max_grams)
        model_sizes = dict(counts.groupBy("blocked").count().collect())
        weights_df = _smooth_counts(counts)
        if sum(model_sizes.values()) <= broadcast_grams:
            model = cls(*_build_markov_models(order, weights_df.toArrow()))
        else:
            weights_df = store(weights_df, "url-shares")
            model = cls(
                *_build_markov_models(order, weights_df.limit(0).toArrow()),
                stored=weights_df,
            )
        if len(model_sizes) < 2:
            return model
        scored_df = model.with_log_ratio(examples.where(is_held_out), "text", "ratio")
        score_bins = scored_df.groupBy(
            F.round(col("ratio") / _SCORE_STEP).alias("step"), "blocked"
        )
        slope, intercept = _fit_platt_scaling(score_bins.count().toArrow().to_pandas())
        return replace(model, slope=slope, intercept=intercept)

    def with_log_ratio(self, df: DataFrame, url_col: str, output_col: str) -> DataFrame:
        """Set ``output_col`` to the per-character log-likelihood ratio of rejected to accepted."""
        if self.stored is not None:
            join_key = coalesce(f"page.{url_col}", lit(""))
            pages = df.alias("page")
            urls = pages.select(join_key.alias("text"))
            ratios = _compute_ratios_by_join(urls, self.stored, self.accepted.order)
            joined_df = pages.join(
                ratios.alias("found"), join_key == col("found.text"), "left"
            )
            return with_fields(
                joined_df, struct(col("found.ratio").alias(output_col)), "page.*"
            )
        models_bc = df.sparkSession.sparkContext.broadcast(
            (self.accepted, self.rejected)
        )

        def score_urls(urls: pa.Array) -> pa.Array:
            return _log_likelihood_ratios(as_strings(urls), *models_bc.value)

        return with_fields(
            df, struct(make_text_udf(score_urls, "double")(url_col).alias(output_col))
        )

    def with_block_probability(
        self, df: DataFrame, url_col: str, output_col: str
    ) -> DataFrame:
        """Set ``output_col`` to the calibrated block probability. Null URLs are scored as empty."""
        prob = 1 / (1 + exp(-self.slope * col(output_col) - self.intercept))
        return self.with_log_ratio(df, url_col, output_col).withColumn(output_col, prob)


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel | None = None,
    block_from: float = 0.9,
) -> DataFrame:
    """Return the ``apply_rules`` output with a ``block_probability`` and ``verdict`` for every row.

    A URL that matches no rule is blocked if its probability is at least ``block_from``. If no model
    is given, one is trained on the input using ``build_seed_examples``. Long URLs are not
    truncated, and null URLs are scored as empty. Existing columns with the output names are
    overwritten, duplicate rows are each counted and returned, and empty input produces empty output.
    """
    rule_results_df = apply_rules(pages, rules)
    # Drop n-grams seen only once, since they would just leak a URL's own label into its score.
    model = model or UrlModel.fit(build_seed_examples(rule_results_df), min_count=2)
    scored_df = model.with_block_probability(
        rule_results_df, "url", "block_probability"
    )
    model_verdict = when(col("block_probability") >= block_from, BLOCK).otherwise(ALLOW)
    return scored_df.withColumn("verdict", coalesce("verdict", model_verdict))


def _iter_ngram_hashes(
    urls: list[str], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield a valid-position mask, context hashes and n-gram hashes for each context length."""
    lengths = np.array([len(url) for url in urls])
    code_points = np.frombuffer("".join(urls).encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    symbols = np.insert(code_points, counts_to_offsets(lengths)[1:], _END)
    positions = expand_ranges(np.zeros_like(lengths), lengths + 1)[1]
    contexts = np.full(len(symbols), _EMPTY_CONTEXT_HASH, np.uint64)
    for context_length in range(order + 1):
        ngrams = mix_hash64(mix_hash64(contexts) + symbols)
        has_context = positions + 1 >= context_length
        yield has_context, contexts[has_context].view(np.int64), ngrams[
            has_context
        ].view(np.int64)
        contexts = np.where(positions == 0, np.uint64(_BEGIN), np.roll(ngrams, 1))


def _count_ngrams(examples: DataFrame, order: int, min_count: int) -> DataFrame:
    """Count n-grams per class, keeping those seen at least ``min_count`` times in that class."""
    keys = ["blocked", "context", "gram"]

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        urls = as_strings(batch["text"])
        is_blocked = np.repeat(
            batch["blocked"].to_pylist(), [len(url) + 1 for url in urls]
        )
        ngram_tables = [
            pa.table([is_blocked[mask], *hashes], keys)
            for mask, *hashes in _iter_ngram_hashes(urls, order)
        ]
        grouped = pa.concat_tables(ngram_tables).group_by(keys, use_threads=False)
        return pa.concat_batches(grouped.aggregate([([], "count_all")]).to_batches())

    counts = map_texts(
        examples,
        count_batch,
        "blocked boolean, context long, gram long, count_all long",
        2 << 20,
    )
    counts = counts.groupBy(keys).agg(F.sum("count_all").alias("count"))
    return store(counts.where(col("count") >= min_count), "url-grams")


def _prune_ngrams(counts: DataFrame, max_grams: int) -> DataFrame:
    """Prune n-grams using the lowest count threshold that leaves at most ``max_grams``."""
    histogram = counts.groupBy("count").agg(count("*").alias("grams"))
    running_total = 0
    for frequency, n_ngrams in histogram.orderBy(desc("count")).take(max_grams + 1):
        running_total += n_ngrams
        if running_total > max_grams:
            return counts.where(col("count") > frequency)
    return counts


def _smooth_counts(counts: DataFrame) -> DataFrame:
    """Compute Witten-Bell n-gram probabilities and backoff weights. Pruned mass goes to backoff."""
    keys = ["blocked", "context"]
    contexts = counts.groupBy(keys).agg(
        F.sum("count").alias("sum"), count("*").alias("size")
    )
    context_counts = counts.select(
        "blocked", col("gram").alias("context"), col("count").alias("seen")
    )
    total = (coalesce("seen", "sum") + col("size")).alias("total")
    contexts = contexts.join(context_counts, keys, "left").select(*keys, "sum", total)
    direct = counts.join(contexts, keys).selectExpr(
        "blocked", "gram", "false", "count / total"
    )
    backoff = contexts.selectExpr("blocked", "context", "true", "1 - sum / total")
    return direct.union(backoff).toDF("blocked", "key", "is_context", "share")


def _build_markov_models(order: int, weights: pa.Table) -> list[MarkovModel]:
    """Build the Markov models for accepted and rejected URLs, in that order."""
    weights_pdf = weights.to_pandas()
    return [
        MarkovModel.from_shares(order, weights_pdf[weights_pdf["blocked"] == label])
        for label in (False, True)
    ]


def _log_likelihood_ratios(
    urls: list[str], accepted: MarkovModel, rejected: MarkovModel
) -> pa.Array:
    return pa.array(rejected.log_likelihoods(urls) - accepted.log_likelihoods(urls))


def _compute_ratios_by_join(
    urls: DataFrame, weights_df: DataFrame, order: int
) -> DataFrame:
    """Compute ``ratio`` per distinct ``text`` by joining each batch to the weights it needs."""

    def extract_join_keys(batch: pa.Table) -> pa.Table:
        ngrams = _iter_ngram_hashes(batch["text"].to_pylist(), order)
        keys = pd.unique(
            np.concatenate([part for _, *hashes in ngrams for part in hashes])
        )
        return pa.table(
            {"batch": np.full(len(keys), batch["batch"][0].as_py()), "key": keys}
        )

    def score_batch(batch: pa.Table, batch_weights: pa.Table) -> pa.Table:
        ratios = _log_likelihood_ratios(
            batch["text"].to_pylist(), *_build_markov_models(order, batch_weights)
        )
        return pa.table({"text": batch["text"], "ratio": ratios})

    ship_library(urls.sparkSession)
    urls = store(urls.distinct(), "urls")
    [total_chars] = urls.agg(F.sum(length("text") + 1)).first()
    batch_id = pmod(xxhash64("text"), (total_chars or 0) // _BATCH_CHARS + 1)
    batches = urls.withColumn("batch", batch_id).groupBy("batch")
    batch_lookups = batches.applyInArrow(extract_join_keys, "batch long, key long")
    batch_lookups = batch_lookups.join(weights_df.hint("merge"), "key").groupBy("batch")
    return store(
        batches.cogroup(batch_lookups).applyInArrow(
            score_batch, "text string, ratio double"
        ),
        "ratios",
    )


def _fit_platt_scaling(histogram: pd.DataFrame) -> tuple[float, float]:
    """Fit a logistic curve's slope and intercept to a score histogram using Newton's method.

    Platt's smoothed targets keep the slope finite when the classes are perfectly separable.
    """
    is_blocked = histogram["blocked"].to_numpy()
    weights = histogram["count"].to_numpy()
    if is_blocked.all() or not is_blocked.any():
        return 1.0, 0.0
    targets = np.where(
        is_blocked,
        1 - 1 / (weights[is_blocked].sum() + 2),
        1 / (weights[~is_blocked].sum() + 2),
    )
    features = np.column_stack(
        [histogram["step"] * _SCORE_STEP, np.ones(len(histogram))]
    )
    coefficients = np.zeros(2)
    for _ in range(50):
        probs = (1 + np.tanh(features @ coefficients / 2)) / 2
        hessian = (
            features.T * weights * probs * (1 - probs)
        ) @ features + 1e-6 * np.eye(2)
        coefficients -= np.linalg.solve(
            hessian, features.T @ (weights * (probs - targets))
        )
    return float(coefficients[0]), float(coefficients[1])


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every page's URL using ``SITE_RULES``, falling back to the Markov models."""
    classified_df = filter_urls(
        read_corpus(spark, data_dir, "pages").select("page_id", "url"), SITE_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )
