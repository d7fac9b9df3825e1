"""Document quality filtering with adaptive thresholds per language and source.

Quality signals vary by group: a word length that is unusual in English is normal in German, and a
forum has more symbols than a newspaper. Each signal's distribution is therefore sketched per
language and source, and a document fails only if it is an extreme outlier within its group. Unlike
a fixed percentile threshold, this removes nothing from a source that is entirely clean.

The quantile sketch is a histogram with logarithmic buckets (Masson, Rim and Lee, "DDSketch", 2019),
stored as rows. Sketches are merged by summing counts, which is exact and order-independent, so they
can be combined map-side before the shuffle, across the sources of a language, and across crawls.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    collect_list,
    create_map,
    exp,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)

from caserelay.llm.arrays import (
    NEWLINE,
    WordBatch,
    as_struct,
    count_per_segment,
    counts_to_offsets,
    rolling_hashes,
)
from caserelay.llm.corpus import filter_by_ids, read_corpus, store, make_text_udf
from caserelay.operators.skew import broadcast_if_small, join_with_summary

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_capitals",
    "n_digits",
)
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_MIN_SIGNAL_VALUE = 1e-6


@dataclass(frozen=True)
class QualityRule:
    """A rule that flags unusually high values of a signal, and low values too if ``also_low``.

    ``signal`` is a SQL expression over the output of ``compute_text_stats``. ``grain`` is how much
    a single occurrence, such as a symbol or a phone number, raises the signal of a short text. It
    is added to the estimated spread so that one occurrence does not fail a document from a source
    that otherwise has none.
    """

    name: str
    signal: str
    grain: float
    also_low: bool = False


QUALITY_RULES = (
    QualityRule("word_length", "try_divide(word_chars, n_words)", 0.1, also_low=True),
    QualityRule("symbols", "try_divide(n_symbols, n_words)", 0.02),
    QualityRule("repeated_lines", "try_divide(n_dup_lines, n_lines)", 0.12),
    QualityRule("repeated_words", "try_divide(n_repeat_words, n_words)", 0.12),
    QualityRule("capitals", "try_divide(n_capitals, word_chars)", 0.02),
    QualityRule("digits", "try_divide(n_digits, word_chars)", 0.04),
)


def compute_text_stats(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, text statistics and ``base_failed`` for each row.

    Words are split on ASCII whitespace; null text has no words. ``n_dup_lines`` counts non-blank
    lines that duplicate an earlier line, and ``n_repeat_words`` counts words covered by a repeated
    trigram. ``base_failed`` is true if the text is too short or mostly repetition.
    """
    stats_udf = make_text_udf(
        _count, ", ".join(f"{name} long" for name in (*_COUNT_COLUMNS, "n_lines"))
    )
    stats_df = docs.select(
        "doc_id", "lang", "source", stats_udf("text").alias("counts")
    )
    failure_condition = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    stats_df = stats_df.select("doc_id", "lang", "source", "counts.*")
    return stats_df.withColumn("base_failed", F.expr(failure_condition))


@dataclass(frozen=True)
class AdaptiveQualityFilter:
    """Keeps documents whose signals are within ``reach`` tail lengths of the quartiles.

    The tail length is the distance from the median to a tail quantile. It starts at the quartile
    and extends to the quantile of each tail probability in ``tail_shares``, as long as that quantile
    is within the current cutoff. A long-tailed distribution therefore gets a wider margin, while a
    cluster of extreme outliers does not widen it.

    Each source's quantiles are shrunk towards those of its language. The source's weight grows
    linearly with its document count and reaches 1 at ``min_documents``. Quantiles are accurate to
    within ``relative_error``.
    """

    rules: Sequence[QualityRule] = QUALITY_RULES
    reach: float = 3.0
    min_documents: int = 30
    relative_error: float = 0.01
    tail_shares: Sequence[float] = (0.1, 0.05, 0.02)

    def judge(
        self, docs: DataFrame, prior_sketches: Sequence[DataFrame] = ()
    ) -> DataFrame:
        """Return the output of ``compute_text_stats`` with ``failed_rules`` and ``kept`` added.

        Cutoffs are computed from all documents with at least one word, plus any ``prior_sketches``.
        A null language or source forms its own group. Cutoffs are inclusive. Null and empty texts
        are rejected, and long texts are not truncated. Duplicate rows are each counted and
        returned, extra columns are ignored, and empty input produces empty output.
        """
        stats_df = store(compute_text_stats(docs), "quality-counts")
        cutoffs = self.cutoffs(merge_sketches(self.sketch(stats_df), *prior_sketches))
        ranges = map_from_entries(collect_list(struct("rule", struct("low", "high"))))
        group_cutoffs = cutoffs.groupBy(_group_key()).agg(
            ranges.alias("ranges"), F.max("documents").alias("holders")
        )
        group_cutoffs = broadcast_if_small(store(group_cutoffs, "quality-cutoffs"))
        joined_df = join_with_summary(
            stats_df.select("*", _group_key()),
            group_cutoffs,
            "group",
            ["doc_id"],
            "left",
        )

        def name_if_failed(rule: QualityRule) -> Column:
            bounds = col("ranges")[rule.name]
            return when(
                ~F.expr(rule.signal).between(bounds["low"], bounds["high"]), rule.name
            )

        failed_rules = array_compact(array(*map(name_if_failed, self.rules))).alias(
            "failed_rules"
        )
        evaluated_df = joined_df.select(*stats_df.columns, failed_rules)
        return evaluated_df.withColumn(
            "kept", F.expr("NOT base_failed AND size(failed_rules) = 0")
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Return the rows whose id passes ``judge``, with all columns. Null ids are dropped."""
        return filter_by_ids(docs, self.judge(docs).filter("kept"), "left_semi")

    def sketch(self, stats_df: DataFrame) -> DataFrame:
        """Return the document ``count`` per ``lang``, ``source``, ``rule`` and ``bucket``."""
        signals = create_map(
            *(
                expr
                for rule in self.rules
                for expr in (lit(rule.name), F.expr(rule.signal))
            )
        )
        values_df = stats_df.select(
            "lang", "source", explode(signals).alias("rule", "value")
        )
        bucket = ceil(
            F.log(greatest("value", lit(_MIN_SIGNAL_VALUE))) / self._bucket_width
        )
        non_null_df = values_df.dropna(subset="value")
        return non_null_df.groupBy(
            "lang", "source", "rule", bucket.alias("bucket")
        ).count()

    def cutoffs(self, sketch: DataFrame) -> DataFrame:
        """Return ``documents``, ``low`` and ``high`` per ``lang``, ``source`` and ``rule``."""
        sketch = store(sketch, "quality-sketch")
        lang_sketch = sketch.groupBy("lang", "rule", "bucket").agg(
            F.sum("count").alias("count")
        )
        source_quantiles = self._quantiles(sketch, "lang", "source", "rule").alias(
            "own"
        )
        lang_quantiles = broadcast_if_small(
            store(self._quantiles(lang_sketch, "lang", "rule"), "quantiles")
        )
        joined_df = source_quantiles.join(
            lang_quantiles.alias("wider"),
            F.expr("own.lang <=> wider.lang AND own.rule = wider.rule"),
        )
        rule_name = col("own.rule")
        source_weight = least(col("own.documents") / self.min_documents, lit(1))
        grain = coalesce(
            *(when(rule_name == rule.name, rule.grain) for rule in self.rules)
        )

        def interpolate(source_value: Column, lang_value: Column) -> Column:
            return source_weight * source_value + (1 - source_weight) * lang_value

        median = interpolate(col("own.median"), col("wider.median"))

        def compute_margin(side: str) -> Column:
            quantiles = zip_with(f"own.{side}", f"wider.{side}", interpolate)
            return self._allowed_distance(
                transform(quantiles, lambda q: F.abs(q - median)), grain
            )

        is_two_sided = rule_name.isin(
            [rule.name for rule in self.rules if rule.also_low]
        )
        return joined_df.select(
            "own.lang",
            "source",
            rule_name,
            "own.documents",
            when(is_two_sided, median - compute_margin("lower"))
            .otherwise(float("-inf"))
            .alias("low"),
            (median + compute_margin("upper")).alias("high"),
        )

    def _allowed_distance(self, distances: Column, grain: Column) -> Column:
        """Compute the cutoff's distance from the median, given the quartile and tail distances."""

        def compute_cutoff(tail_length: Column) -> Column:
            return distances[0] + self.reach * (tail_length + grain)

        def extend_tail(tail_length: Column, distance: Column) -> Column:
            return when(distance <= compute_cutoff(tail_length), distance).otherwise(
                tail_length
            )

        return aggregate(distances, distances[0], extend_tail, compute_cutoff)

    @property
    def _bucket_width(self) -> float:
        return log((1 + self.relative_error) / (1 - self.relative_error))

    def _quantiles(self, sketch: DataFrame, *keys: str) -> DataFrame:
        """Return each group's ``median`` and its ``lower`` and ``upper`` quantiles, innermost first.

        Window partitions stay small because they hold one row per bucket.
        """
        window = Window.partitionBy(*keys)
        cdf = F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(
            window
        )
        bucket_value = exp(col("bucket") * self._bucket_width) * (
            1 - self.relative_error
        )
        tail_probs = sorted({0.25, *self.tail_shares}, reverse=True)

        def quantile(prob: float) -> Column:
            return F.min(when(col("reached") >= prob, bucket_value))

        return (
            sketch.withColumn("reached", cdf)
            .groupBy(*keys)
            .agg(
                F.sum("count").alias("documents"),
                quantile(0.5).alias("median"),
                array(*map(quantile, tail_probs)).alias("lower"),
                array(*(quantile(1 - prob) for prob in tail_probs)).alias("upper"),
            )
        )


def merge_sketches(*sketches: DataFrame) -> DataFrame:
    """Merge sketches by summing bucket counts. All must be built with the same settings."""
    buckets = reduce(DataFrame.unionByName, sketches).groupBy(
        "lang", "source", "rule", "bucket"
    )
    return buckets.agg(F.sum("count").alias("count"))


def _group_key() -> Column:
    return to_json(struct("lang", "source")).alias("group")


def _count(texts: pa.Array) -> pa.StructArray:
    words = WordBatch.of(texts)
    data, doc_indices = words.data, words.owners()

    def count_matching_bytes(mask: np.ndarray) -> np.ndarray:
        return count_per_segment(mask, words.bounds)

    trigram_starts = words.window_starts(3)
    keys = rolling_hashes(words.hashes(), 3)[trigram_starts] + doc_indices[
        trigram_starts
    ].view(np.uint64)
    is_repeated = np.zeros(len(doc_indices), bool)
    is_repeated[
        trigram_starts[np.concatenate(_find_adjacent_duplicates(keys))][:, None]
        + np.arange(3)
    ] = True

    line_ends = np.flatnonzero(data == NEWLINE)
    line_starts = np.append(0, line_ends[:-1] + 1)
    first_words = np.searchsorted(words.starts, line_starts)
    has_words = first_words < np.searchsorted(words.starts, line_ends)
    line_doc_indices = doc_indices[first_words[has_words]]
    keys = words.span_hashes(
        line_starts[has_words], line_ends[has_words]
    ) + line_doc_indices.view(np.uint64)

    word_bytes = np.diff(counts_to_offsets(words.ends - words.starts)[words.firsts])
    return as_struct(
        n_words=np.diff(words.firsts),
        word_chars=word_bytes - count_matching_bytes(data & 0xC0 == 0x80),
        n_symbols=count_matching_bytes(_IS_SYMBOL.take(data)),
        n_dup_lines=np.bincount(
            line_doc_indices[_find_adjacent_duplicates(keys)[1]], minlength=len(texts)
        ),
        n_repeat_words=count_per_segment(is_repeated, words.firsts),
        n_capitals=count_matching_bytes((data >= ord("A")) & (data <= ord("Z"))),
        n_digits=count_matching_bytes((data >= ord("0")) & (data <= ord("9"))),
        n_lines=np.bincount(line_doc_indices, minlength=len(texts)),
    )


def _find_adjacent_duplicates(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the original indices of each pair of equal keys that are adjacent in sort order."""
    order = np.argsort(keys)
    pairs = np.flatnonzero(np.diff(keys[order]) == 0)
    return order[pairs], order[pairs + 1]


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes its language and source cutoffs."""
    evaluated_df = AdaptiveQualityFilter().judge(
        read_corpus(spark, data_dir, "documents")
    )
    return evaluated_df.select(
        "doc_id", *_COUNT_COLUMNS[:5], "base_failed", "kept", "failed_rules"
    )
